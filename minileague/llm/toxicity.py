"""Tag toxic words with a linear-chain conditional random field, and score documents by them.

Only whole documents are labelled, so the words to learn from are labelled
first: a word of a toxic document is toxic if it, or its beginning, turns up in
many different contexts of toxic documents and hardly ever elsewhere. The field
learns from those labels how words look and follow each other. Forward-backward
marginals then give each word's probability, from which a document's score and
the places of its offending words follow.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled documents to learn from, for each label, and their characters in all.
MAX_DOCS_PER_LABEL = 1500
MAX_CHARS = 16_000_000
EPOCHS = 4
BUCKETS = 1 << 20
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_EDGES = ".,;:!?\"'()[]{}<>*_-"


def word_features(word: str) -> list[str]:
    """A word, its beginnings and its endings."""
    word = word.lower().strip(_EDGES)
    return [f"={word}", f"<{word[:4]}", f"<{word[:5]}", f"<{word[:6]}", f">{word[-3:]}"]


def _buckets(word: str) -> list[int]:
    return [zlib.crc32(f.encode("utf-8", "surrogatepass")) % BUCKETS for f in word_features(word)]


@dataclass
class ChainModel:
    """Two labels (clean, toxic). Scores are log-odds of toxic; ``moves`` are clean-toxic, toxic-clean and toxic-toxic."""

    weights: np.ndarray = field(default_factory=lambda: np.zeros(BUCKETS, np.float32))
    bias: float = -4.0
    moves: np.ndarray = field(default_factory=lambda: np.zeros(3))
    calibration: np.ndarray = field(default_factory=lambda: np.zeros(3))

    def word_scores(self, words: list[str]) -> np.ndarray:
        found = np.array([_buckets(w) for w in words], np.int64).reshape(-1, 5)
        return self.weights[found].sum(axis=1, dtype=float) + self.bias


def chain_messages(scores: np.ndarray, lengths: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward log-odds of toxic at each word of many sequences laid end to end.

    All sequences advance together, one word a step. A word's marginal is the
    logistic of the sum of both.
    """
    enter, leave, stay = moves
    order = np.argsort(-lengths, kind="stable")
    first = (np.cumsum(lengths) - lengths)[order]
    size = lengths[order]
    forward, backward = scores.copy(), np.zeros(len(scores))
    steps = int(size[0]) if len(size) else 0
    active = np.searchsorted(-size, -np.arange(steps + 1), "left")
    for t in range(1, steps):
        at = first[: active[t]] + t
        before = forward[at - 1]
        forward[at] += np.logaddexp(enter, stay + before) - np.logaddexp(0, leave + before)
    for t in range(steps - 2, -1, -1):
        at = first[: active[t + 1]] + t
        after = scores[at + 1] + backward[at + 1]
        backward[at] = np.logaddexp(leave, stay + after) - np.logaddexp(0, enter + after)
    return forward, backward


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def label_words(texts: list[str], toxic: list[bool]) -> set[str]:
    """Features that mark a word as toxic: many different contexts, nearly all in toxic documents.

    Counting contexts rather than occurrences keeps a toxic document's copies
    from making all of its words look toxic.
    """
    features, words_in, seen = (Counter(), Counter()), [0, 0], set()
    for label in (True, False):
        counts: Counter[str] = Counter()
        for text in (t for t, own in zip(texts, toxic) if own == label):
            words = _WORD.findall(text.lower())
            if label:
                contexts = set(zip([None, *words], words, [*words[1:], None])) - seen
                seen |= contexts
                words = [word for _, word, _ in contexts]
            counts.update(words)
            words_in[label] += len(words)
        for word, n in counts.items():
            for f in word_features(word)[:-1]:
                if len(f) > 4:
                    features[label][f] += n
    share = words_in[1] / max(1, sum(words_in))
    rare = math.log(1e8) / math.log(1 / min(max(share, 1e-9), 0.99))
    return {f for f, n in features[1].items() if n >= max(5, rare) and n >= 50 * features[0][f]}


def train(texts: list[str], toxic: list[bool], epochs: int = EPOCHS, seed: int = 7) -> ChainModel:
    """Fit the field to word labels, then the document score to document labels."""
    model = ChainModel()
    marks = label_words(texts, toxic)
    rng = np.random.default_rng(seed)
    ids: dict[str, int] = {}
    is_marked: dict[str, bool] = {}
    marked, clean = [], []
    for text, label in zip(texts, toxic):
        for line in text.split("\n"):
            words = _WORD.findall(line)
            for word in words if label else ():
                if word not in is_marked:
                    is_marked[word] = not marks.isdisjoint(word_features(word))
            tags = [label and is_marked[w] for w in words]
            if words:
                (marked if any(tags) else clean).append((words, tags))
    rng.shuffle(clean)
    lines = [(np.array([ids.setdefault(w, len(ids)) for w in words]), np.array(tags, float)) for words, tags in marked + clean[: 2 * len(marked) + 200]]
    table = np.array([_buckets(w) for w in ids], np.int64).reshape(-1, 5)
    squares, shared = np.full(BUCKETS, 1e-3, np.float32), np.full(4, 1e-3)
    for _ in range(epochs if marked else 0):
        order = rng.permutation(len(lines))
        for part in np.array_split(order, max(1, len(lines) // 128)):
            words = np.concatenate([lines[i][0] for i in part])
            tags = np.concatenate([lines[i][1] for i in part])
            lengths = np.array([len(lines[i][0]) for i in part])
            used = table[words]
            scores = model.weights[used].sum(axis=1) + model.bias
            forward, backward = chain_messages(scores, lengths, model.moves)
            wrong = tags - _logistic(forward + backward)
            # Pairs of neighbours: how often the labels move, less how often the model expects them to.
            second = np.ones(len(words), bool)
            second[np.cumsum(lengths) - lengths] = False
            b = np.flatnonzero(second)
            a, after = forward[b - 1], scores[b] + backward[b]
            pairs = np.stack([np.zeros(len(b)), model.moves[0] + after, model.moves[1] + a, model.moves[2] + a + after])
            expected = np.exp(pairs - np.logaddexp.reduce(pairs, axis=0))[1:].sum(axis=1)
            x, y = tags[b - 1], tags[b]
            moved = np.array([((1 - x) * y).sum(), (x * (1 - y)).sum(), (x * y).sum()]) - expected
            step = np.append(moved, wrong.sum()) / len(part)
            shared += step**2
            step = 0.3 * step / np.sqrt(shared)
            model.moves, model.bias = model.moves + step[:3] - 1e-3 * model.moves, model.bias + step[3]
            rows, at = np.unique(used, return_inverse=True)
            slope = np.bincount(at.ravel(), np.repeat(wrong, used.shape[1])).astype(np.float32) - 1e-3 * model.weights[rows]
            squares[rows] += slope**2
            model.weights[rows] += 0.3 * slope / np.sqrt(squares[rows])
    tagger = Tagger(model)
    inputs = [summary for at in range(0, len(texts), 500) for summary, _ in tagger.tag(texts[at : at + 500])]
    inputs = np.array(inputs).reshape(-1, 2)
    model.calibration = _fit_logistic(np.column_stack([np.ones(len(inputs)), inputs]), np.array(toxic, float))
    return model


def _fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    found = np.zeros(x.shape[1])
    for _ in range(30):
        p = _logistic(x @ found)
        slope = x.T @ (y - p) - ridge * found
        found = found + np.linalg.solve((x.T * (p * (1 - p) + 1e-9)) @ x + ridge * np.eye(len(found)), slope)
    return found


class Tagger:
    """Applies a model; remembers the scores of words it has met."""

    def __init__(self, model: ChainModel, memory: int = 1_000_000):
        self.model, self.memory = model, memory
        self.known: dict[str, float] = {}

    def _learn(self, words: set[str]) -> None:
        if len(self.known) > self.memory:
            self.known = {}
        new = [w for w in words if w not in self.known]
        self.known.update(zip(new, self.model.word_scores(new).tolist()))

    def tag(self, texts: list[str]) -> Iterator[tuple[tuple[float, float], np.ndarray]]:
        """For each text: log of the expected toxic words and log-odds of the likeliest; numbers of the toxic words."""
        words, lengths, sizes = [], [], []
        for text in texts:
            before = len(words)
            for line in text.split("\n"):
                if own := _WORD.findall(line):
                    words += own
                    lengths.append(len(own))
            sizes.append(len(words) - before)
        self._learn(set(words))
        flat = np.fromiter(map(self.known.__getitem__, words), float, len(words))
        forward, backward = chain_messages(flat, np.array(lengths, np.int64), self.model.moves)
        odds, end = forward + backward, 0
        for size in sizes:
            own = odds[end : end + size]
            end += size
            expected = float(_logistic(own).sum())
            yield (math.log(expected + 1e-3), float(np.clip(own.max(initial=-20), -20, 20))), np.flatnonzero(own > 0)


def labelled_sample(docs: DataFrame, labels: DataFrame, max_docs: int = MAX_DOCS_PER_LABEL, max_chars: int = MAX_CHARS) -> tuple[list[str], list[bool]]:
    """Whole texts and labels of about ``max_docs`` documents of each label, chosen by a hash of their id."""
    known = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    counts = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    order = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(1 << 30))
    wanted = F.lit(False)
    for label, n in counts.items():
        wanted = wanted | ((F.col("toxic") == label) & (order < int((1 << 30) * min(1, max_docs / n))))
    # A hash spreads evenly, so the sample is as large as asked for, give or take a few rows.
    chosen = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(known.where(wanted)), "doc_id")
    texts, toxic, chars = [], [], 0
    for row in chosen.select("text", "toxic").toLocalIterator():
        chars += len(row.text)
        if texts and chars > max_chars:
            break
        texts.append(row.text)
        toxic.append(bool(row.toxic))
    return texts, toxic


def score_documents(docs: DataFrame, model: ChainModel) -> DataFrame:
    """``doc_id, score, predicted, toxic_words, spans`` for each document.

    ``score`` is the probability that the document is toxic; ``spans`` has the
    start and stop of each offending word, in characters of the text. A null
    text counts as empty and has no spans.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tagger = Tagger(shared.value)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at : at + 500]
                texts = [t or "" for t in part["text"]]
                rows = []
                for doc_id, text, (inputs, found) in zip(part["doc_id"], texts, tagger.tag(texts)):
                    places = [m.span() for m in _WORD.finditer(text)] if len(found) else []
                    score = float(_logistic(np.array([1.0, *inputs]) @ shared.value.calibration))
                    rows.append((doc_id, score, int(score >= 0.5), len(found), [dict(start=places[i][0], stop=places[i][1]) for i in found]))
                yield pd.DataFrame(rows, columns=["doc_id", "score", "predicted", "toxic_words", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, score double, predicted int, toxic_words int, spans array<struct<start:int,stop:int>>"
    return docs.select("doc_id", "text").mapInPandas(run, schema)
