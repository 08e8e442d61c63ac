"""A language model over characters whose context length varies: a probabilistic suffix tree.

The tree keeps a context only if what follows it differs from what follows its
own ending, so frequent, telling contexts are long and the rest short. Each
kept context has a distribution of next characters, smoothed with that of its
longest kept ending. A text is scored word by word: the tree spells the word,
and the corpus-wide frequency of the word counts as a second opinion.

The tree and the word frequencies grow with the corpus and are never gathered
in one place. Contexts with the same last two bytes form a branch, which is
grown apart from the others. Documents are dealt into blocks; each block asks
for the characters and words it contains and is sent their chances.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from minileague.runtime import materialize

#: Longest context, in bytes; with the next character it fits a 64-bit number.
DEPTH = 6
#: A context must occur this often, in a corpus of any size.
MIN_COUNT = 10
#: Nats by which a context's next characters must diverge from those of its ending.
MIN_DIVERGENCE = 0.01
#: Weight of the word's frequency beside its spelling.
FREQUENCY_WEIGHT = 0.5
#: Tokens of the documents that are scored together.
BLOCK_TOKENS = 2_000_000
END = b"\n"
#: Characters that are turned into numbers at a time.
_CHUNK = 1_000_000
#: Different words, and characters with their context, that a task counts before it passes them on.
_HELD_WORDS, _HELD_GRAMS = 200_000, 1_500_000
#: Rows of contexts and questions that a task reads on average.
_BRANCH_ROWS = 500_000
_WORD, _GRAM = 0, 1


def tokens(text: str | None) -> list[bytes]:
    """Words of a text, A-Z lowered, and one end."""
    return [*(text or "").encode("utf-8", "replace").lower().split(), END]


def word_key(word: bytes) -> int:
    return xxhash.xxh64_intdigest(word) - (1 << 63)


def _spelled(words: list[bytes]) -> bytes:
    """A text as the tree reads it: padding for the first contexts, a space after each word, the end."""
    return END * DEPTH + b" ".join(words)


def _codes(spelled: list[bytes]) -> np.ndarray:
    """Each character after the padding with its ``DEPTH`` predecessors, as one number that ends in the character."""
    flat = np.frombuffer(b"".join(spelled), np.uint8)
    sizes = np.array([len(s) for s in spelled])
    real = np.ones(len(flat), bool)
    real[((np.cumsum(sizes) - sizes)[:, None] + np.arange(DEPTH)).ravel()] = False
    code = np.zeros(len(flat) - DEPTH, np.int64)
    for i in range(DEPTH + 1):
        code <<= 8
        code |= flat[i : len(flat) - DEPTH + i]
    return code[real[DEPTH:]]


def _distinct(codes: np.ndarray) -> np.ndarray:
    """Each code once, sorted; ``np.unique`` would hash them, which takes far longer for these numbers."""
    codes = np.sort(codes)
    return codes[np.diff(codes, prepend=codes[:1] - 1) != 0]


def _different_codes(texts: pd.Series, found: np.ndarray | None = None) -> np.ndarray:
    """The codes of these texts and those already ``found``, each once, sorted."""
    found = np.zeros(0, np.int64) if found is None else found
    held, size = [], 0
    for i, text in enumerate(texts, 1):
        held.append(_spelled(tokens(text)))
        size += len(held[-1])
        if size > _CHUNK or i == len(texts):
            found = _distinct(np.concatenate([found, _distinct(_codes(held))]))
            held, size = [], 0
    return found


def _last(codes: np.ndarray, size: int) -> np.ndarray:
    """The last ``size`` bytes of each code."""
    return codes & ((1 << 8 * size) - 1)


def _merge(one: tuple[np.ndarray, np.ndarray], other: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Two sorted lists of different keys, with their counts, as one."""
    keys, n = (np.concatenate(both) for both in zip(one, other))
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.diff(keys, prepend=keys[0] - 1))
    return keys[starts], np.add.reduceat(n[order], starts)


def count_texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``kind, key, n`` of the texts in ``batches``; a key may come several times, so that few are held at once."""

    def grams(spelled: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(_codes(spelled), return_counts=True)

    def rows(kind: int, keys: np.ndarray, n: np.ndarray) -> pd.DataFrame:
        return pd.DataFrame({"kind": np.full(len(keys), kind, np.int32), "key": keys, "n": n})

    def words_out() -> pd.DataFrame:
        keys = np.fromiter(map(word_key, words), np.int64, len(words))
        return rows(_WORD, keys, np.fromiter(words.values(), np.int64, len(words)))

    words: Counter[bytes] = Counter()
    found: tuple[np.ndarray, np.ndarray] | None = None
    held, size = [], 0
    for batch in batches:
        for text in batch["text"]:
            own = tokens(text)
            words.update(own)
            held.append(_spelled(own))
            size += len(held[-1])
            if size > _CHUNK:
                found = _merge(found, grams(held)) if found else grams(held)
                held, size = [], 0
                if len(found[0]) > _HELD_GRAMS:
                    yield rows(_GRAM, *found)
                    found = None
            if len(words) > _HELD_WORDS:
                yield words_out()
                words.clear()
    if words:
        yield words_out()
    if found:
        yield rows(_GRAM, *found)
    if held:
        yield rows(_GRAM, *grams(held))


def corpus_counts(docs: DataFrame) -> DataFrame:
    """``kind, key, n``: how often each word, and each character with its ``DEPTH`` predecessors, occurs."""
    return docs.select("text").mapInPandas(count_texts, "kind int, key bigint, n bigint").groupBy("kind", "key").agg(F.sum("n").alias("n"))


@dataclass
class Root:
    """Chances of each byte after each byte, on which all branches build."""

    smooth: np.ndarray  # previous x next byte, smoothed with the chances without context
    chance: np.ndarray  # the same, without context where the previous byte is no kept context


def grow_root(counts: DataFrame, min_count: int = MIN_COUNT, min_divergence: float = MIN_DIVERGENCE) -> Root:
    """The contexts of one byte, from at most 65,536 counts."""
    pairs = counts.where(F.col("kind") == _GRAM).groupBy(F.col("key").bitwiseAND(F.lit(0xFFFF)).alias("pair")).agg(F.sum("n").alias("n")).toPandas()
    table = np.bincount(pairs["pair"].to_numpy(np.int64), pairs["n"].to_numpy(float), 1 << 16).reshape(256, 256)
    start = table.sum(axis=0) + 0.5
    start /= start.sum()
    total, variety = table.sum(axis=1, keepdims=True), np.maximum(1, (table > 0).sum(axis=1, keepdims=True))
    smooth = (table + variety * start) / (total + variety)
    kept = (total >= min_count) & ((smooth * np.log(smooth / start)).sum(axis=1, keepdims=True) >= min_divergence)
    return Root(smooth, np.where(kept, smooth, start))


@dataclass
class Level:
    """Frequent contexts of one length, sorted, and what follows them."""

    contexts: np.ndarray
    weight: np.ndarray  # of each context: its occurrences and different next bytes
    backoff: np.ndarray  # share of the chances that comes from the context's ending
    kept: np.ndarray  # whether its next bytes diverge from those of its ending
    codes: np.ndarray  # contexts with a next byte, sorted
    counted: np.ndarray


class Branch:
    """All contexts of two bytes and more that share their last two bytes with others of the branch."""

    def __init__(self, root: Root, codes: np.ndarray, n: np.ndarray, min_count: int = MIN_COUNT, min_divergence: float = MIN_DIVERGENCE):
        self.root, self.levels = root, []
        shorter_codes, shorter_smooth = np.zeros(0, np.int64), np.zeros(0)
        for depth in range(2, DEPTH + 1):
            own, at = np.unique(_last(codes, depth + 1), return_inverse=True)
            counted = np.bincount(at, n, len(own))
            contexts, of = np.unique(own >> 8, return_inverse=True)
            total, variety = np.bincount(of, counted, len(contexts)), np.bincount(of, minlength=len(contexts))
            # A longer context is at most as frequent as its ending, so the rare ones end here.
            often = total >= min_count
            codes, n = codes[often[of][at]], n[often[of][at]]
            own, counted, of = own[often[of]], counted[often[of]], (np.cumsum(often) - 1)[of[often[of]]]
            contexts, total, variety = contexts[often], total[often], variety[often]
            if not len(contexts):
                break
            if depth == 2:
                shorter = root.smooth[own >> 8 & 255, own & 255]
            else:
                shorter = shorter_smooth[np.searchsorted(shorter_codes, _last(own, depth))]
            weight, backoff = total + variety, variety / (total + variety)
            smooth = counted / weight[of] + backoff[of] * shorter
            unseen = np.maximum(0, 1 - np.bincount(of, shorter, len(contexts)))
            divergence = np.bincount(of, smooth * np.log(smooth / shorter), len(contexts)) + unseen * backoff * np.log(backoff)
            self.levels.append(Level(contexts, weight, backoff, divergence >= min_divergence, own, counted))
            shorter_codes, shorter_smooth = own, smooth

    def chances(self, asked: np.ndarray) -> np.ndarray:
        """Log10 probability of the last byte of each code after the longest kept context before it."""
        before, after = asked >> 8 & 255, asked & 255
        smooth, chance = self.root.smooth[before, after], self.root.chance[before, after]
        left = np.arange(len(asked))
        for depth, level in enumerate(self.levels, 2):
            own = _last(asked[left], depth + 1)
            at = np.minimum(np.searchsorted(level.contexts, own >> 8), len(level.contexts) - 1)
            known = level.contexts[at] == own >> 8
            left, own, at = left[known], own[known], at[known]
            code = np.minimum(np.searchsorted(level.codes, own), len(level.codes) - 1)
            counted = np.where(level.codes[code] == own, level.counted[code], 0)
            smooth[left] = counted / level.weight[at] + level.backoff[at] * smooth[left]
            chance[left] = np.where(level.kept[at], smooth[left], chance[left])
        return np.log10(chance)


def _part(codes: np.ndarray, parts: int) -> np.ndarray:
    """Which of ``parts`` groups of branches answers for each code: by the last two bytes of its context."""
    return (codes >> 8 & 0xFFFF) * 40_503 % 65_536 % parts


def spelling_chances(counts: DataFrame, asked: DataFrame, parts: int) -> DataFrame:
    """``block, part, chances``: the log10 probabilities of ``asked`` under the tree grown from ``counts``.

    ``asked`` has ``block, part, codes``: the different codes of a block that
    belong to one part, packed as 64-bit numbers. Their chances come packed in
    the same order.
    """
    root = asked.sparkSession.sparkContext.broadcast(grow_root(counts))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        branch, codes, n = None, [np.zeros(0, np.int64)], [np.zeros(0)]
        for batch in batches:
            counted = batch["block"].to_numpy() < 0
            codes.append(batch["key"].to_numpy()[counted])
            n.append(batch["n"].to_numpy()[counted])
            questions = batch[~counted]
            if len(questions):
                # Counts come first, so the branch is complete.
                branch = branch or Branch(root.value, np.concatenate(codes), np.concatenate(n))
                own = [np.frombuffer(packed, np.int64) for packed in questions["codes"]]
                different = _distinct(np.concatenate(own))
                chances = branch.chances(different)
                answers = [chances[np.searchsorted(different, x)].tobytes() for x in own]
                yield pd.DataFrame({"block": questions["block"], "part": questions["part"], "chances": answers})

    ending = F.shiftright("key", 8).bitwiseAND(F.lit(0xFFFF))
    part = (ending * 40_503 % 65_536 % parts).cast("int").alias("part")
    known = counts.where(F.col("kind") == _GRAM).select(F.lit(-1).alias("block"), part, "key", "n", F.lit(None).cast("binary").alias("codes"))
    none = F.lit(0).cast("bigint")
    together = known.union(asked.select("block", "part", none.alias("key"), none.alias("n"), "codes"))
    return together.repartition(parts, "part").sortWithinPartitions("block").mapInPandas(run, "block int, part int, chances binary")


def score_documents(docs: DataFrame, training: DataFrame, frequency_weight: float = FREQUENCY_WEIGHT) -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` for each of ``docs``.

    ``score`` is the log10 probability of the text under the model learned
    from ``training``; ``base_score`` that of its words by smoothed frequency
    alone. Both tables need ``doc_id`` and ``text``; a null text is empty and
    consists of its end. Without training texts nothing is known and all
    characters are equally likely.
    """
    counts = materialize(corpus_counts(training))
    words = counts.where(F.col("kind") == _WORD).select("key", "n")
    known = words.agg(F.count("*").alias("distinct"), F.coalesce(F.sum("n"), F.lit(0)).alias("total")).first()
    total, floor = known.total, total_weight(known.total, known.distinct)

    size = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + int(size / 6 / BLOCK_TOKENS)
    dealt = docs.select("doc_id", "text", F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(blocks)).cast("int").alias("block")).repartition("block")

    def vocabulary(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block, part in batch.groupby("block"):
                own = set()
                for text in part["text"]:
                    own.update(tokens(text))
                yield pd.DataFrame({"block": np.full(len(own), block, np.int32), "key": np.fromiter(map(word_key, own), np.int64, len(own))})

    asked = dealt.mapInPandas(vocabulary, "block int, key bigint").distinct()
    frequencies = asked.join(words, "key").select("block", F.lit(-1).alias("part"), "key", F.col("n").cast("double").alias("n"))

    # About one character in ten is the first of its kind in its block.
    parts = 1 + (counts.where(F.col("kind") == _GRAM).count() + size // 10) // _BRANCH_ROWS

    def characters(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, texts in batch.groupby("block")["text"]:
                found[block] = _different_codes(texts, found.get(block))
        for block, codes in found.items():
            own = _part(codes, parts)
            asked, starts = np.unique(np.sort(own), return_index=True)
            packed = [x.tobytes() for x in np.split(codes[np.argsort(own, kind="stable")], starts[1:])]
            yield pd.DataFrame({"block": np.full(len(asked), block, np.int32), "part": asked.astype(np.int32), "codes": packed})

    spellings = spelling_chances(counts, dealt.mapInPandas(characters, "block int, part int, codes binary"), parts)
    answers = frequencies.withColumn("chances", F.lit(None).cast("binary")).union(
        spellings.select("block", "part", F.lit(0).cast("bigint").alias("key"), F.lit(0.0).alias("n"), "chances")
    )

    def score(part: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        rows, known = [], answers[answers["part"] < 0]
        by_key = dict(zip(known["key"].tolist(), known["n"].tolist()))
        codes = _different_codes(part["text"])
        chances = np.zeros(len(codes))
        packed = answers[answers["part"] >= 0].sort_values("part")["chances"]
        chances[np.argsort(_part(codes, parts), kind="stable")] = np.frombuffer(b"".join(packed))
        places = pd.Index(codes)
        by_word: dict[bytes, int] = {}

        def spell(spelled: list[bytes]) -> np.ndarray:
            return chances[places.get_indexer(_codes(spelled))]

        def texts() -> Iterator[tuple[object, list[bytes], np.ndarray]]:
            """Each document's id, words and chances of its characters, which are looked up for many texts at a time."""
            held, size = [], 0
            for i, (doc_id, text) in enumerate(zip(part["doc_id"], part["text"]), 1):
                held.append((doc_id, tokens(text)))
                size += len(text or "")
                if size > _CHUNK or i == len(part):
                    spelled = [_spelled(own) for _, own in held]
                    ends = np.cumsum([len(s) - DEPTH for s in spelled])
                    yield from ((*known, found) for known, found in zip(held, np.split(spell(spelled), ends[:-1])))
                    held, size = [], 0

        for doc_id, own, found in texts():
            for word in set(own).difference(by_word):
                by_word[word] = by_key.get(word_key(word), 0)
            n = np.fromiter(map(by_word.__getitem__, own), float, len(own))
            sizes = np.fromiter(map(len, own), np.int64, len(own)) + 1
            spelled = np.add.reduceat(found, np.cumsum(sizes) - sizes)
            frequent = np.log10((n + 0.1) / floor)
            mixed = np.log10(frequency_weight * 10**frequent + (1 - frequency_weight) * 10**spelled)
            rows.append((doc_id, len(own), int((n > 0).sum()), total, float(frequent.sum()), float(mixed.sum())))
        return pd.DataFrame(rows, columns=["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    return dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(score, schema)


def total_weight(total: int, distinct: int) -> float:
    """What smoothed word counts add up to, unseen words together counting as one more."""
    return total + 0.1 * (distinct + 1)
