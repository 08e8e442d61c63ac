"""Byte-pair encoding of words through a trie, and decoding.

For every stretch of text there is exactly one last token with which its
encoding can end, whatever follows. So the encoding of a word grows character
by character: the last token of each prefix is the one that fits after the last
token of what precedes it. Words are inserted into a trie and the last tokens
are handed down depth first, which encodes a prefix once for all words that
begin with it.
"""

from __future__ import annotations

import gc
import json
import re
from array import array
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from minileague.llm.packing import default_tokenizer

#: Words whose ids a task remembers; it holds at most twice as many, and those of the texts at hand.
MEMORY = 250_000
#: Pairs of tokens of which a task remembers whether they can be neighbours.
PAIRS = 300_000
#: Documents whose new words are encoded together.
ROWS = 1000
#: Words that share a trie. They are sorted first, so that neighbours meet in one.
TRIE_WORDS = 50_000
_ENDS = None  # key of a trie node that ends a word
_NEVER = 1 << 60


class Merges:
    """Which tokens can follow each other, from the order in which a tokenizer merges them."""

    def __init__(self, definition: dict):
        model = definition["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.end = model.get("end_of_word_suffix") or ""
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.order: dict[tuple[int, int], int] = {}
        self.made: dict[int, tuple[int, int, int]] = {}  # token: when it is merged, and its halves
        for when, (left, right) in enumerate(pairs):
            halves, token = (self.ids[left], self.ids[right]), self.ids[left + right]
            if token in self.made or any(self.made.get(x, (-1,))[0] >= when for x in halves):
                raise ValueError("each merge must make a new token of earlier ones")
            self.order[halves] = when
            self.made[token] = (when, *halves)
        self.fitting: dict[tuple[int, int], bool] = {}  # whether two tokens stay as they are when they are neighbours
        self.inner, self.last = self._reachable()
        self.longest = max(map(len, [*self.inner, *self.last]), default=0)

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The tokens at one edge of a token while it is merged, each with the time when it is merged further."""
        edge, until = [], _NEVER
        while token in self.made:
            edge.append((token, until))
            until, *halves = self.made[token]
            token = halves[side]
        return [(token, until), *reversed(edge)]

    def joins(self, left: int, right: int) -> tuple[int, int] | None:
        """The first merge across the border of two neighbouring tokens, if there is any."""
        a, b = self._edge(left, 1), self._edge(right, 0)
        i = j = 0
        while True:
            (x, x_until), (y, y_until) = a[i], b[j]
            when = self.order.get((x, y), _NEVER)
            # Of equal merges the leftmost goes first.
            if when < x_until and when <= y_until and when < _NEVER:
                return x, y
            if x_until == y_until == _NEVER:
                return None
            if x_until <= y_until:
                i += 1
            else:
                j += 1

    def _reachable(self) -> tuple[dict[str, int], dict[str, int]]:
        """Tokens that a text of their own characters becomes: inside words, and at their end."""
        good = {token for token in self.ids.values() if token not in self.made}
        for token, (_, left, right) in self.made.items():  # in the order of merges
            if left in good and right in good and self.joins(left, right) == (left, right):
                good.add(token)
        found = {text: token for text, token in self.ids.items() if token in good}
        if not self.end:
            return found, found
        last = {t.removesuffix(self.end): i for t, i in found.items() if t.endswith(self.end) and t != self.end}
        return {t: i for t, i in found.items() if not t.endswith(self.end)}, last

    def last_token(self, text: str, before: list[int], tokens: dict[str, int]) -> tuple[int, int]:
        """The token with which the encoding of ``text`` ends, and where it starts; ``before[i]`` is that of the first i characters."""
        n, fitting = len(text), self.fitting
        for start in range(n - self.longest if n > self.longest else 0, n):
            if (end := text[start:]) in tokens:
                token = tokens[end]
                if start == 0:
                    return token, start
                pair = (before[start], token)
                if pair not in fitting:
                    if len(fitting) > PAIRS:
                        fitting.clear()
                    fitting[pair] = self.joins(*pair) is None
                if fitting[pair]:
                    return token, start
        raise ValueError(f"no token for {text[-1]!r}")


def encode_words(words: Iterable[str], merges: Merges) -> dict[str, list[int]]:
    """Token ids of each word, computed once for each shared prefix."""
    trie: dict = {}
    for word in words:
        node = trie
        for char in word:
            node = node.setdefault(char, {})
        node[_ENDS] = word
    found: dict[str, list[int]] = {}
    # Of each prefix on the way to the visited node: its last token, and all its ids.
    last, ids = [-1], [[]]
    waiting = [("", trie)]
    while waiting:
        prefix, node = waiting.pop()
        n = len(prefix)
        del last[max(1, n) :], ids[max(1, n) :]
        word = node.pop(_ENDS, None)
        if word:
            token, start = merges.last_token(word, last, merges.last)
            found[word] = [*ids[start], token]
        if node and n:
            token, start = merges.last_token(prefix, last, merges.inner)
            last.append(token)
            ids.append([*ids[start], token])
        waiting += [(prefix + char, below) for char, below in node.items()]
    return found


class TrieEncoder:
    """Encodes texts, and remembers the ids of their words as 32-bit integers.

    When the memory is full, words not met since it was last full are forgotten.
    """

    def __init__(self, definition: str, memory: int = MEMORY):
        self.tokenizer, self.memory = Tokenizer.from_str(definition), memory
        content = json.loads(definition)
        self.merges = Merges(content)
        self.added = {x["content"]: x["id"] for x in content.get("added_tokens", [])}
        marks = sorted(map(re.escape, self.added), key=len, reverse=True)
        self.marks = re.compile("(" + "|".join(marks) + ")") if marks else None
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text. New words of all texts are encoded together, so that many share a prefix."""
        gc.disable()  # tries hold no cycles, and looking for some takes a third of the time
        split = [(text or "").encode("utf-8", "replace").split() for text in texts]
        words = set().union(*split)
        missing = words - self.known.keys()
        if missing and len(self.known) > self.memory:
            self.known, self.older, missing = {}, self.known, words
        self._learn(missing)
        gc.enable()
        return [b"".join(map(self.known.__getitem__, own)) for own in split]

    def _pieces(self, word: str) -> list[str]:
        """What the merges see of a word: the parts between which no token can reach, and added tokens whole."""
        if word.isascii() and word.isalpha():
            return [word.lower()]
        pieces = []
        for part in self.marks.split(word) if self.marks else [word]:
            if part in self.added:
                pieces.append(part)
            elif part:
                normal = self.tokenizer.normalizer.normalize_str(part)
                pieces += [piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal)]
        return pieces

    def _learn(self, words: set[bytes]) -> None:
        self.known.update((w, self.older[w]) for w in words if w in self.older)
        new = sorted(w for w in words if w not in self.older)
        for at in range(0, len(new), TRIE_WORDS):
            cut = {w: self._pieces(w.decode()) for w in new[at : at + TRIE_WORDS]}
            found = encode_words({p for pieces in cut.values() for p in pieces if p not in self.added}, self.merges)
            found.update((mark, [token]) for mark, token in self.added.items())
            self.known.update((w, array("i", [i for p in pieces for i in found[p]]).tobytes()) for w, pieces in cut.items())


def encode_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``doc_id, ids``: the token ids of each whole text, as the tokenizer gives them without special tokens around it.

    A null or empty text has an empty list. Special tokens written in a text
    count as such. Repeated rows stay. The tokenizer must be one that never
    joins words across white space and marks no place before them.
    """
    definition = docs.sparkSession.sparkContext.broadcast(Path(tokenizer or default_tokenizer()).read_text(encoding="utf-8"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Not kept for later tasks: decoding has Python workers of its own, and each would end up with such a memory.
        encoder = TrieEncoder(definition.value)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                ids = encoder.encode(part["text"].to_pylist())
                ends = np.cumsum([0, *map(len, ids)]) // 4
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))
                yield pa.RecordBatch.from_arrays([part["doc_id"], lists], ["doc_id", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids array<int>")


def decoded(ids: Column | str, tokenizer: str | None = None) -> Column:
    """The text of token ids: their tokens as the vocabulary spells them, with a space between two.

    This is what tokenizers without a decoder of their own return. An empty or
    null list is the empty text.
    """
    model = json.loads(Path(tokenizer or default_tokenizer()).read_text(encoding="utf-8"))
    if model.get("decoder"):
        raise ValueError("this tokenizer brings a decoder of its own")
    spelled = {i: token for token, i in model["model"]["vocab"].items()} | {x["id"]: x["content"] for x in model.get("added_tokens", [])}
    table = [spelled.get(i, "") for i in range(max(spelled) + 1)]

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        ends = np.cumsum([0, *pc.fill_null(pc.list_value_length(lists), 0).to_numpy()])
        tokens = pa.array(table).take(lists.flatten())
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), tokens), " ")

    return decode(ids)
