"""Align the tokens that two tokenizers make of the same text.

Both texts begin with a space. A group ends wherever a token of either side
ends at the same byte; the two tokens that end there are linked. The spans that
the tokenizers report are the coarse cuts. They count whole characters, so
where several tokens share one, the bytes of the tokens themselves tell how far
each reaches.

Neither tokenizer joins what a space or a line end follows with what stands
before, so a text falls into short pieces that repeat all the time. Each is
aligned once and remembered.
"""

from __future__ import annotations

import gc
import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
#: Pieces of text that a worker remembers; it holds at most twice as many.
MEMORY = 200_000
#: Documents whose new pieces are aligned together.
ROWS = 1000
_CUT = re.compile(r"(?<=\S)(?=[ \n])")
_BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")


def byte_alphabet() -> dict[str, int]:
    """The characters with which byte-level vocabularies spell bytes: printable ones as they are, others from U+0100 on."""
    printable = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def token_ends(spans: list[tuple[int, int]], sizes: list[int]) -> list[int]:
    """The byte at which each token ends, from the bytes of the characters it touches and its own size.

    A span's end holds unless the next token touches the same character, or
    the span is empty, which marks bytes before the last one of a character.
    """
    ends, reached = [], 0
    for i, ((start, stop), size) in enumerate(zip(spans, sizes)):
        shared = start == stop or i + 1 < len(spans) and spans[i + 1][0] < stop or start < reached
        reached = reached + size if shared else stop
        ends.append(reached)
    return ends


class Aligner:
    """Aligns texts and remembers their pieces: token numbers, groups as text, and links."""

    def __init__(self, byte_tokenizer: str, piece_tokenizer: bytes, memory: int = MEMORY):
        self.a = Tokenizer.from_str(byte_tokenizer)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_tokenizer)
        alphabet = byte_alphabet()
        vocabulary = json.loads(byte_tokenizer)["model"]["vocab"]
        self.a_bytes = {i: bytes(alphabet[c] for c in token) for token, i in vocabulary.items()}
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        if any("\n" in p or "▁" in p.lstrip("▁") for p in pieces):
            raise ValueError("pieces must not reach across spaces or line ends")
        self.b_bytes = [
            bytes([int(m[1], 16)]) if self.b.is_byte(i) and (m := _BYTE_PIECE.fullmatch(p)) else p.replace("▁", " ").encode()
            for i, p in enumerate(pieces)
        ]
        self.memory = memory
        self.known: dict[str, tuple | None] = {}
        self.older: dict[str, tuple | None] = {}

    def align(self, texts: list[str | None]) -> list[tuple[int, int, int, bytes, bytes]]:
        """For each text the numbers of tokens on both sides and of groups, the groups as text, and the links as 64-bit numbers."""
        cut = [_CUT.split(" " + text) if text else [] for text in texts]
        pieces = set().union(*cut)
        missing = pieces - self.known.keys()
        if missing and len(self.known) > self.memory:
            self.known, self.older, missing = {}, self.known, pieces
        gc.disable()  # what is remembered holds no cycles, and looking for some takes long
        self._learn(missing)
        aligned = [self._together([self.known[piece] for piece in own]) for own in cut]
        gc.enable()
        return aligned

    @staticmethod
    def _together(found: list[tuple | None]) -> tuple[int, int, int, bytes, bytes]:
        if not found or None in found:
            return 0, 0, 0, b"", b""
        n_a, n_b, n_groups, groups, links = zip(*found)
        return sum(n_a), sum(n_b), sum(n_groups), b";".join(groups), b"".join(links)

    def _learn(self, pieces: set[str]) -> None:
        self.known.update((p, self.older[p]) for p in pieces if p in self.older)
        new = [p for p in pieces if p not in self.older]
        for at in range(0, len(new), 10_000):
            part = new[at : at + 10_000]
            left = self.a.encode_batch(part, add_special_tokens=False)
            # The piece tokenizer puts a space before each text. After a line end it is apart from all that follows.
            right = self.b.encode(["\n" + p for p in part], return_type="proto", num_threads=1)
            self.known.update((p, self._aligned(p, a, b)) for p, a, b in zip(part, left, right))

    def _aligned(self, text: str, left, right) -> tuple | None:
        """The alignment of a piece, or none if the tokens of a side do not spell it."""
        whole, a, b_tokens = text.encode(), left.ids, list(right.pieces)[2:]
        b = [token.id for token in b_tokens]
        if b"".join([self.a_bytes[i] for i in a]) != whole or b"".join([self.b_bytes[i] for i in b]) != whole:
            return None
        if len(whole) == len(text):  # no character is shared
            a_ends, b_ends = [stop for _, stop in left.offsets], [token.end - 1 for token in b_tokens]
        else:
            at = [0, *accumulate([len(c.encode()) for c in text])]
            a_ends = token_ends([(at[start], at[stop]) for start, stop in left.offsets], [len(self.a_bytes[i]) for i in a])
            b_ends = token_ends([(token.begin - 1, token.end - 1) for token in b_tokens], [len(self.b_bytes[i]) for i in b])
        b_at = dict(zip(b_ends, range(1, len(b) + 1)))
        groups, links, a_from, b_from = [], [], 0, 0
        for i, end in enumerate(a_ends, 1):
            if end in b_at:
                j = b_at[end]
                if i - a_from == j - b_from == 1:
                    groups.append(f"{a[a_from]}|{b[b_from]}")
                else:
                    groups.append(f"{','.join(map(str, a[a_from:i]))}|{','.join(map(str, b[b_from:j]))}")
                links.append(a[i - 1] << 32 | b[j - 1])
                a_from, b_from = i, j
        return len(a), len(b), len(groups), ";".join(groups).encode(), array("q", links).tobytes()


@lru_cache(maxsize=1)
def worker_aligner(byte_tokenizer: str, piece_tokenizer: bytes) -> Aligner:
    """The aligner that all tasks of a Python worker share, with the pieces it remembers."""
    return Aligner(byte_tokenizer, piece_tokenizer)


def align_documents(docs: DataFrame, byte_tokenizer: str | None = None, piece_tokenizer: str | None = None) -> DataFrame:
    """``doc_id, n_a, n_b, n_groups, groups, links`` for each whole text.

    ``groups`` lists the ids of both sides, as in ``5,6|7;8|9,10``. ``links``
    has the pairs of tokens that end together, the first id in the upper half
    of each number. Special tokens written in a text are plain text. A null or
    empty text has no tokens, nor has one that the tokens of a side do not
    spell exactly. Repeated rows stay.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    context = docs.sparkSession.sparkContext
    a = context.broadcast(Path(byte_tokenizer or f"{folder}/{BYTE_TOKENIZER}").read_text(encoding="utf-8"))
    b = context.broadcast(Path(piece_tokenizer or f"{folder}/{PIECE_TOKENIZER}").read_bytes())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        aligner = worker_aligner(a.value, b.value)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                n_a, n_b, n_groups, groups, links = zip(*aligner.align(part["text"].to_pylist()))
                ends = np.cumsum([0, *map(len, links)]) // 8
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(links), np.int64)))
                counts = [pa.array(n, pa.int64()) for n in (n_a, n_b, n_groups)]
                columns = [part["doc_id"], *counts, pa.array(groups, pa.binary()).cast(pa.string()), lists]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_a", "n_b", "n_groups", "groups", "links"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_a bigint, n_b bigint, n_groups bigint, groups string, links array<bigint>"
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def count_links(aligned: DataFrame) -> DataFrame:
    """``link, n``: how often each pair of tokens is linked in all of ``aligned``."""
    return aligned.select(F.explode("links").alias("link")).groupBy("link").agg(F.count("*").alias("n"))


def weigh_links(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """``aligned`` with its ``links`` replaced by ``n_links, n_best, count_sum``.

    ``n_best`` is the number of links whose count is the highest of their
    second token, ties included; ``count_sum`` adds up the counts of all links.

    The counts are sent to all workers. Of two linked tokens one is an ending
    of the other, so there are at most as many pairs as the tokens of both
    vocabularies have bytes: under a million, however large the corpus.
    """
    table = counts.toPandas().sort_values("link")
    best = table.groupby(table["link"] & 0xFFFFFFFF)["n"].transform("max") == table["n"]
    known = aligned.sparkSession.sparkContext.broadcast((table["link"].to_numpy(), table["n"].to_numpy(), best.to_numpy()))
    kept = [c for c in aligned.columns if c != "links"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links, n, best = known.value
        for batch in batches:
            at = np.searchsorted(links, batch["links"].flatten().to_numpy())
            ends = np.cumsum([0, *batch["links"].value_lengths().to_pylist()])
            sums = [np.diff(np.concatenate(([0], np.cumsum(x[at], dtype=np.int64)))[ends]) for x in (best, n)]
            columns = [*[batch[c] for c in kept], *map(pa.array, (np.diff(ends), *sums))]
            yield pa.RecordBatch.from_arrays(columns, [*kept, "n_links", "n_best", "count_sum"])

    types = ", ".join(f"`{c}` {aligned.schema[c].dataType.simpleString()}" for c in kept)
    return aligned.mapInArrow(run, f"{types}, n_links bigint, n_best bigint, count_sum bigint")
