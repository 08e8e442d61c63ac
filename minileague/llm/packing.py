"""Pack tokenised documents into as few training sequences as possible.

Best fit in bulk-synchronous rounds. Documents are ranked by length, longest
first; in each round the documents of one length look for the smallest gaps
that hold them, ties are resolved by rank, and the gaps they leave join the
next round. Lengths and gaps are at most one sequence long, so a round deals
with runs of equal gaps and ranks, not with single documents: the rounds need
only the number of documents of each length, and every document then reads its
place off its own rank.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from minileague.runtime import materialize

MAX_TOKENS = 2048
END_ID = 0
TOKENIZER_FILE = "word_bpe_49k.json"
#: Words whose ids a worker remembers; it holds at most twice as many.
MEMORY = 400_000


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


class WordEncoder:
    """Token ids of texts, for tokenizers that never join words across white space.

    Ids come as little-endian unsigned 32-bit integers. Words repeat, so their
    ids are remembered instead of encoding whole texts. When the memory is
    full, words not met since it was last full are forgotten.
    """

    def __init__(self, definition: str, memory: int = MEMORY):
        self.tokenizer, self.memory = Tokenizer.from_str(definition), memory
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def encode(self, text: str | None) -> bytes:
        words = (text or "").encode("utf-8", "replace").split()
        missing = {w for w in words if w not in self.known}
        if missing:
            if len(self.known) > self.memory:
                self.known, self.older, missing = {}, self.known, set(words)
            self._learn(missing)
        return b"".join(map(self.known.__getitem__, words))

    def _learn(self, words: set[bytes]) -> None:
        self.known.update((w, self.older[w]) for w in words if w in self.older)
        new = [w for w in words if w not in self.older]
        for at in range(0, len(new), 10_000):
            part = new[at : at + 10_000]
            encoded = self.tokenizer.encode_batch_fast([w.decode() for w in part], add_special_tokens=False)
            self.known.update((w, np.array(e.ids, "<u4").tobytes()) for w, e in zip(part, encoded))


@lru_cache(maxsize=1)
def worker_encoder(definition: str) -> WordEncoder:
    """The encoder that all tasks of a Python worker share, with the words it remembers."""
    return WordEncoder(definition)


def tokenised_pieces(docs: DataFrame, tokenizer: str, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """Documents as token ids with an end mark, cut only where they exceed a sequence.

    Returns ``doc_id, piece, start, length, ids_crc32`` and, for the ranking,
    the task and the piece's number among those of its length in that task.
    """
    definition = docs.sparkSession.sparkContext.broadcast(Path(tokenizer).read_text(encoding="utf-8"))
    size, end = 4 * max_tokens, np.array([END_ID], "<u4").tobytes()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder, ranks = worker_encoder(definition.value), np.zeros(max_tokens + 1, np.int64)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = encoder.encode(text) + end
                for piece, at in enumerate(range(0, len(ids), size)):
                    part = ids[at : at + size]
                    length = len(part) // 4
                    rows.append((doc_id, piece, at // 4, length, zlib.crc32(part), ranks[length]))
                    ranks[length] += 1
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", "rank"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint, rank bigint"
    return docs.select("doc_id", "text").mapInPandas(run, schema).withColumn("task", F.spark_partition_id())


def best_fit_rounds(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int]]:
    """Where pieces go, as runs ``(length, first rank, first sequence, offset)``.

    Ranks and sequences both count up along a run, which ends where the next
    run of that length begins. ``counts`` has the number of pieces by length.
    """
    gaps: list[int] = []  # sizes of open gaps, sorted
    runs: dict[int, list[tuple[int, int]]] = {}  # by gap size: (first sequence, how many)
    placed, opened = [], 0

    def leave(gap: int, first: int, many: int) -> None:
        if gap:
            if gap not in runs:
                insort(gaps, gap)
                runs[gap] = []
            runs[gap].append((first, many))

    for length in sorted(counts, reverse=True):
        rank, waiting = 0, counts[length]
        while waiting:
            at = bisect_left(gaps, length)
            if at < len(gaps):
                gap = gaps[at]
                first, many = runs[gap].pop()
                used = min(many, waiting)
                if used < many:
                    runs[gap].append((first + used, many - used))
                elif not runs[gap]:
                    del runs[gap], gaps[at]
            else:
                # New sequences take as many pieces of this length as they hold, one layer at a time.
                gap, first = capacity, opened
                used = -(-waiting // (capacity // length))
                opened += used
            placed.append((length, rank, first, capacity - gap))
            leave(gap - length, first, used)
            rank, waiting = rank + used, waiting - used
    return placed


def pack_documents(docs: DataFrame, tokenizer: str | None = None, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32, sequence_id, offset`` for each piece of each document.

    A document is its token ids and an end mark, so a null or empty text is a
    piece of length 1. Only documents longer than a sequence are cut. Rows
    given twice are packed twice. Sequences have no holes: the pieces of one
    follow each other from offset 0.
    """
    pieces = materialize(tokenised_pieces(docs, tokenizer or default_tokenizer(), max_tokens))
    by_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("task")) - F.col("n")
    earlier = by_task.select("length", "task", before.alias("earlier"))
    ranked = pieces.join(earlier, ["length", "task"]).withColumn("rank", F.col("rank") + F.col("earlier"))

    # One row for each length up to a sequence.
    counts = {r.length: r.n for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    placed = np.array(best_fit_rounds(counts, max_tokens), np.int64).reshape(-1, 4)
    plan = docs.sparkSession.sparkContext.broadcast(placed[np.lexsort((placed[:, 1], placed[:, 0]))])

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        length, first_rank, sequence, offset = plan.value.T
        most = int(first_rank.max(initial=0)) + 1
        for batch in batches:
            own, rank = batch["length"].to_numpy(), batch["rank"].to_numpy()
            bounds = np.searchsorted(length, own), np.searchsorted(length, own, "right")
            run = np.searchsorted(length * most + first_rank, own * most + np.minimum(rank, most - 1), "right") - 1
            run = np.clip(run, bounds[0], bounds[1] - 1)
            out = batch.drop(columns="rank")
            yield out.assign(sequence_id=sequence[run] + rank - first_rank[run], offset=offset[run])

    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.select(columns).schema)
    return ranked.select(*columns, "rank").mapInPandas(place, schema + ", sequence_id bigint, offset bigint")
