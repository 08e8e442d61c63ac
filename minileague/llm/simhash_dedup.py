"""Near-duplicate documents by SimHash fingerprints and sharded BK-trees.

Two 64-bit fingerprints that differ in at most ``r`` bits agree on all but
``r`` of any ``r + 4`` blocks of bits. Each distinct fingerprint is sent to one
shard for every choice of four blocks; a shard holds the fingerprints that
agree there, builds a BK-tree over them and follows only the edges that can
lead within the radius. Every close pair meets in some shard, no shard needs
the fingerprints of all documents, and for a radius of 2 at most 2**22
fingerprints can share one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from minileague.llm.components import connected_components
from minileague.runtime import materialize

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
_CHUNK = 1 << 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of the word shingles of a text; 0 for a text without words.

    A-Z are lowered and words end at ASCII white space. A text with fewer
    words than a shingle is one shingle. A bit is set if more than half of the
    shingle hashes have it.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    width = min(shingle_words, len(words))
    starts = np.concatenate(([0], ends[: len(words) - width])).tolist()
    stops = (ends[width - 1 :] - 1).tolist()
    ones, digest = np.zeros(64, np.int64), xxhash.xxh64_intdigest
    for at in range(0, len(starts), _CHUNK):
        part = zip(starts[at : at + _CHUNK], stops[at : at + _CHUNK])
        hashes = np.array([digest(joined[a:b], SEED) for a, b in part], np.dtype("<u8"))
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(sum(1 << int(bit) for bit in np.flatnonzero(2 * ones > len(starts))))


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, fingerprint)``, the fingerprint as a signed long. Null texts count as empty."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prints = np.array([fingerprint(t, shingle_words) for t in batch["text"]], np.uint64)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "fingerprint": prints.view(np.int64)})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(run, f"doc_id {kind}, fingerprint bigint")


class BKTree:
    """Integers under the Hamming distance; a child hangs at its distance from the parent."""

    def __init__(self, root: int):
        self.root = root
        self.children: dict[int, dict[int, int]] = {root: {}}

    def add(self, value: int) -> None:
        node = self.root
        while distance := (node ^ value).bit_count():
            below = self.children[node]
            if distance not in below:
                below[distance] = value
                self.children[value] = {}
                return
            node = below[distance]

    def within(self, value: int, radius: int) -> list[int]:
        found, waiting = [], [self.root]
        while waiting:
            node = waiting.pop()
            distance = (node ^ value).bit_count()
            if distance <= radius:
                found.append(node)
            waiting += [x for d, x in self.children[node].items() if abs(d - distance) <= radius]
        return found


def shard_links(values: list[int], radius: int) -> list[tuple[int, int]]:
    """Links that connect all values within the radius of each other, directly or through others.

    A value is linked once to each group that it touches, not to every
    neighbour, so a shard never returns more links than it has values.
    """
    parent: dict[int, int] = {}

    def top(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    tree, links = BKTree(values[0]), []
    parent[values[0]] = values[0]
    for value in values[1:]:
        parent[value] = value
        for near in tree.within(value, radius):
            if top(near) != top(value):
                links.append((near, value))
                parent[top(near)] = top(value)
        tree.add(value)
    return links


def close_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``(a, b)``: links between distinct fingerprints that join all those within ``max_bits``."""
    blocks = max_bits + 4
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = []
    for chosen in combinations(range(blocks), 4):
        mask = sum(((1 << edges[i + 1]) - 1) ^ ((1 << edges[i]) - 1) for i in chosen)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    shards = F.array(*[F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("agreed")) for i, m in enumerate(masks)])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[int] = []
        key = None
        for batch in batches:
            values = batch["fingerprint"].to_numpy().view(np.uint64)
            choice, agreed = batch["choice"].to_numpy(), batch["agreed"].to_numpy()
            cuts = np.flatnonzero((choice[1:] != choice[:-1]) | (agreed[1:] != agreed[:-1])) + 1
            starts, stops = np.concatenate(([0], cuts)), np.concatenate((cuts, [len(values)]))
            links: list[tuple[int, int]] = []
            several = (stops - starts > 1) | (np.arange(len(starts)) == 0) | (np.arange(len(starts)) == len(starts) - 1)
            for start, stop in zip(starts[several], stops[several]):
                if (choice[start], agreed[start]) != key:
                    if len(held) > 1:
                        links += shard_links(held, max_bits)
                    held, key = [], (choice[start], agreed[start])
                held += values[start:stop].tolist()
            if links:
                yield pd.DataFrame(np.array(links, np.uint64).view(np.int64), columns=["a", "b"])
        if len(held) > 1 and (links := shard_links(held, max_bits)):
            yield pd.DataFrame(np.array(links, np.uint64).view(np.int64), columns=["a", "b"])

    return (
        prints.select("fingerprint").distinct()
        .select("fingerprint", F.explode(shards).alias("shard"))
        .select("fingerprint", "shard.*")
        .repartition("choice", "agreed")
        .sortWithinPartitions("choice", "agreed", "fingerprint")
        .mapInPandas(run, "a bigint, b bigint")
    )


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every document.

    Documents are linked if their fingerprints differ in at most ``max_bits``
    bits; component_id is the smallest doc_id reachable over links. Texts
    without words have fingerprint zero and are linked like any other. Rows
    with a null doc_id keep their component's smallest id, null if all are.
    """
    prints = materialize(fingerprints(docs, shingle_words))
    groups = connected_components(close_fingerprints(prints, max_bits), "a", "b")
    smallest = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    placed = smallest.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "doc_id", F.coalesce("component", "fingerprint").alias("component")
    )
    firsts = placed.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    found = placed.join(firsts, "component").select("fingerprint", "component_id")
    return prints.join(found, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest doc_id.

    Rows without a doc_id stay, as do repeated rows of a document that stays.
    """
    copies = near_duplicates(docs, shingle_words, max_bits).where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])
