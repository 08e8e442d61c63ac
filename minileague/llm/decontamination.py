"""Find benchmark items inside documents, also when a few characters were changed.

If an item occurs with at most ``k`` edits and is cut into ``k + 1`` pieces,
one piece occurs unchanged. All pieces are searched for at once; around each
hit, a bit-parallel edit distance decides whether the whole item is there.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Edits allowed for each hundred characters of an item.
EDITS_PER_100 = 5
#: Normalised items with fewer characters are too common to prove a leak.
MIN_CHARS = 40
#: Characters of benchmark text searched for in one pass over the documents.
BLOCK_CHARS = 4_000_000
_GAPS = re.compile(r"[\W_]+")


def normalise(text: str | None) -> str:
    """Lower case, with one space for anything between letters and digits."""
    return _GAPS.sub(" ", (text or "").lower()).strip()


def best_match(item: str, text: str, most: int) -> tuple[int, int] | None:
    """Fewest edits that turn ``item`` into a part of ``text``, and where that part ends; None if over ``most``.

    Myers' algorithm: a column of the distance matrix is two integers of one
    bit for each character of the item.
    """
    masks: dict[str, int] = defaultdict(int)
    for i, char in enumerate(item):
        masks[char] |= 1 << i
    last, full = 1 << (len(item) - 1), (1 << len(item)) - 1
    up, down, edits = full, 0, len(item)
    best = (most + 1, 0)
    for at, char in enumerate(text):
        same = masks.get(char, 0)
        free = (((same & up) + up) ^ up) | same | down
        rise, fall = down | (full & ~(free | up)), up & free
        edits += bool(rise & last) - bool(fall & last)
        if edits < best[0]:
            best = (edits, at + 1)
        rise, fall = (rise << 1) & full, (fall << 1) & full
        up, down = fall | (full & ~(free | rise)), free & rise & full
    return best if best[0] <= most else None


def split_item(item: str, most: int) -> list[tuple[int, str]]:
    """The item in ``most + 1`` even pieces with their places."""
    cuts = [len(item) * i // (most + 1) for i in range(most + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:])]


class PieceSearch:
    """All pieces of a block of items in one automaton."""

    def __init__(self, items: list[tuple[int, str]], edits_per_100: int):
        self.items = [(item_id, text, len(text) * edits_per_100 // 100) for item_id, text in items]
        places = defaultdict(list)
        for key, (_, text, most) in enumerate(self.items):
            for start, piece in split_item(text, most):
                places[piece].append((key, start))
        self.automaton = ahocorasick.Automaton()
        for piece, found in places.items():
            self.automaton.add_word(piece, (len(piece), found))
        self.automaton.make_automaton()

    def find(self, text: str) -> list[tuple[int, int, int, int]]:
        """``(item, edits, start, stop)`` of the best occurrence of each item, in the normalised text."""
        windows = defaultdict(set)
        for end, (size, found) in self.automaton.iter(text):
            for key, start in found:
                windows[key].add(end + 1 - size - start)
        hits = []
        for key, starts in windows.items():
            item_id, item, most = self.items[key]
            best, searched = None, -1
            for start in sorted(starts):
                if start <= searched:
                    continue
                # hits that follow closely belong to the same occurrence
                searched = start + most
                low = max(0, start - most)
                found = best_match(item, text[low : start + len(item) + 2 * most], most)
                if found and (best is None or found[0] < best[0]):
                    best = (found[0], max(0, low + found[1] - len(item)), low + found[1])
            if best:
                hits.append((item_id, *best))
        return hits


def _blocks(items: DataFrame, min_chars: int, block_chars: int) -> Iterator[list[tuple[int, str]]]:
    """Normalised items in blocks of bounded size; only one block is held at a time."""
    block, size = [], 0
    for row in items.select("item_id", "text").where("item_id is not null").distinct().toLocalIterator():
        text = normalise(row.text)
        if len(text) < min_chars:
            continue
        if block and size + len(text) > block_chars:
            yield block
            block, size = [], 0
        block.append((row.item_id, text))
        size += len(text)
    if block:
        yield block


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, edits_per_100: int = EDITS_PER_100, min_chars: int = MIN_CHARS, block_chars: int = BLOCK_CHARS
) -> DataFrame:
    """``doc_id, item_id, n_edits, start, stop``: the best occurrence of each benchmark item in each document.

    Places are characters of the normalised text. Items are searched for in
    blocks, with one pass over the documents for each, so neither the
    benchmark nor the documents need to fit in memory. Null or empty texts and
    items shorter than ``min_chars`` match nothing; an item_id given with
    several texts is searched for under each.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, item_id bigint, n_edits int, start bigint, stop bigint"
    found = []
    for block in _blocks(benchmark, min_chars, block_chars):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def run(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            search = PieceSearch(shared.value, edits_per_100)
            for batch in batches:
                rows = [(i, *hit) for i, t in zip(batch["doc_id"], batch["text"]) for hit in search.find(normalise(t))]
                yield pd.DataFrame(rows, columns=["doc_id", "item_id", "n_edits", "start", "stop"])

        found.append(docs.select("doc_id", "text").mapInPandas(run, schema))
    if not found:
        return docs.sparkSession.createDataFrame([], schema)
    return reduce(DataFrame.union, found)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that hold a benchmark item."""
    leaked = find_leaks(docs, benchmark).select("doc_id").distinct()
    return docs.join(leaked, "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])
