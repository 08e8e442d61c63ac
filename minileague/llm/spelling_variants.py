"""Group spelling variants: words one edit apart, each under the commonest of its neighbours.

Two words one edit apart are alike in the first or in the second half of the
shorter one. Words are therefore dealt out by either half, the second ones
spelled backwards, so that each group begins alike and no task needs the whole
vocabulary. A group is a sorted list, in which the words that share a prefix
form a range. The edit matrix between a word and the list is filled one letter
at a time, and only in the band of cells around its diagonal: the row of a
prefix is computed once for the whole range that shares it, and a range is left
out as soon as its prefix is more than one edit away.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from minileague.runtime import materialize

MIN_LETTERS = 5
MIN_COUNT = 3
#: How many times as common a neighbour must be to count as the form of a word.
DOMINANCE = 2
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_OUTSIDE = 0x110000  # no letter has this number


def document_words(docs: DataFrame) -> DataFrame:
    """``doc_id, word`` for every run of Latin letters in whole texts, with A to Z in lower case. Null texts have none."""
    runs = F.regexp_extract_all("text", F.lit("[A-Za-z\\u00C0-\\u00FF]+"), F.lit(0))
    word = F.col("word")
    lowered = F.when(F.octet_length(word) == F.char_length(word), F.lower(word)).otherwise(F.translate(word, UPPER, LOWER))
    return docs.select("doc_id", F.explode(runs).alias("word")).select("doc_id", lowered.alias("word"))


def pairs_one_edit_apart(words: list[str], first: np.ndarray, alike: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all ordered pairs of words of a group that are one edit apart.

    ``words`` is sorted within groups, ``first`` is true where a group begins,
    and all words of a group share their first ``alike`` letters.
    """
    n, sizes = len(words), np.fromiter(map(len, words), np.int64, len(words))
    letters = np.full((n, sizes.max() + 3), _OUTSIDE, np.uint32)  # with a column before the first letter and two after the last
    text = np.array(words).view(np.uint32).reshape(n, -1)
    letters[:, 1:-2] = np.where(np.arange(text.shape[1]) < sizes[:, None], text, _OUTSIDE)
    # Letters that a word shares with the one before it in the list.
    shared = np.full(n, -1)
    shared[1:] = (letters[1:, 1:] != letters[:-1, 1:]).argmax(axis=1)
    shared[first] = -1

    groups = np.append(np.flatnonzero(first), n)
    word = np.arange(n)
    of = np.searchsorted(groups, word, "right")
    start, stop = groups[of - 1], groups[of]
    # Edits between the range's prefix and the word's prefixes that are one letter shorter, equally long, one longer.
    less, even, more = np.full(n, 1 if alike else 2), np.zeros(n, np.int64), np.ones(n, np.int64)
    found = []
    for depth in range(alike, sizes.max()):
        borders = np.append(np.flatnonzero(shared <= depth), n)
        starts = borders[:-1][sizes[borders[:-1]] > depth]
        low, high = np.searchsorted(starts, start), np.searchsorted(starts, stop)
        of = np.repeat(np.arange(len(word)), high - low)
        start = starts[np.arange(len(of)) - np.repeat(np.cumsum(high - low) - high, high - low)]
        stop = borders[np.searchsorted(borders, start, "right")]
        word, less, even, more = word[of], less[of], even[of], more[of]

        letter = letters[start, depth + 1]
        less = np.minimum(less + (letters[word, depth] != letter), even + 1)
        even = np.minimum(np.minimum(even + (letters[word, depth + 1] != letter), more + 1), less + 1)
        more = np.minimum(more + (letters[word, depth + 2] != letter), even + 1)
        ended, longer = sizes[start] == depth + 1, sizes[word] - depth - 1
        edits = np.select([longer == -1, longer == 0, longer == 1], [less, even, more], 2)
        found.append((word[ended & (edits == 1)], start[ended & (edits == 1)]))

        on = (np.minimum(np.minimum(less, even), more) <= 1) & ((stop - start > 1) | ~ended)
        word, start, stop, less, even, more = (x[on] for x in (word, start, stop, less, even, more))
        if not len(word):
            break
    return tuple(np.concatenate(side) for side in zip(*found))


def near_words(counts: DataFrame) -> DataFrame:
    """``word, near, near_n``: both directions of each pair of words one edit apart, some of them twice."""
    n = F.char_length("word")
    places = F.array(*[F.struct((n - less).alias("shorter"), F.lit(back).alias("back")) for less in (0, 1) for back in (False, True)])
    dealt = counts.select("word", "n", F.inline(places)).select(
        "shorter", "back", F.when(F.col("back"), F.reverse("word")).otherwise(F.col("word")).alias("spelled"), "n"
    )
    half = F.expr("substring(spelled, 1, shorter div 2)")

    def matched(part: pd.DataFrame) -> Iterator[pd.DataFrame]:
        for (shorter, back), own in part.groupby(["shorter", "back"], sort=False):
            first = (own["half"] != own["half"].shift()).to_numpy()
            alone = first & np.append(first[1:], True)
            own, first = own[~alone], first[~alone]
            if len(own):
                a, b = pairs_one_edit_apart(own["spelled"].to_list(), first, shorter // 2)
                spelled = own["spelled"].str[::-1] if back else own["spelled"]
                yield pd.DataFrame({"word": spelled.to_numpy()[a], "near": spelled.to_numpy()[b], "near_n": own["n"].to_numpy()[b]})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            held = batch if held is None else pd.concat([held, batch], ignore_index=True)
            keys = held[["shorter", "back", "half"]]
            begins = np.flatnonzero((keys != keys.shift()).any(axis=1))
            # The last group may go on in the next batch.
            yield from matched(held[: begins[-1]])
            held = held[begins[-1] :]
        if held is not None:
            yield from matched(held)

    return (
        dealt.withColumn("half", half)
        .repartition("shorter", "back", "half")
        .sortWithinPartitions("shorter", "back", "spelled")
        .mapInPandas(run, "word string, near string, near_n bigint")
    )


def last_forms(forms: DataFrame) -> DataFrame:
    """``word, root`` from ``word, form``: where the forms of each word lead in the end.

    Each pass follows twice as many forms as the one before.
    """
    roots = materialize(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = materialize(roots.join(further, "root", "left"))
        roots = joined.select("word", F.coalesce("next", "root").alias("root"))
        if joined.where("next is not null").isEmpty():
            return roots


def spelling_variants(words: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for each distinct word of ``words``.

    ``words`` has a row for each occurrence of a ``word``; shorter and rarer
    words than asked for are left out, as are nulls. ``n_near`` counts the
    words that differ by one letter inserted, deleted or replaced. The form of
    a word is the commonest of these, of equally common ones the first in the
    order of code points, and null unless it is twice as common as the word
    itself. ``root`` is where the forms end.
    """
    long_enough = F.char_length("word") >= min_letters
    counts = materialize(words.where(long_enough).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count))
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("word")))
    near = near_words(counts).groupBy("word").agg(F.count_distinct("near").alias("n_near"), best.alias("best"))
    common = -F.col("best.less") >= DOMINANCE * F.col("n")
    variants = materialize(
        counts.join(near, "word", "left").select(
            "word",
            F.when(common, F.col("best.word")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
            F.when(common, -F.col("best.less")).alias("form_n"),
        )
    )
    roots = last_forms(variants.where("form is not null"))
    return variants.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
