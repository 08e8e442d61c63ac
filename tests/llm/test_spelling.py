"""Spelling variants against all pairs."""

from __future__ import annotations

import random
from collections import Counter

from minileague.llm import spelling_variants


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_variants(words, min_letters, min_count):
    n = {w: k for w, k in Counter(words).items() if w and len(w) >= min_letters and k >= min_count}
    near = {w: [v for v in n if one_edit_apart(w, v)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 2 * n[w] else None
    rows = set()
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, n[w], len(near[w]), n.get(form[w])))
    return rows


def test_variants_equal_all_pairs(spark):
    rng = random.Random(1)
    for letters, sizes, least in (("ab", (1, 6), 1), ("abé", (5, 9), 2), ("xyz😀", (3, 12), 1)):
        bases = ["".join(rng.choice(letters) for _ in range(rng.randint(*sizes))) for _ in range(60)]
        words = []
        for base in bases:
            for _ in range(6):
                at = rng.randrange(len(base) + 1)
                words += [base[:at] + rng.choice(["", letters[0], letters[1]]) + base[at + rng.randint(0, 1) :]] * rng.choice([1, 2, 3, 8, 20])
        words += [None, "", "w" * 3000, "w" * 3000, "w" * 2999 + "v", "w" * 2999 + "v"]
        table = spark.createDataFrame([(w, 1) for w in words], "word string, n int").repartition(3)
        got = spelling_variants.spelling_variants(table, 1, least).collect()
        assert len(got) == len(set(got)) and {tuple(r) for r in got} == plain_variants(words, 1, least)


def test_words_of_documents(spark):
    rows = [(1, "Größe ÀB't_x3y  ÑAND×÷", "q"), (2, None, "q"), (3, "", "q"), (4, "漢字 Ā", "q"), (1, "A", "q")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, word string")
    words = spelling_variants.document_words(docs)
    assert sorted((r.doc_id, r.word) for r in words.collect()) == sorted([(1, w) for w in ("größe", "Àb", "t", "x", "y", "Ñand×÷", "a")])
    assert spelling_variants.spelling_variants(words.limit(0)).count() == 0
