"""Line and document deduplication against brute force."""

from __future__ import annotations

import random
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F

from minileague.llm import line_dedup, simhash_dedup
from minileague.llm.components import connected_components

DOCS = "doc_id bigint, text string, source string, n_chars bigint, first string, id int"


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def changed(text: str, times: int, rng: random.Random) -> str:
    chars = list(text)
    for _ in range(times):
        at = rng.randrange(len(chars))
        chars[at : at + rng.randint(0, 1)] = rng.choice(["", "é", "😀", "a"])
    return "".join(chars)


def groups(nodes, links):
    label = {n: n for n in nodes}
    moved = True
    while moved:
        moved = False
        for a, b in links:
            low = min(label[a], label[b])
            moved |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_similar_lines_equal_all_pairs(spark):
    rng = random.Random(3)
    bases = ["".join(rng.choice("abcé😀") for _ in range(rng.randint(8, 16))) for _ in range(40)]
    lines = sorted({changed(b, rng.randint(0, 4), rng) for b in bases for _ in range(8)})
    lines = [x for x in lines if len(x.strip()) >= 6]
    frame = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "doc_id bigint, text string")
    ids = {r.id: r.doc_id for r in frame.select("doc_id", F.xxhash64("text").alias("id")).collect()}
    wanted = {(i, j) for i, j in combinations(range(len(lines)), 2) if edits(lines[i], lines[j]) <= 2}
    for crowd in (50, 1):
        found = line_dedup.similar_lines(line_dedup.document_lines(frame), 2, 1, crowd).collect()
        assert {tuple(sorted((ids[r.a], ids[r.b]))) for r in found} == wanted
        assert len(found) == len(wanted) > 50


def test_crowds_of_changed_copies_equal_all_pairs(spark):
    """Long copies of three made-up lines, with words put in, taken out or misspelt anywhere."""
    rng = random.Random(6)
    lines = set()
    for _ in range(3):
        words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 6))) for _ in range(25)]
        for _ in range(50):
            copy, at = list(words), rng.randrange(25)
            copy[at] = rng.choice([copy[at], "", copy[at] + "oops"])
            lines.add(changed(" ".join(copy), rng.randint(0, 2), rng).strip())
    lines = sorted(lines)
    frame = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "doc_id bigint, text string")
    ids = {r.id: r.doc_id for r in frame.select("doc_id", F.xxhash64("text").alias("id")).collect()}
    found = {tuple(sorted((ids[r.a], ids[r.b]))) for r in line_dedup.similar_lines(line_dedup.document_lines(frame), crowd=10).collect()}
    assert found == {(i, j) for i, j in combinations(range(len(lines)), 2) if edits(lines[i], lines[j]) <= 2}
    assert len(found) > 50


def test_repeated_lines_keep_their_first_place(spark):
    line = "a line that is long enough to be compared"
    rows = [
        (1, f"{line}\nshort\n\n  \nonly here, and nowhere else at all", "x", 5, "q", 1),
        (2, f"  {line} \nshort\nanother text that stays", None, None, None, None),
        (3, line + "s!", "x", 1, "q", 1),
        (4, None, "x", 1, "q", 1),
        (5, "", "x", 0, "q", 1),
        (6, "shor", "x", 4, "q", 1),
    ]
    docs = spark.createDataFrame(rows, DOCS)
    got = {(r.doc_id, r.line_no): (r.first_doc_id, r.first_line_no, r.kept) for r in line_dedup.repeated_lines(docs).collect()}
    assert got[(2, 0)] == got[(3, 0)] == (1, 0, False)
    assert got[(2, 1)] == (1, 1, False) and got[(6, 0)] == (6, 0, True) and got[(1, 0)][2]
    left = {r.doc_id: (r.text, r.n_chars) for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert left == {1: (rows[0][1], 5), 2: ("another text that stays", 23), 4: (None, 1), 5: ("", 0), 6: ("shor", 4)}
    assert line_dedup.drop_repeated_lines(docs).columns == docs.columns
    assert line_dedup.repeated_lines(docs.limit(0)).count() == 0
    clashing = docs.withColumnsRenamed({"source": "dropped", "first": "left", "id": "doc"})
    assert {r.doc_id: (r.text, r.n_chars) for r in line_dedup.drop_repeated_lines(clashing).collect()} == left
    assert {r.left for r in line_dedup.drop_repeated_lines(clashing).collect()} == {"q", None}


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(5)
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)] + [(200, 200), (300, None)]
    links += [(rng.randrange(400, 500), rng.randrange(400, 500)) for _ in range(60)]
    real = [x for x in links if x[1] is not None and x[0] != x[1]]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint"), "a", "b").collect()}
    assert got == groups({n for x in real for n in x}, real)


def plain_fingerprint(text: str | None) -> int:
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", [None, "", " \n", "One", "one TWO", "a b c", "É a b a b a b a b c", "x " * 70_000 + "y z"])
def test_fingerprint(text):
    assert simhash_dedup.fingerprint(text) == plain_fingerprint(text)


def test_bk_tree_finds_all_within_radius():
    rng = random.Random(2)
    values = list({sum(1 << rng.randrange(12) for _ in range(4)) for _ in range(300)})
    tree = simhash_dedup.BKTree(values[0])
    for value in values[1:] + values[:3]:
        tree.add(value)
    for value in values[:40]:
        assert sorted(tree.within(value, 2)) == sorted(v for v in values if (v ^ value).bit_count() <= 2)


def test_close_fingerprints_connect_what_all_pairs_connect(spark):
    rng = random.Random(4)
    values = {rng.getrandbits(64) for _ in range(50)}
    for value in list(values):
        for _ in range(rng.randint(0, 12)):
            value ^= 1 << rng.randrange(64) | 1 << rng.randrange(64) | (1 << rng.randrange(64)) * rng.randint(0, 1)
            values.add(value)
    signed = [(v - (1 << 64) if v >> 63 else v,) for v in values]
    links = simhash_dedup.close_fingerprints(spark.createDataFrame(signed * 2, "fingerprint bigint")).collect()
    found = [(r.a % (1 << 64), r.b % (1 << 64)) for r in links]
    assert all((a ^ b).bit_count() <= 2 for a, b in found)
    assert groups(values, found) == groups(values, [(a, b) for a, b in combinations(values, 2) if (a ^ b).bit_count() <= 2])


def test_near_duplicates_and_odd_rows(spark):
    text = " ".join(f"word{i}" for i in range(400))
    rows = [(7, text), (3, text.upper() + " "), (9, "something else entirely here"), (5, None), (4, " "), (None, "no id"), (9, "something else entirely here")]
    docs = spark.createDataFrame([(i, t, "s", 1, "f", 2) for i, t in rows], DOCS)
    got = sorted((r.doc_id, r.component_id) for r in simhash_dedup.near_duplicates(docs).collect() if r.doc_id)
    assert got == [(3, 3), (4, 4), (5, 4), (7, 3), (9, 9), (9, 9)]
    kept = simhash_dedup.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["3", "4", "9", "9", "None"]
    assert simhash_dedup.near_duplicates(docs.limit(0)).count() == 0
