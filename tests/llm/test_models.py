"""Toxicity, language model and packing: held-out accuracy, plain recomputation and exact round trips."""

from __future__ import annotations

import math
import random
import tracemalloc
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from minileague.llm import packing, suffix_tree_lm, toxicity


def invented_text(rng, words, toxic, n=80):
    text = [rng.choice(words) for _ in range(n)]
    for _ in range(rng.randint(1, 4) if toxic else 0):
        text[rng.randrange(n)] = rng.choice(["grumpf", "grumpfest", "blarg"]) + rng.choice(["", ",", "."])
    return "\n".join(" ".join(text[i : i + 20]) for i in range(0, n, 20))


def test_toxic_words_are_tagged_in_unseen_documents(spark):
    # The toxic words are invented for the test.
    rng = random.Random(1)
    words = ["".join(rng.choice("aeioubdkmnst") for _ in range(rng.randint(2, 8))) for _ in range(2000)]
    rows = [(i, invented_text(rng, words, i % 3 == 0), int(i % 3 == 0)) for i in range(900)]
    model = toxicity.train([t for _, t, _ in rows[:600]], [bool(y) for *_, y in rows[:600]])
    odd = [(1000, None, 0), (1001, "", 0), (1002, "fine " * 30_000, 0)]
    docs = spark.createDataFrame([(*r, "x") for r in rows[600:] + odd], "doc_id bigint, text string, toxic int, score string")
    got = {r.doc_id: r for r in toxicity.score_documents(docs, model).collect()}
    assert len(got) == 303 and all(0 <= r.score <= 1 for r in got.values())
    assert sum(got[i].predicted == y for i, _, y in rows[600:] + odd) >= 300
    found = {t[s.start : s.stop].strip(",.") for i, t, _ in rows[600:] for s in got[i].spans}
    assert found == {"grumpf", "grumpfest", "blarg"}


def test_training_sample_takes_known_labels_only(spark):
    docs = spark.createDataFrame([(i, None if i == 3 else f"t{i}") for i in range(40)], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(30)] + [(31, None), (None, 1), (99, 1)], "doc_id bigint, toxic int")
    texts, toxic = toxicity.labelled_sample(docs, labels)
    assert Counter(toxic) == {True: 15, False: 15} and "" in texts
    texts, _ = toxicity.labelled_sample(docs.limit(0), labels)
    assert texts == [] and toxicity.train([], []).weights.any() == 0


def test_chain_marginals_equal_enumeration():
    rng = np.random.default_rng(0)
    lengths, moves = np.array([3, 1, 6, 2]), np.array([0.7, -1.1, 0.4])
    scores = rng.normal(size=lengths.sum())
    got, end = 1 / (1 + np.exp(-sum(toxicity.chain_messages(scores, lengths, moves)))), 0
    for n in lengths:
        own, weight, on = scores[end : end + n], 0.0, np.zeros(n)
        for code in range(1 << n):
            tags = np.array([code >> i & 1 for i in range(n)])
            steps = sum({(0, 0): 0, (0, 1): moves[0], (1, 0): moves[1], (1, 1): moves[2]}[p] for p in zip(tags, tags[1:]))
            chance = math.exp(tags @ own + steps)
            weight, on = weight + chance, on + chance * tags
        assert np.allclose(got[end : end + n], on / weight)
        end += n


def test_language_model_learns_and_counts(spark):
    rng = random.Random(2)
    # Each word follows from the one before, which word frequencies alone cannot tell.
    cycle = ["bake", "lori", "sut", "mona", "davi", "eplu", "ok", "tirza", "wem", "hulo"] * 7
    texts = [" ".join(cycle[at : at + 50]) for at in rng.choices(range(10), k=300)] + [None, "", "É X", "\u0000 q"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, score string")
    known = docs.where("doc_id % 10 != 0")
    got = {r.doc_id: r for r in suffix_tree_lm.score_documents(docs, known).collect()}
    words = Counter(w for i, t in enumerate(texts) if i % 10 for w in suffix_tree_lm.tokens(t))
    total = sum(words.values())
    for i, text in enumerate(texts):
        own = suffix_tree_lm.tokens(text)
        base = sum(math.log10((words[w] + 0.1) / (total + 0.1 * (len(words) + 1))) for w in own)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(own), sum(w in words for w in own), total)
        assert math.isclose(got[i].base_score, base, rel_tol=1e-9) and math.isfinite(got[i].score)
    held = [r for i, r in got.items() if i % 10 == 0 and r.n_tokens > 9]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)
    nothing = suffix_tree_lm.score_documents(docs, docs.limit(0)).collect()
    assert len(nothing) == len(texts) and all(r.n_known == 0 and math.isfinite(r.score) for r in nothing)


def test_counting_holds_few_keys_at_once():
    rng = np.random.default_rng(5)

    def batches():
        for _ in range(24):
            yield pd.DataFrame({"text": [rng.integers(97, 123, 1_000_000, np.uint8).tobytes().decode()]})

    # Nearly all characters are new with their context, so all counts together would take 400 MB.
    tracemalloc.start()
    counted = sum(int(part["n"][part["kind"] == 1].sum()) for part in suffix_tree_lm.count_texts(batches()))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert counted == 24 * 1_000_002 and peak < 250e6


def test_tree_gives_a_distribution(spark):
    docs = spark.createDataFrame([("the theme then there " * 50,), ("other things",)], "text string")
    counts = suffix_tree_lm.corpus_counts(docs)
    grams = counts.where(F.col("kind") == 1).toPandas()
    tree = suffix_tree_lm.Branch(suffix_tree_lm.grow_root(counts), grams["key"].to_numpy(), grams["n"].to_numpy())
    for before in (b"", b"the ", b"then th", b"\xc3q"):
        start = (suffix_tree_lm.END * suffix_tree_lm.DEPTH + before)[-suffix_tree_lm.DEPTH :]
        chances = tree.chances(np.array([int.from_bytes(start + bytes([b]), "big") for b in range(256)]))
        assert math.isclose(sum(10.0**c for c in chances), 1, rel_tol=1e-4)
    assert sum(level.kept.sum() for level in tree.levels) > 5


def test_contexts_of_a_few_dozen_places_count_in_a_large_corpus(spark):
    filler = "lorem ipsum dolor sit amet " * 15_000
    training = spark.createDataFrame([(i, filler + "zqxjkv") for i in range(40)], "doc_id bigint, text string")
    docs = spark.createDataFrame([(0, "azqxjkv"), (1, "avkjxqz")], "doc_id bigint, text string")
    got = {r.doc_id: r.score for r in suffix_tree_lm.score_documents(docs, training).collect()}
    assert got[0] > got[1] + 1


def test_packing_is_a_round_trip_without_holes(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.choices(["alpha", "Beta's", "42", "<|endoftext|>", "É!", "ΟΔΟΣ"], k=int(rng.expovariate(0.05)))) for _ in range(300)]
    texts += [None, "", "a b " * 100]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id bigint, text string, offset int").repartition(7)
    got = packing.pack_documents(docs, max_tokens=64).collect()
    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    pieces, sequences = defaultdict(dict), defaultdict(list)
    for r in got:
        pieces[r.doc_id][r.piece] = r
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert len(pieces[i]) == -(-len(ids) // 64)
        for k, r in pieces[i].items():
            part = np.array(ids[64 * k : 64 * k + 64], "<u4")
            assert (r.start, r.length, r.ids_crc32) == (64 * k, len(part), zlib.crc32(part.tobytes()))
    for places in sequences.values():
        places.sort()
        assert places[0][0] == 0 and sum(n for _, n in places) <= 64
        assert all(a + n == b for (a, n), (b, _) in zip(places, places[1:]))
    assert len(sequences) <= 1.02 * sum(r.length for r in got) / 64 + 1
    assert packing.pack_documents(docs.where(F.lit(False)), max_tokens=64).count() == 0


def test_encoder_forgets_words_without_changing_ids():
    rng = random.Random(4)
    definition = Path(packing.default_tokenizer()).read_text(encoding="utf-8")
    encoder, tokenizer = packing.WordEncoder(definition, memory=20), Tokenizer.from_str(definition)
    for _ in range(60):
        text = " ".join(f"word{rng.randrange(50)}" for _ in range(rng.randrange(12)))
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert len(encoder.known) <= 32 and encoder.older
