"""The whole pipeline on rows with known faults."""

from __future__ import annotations

import random

from corpus_pipeline import STAGES


def test_each_stage_removes_its_fault(spark):
    rng = random.Random(1)
    words = ["".join(rng.choice("abcdefghijklmno") for _ in range(rng.randint(2, 9))) for _ in range(4000)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    item, shared, copied = text(30), text(60), text(300)
    clean = {i: text(120) for i in range(10)}
    docs = clean | {20: "too short", 21: "same five words over again " * 9, 30: f"{shared}\n{text(90)}", 31: f"{shared}\n{text(80)}"}
    docs |= {40: copied, 41: copied.replace(" ", "\n", 1), 50: f"{text(50)} {item} {text(50)}", 60: None}
    frame = spark.createDataFrame([(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in docs.items()], "doc_id bigint, text string, lang string, source string, n_chars bigint")
    folder = spark.sparkContext.getCheckpointDir()
    benchmark = f"{folder}/benchmark.parquet"
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.mode("overwrite").parquet(benchmark)
    kept = {}
    for name, stage in STAGES:
        frame = spark.createDataFrame(stage(spark, frame, folder).collect(), stage(spark, frame, folder).schema)
        kept[name] = {r.doc_id: r for r in frame.collect()}
    assert set(kept["quality_rules"]) == set(docs) - {20, 21, 60}
    assert shared in kept["line_dedup"][30].text and shared not in kept["line_dedup"][31].text
    assert set(kept["near_dedup"]) == set(docs) - {20, 21, 60, 41}
    assert set(kept["packing"]) == set(kept["decontamination"]) == set(clean) | {30, 31, 40}
    assert all(kept["decontamination"][i].text == t for i, t in clean.items())
