"""Jobs see what has landed since the last run, and exports keep text as it is."""

from __future__ import annotations

import glob

import pytest
from pyspark.sql import functions as F

from minileague import jobs, schemas, sources
from minileague.sinks import write_csv
from minileague.sources.bodies import parsed_body
from tests.conftest import data_dir


def test_second_run_in_a_session_reads_new_downloads(spark, scratch):
    landing = f"{scratch}/landing"
    snapshots = sources.read_landed(spark, data_dir("sf0.001"), "bootstrap_snapshots").dropDuplicates(["snapshot_id"])
    path = f"{landing}/bootstrap_snapshots.parquet"
    snapshots.write.parquet(path)
    for name in set(schemas.LANDED) - {"bootstrap_snapshots"}:
        sources.read_landed(spark, data_dir("sf0.001"), name).write.parquet(f"{landing}/{name}.parquet")
    before = jobs.load_players(spark, landing, f"{scratch}/store").count()
    newest = snapshots.orderBy(F.desc("fetched_at"), F.desc("snapshot_id")).limit(1)
    body = '{"elements": [{"id": 1, "web_name": "Made Up", "team": 1, "element_type": 2}]}'
    later = newest.withColumn("fetched_at", F.col("fetched_at") + F.expr("interval 1 day")).withColumn("body", F.lit(body))
    later.withColumn("snapshot_id", F.col("snapshot_id") + 1).write.mode("append").parquet(path)
    after = jobs.load_players(spark, landing, f"{scratch}/store").collect()
    assert before > 1 and [r.web_name for r in after] == ["Made Up"]
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()


def test_exports_keep_spaces(spark, scratch):
    write_csv(spark.createDataFrame([("  Reds ", 1)], "club string, n int"), f"{scratch}/csv")
    text = "".join(open(f, encoding="utf-8").read() for f in glob.glob(f"{scratch}/csv/part-*"))
    assert "  Reds ;1" in text


BODY = '{"picks": [{"element": 1, "position": 1, "multiplier": 2}], "active_chip": null}'


@pytest.mark.parametrize(
    "body, valid",
    [(BODY, True), (f"\n {BODY}\n", True), (BODY + " x", False), (BODY + BODY, False), (f"{BODY},{BODY}", False), ("", False), ("[1]", False), ("<html>", False)]
    + [("{'picks': []}", False), ('{"picks": [], "x": NaN}', False), ('{"picks": [], "x": -Infinity}', False), ('{"picks": [], "x": null}', True)]
    + [(BODY[:n], False) for n in range(1, len(BODY), 7)],
)
def test_only_whole_bodies_count(spark, body, valid):
    frame = spark.createDataFrame([(body,)], "body string").select(parsed_body(schemas.ENTRY_BODY).alias("doc"))
    assert (frame.where("doc.picks is not null").count() == 1) == valid


def test_stream_continues_a_store_that_a_batch_job_filled(spark, scratch):
    source, store = data_dir("sf0.001"), f"{scratch}/store"
    expected = sorted(jobs.load_managers(spark, source, store).collect())
    assert sorted(jobs.stream_load_managers(spark, source, store).collect()) == expected
