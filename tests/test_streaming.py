"""Streams survive restarts and split arrival: their final tables equal the batch jobs."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from minileague import jobs, schemas, sources
from minileague.sinks import TableStore
from minileague.streaming import picks
from minileague.streaming.picks import merge_chosen_pages
from tests.conftest import assert_same_rows, data_dir


def split_landing(spark, source: str, target: str, names, parts: int = 4):
    """Copy landed tables into ``target`` as folders of part files, in a shuffled order.

    Returns, per table, the part folders to move in (one per arrival batch).
    """
    staged = {}
    for name in names:
        df = sources.read_landed(spark, source, name)
        # Arrival order unrelated to time: bucket rows by a hash of their id column.
        key = df.columns[0]
        df = df.withColumn("_part", F.pmod(F.xxhash64(key, F.lit(7)), F.lit(parts)))
        staged[name] = []
        for p in range(parts):
            path = f"{target}/_staged/{name}/{p}"
            df.where(F.col("_part") == p).drop("_part").coalesce(1).write.mode("overwrite").parquet(path)
            staged[name].append(path)
        os.makedirs(f"{target}/{name}.parquet", exist_ok=True)
    return staged


def land(staged, target, name, index):
    folder = staged[name][index]
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            os.link(os.path.join(folder, f), f"{target}/{name}.parquet/{index}-{f}")


@pytest.mark.parametrize(
    "stream, batch, tables",
    [
        ("stream_load_managers", "load_managers", ["league_pages"]),
        ("stream_load_picks", "load_picks", ["entry_pages", "league_pages"]),
        ("stream_standings_all_gameweeks", "standings_all_gameweeks", ["entry_pages", "league_pages"]),
        ("stream_build_attributes", "build_attributes", ["bootstrap_snapshots", "fixture_feeds"]),
    ],
)
def test_stream_restarts_to_batch_result(spark, scratch, stream, batch, tables):
    source = data_dir("sf0.001")
    target = f"{scratch}/landing"
    staged = split_landing(spark, source, target, tables)
    # Tables a stream reads as a whole before it starts are copied as they are.
    for name in schemas.LANDED:
        if name not in tables:
            sources.read_landed(spark, source, name).write.parquet(f"{target}/{name}.parquet")
    store = f"{scratch}/store"
    run = getattr(jobs, stream)
    # First run: half of the files, in small batches; then a restart with the rest.
    for i in (0, 1):
        for name in tables:
            land(staged, target, name, i)
    run(spark, target, store, max_files_per_trigger=1)
    for i in (2, 3):
        for name in tables:
            land(staged, target, name, i)
    result = run(spark, target, store, max_files_per_trigger=1)
    expected = getattr(jobs, batch)(spark, source)
    cols = expected.columns
    assert_same_rows(result.select(*cols).collect(), expected.collect(), cols)
    if stream == "stream_load_picks":
        history = TableStore(spark, store).read("entry_history")
        assert_same_rows(history.collect(), jobs.load_entry_history(spark, source).collect())


@pytest.mark.parametrize("stream", ["stream_load_picks", "stream_standings_all_gameweeks"])
def test_streams_keep_no_squad_page_in_memory(spark, scratch, stream, monkeypatch):
    plans = []

    def merge(store, entry_pages):
        plans.append(entry_pages._jdf.queryExecution().executedPlan().toString())
        return merge_chosen_pages(store, entry_pages)

    monkeypatch.setattr(picks, "merge_chosen_pages", merge)
    assert getattr(jobs, stream)(spark, data_dir("sf0.001"), f"{scratch}/store").count() > 0
    assert plans and not any("InMemory" in plan for plan in plans)
