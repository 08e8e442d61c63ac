"""Keep the per-gameweek attributes current as master documents and fixture lists land.

Both landed tables describe the game, not the managers, and stay small
whatever the league size, so each micro-batch appends its new downloads to
stored copies and rebuilds the attributes of every gameweek from them:
a newer download replaces its gameweek, and a newer player or fixture list
reaches every gameweek it changes, including double-fixture rejections.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from minileague import sources
from minileague.plans.league import League
from minileague.runtime import ensure_checkpoint_dir, new_store_root
from minileague.sinks import TableStore
from minileague.streaming.state import run_to_end


def _tagged(spark: SparkSession, landing: str, max_files_per_trigger: int | None) -> DataFrame:
    boot = sources.stream_landed(spark, landing, "bootstrap_snapshots", max_files_per_trigger).select(
        F.lit("bootstrap").alias("kind"),
        F.col("snapshot_id").alias("id"),
        "gw",
        "fetched_at",
        "body",
    )
    feeds = sources.stream_landed(spark, landing, "fixture_feeds", max_files_per_trigger).select(
        F.lit("fixtures").alias("kind"),
        F.col("feed_id").alias("id"),
        F.lit(None).cast("int").alias("gw"),
        "fetched_at",
        "body",
    )
    return boot.unionByName(feeds)


def refresh_attributes(store: TableStore) -> None:
    """Rebuild every gameweek of ``attributes`` (and ``players``) from the stored downloads."""
    league = League(
        None, None, store.read("landed_bootstrap_snapshots"), store.read("landed_fixture_feeds")
    )
    before = [r["gw"] for r in store.read("attributes").select("gw").distinct().collect()]
    store.replace_gameweeks(league.attributes, "attributes", before)
    store.replace_table(league.players, "players")


def stream_build_attributes(
    spark: SparkSession,
    landing: str,
    store: str | None = None,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream master documents and fixture lists into ``attributes`` until caught up."""
    ensure_checkpoint_dir(spark)
    s = TableStore(spark, store or new_store_root(spark))
    stream = _tagged(spark, landing, max_files_per_trigger)

    def process(batch: DataFrame, batch_id: int) -> None:
        boot = batch.where(F.col("kind") == "bootstrap").select(
            F.col("id").alias("snapshot_id"), "gw", "fetched_at", "body"
        ).dropDuplicates(["snapshot_id"])
        feeds = batch.where(F.col("kind") == "fixtures").select(
            F.col("id").alias("feed_id"), "fetched_at", "body"
        ).dropDuplicates(["feed_id"])
        s.insert_if_absent(boot, "landed_bootstrap_snapshots")
        s.insert_if_absent(feeds, "landed_fixture_feeds")
        # Also when nothing was added: a run may have stopped between storing a download and this step.
        refresh_attributes(s)

    run_to_end(stream, process, checkpoint or f"{s.root}/_checkpoints/attributes")
    return s.read("attributes")
