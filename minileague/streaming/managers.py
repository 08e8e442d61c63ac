"""Keep the managers table current while league member pages land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from minileague import sources
from minileague.runtime import ensure_checkpoint_dir, materialize, new_store_root
from minileague.sinks import TableStore
from minileague.streaming.state import merge_state, read_state, run_to_end, with_bucket


def _earliest(df: DataFrame) -> DataFrame:
    return (
        df.groupBy("id")
        .agg(F.min_by(F.struct("club", "name", "seen", "bucket"), F.col("seen")).alias("a"))
        .select("id", "a.club", "a.name", "a.seen", "a.bucket")
    )


def merge_managers(store: TableStore, league_pages: DataFrame) -> list[int]:
    """Merge one batch of member pages into the managers' state; returns the touched buckets.

    Unparsable pages go to ``league_page_quarantine`` once each.
    """
    store.insert_if_absent(
        materialize(sources.quarantine_league_pages(league_pages)), "league_page_quarantine"
    )
    firsts = with_bucket(sources.league_pages.first_appearances(league_pages), "id")
    return merge_state(store, "manager_state", firsts, _earliest)


def publish_managers(store: TableStore) -> None:
    """Write the state to the managers table; managers that were stored before and not streamed stay."""
    state = read_state(store, "manager_state")
    if state is not None:
        stored = store.read("managers").join(state.select("id"), "id", "left_anti")
        store.replace_table(materialize(state.select("id", "club", "name").unionByName(stored)), "managers")


def stream_load_managers(
    spark: SparkSession,
    landing: str,
    store: str | None = None,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream member pages into the managers table until caught up; returns the table."""
    ensure_checkpoint_dir(spark)
    s = TableStore(spark, store or new_store_root(spark))
    pages = sources.stream_landed(spark, landing, "league_pages", max_files_per_trigger)

    def process(batch: DataFrame, batch_id: int) -> None:
        merge_managers(s, batch)
        publish_managers(s)

    run_to_end(pages, process, checkpoint or f"{s.root}/_checkpoints/managers")
    return s.read("managers")
