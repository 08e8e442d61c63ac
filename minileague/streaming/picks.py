"""Keep scored picks, entry history and live gameweek tables current as pages land.

Squad pages and league member pages arrive on one tagged stream. Per
micro-batch:

1. member pages merge into ``managers`` (earliest appearance wins);
2. usable squad pages merge into ``chosen_pages`` per (ent_id, gw) (the
   latest fetch wins; losing, unusable and duplicate fetches change
   nothing; unusable ones are quarantined);
3. for every bucket touched by 1 or 2, the registered pages and scored pick
   candidates are recomputed from the two state tables, so a manager's
   pages count from the moment the manager is registered, whichever landed
   first; the key check runs per bucket and its findings are stored;
4. optionally, the gameweek league tables of every changed gameweek are
   rebuilt and replace those gameweeks of ``stat``.

Published picks are the stored candidates without the gameweeks that hold
a repeated (gw, ent_id, el_id) key. Attributes and players must be complete
before the stream starts; the job builds them first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from minileague import sources
from minileague.operators.validation import drop_gameweeks, key_violations, rejected_gameweeks
from minileague.plans import standings
from minileague.plans.league import League, manager_gameweeks, pick_candidates
from minileague.runtime import ensure_checkpoint_dir, materialize, new_store_root
from minileague.sinks import TableStore
from minileague.streaming.managers import merge_managers
from minileague.streaming.state import merge_state, read_state, replace_buckets, run_to_end, with_bucket


def _tagged(spark: SparkSession, landing: str, max_files_per_trigger: int | None) -> DataFrame:
    entry = sources.stream_landed(spark, landing, "entry_pages", max_files_per_trigger).select(
        F.lit("entry").alias("kind"),
        "fetch_id",
        "ent_id",
        "gw",
        "fetched_at",
        "status",
        "body",
        F.lit(None).cast("bigint").alias("league_id"),
        F.lit(None).cast("int").alias("page"),
    )
    league = sources.stream_landed(spark, landing, "league_pages", max_files_per_trigger).select(
        F.lit("league").alias("kind"),
        F.col("page_fetch_id").alias("fetch_id"),
        F.lit(None).cast("bigint").alias("ent_id"),
        F.lit(None).cast("int").alias("gw"),
        "fetched_at",
        F.lit(None).cast("int").alias("status"),
        "body",
        "league_id",
        "page",
    )
    return entry.unionByName(league)


def _latest(df: DataFrame) -> DataFrame:
    cols = [c for c in df.columns if c not in ("ent_id", "gw")]
    return (
        df.groupBy("ent_id", "gw")
        .agg(F.max_by(F.struct(*cols), F.struct("fetched_at", "fetch_id")).alias("w"))
        .select("ent_id", "gw", "w.*")
    )


def merge_chosen_pages(store: TableStore, entry_pages: DataFrame) -> list[int]:
    """Merge one batch of squad pages into ``chosen_pages``; returns the touched buckets."""
    store.insert_if_absent(
        materialize(sources.quarantine_entry_pages(entry_pages)), "entry_page_quarantine"
    )
    chosen = with_bucket(sources.chosen_pages(entry_pages), "ent_id")
    return merge_state(store, "chosen_pages", chosen, _latest)


def refresh_buckets(store: TableStore, buckets: list[int]) -> list[int]:
    """Recompute registered pages, pick candidates and key findings of ``buckets``.

    Returns the gameweeks whose rows changed (before or after), which is at
    most one season's worth of values.
    """
    if not buckets:
        return []
    chosen = read_state(store, "chosen_pages", buckets)
    managers = read_state(store, "manager_state", buckets)
    if chosen is None or managers is None:
        return []
    previous = read_state(store, "registered_pages", buckets)
    before = set()
    if previous is not None:
        before = {r["gw"] for r in previous.select("gw").distinct().collect()}
    registered = chosen.join(
        managers.select(F.col("id").alias("ent_id"), "name", "club"), "ent_id", "inner"
    )
    candidates = pick_candidates(registered, store.read("attributes"), keep=("bucket",))
    violations = (
        key_violations(candidates, ["bucket", "gw", "ent_id", "el_id"])
        .select("gw", "ent_id", "el_id", "n_rows", "bucket")
    )
    pages = registered.select("ent_id", "gw", "name", "club", "cost", "active_chip", "bucket")
    replace_buckets(store, "registered_pages", pages, buckets)
    replace_buckets(store, "pick_candidates", candidates, buckets)
    replace_buckets(store, "pick_violations", violations, buckets)
    after = {r["gw"] for r in read_state(store, "registered_pages", buckets).select("gw").distinct().collect()}
    return sorted(before | after)


def published_picks(store: TableStore, wide: bool = False) -> DataFrame:
    """Scored picks as published: candidates without rejected gameweeks."""
    candidates = read_state(store, "pick_candidates")
    if candidates is None:
        return store.read("picks")
    violations = read_state(store, "pick_violations")
    if violations is not None:
        candidates = drop_gameweeks(candidates, rejected_gameweeks(violations))
    return candidates if wide else candidates.select("gw", "ent_id", "el_id", "mult", "points")


def published_entry_history(store: TableStore) -> DataFrame:
    pages = read_state(store, "registered_pages")
    if pages is None:
        return store.read("entry_history")
    return pages.select("gw", "ent_id", "cost", "active_chip")


def publish_gameweeks(store: TableStore, gameweeks: list[int]) -> None:
    """Write the current picks and entry history of ``gameweeks`` to the stored tables."""
    current = F.col("gw").isin(gameweeks)
    store.replace_gameweeks(published_picks(store).where(current), "picks", gameweeks, validated=True)
    store.replace_gameweeks(published_entry_history(store).where(current), "entry_history", gameweeks, validated=True)


class _StoredTables:
    """Stored state shaped like the inputs of the standings plans."""

    def __init__(self, store: TableStore) -> None:
        players = F.broadcast(store.read("players"))
        enriched = published_picks(store, wide=True).join(
            players.withColumnRenamed("id", "el_id"), "el_id", "inner"
        )
        self.manager_gameweeks = manager_gameweeks(enriched, read_state(store, "registered_pages"))


def _prepare(spark: SparkSession, landing: str, s: TableStore) -> None:
    """Build attributes and players once, before squad pages stream in."""
    league = League.from_folder(spark, landing)
    s.replace_gameweeks(league.attributes, "attributes")
    s.replace_table(league.players, "players")


def _run(
    spark: SparkSession,
    landing: str,
    store: str | None,
    checkpoint: str | None,
    max_files_per_trigger: int | None,
    with_standings: bool,
    prepare: bool,
) -> TableStore:
    ensure_checkpoint_dir(spark)
    s = TableStore(spark, store or new_store_root(spark))
    if prepare or not s.exists("attributes"):
        _prepare(spark, landing, s)
    stream = _tagged(spark, landing, max_files_per_trigger)

    def process(batch: DataFrame, batch_id: int) -> None:
        # Not cached: a block of squad pages is many times larger in memory than in its file.
        league_rows = batch.where(F.col("kind") == "league").select(
            F.col("fetch_id").alias("page_fetch_id"), "league_id", "page", "fetched_at", "body"
        )
        entry_rows = batch.where(F.col("kind") == "entry").select(
            "fetch_id", "ent_id", "gw", "fetched_at", "status", "body"
        )
        touched = set(merge_managers(s, league_rows)) | set(merge_chosen_pages(s, entry_rows))
        changed = refresh_buckets(s, sorted(touched))
        if with_standings and changed:
            table = standings.standings_all_gameweeks(_StoredTables(s), changed)
            s.replace_gameweeks(table, "stat", changed)
        if changed:
            publish_gameweeks(s, changed)

    name = "standings" if with_standings else "picks"
    run_to_end(stream, process, checkpoint or f"{s.root}/_checkpoints/{name}")
    return s


def stream_load_picks(
    spark: SparkSession,
    landing: str,
    store: str | None = None,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
    prepare: bool = False,
) -> DataFrame:
    """Stream squad and member pages into scored picks until caught up; returns the picks."""
    s = _run(spark, landing, store, checkpoint, max_files_per_trigger, False, prepare)
    return s.read("picks")


def stream_standings_all_gameweeks(
    spark: SparkSession,
    landing: str,
    store: str | None = None,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
    prepare: bool = False,
) -> DataFrame:
    """Stream pages and keep every changed gameweek's league table in ``stat``."""
    s = _run(spark, landing, store, checkpoint, max_files_per_trigger, True, prepare)
    return s.read("stat")
