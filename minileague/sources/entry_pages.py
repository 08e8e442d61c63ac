"""Squad pages: one manager's picks for one gameweek, fetched possibly many times.

A page is *usable* when its status is 200 and its body is a JSON object that
holds a ``picks`` array. For each (manager, gameweek) the usable fetch with
the greatest ``fetched_at`` (ties: greatest ``fetch_id``) counts; retries,
live looks and late backfills compete only by that order.

The choice is a grouped ``max_by`` on (ent_id, gw). It aggregates map-side
first, so a manager polled thousands of times (a hot key) reaches the
shuffle as at most one row per gameweek and map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from minileague import schemas
from minileague.sources.bodies import parsed_body


def parse_entry_pages(pages: DataFrame) -> DataFrame:
    """Parse squad page bodies with the declared schema into ``doc``."""
    return pages.select(
        "fetch_id",
        "ent_id",
        "gw",
        "fetched_at",
        "status",
        parsed_body(schemas.ENTRY_BODY).alias("doc"),
    )


def usable() -> Column:
    """Status 200 and a body that is a JSON object holding a picks array."""
    return (F.col("status") == 200) & F.col("doc.picks").isNotNull()


def _latest_usable(pages: DataFrame, columns: list[Column]) -> DataFrame:
    """Of each (ent_id, gw), these columns of the usable fetch that counts."""
    order = F.struct("fetched_at", "fetch_id")
    winner = F.struct("fetch_id", "fetched_at", *columns)
    usable_pages = parse_entry_pages(pages).where(usable())
    return usable_pages.groupBy("ent_id", "gw").agg(F.max_by(winner, order).alias("w")).select("ent_id", "gw", "w.*")


def chosen_pages(pages: DataFrame) -> DataFrame:
    """The counting page per (ent_id, gw) with its parsed content.

    Columns: ent_id, gw, fetch_id, fetched_at, active_chip, cost, picks,
    transfers, substitutions.
    Exact duplicate rows share fetch_id and content, so they cannot change
    the winner.
    """
    return _latest_usable(pages, [
        F.col("doc.active_chip").alias("active_chip"),
        F.col("doc.entry_history.event_transfers_cost").alias("cost"),
        F.col("doc.picks").alias("picks"),
        F.col("doc.entry_history.event_transfers").alias("transfers"),
        F.col("doc.automatic_subs").alias("substitutions"),
    ])


def select_entry_fetches(pages: DataFrame) -> DataFrame:
    """Which landed fetch counts for each (ent_id, gw)."""
    return _latest_usable(pages, [])


def read_raw_picks(chosen: DataFrame) -> DataFrame:
    """One row per picked player of each chosen page, before any scoring."""
    return chosen.select("gw", "ent_id", F.inline("picks")).select(
        "gw", "ent_id", "element", "multiplier"
    )


def read_entry_history(chosen: DataFrame) -> DataFrame:
    """Transfer penalty and active chip of each chosen page."""
    return chosen.select("gw", "ent_id", "cost", "active_chip")


def quarantine_entry_pages(pages: DataFrame) -> DataFrame:
    """Every unusable fetch once, with the reason it cannot be used.

    ``status`` when the response was not a 200; ``unparsable`` when the body
    is not a JSON object with a picks array (empty and cut-off bodies too).
    Only unusable rows are de-duplicated, so the shuffle is small.
    """
    reason = F.when(F.col("status") != 200, F.lit("status")).otherwise(F.lit("unparsable"))
    return (
        parse_entry_pages(pages)
        .where(~usable())
        .select("fetch_id", "ent_id", "gw", "fetched_at", "status", reason.alias("reason"))
        .dropDuplicates(["fetch_id"])
    )
