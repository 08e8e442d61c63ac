"""Captain summaries, pick breakdowns and export frames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from minileague.functions import captains, in_gameweek, starters
from minileague.operators.ranking import top_k, top_k_per_group
from minileague.plans.league import League

# Breakdown dimensions of labelled starter picks.
DIMENSIONS = ("web_name", "element_type", "team", "against")


def captain_summary(league: League, gw: int | None = None) -> DataFrame:
    """Each manager's captain, chip and penalty (as a negative number).

    Chip and penalty come from the same chosen page as the captain pick, so
    no second join with the entry history is needed. ``gw=None`` gives every
    gameweek with a ``gw`` column.
    """
    rows = league.enriched_picks.where(captains() & in_gameweek(gw))
    cols = [
        "ent_id",
        "name",
        F.col("web_name").alias("captain"),
        "active_chip",
        (-F.col("cost")).cast("int").alias("transfer_cost"),
    ]
    return rows.select(*cols) if gw is not None else rows.select("gw", *cols)


def _starter_rows(league: League, gw: int | None, dimension: str) -> DataFrame:
    if dimension not in DIMENSIONS:
        raise ValueError(f"unknown breakdown dimension {dimension!r}")
    return league.starter_totals.where(in_gameweek(gw) & F.col(dimension).isNotNull())


def mean_points(league: League, dimension: str, k: int | None = 10) -> DataFrame:
    """Mean multiplied points per starter pick by ``dimension`` over the season."""
    agg = _starter_rows(league, None, dimension).groupBy(dimension).agg(
        (F.sum("mult_points").cast("double") / F.sum("scored")).alias("mean_points")
    )
    return top_k(agg, "mean_points", dimension, k)


def pick_counts(league: League, dimension: str, gw: int | None = None, k: int | None = 10) -> DataFrame:
    """Number of starter picks by ``dimension`` (season or one gameweek)."""
    agg = _starter_rows(league, gw, dimension).groupBy(dimension).agg(
        F.sum("picks").alias("picks")
    )
    return top_k(agg, "picks", dimension, k)


def pick_counts_by_gameweek(league: League, dimension: str, k: int = 10) -> DataFrame:
    """``pick_counts`` of every gameweek, each gameweek ranked on its own."""
    agg = _starter_rows(league, None, dimension).groupBy("gw", dimension).agg(
        F.sum("picks").alias("picks")
    )
    return top_k_per_group(agg, ["gw"], "picks", dimension, k).orderBy(
        "gw", F.col("picks").desc(), dimension
    )


def starter_export(league: League) -> DataFrame:
    """Every labelled starter pick of the season (captains included)."""
    return league.labelled_picks.where(starters())


def captain_export(league: League) -> DataFrame:
    """Every labelled captain pick of the season."""
    return league.labelled_picks.where(captains())
