"""Fixture-list operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fixture_sides(fixtures: DataFrame) -> DataFrame:
    """Each fixture from both sides as (gw, team, against); duplicates kept."""
    home = fixtures.select(
        F.col("event").alias("gw"), F.col("team_h").alias("team"), F.col("team_a").alias("against")
    )
    away = fixtures.select(
        F.col("event").alias("gw"), F.col("team_a").alias("team"), F.col("team_h").alias("against")
    )
    return home.unionByName(away)


def fixture_counts_by_team(fixtures: DataFrame, teams: DataFrame) -> DataFrame:
    """Fixtures per (gameweek, team) for every gameweek and team: 0 is a blank, 2+ a double.

    The grid is the product of two dimensions of the game (at most 38
    gameweeks and a few dozen teams): each team row receives the season's
    gameweek list as a scalar subquery and explodes it.
    """
    counts = (
        fixture_sides(fixtures)
        .where(F.col("gw").isNotNull())
        .groupBy("gw", "team")
        .agg(F.count(F.lit(1)).alias("fixtures"))
    )
    gameweeks = (
        fixtures.where(F.col("event").isNotNull())
        .agg(F.array_sort(F.collect_set("event")).alias("gws"))
    )
    grid = (
        teams.select(F.col("id").alias("team"))
        .withColumn("gws", gameweeks.scalar())
        .select(F.explode("gws").alias("gw"), "team")
    )
    return (
        grid.join(F.broadcast(counts), ["gw", "team"], "left")
        .select("gw", "team", F.coalesce("fixtures", F.lit(0)).cast("bigint").alias("fixtures"))
    )
