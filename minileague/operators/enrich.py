"""Joins that turn stats, fixtures and picks into scored, labelled rows.

Player, fixture, attribute, team and position tables describe the game and
have a size fixed by its rules, so they join by broadcast; picks never move
for them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from minileague.functions import fill_zero, price
from minileague.operators.fixtures import fixture_sides


def with_stats(players: DataFrame, stats: DataFrame) -> DataFrame:
    """Stats of known players with their current team; unknown ids drop out."""
    return stats.join(F.broadcast(players.select("id", "team")), "id", "inner")


def with_opponent(player_stats: DataFrame, fixtures: DataFrame) -> DataFrame:
    """One row per player and fixture of the stats' gameweek, with ``against``.

    A player whose team has no fixture that gameweek gets no row; one with
    two fixtures gets two. A null fixture gameweek never matches.
    """
    sides = fixture_sides(fixtures).where(F.col("gw").isNotNull())
    return player_stats.join(F.broadcast(sides), ["gw", "team"], "inner")


def attribute_rows(candidates: DataFrame) -> DataFrame:
    """Project joined stats to the attributes shape: zeros for missing values, price in units."""
    filled = fill_zero(candidates, ["event_points", "ict_index", "form", "ep_next", "now_cost"])
    return filled.select(
        "gw",
        "id",
        "event_points",
        F.col("ict_index").alias("ict"),
        "form",
        price("now_cost").alias("value"),
        F.col("ep_next").alias("xPTS"),
        "against",
    )


def with_labels(info: DataFrame, teams: DataFrame, positions: DataFrame) -> DataFrame:
    """Replace team, opponent and position ids by names; a missing name gives null."""
    team_names = F.broadcast(teams.select("id", "name"))
    position_names = F.broadcast(positions.select("id", "name"))
    t = team_names.alias("t")
    o = team_names.alias("o")
    p = position_names.alias("p")
    i = info.alias("i")
    return (
        i.join(t, F.col("i.team") == F.col("t.id"), "left")
        .join(o, F.col("i.against") == F.col("o.id"), "left")
        .join(p, F.col("i.element_type") == F.col("p.id"), "left")
        .select(
            "i.*",
            F.col("t.name").alias("_team"),
            F.col("o.name").alias("_against"),
            F.col("p.name").alias("_position"),
        )
        .drop("team", "against", "element_type")
        .withColumnsRenamed({"_team": "team", "_against": "against", "_position": "element_type"})
    )
