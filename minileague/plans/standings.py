"""League tables: gameweek, season, season-to-date and per-league standings.

All tables start from ``League.manager_gameweeks`` (one row per manager and
gameweek, already summed next to the picks without a shuffle), so only
manager-level rows cross the network when they are regrouped by display
name and club. Managers sharing both name and club merge; a null name or
club drops the row. Gaps come from ``with_gaps``, which never puts a whole
table on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from minileague.operators.ranking import table_order, with_gaps, with_rank
from minileague.plans.league import League

# Functions below accept a League or any object exposing ``manager_gameweeks``
# (and ``memberships`` for the per-league tables).

STANDINGS_COLUMNS = ["name", "club", "total", "next", "leader", "transfers", "captain", "bench", "value"]


def _sum_measures(df: DataFrame, keys: list[str], value: F.Column | None = None) -> DataFrame:
    value_expr = F.col("value") if value is None else value
    return df.groupBy(*keys).agg(
        F.sum("starter").alias("starter"),
        F.sum("captain").alias("captain"),
        F.sum("bench").alias("bench"),
        F.sum(value_expr).alias("value"),
        F.sum("transfers").alias("transfers"),
    )


def _finish(df: DataFrame, by: list[str]) -> DataFrame:
    """Net total, gaps and output types of a summed table."""
    totals = df.withColumn("total", (F.col("starter") - F.col("transfers")).cast("bigint"))
    gapped = with_gaps(totals, by=by)
    return gapped.select(
        *by,
        "name",
        "club",
        "total",
        "next",
        "leader",
        F.col("transfers").cast("bigint").alias("transfers"),
        F.col("captain").cast("bigint").alias("captain"),
        F.col("bench").cast("bigint").alias("bench"),
        F.col("value").cast("double").alias("value"),
    )


def _named(df: DataFrame) -> DataFrame:
    return df.where(F.col("name").isNotNull() & F.col("club").isNotNull())


def gameweek_standings(league: League, gw: int) -> DataFrame:
    """League table of one gameweek, best first."""
    rows = _named(league.manager_gameweeks.where(F.col("gw") == F.lit(int(gw))))
    table = _finish(_sum_measures(rows, ["name", "club"]), [])
    return (
        table.withColumn("gw", F.lit(int(gw)))
        .select("name", "club", "gw", *STANDINGS_COLUMNS[2:])
        .orderBy(*table_order())
    )


def standings_all_gameweeks(league: League, gameweeks: list[int] | None = None) -> DataFrame:
    """Every gameweek's league table, each ordered and gapped on its own.

    ``gameweeks`` restricts the result to those gameweeks.
    """
    rows = _named(league.manager_gameweeks)
    if gameweeks is not None:
        rows = rows.where(F.col("gw").isin([int(g) for g in gameweeks]))
    table = _finish(_sum_measures(rows, ["gw", "name", "club"]), ["gw"])
    return table.select("name", "club", "gw", *STANDINGS_COLUMNS[2:]).orderBy(
        "gw", *table_order()
    )


def season_standings(league: League, value_gw: int) -> DataFrame:
    """Season table over every stored gameweek; squad value at ``value_gw`` only."""
    rows = _named(league.manager_gameweeks)
    value_at = F.when(F.col("gw") == F.lit(int(value_gw)), F.col("value"))
    table = _finish(_sum_measures(rows, ["name", "club"], value_at), [])
    return table.select(*STANDINGS_COLUMNS).orderBy(*table_order())


def season_to_date_standings(league: League) -> DataFrame:
    """The season table as it stood after each gameweek g (value at g).

    Per (name, club) the per-gameweek sums (at most one row per gameweek of
    the season) are collected into a short history; each group then emits one
    row for every landed gameweek from its first one on, and running sums
    over those rows use the partitioning the collect already produced.
    """
    per_gw = _sum_measures(_named(league.manager_gameweeks), ["name", "club", "gw"])
    gameweeks = league.manager_gameweeks.agg(F.array_sort(F.collect_set("gw")).alias("gws"))
    history = per_gw.groupBy("name", "club").agg(
        F.collect_list(F.struct("gw", "starter", "captain", "bench", "value", "transfers")).alias("h")
    )
    # The season's gameweek list (at most 38 values) is a scalar subquery:
    # Spark computes it once and hands it to every task, no join needed.
    grid = history.withColumn("gws", gameweeks.scalar()).select(
        "name",
        "club",
        "h",
        F.explode(F.filter("gws", lambda g: g >= F.array_min("h.gw"))).alias("gw"),
    )
    at_gw = grid.select(
        "name", "club", "gw", F.get(F.filter("h", lambda x: x["gw"] == F.col("gw")), 0).alias("m")
    )
    upto = Window.partitionBy("name", "club").orderBy("gw").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    cumulative = at_gw.select(
        "gw",
        "name",
        "club",
        F.sum("m.starter").over(upto).alias("starter"),
        F.sum("m.captain").over(upto).alias("captain"),
        F.sum("m.bench").over(upto).alias("bench"),
        F.col("m.value").alias("value"),
        F.sum("m.transfers").over(upto).alias("transfers"),
    )
    table = _finish(cumulative, ["gw"])
    return table.select("gw", *STANDINGS_COLUMNS).orderBy("gw", *table_order())


def _league_rows(league: League) -> DataFrame:
    """Manager-gameweek rows repeated once per league the manager belongs to."""
    return _named(league.manager_gameweeks).join(league.memberships, "ent_id", "inner")


def season_standings_by_league(league: League, value_gw: int) -> DataFrame:
    """``season_standings`` computed inside every landed league at once."""
    value_at = F.when(F.col("gw") == F.lit(int(value_gw)), F.col("value"))
    table = _finish(_sum_measures(_league_rows(league), ["league_id", "name", "club"], value_at), ["league_id"])
    return table.select("league_id", *STANDINGS_COLUMNS).orderBy("league_id", *table_order())


def gameweek_standings_by_league(league: League, gw: int) -> DataFrame:
    """``gameweek_standings`` computed inside every landed league at once."""
    rows = _league_rows(league).where(F.col("gw") == F.lit(int(gw)))
    table = _finish(_sum_measures(rows, ["league_id", "name", "club"]), ["league_id"])
    return (
        table.withColumn("gw", F.lit(int(gw)))
        .select("league_id", "name", "club", "gw", *STANDINGS_COLUMNS[2:])
        .orderBy("league_id", *table_order())
    )


def manager_gameweek_history(league: League) -> DataFrame:
    """Each manager's season, gameweek by gameweek, with the overall rank.

    One row per manager and gameweek with a pick or penalty row: ``points``
    is that gameweek's net total (starters minus penalty, null when either
    is missing), ``season_total`` the net total of every gameweek up to and
    including it (starter sums minus penalty sums, as in the season table),
    and ``overall_rank`` its competition rank among all managers with a row
    in that gameweek (null for a null season total). Running sums use a
    window per manager (at most one season of rows); the rank never sorts a
    whole gameweek (see ``with_rank``).
    """
    mg = league.manager_gameweeks
    upto = Window.partitionBy("ent_id").orderBy("gw").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    history = mg.select(
        "ent_id",
        "gw",
        "name",
        "club",
        (F.col("starter") - F.col("transfers")).cast("bigint").alias("points"),
        (F.sum("starter").over(upto) - F.sum("transfers").over(upto)).cast("bigint").alias("season_total"),
    )
    ranked = with_rank(history, by=["gw"], total="season_total")
    return ranked.select(
        "ent_id", "gw", "name", "club", "points", "season_total",
        F.col("rank").cast("bigint").alias("overall_rank"),
    ).orderBy("gw", F.col("season_total").desc_nulls_last(), "ent_id")
