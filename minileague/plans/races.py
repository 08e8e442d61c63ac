"""How the table of each league developed from round to round."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from minileague.operators.ranking import with_rank
from minileague.plans.league import League
from minileague.runtime import materialize

#: Percentiles that show what it takes to stand where in a league.
LEVELS = (10, 25, 50, 75, 90, 99)


def league_rounds(league: League) -> DataFrame:
    """``league_id, gw, ent_id, points``: season points of each member after every round of a league.

    A round is a gameweek in which any member has a score, which is the points
    of the starters less the transfer penalty. Members without a score in a
    round keep their points; they appear from their first score on. Managers
    meet their leagues as one row each, whose season is unfolded afterwards.
    """
    upto = Window.partitionBy("ent_id").orderBy("gw")
    scores = league.manager_gameweeks.select("ent_id", "gw", (F.col("starter") - F.col("transfers")).alias("score")).where("score is not null")
    totals = scores.select("ent_id", F.struct("gw", F.sum("score").over(upto).cast("bigint").alias("points")).alias("total"))
    seasons = totals.groupBy("ent_id").agg(F.array_sort(F.collect_list("total")).alias("totals"))
    members = materialize(seasons.join(league.memberships, "ent_id"))
    rounds = members.select("league_id", F.explode("totals.gw").alias("gw")).groupBy("league_id").agg(F.collect_set("gw").alias("rounds"))
    each = members.join(rounds, "league_id").select("league_id", "ent_id", "totals", F.explode("rounds").alias("gw"))
    so_far = F.filter("totals", lambda total: total["gw"] <= F.col("gw"))
    return each.select("league_id", "gw", "ent_id", F.try_element_at(so_far, F.lit(-1))["points"].alias("points")).where("points is not null")


def _runs(table: Column) -> Column:
    """Follow one member through ``table``, the ranks after each round in order."""
    start = F.struct(*[F.lit(0).alias(n) for n in ("rank", "rounds_top", "top", "since", "longest_top", "top_from", "climb", "longest_climb")])

    def after(state: Column, row: Column) -> Column:
        leads = row["rank"] == 1
        top = F.when(leads, state["top"] + 1).otherwise(0)
        since = F.when(state["top"] > 0, state["since"]).otherwise(row["gw"])
        climb = F.when(row["rank"] < state["rank"], state["climb"] + 1).otherwise(0)
        return F.struct(
            row["rank"].alias("rank"),
            (state["rounds_top"] + leads.cast("int")).alias("rounds_top"),
            top.alias("top"),
            since.alias("since"),
            F.greatest(state["longest_top"], top).alias("longest_top"),
            F.when(top > state["longest_top"], since).otherwise(state["top_from"]).alias("top_from"),
            climb.alias("climb"),
            F.greatest(state["longest_climb"], climb).alias("longest_climb"),
        )

    return F.aggregate(table, start, after)


def rank_runs(league: League) -> DataFrame:
    """How long each manager led each league, and the longest unbroken climb in its table.

    ``top_from`` is the round in which the longest lead began, the earliest of
    equals, and null for managers who never led.
    """
    ranked = with_rank(league_rounds(league), by=["league_id", "gw"], total="points")
    tables = ranked.groupBy("league_id", "ent_id").agg(F.array_sort(F.collect_list(F.struct("gw", F.col("rank").cast("int").alias("rank")))).alias("table"))
    return tables.select("league_id", "ent_id", _runs(F.col("table")).alias("found")).select(
        "league_id", "ent_id", "found.rounds_top", "found.longest_top",
        F.when(F.col("found.longest_top") > 0, F.col("found.top_from")).alias("top_from"), "found.longest_climb",
    )


def points_percentiles(league: League, levels: Sequence[int] = LEVELS) -> DataFrame:
    """``league_id, gw, level, members, points``: the least points with which at least ``level`` % of a league stand no higher.

    Exact at any league size: members are counted by their points before they
    meet, and a league has at most a few thousand different totals.
    """
    counts = league_rounds(league).groupBy("league_id", "gw", "points").agg(F.count("*").alias("n"))
    table = Window.partitionBy("league_id", "gw")
    upto = table.orderBy("points").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    shares = counts.select("league_id", "gw", "points", F.sum("n").over(upto).alias("upto"), F.sum("n").over(table).alias("members"))
    reached = [
        F.struct(F.lit(level).alias("level"), F.min(F.when(F.col("upto") * 100 >= F.col("members") * level, F.col("points"))).alias("points"))
        for level in levels
    ]
    found = shares.groupBy("league_id", "gw").agg(F.first("members").alias("members"), F.array(*reached).alias("found"))
    return found.select("league_id", "gw", "members", F.inline("found")).select("league_id", "gw", "level", "members", "points")
