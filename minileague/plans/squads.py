"""What squads tell when they are set side by side: transfers, and who owns whom."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from minileague.operators.validation import drop_gameweeks, rejected_gameweeks
from minileague.plans.league import League, pick_candidates

#: The chip whose squad lasts a single gameweek.
FREE_HIT = "freehit"


def _listed(players: Column) -> Column:
    return F.array_join(F.array_sort(players).cast("array<string>"), ",")


def squad_transfers(league: League) -> DataFrame:
    """The transfers table: players brought in and let go per manager (``id``) and gameweek.

    A squad is compared with that of the gameweek before, or the one before
    that if a free hit was played there, and so on. Without an unbroken row of
    gameweeks back to such a squad there is no transfer row. The window of a
    manager holds one row for each gameweek of a season.
    """
    squad = F.array_distinct(F.filter(F.col("picks.element"), lambda player: player.isNotNull()))
    season = Window.partitionBy("ent_id").orderBy("gw")
    pages = league.registered_pages.select("gw", "ent_id", "active_chip", squad.alias("squad"), F.row_number().over(season).alias("place"))
    lasting = F.when(~F.col("active_chip").eqNullSafe(FREE_HIT), F.struct("gw", "place", "squad"))
    earlier = season.rowsBetween(Window.unboundedPreceding, -1)
    based = pages.select("*", F.last(lasting, ignorenulls=True).over(earlier).alias("base"))
    return based.where(F.col("gw") - F.col("base.gw") == F.col("place") - F.col("base.place")).select(
        "gw",
        F.col("ent_id").alias("id"),
        _listed(F.array_except("squad", "base.squad")).alias("transfers_in"),
        _listed(F.array_except("base.squad", "squad")).alias("transfers_out"),
    )


def player_ownership(league: League) -> DataFrame:
    """For each league and gameweek, how many of its managers own, start and captain each player.

    ``effective_ownership`` adds up the players' multipliers and divides by the
    league's managers with a scored pick in that gameweek, so it can exceed 1.

    Leagues join whole squad pages, and counting starts before anything moves:
    a league of millions reaches the shuffle as one row for each player,
    gameweek and task.
    """
    leagues = league.memberships.groupBy("ent_id").agg(F.collect_set("league_id").alias("leagues"))
    picks = pick_candidates(league.registered_pages.join(leagues, "ent_id"), league.attributes, keep=("leagues",))
    squads = (
        drop_gameweeks(picks, rejected_gameweeks(league.pick_violations))
        .groupBy("ent_id", "gw")
        .agg(F.first("leagues").alias("leagues"), F.collect_list(F.struct("el_id", "mult")).alias("squad"))
    )
    # An entry without a player stands for the manager.
    manager = F.array(F.struct(F.lit(None).cast("bigint").alias("el_id"), F.lit(None).cast("int").alias("mult")))
    members = squads.select("gw", "squad", F.explode("leagues").alias("league_id"))
    counts = (
        members.select("league_id", "gw", F.inline(F.concat(manager, "squad")))
        .groupBy("league_id", "gw", "el_id")
        .agg(
            F.count("*").alias("owners"),
            F.count_if(F.col("mult") > 0).alias("starters"),
            F.count_if(F.col("mult") >= 2).alias("captains"),
            F.sum("mult").alias("multipliers"),
        )
    )
    # One row for each player of the game, at most.
    together = Window.partitionBy("league_id", "gw")
    managers = F.max(F.when(F.col("el_id").isNull(), F.col("owners"))).over(together)
    names = F.broadcast(league.players.select(F.col("id").alias("el_id"), "web_name"))
    return (
        counts.withColumn("managers", managers)
        .where("el_id is not null")
        .join(names, "el_id", "left")
        .select(
            "league_id", "gw", "el_id", "web_name", "managers", "owners", "starters", "captains",
            (F.col("multipliers") / F.col("managers")).alias("effective_ownership"),
        )
    )
