"""What a squad could have scored, and what became of every pick that landed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from minileague.operators.validation import drop_gameweeks, rejected_gameweeks
from minileague.plans.league import League

KEEPER, DEFENDER, FORWARD = 1, 2, 4
#: Places of a squad page that start the match.
STARTERS = 11


def best_eleven(squad: Column) -> Column:
    """The players of a legal eleven with the most points, or null if the squad has none.

    ``squad`` holds structs of ``lost`` (negated points), ``id`` and ``type``.
    An eleven has exactly one keeper, three defenders or more and one forward
    or more. So the best of these five are in, and then the best six of all
    others but keepers; among equals the smallest ids.
    """
    ordered = F.array_sort(squad)

    def best(kind: int, n: int) -> Column:
        return F.slice(F.filter(ordered, lambda player: player["type"] == kind), 1, n)

    required = F.concat(best(KEEPER, 1), best(DEFENDER, 3), best(FORWARD, 1))
    others = F.array_except(F.filter(ordered, lambda player: player["type"] != KEEPER), required)
    eleven = F.concat(required, F.slice(others, 1, STARTERS - 5))
    return F.when((F.size(required) == 5) & (F.size(eleven) == STARTERS), eleven)


def best_lineups(league: League) -> DataFrame:
    """``gw, ent_id, best, fielded, left_out, lineup`` for every manager and gameweek with a scored pick.

    ``best`` is what the best legal eleven of the squad scored, ``fielded``
    what the players picked to start did; both count a player once, whoever is
    captain. Players without a fixture have 0 points, and those missing from
    the players table can't be fielded.
    """
    pages = drop_gameweeks(league.registered_pages, rejected_gameweeks(league.pick_violations))
    points = league.attributes.select("gw", F.col("id").alias("element"), "event_points", F.lit(True).alias("scored"))
    types = league.players.select(F.col("id").alias("element"), F.col("element_type").alias("type")).dropDuplicates(["element"])
    picks = (
        pages.select("gw", "ent_id", F.inline("picks"))
        .where("element is not null")
        .join(F.broadcast(points), ["gw", "element"], "left")
        .join(F.broadcast(types), "element", "left")
    )
    player = F.struct((-F.coalesce("event_points", F.lit(0))).alias("lost"), F.col("element").alias("id"), "type")
    starter = F.col("position").between(1, STARTERS)
    squads = picks.groupBy("ent_id", "gw").agg(
        F.count("scored").alias("scored"), F.collect_set(player).alias("squad"), F.collect_set(F.when(starter, player)).alias("started")
    )

    def total(players: Column) -> Column:
        return F.aggregate(players, F.lit(0).cast("bigint"), lambda points, player: points - player["lost"])

    found = squads.where("scored > 0").select("*", best_eleven(F.filter("squad", lambda player: player["type"].isNotNull())).alias("eleven"))
    ids = F.array_sort(F.transform("eleven", lambda player: player["id"]))
    return found.select("gw", "ent_id", total(F.col("eleven")).alias("best"), total(F.col("started")).alias("fielded"), ids.alias("ids")).select(
        "gw", "ent_id", "best", "fielded", (F.col("best") - F.col("fielded")).alias("left_out"),
        F.array_join(F.col("ids").cast("array<string>"), ",").alias("lineup"),
    )


def pick_outcomes(league: League) -> DataFrame:
    """``gw, outcome, picks, managers``: how many picks of the counting pages were loaded, and why others were not.

    The first reason that applies counts. Picks are summed up for each page
    before they meet by gameweek.
    """
    managers = league.managers.select(F.col("id").alias("ent_id"), F.lit(True).alias("registered"))
    players = league.players.select(F.col("id").alias("element"), F.lit(True).alias("known")).distinct()
    attributes = league.attributes.select("gw", F.col("id").alias("element"), F.lit(True).alias("scored"))
    rejected = rejected_gameweeks(league.attribute_violations).union(rejected_gameweeks(league.pick_violations)).distinct()
    outcome = (
        F.when(F.col("registered").isNull(), "unregistered manager")
        .when(F.col("known").isNull(), "unknown player")
        .when(F.col("rejected").isNotNull(), "gameweek rejected")
        .when(F.col("scored").isNull(), "no attributes")
        .otherwise("loaded")
    )
    return (
        league.chosen_pages.join(managers, "ent_id", "left")
        .select("gw", "ent_id", "registered", F.inline("picks"))
        .join(F.broadcast(players), "element", "left")
        .join(F.broadcast(rejected.withColumn("rejected", F.lit(True))), "gw", "left")
        .join(F.broadcast(attributes), ["gw", "element"], "left")
        .groupBy("ent_id", "gw", outcome.alias("outcome"))
        .agg(F.count("*").alias("picks"))
        .groupBy("gw", "outcome")
        .agg(F.sum("picks").alias("picks"), F.count("ent_id").alias("managers"))
    )
