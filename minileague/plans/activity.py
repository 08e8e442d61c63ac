"""What managers did between rounds, and the points it brought: transfers, chips and substitutions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from minileague.plans.league import League

_WHO = ["gw", "ent_id", "name", "club"]
#: Places of a squad page from which a player starts on the bench.
BENCH_FROM = 12


def transfer_activity(league: League) -> DataFrame:
    """Transfers made and points paid for them, per registered manager and gameweek."""
    return league.registered_pages.select(*_WHO, "transfers", "cost")


def chip_usage(league: League) -> DataFrame:
    """The chip played by each manager in each gameweek, with the points it added.

    A bench boost adds the points of the bench, a triple captain the captain's
    points once more. Other chips add none of their own, and missing picks
    leave the points null.
    """
    pages = league.registered_pages.where("active_chip is not null")
    places = pages.select("gw", "ent_id", "active_chip", F.inline("picks")).select(
        "gw", "ent_id", "active_chip", F.col("element").alias("el_id"), "position"
    )
    counted = ((F.col("active_chip") == "boost") & (F.col("position") >= BENCH_FROM)) | ((F.col("active_chip") == "triple") & (F.col("mult") == 3))
    added = places.join(league.picks, ["gw", "ent_id", "el_id"]).where(counted).groupBy("gw", "ent_id").agg(F.sum("points").cast("bigint").alias("points"))
    return pages.select(*_WHO, F.col("active_chip").alias("chip")).join(added, ["gw", "ent_id"], "left").select(*_WHO, "chip", "points")


def automatic_sub_points(league: League) -> DataFrame:
    """Points gained by automatic substitutions: those of the players brought on less those taken off.

    A replaced player without a fixture counts 0; if a player brought on has
    no scored pick, the gain is unknown and null.
    """
    pages = league.registered_pages
    points = league.picks.select("gw", "ent_id", "el_id", "points")
    moves = pages.select("gw", "ent_id", F.inline("substitutions"))
    scored = moves.join(points.toDF("gw", "ent_id", "element_in", "on"), ["gw", "ent_id", "element_in"], "left").join(
        points.toDF("gw", "ent_id", "element_out", "off"), ["gw", "ent_id", "element_out"], "left"
    )
    gain = F.when(F.count("on") == F.count("*"), F.sum(F.col("on") - F.coalesce("off", F.lit(0)))).cast("bigint")
    gains = scored.groupBy("gw", "ent_id").agg(F.count("*").alias("subs"), gain.alias("gained"))
    return pages.select(*_WHO).join(gains, ["gw", "ent_id"], "left").select(
        *_WHO, F.coalesce("subs", F.lit(0)).alias("subs"), F.when(F.col("subs").isNull(), F.lit(0)).otherwise(F.col("gained")).cast("bigint").alias("gained")
    )
