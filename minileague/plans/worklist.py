"""Work lists for the crawler: squad pages still to fetch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from minileague.plans.league import League


def missing_entry_fetches(league: League) -> DataFrame:
    """Registered (ent_id, gw) pairs with no usable squad page.

    For a manager with usable pages the range runs from their first usable
    gameweek to the season's last landed master document gameweek; without
    any, from gameweek 1. A manager's usable gameweeks form a set of at most
    one season's length, so it is collected per manager and the range is
    filtered against it without a second join.
    """
    last = league.bootstrap_snapshots.agg(F.max("gw")).scalar()
    usable = league.chosen_pages.groupBy("ent_id").agg(
        F.min("gw").alias("first_gw"), F.collect_set("gw").alias("have")
    )
    managers = league.managers.select(F.col("id").alias("ent_id"))
    per_manager = managers.join(usable, "ent_id", "left").withColumn("last_gw", last)
    wanted = per_manager.withColumn("start", F.coalesce("first_gw", F.lit(1))).select(
        "ent_id",
        "have",
        F.explode(
            F.sequence(F.col("start"), F.greatest(F.col("start"), F.col("last_gw")))
        ).alias("gw"),
    ).where(F.col("gw") <= F.col("last_gw"))
    return wanted.where(
        F.col("have").isNull() | ~F.array_contains("have", F.col("gw"))
    ).select("ent_id", F.col("gw").cast("int").alias("gw"))
