"""Prices of players over time, each with the period in which it was in force."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from minileague.functions import price
from minileague.plans.forecast import deadlines
from minileague.plans.league import League


def price_history(league: League) -> DataFrame:
    """``id, price, valid_from, valid_to, first_gw, last_gw`` for each unbroken run of downloads with one price.

    A period ends with the next download that has another price or none;
    ``valid_to`` is null for the price still in force. ``first_gw`` and
    ``last_gw`` are the gameweeks whose deadlines it covers. The downloads are
    numbered in one window of some hundred rows, without their contents.
    """
    docs = league.bootstrap_docs.where("fetched_at is not null")
    downloads = docs.groupBy("fetched_at").agg(F.max("snapshot_id").alias("snapshot_id"))
    in_order = Window.orderBy("fetched_at")
    numbered = downloads.select("*", F.row_number().over(in_order).alias("place"), F.lead("fetched_at").over(in_order).alias("next_at"))
    listed = (
        docs.select("fetched_at", "snapshot_id", F.posexplode("doc.elements").alias("at", "player"))
        .where("player.id is not null")
        .groupBy("fetched_at", "snapshot_id", F.col("player.id").alias("id"))
        .agg(F.max_by("player.now_cost", "at").alias("now_cost"))
        .where("now_cost is not null")
    )
    same_price = Window.partitionBy("id", "now_cost").orderBy("place")
    runs = (
        listed.join(F.broadcast(numbered), ["fetched_at", "snapshot_id"])
        .withColumn("run", F.col("place") - F.row_number().over(same_price))
        .groupBy("id", "now_cost", "run")
        .agg(F.min("fetched_at").alias("valid_from"), F.max_by("next_at", "place").alias("valid_to"))
    )
    times = deadlines(league).agg(F.collect_list(F.struct("gw", "deadline")).alias("times")).scalar()
    covered = F.filter(
        "times", lambda time: (time["deadline"] >= F.col("valid_from")) & (F.col("valid_to").isNull() | (time["deadline"] < F.col("valid_to")))
    )
    gameweeks = runs.withColumn("times", times).withColumn("gameweeks", F.transform(covered, lambda time: time["gw"]))
    return gameweeks.select(
        "id", price("now_cost").alias("price"), "valid_from", "valid_to",
        F.array_min("gameweeks").alias("first_gw"), F.array_max("gameweeks").alias("last_gw"),
    )
