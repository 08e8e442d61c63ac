"""League member pages: up to 50 managers of one league per page.

A page counts when its body is a JSON object with ``new_entries.results`` as
an array. A manager's club and name come from their earliest appearance:
``fetched_at``, then ``page_fetch_id``, then the position in the results
array, all ascending; later renames are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from minileague import schemas
from minileague.functions import full_name
from minileague.sources.bodies import parsed_body


def parse_league_pages(pages: DataFrame) -> DataFrame:
    """Parse member page bodies with the declared schema into ``doc``."""
    return pages.select(
        "page_fetch_id",
        "league_id",
        "page",
        "fetched_at",
        parsed_body(schemas.LEAGUE_BODY).alias("doc"),
    )


def parsable() -> Column:
    return F.col("doc.new_entries.results").isNotNull()


def league_appearances(pages: DataFrame) -> DataFrame:
    """One row per listed member of every parsable page, with its order key."""
    return (
        parse_league_pages(pages)
        .where(parsable())
        .select(
            "page_fetch_id",
            "league_id",
            "fetched_at",
            F.posexplode("doc.new_entries.results").alias("pos", "m"),
        )
        .where(F.col("m.entry").isNotNull())
        .select(
            "league_id",
            F.col("m.entry").alias("id"),
            F.col("m.entry_name").alias("club"),
            full_name(F.col("m.player_first_name"), F.col("m.player_last_name")).alias("name"),
            F.struct("fetched_at", "page_fetch_id", "pos").alias("seen"),
        )
    )


def first_appearances(pages: DataFrame) -> DataFrame:
    """Earliest appearance per manager: id, club, name and its order key ``seen``."""
    return (
        league_appearances(pages)
        .groupBy("id")
        .agg(F.min_by(F.struct("club", "name", "seen"), F.col("seen")).alias("a"))
        .select("id", "a.club", "a.name", "a.seen")
    )


def read_managers(pages: DataFrame) -> DataFrame:
    """The managers table (id, club, name) from every landed member page."""
    return first_appearances(pages).select("id", "club", "name")


def league_memberships(pages: DataFrame) -> DataFrame:
    """Distinct (league_id, ent_id) pairs of every parsable page."""
    return (
        league_appearances(pages)
        .select("league_id", F.col("id").alias("ent_id"))
        .distinct()
    )


def quarantine_league_pages(pages: DataFrame) -> DataFrame:
    """Every member page fetch whose body cannot be parsed, once."""
    return (
        parse_league_pages(pages)
        .where(~parsable())
        .select("page_fetch_id", "league_id", "page", "fetched_at")
        .dropDuplicates(["page_fetch_id"])
    )
