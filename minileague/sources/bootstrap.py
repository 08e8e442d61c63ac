"""The game's master document: teams, positions, players and their stats.

The table is small and fixed in size (one row per download, about fifty a
season), so choosing a download is a plain aggregate over it. A download
counts when its body is valid JSON.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from minileague import schemas
from minileague.functions import metric
from minileague.sources.bodies import parsed_body


def parse_bootstrap(snapshots: DataFrame) -> DataFrame:
    """Valid downloads with their body parsed into ``doc``.

    Already parsed input (with a ``doc`` column) is returned as it is, so
    callers may parse once and derive every table from the result.
    """
    if "doc" in snapshots.columns:
        return snapshots
    parsed = snapshots.select("snapshot_id", "gw", "fetched_at", parsed_body(schemas.BOOTSTRAP_BODY).alias("doc"))
    return parsed.where(F.col("doc").isNotNull())


def _first_named(snapshots: DataFrame, array: str, name_field: str) -> DataFrame:
    """Per id, the name from the earliest download listing it."""
    return (
        parse_bootstrap(snapshots)
        .select("fetched_at", "snapshot_id", F.posexplode(f"doc.{array}").alias("pos", "e"))
        .where(F.col("e.id").isNotNull())
        .groupBy(F.col("e.id").alias("id"))
        .agg(
            F.min_by(
                F.col(f"e.{name_field}"), F.struct("fetched_at", "snapshot_id", "pos")
            ).alias("name")
        )
    )


def read_teams(snapshots: DataFrame) -> DataFrame:
    """Teams (id, name); a renamed team keeps the first name seen."""
    return _first_named(snapshots, "teams", "name")


def read_positions(snapshots: DataFrame) -> DataFrame:
    """Positions (id, name = singular_name); the first name seen is kept."""
    return _first_named(snapshots, "element_types", "singular_name")


def read_players(snapshots: DataFrame) -> DataFrame:
    """Players (id, web_name, team, element_type) of the latest download."""
    latest = parse_bootstrap(snapshots).agg(
        F.max_by(F.col("doc.elements"), F.struct("fetched_at", "snapshot_id")).alias("elements")
    )
    return latest.select(F.inline("elements")).select("id", "web_name", "team", "element_type")


def read_player_stats(snapshots: DataFrame) -> DataFrame:
    """Per gameweek, the stats of that gameweek's latest download.

    Metrics arrive as numbers or quoted text and become doubles; null, empty
    or non-numeric text becomes null.
    """
    latest = (
        parse_bootstrap(snapshots)
        .groupBy("gw")
        .agg(F.max_by(F.col("doc.elements"), F.struct("fetched_at", "snapshot_id")).alias("elements"))
    )
    return latest.select("gw", F.inline("elements")).select(
        "gw",
        "id",
        "event_points",
        metric("ict_index").alias("ict_index"),
        metric("form").alias("form"),
        "now_cost",
        metric("ep_next").alias("ep_next"),
    )
