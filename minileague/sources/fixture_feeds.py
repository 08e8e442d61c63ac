"""Fixture list downloads: the whole season's matches as one JSON array."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from minileague import schemas
from minileague.sources.bodies import parsed_body


def read_fixtures(feeds: DataFrame) -> DataFrame:
    """Fixtures of the latest download whose body is a JSON array.

    Latest is greatest ``fetched_at``, ties broken by greatest ``feed_id``.
    Every match is kept, postponed ones (null event) included.
    """
    parsed = feeds.select(
        "feed_id",
        "fetched_at",
        parsed_body(schemas.FIXTURE_BODY).alias("fixtures"),
    ).where(F.col("fixtures").isNotNull())
    latest = parsed.agg(
        F.max_by(F.col("fixtures"), F.struct("fetched_at", "feed_id")).alias("fixtures")
    )
    return latest.select(F.inline("fixtures")).select(
        "event", "team_h", "team_a", "team_h_difficulty", "team_a_difficulty"
    )
