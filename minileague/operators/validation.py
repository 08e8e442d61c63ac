"""Primary-key checks that reject whole gameweeks instead of writing bad rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys that occur more than once, with ``n_rows`` = their number of rows."""
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") > 1)
    )


def rejected_gameweeks(violations: DataFrame) -> DataFrame:
    """Distinct gameweeks holding at least one key violation."""
    return violations.select("gw").distinct()


def drop_gameweeks(df: DataFrame, rejected: DataFrame) -> DataFrame:
    """Remove every row of the rejected gameweeks.

    The rejected set has at most one row per gameweek of a season, so it is
    broadcast and the filter adds no shuffle. It is written as a left join
    and a null test rather than an anti join: Catalyst pushes anti joins
    below aggregates, which would give the checked rows and the kept rows
    different plans and make Spark compute their shared input twice.
    """
    flagged = rejected.select("gw", F.lit(True).alias("_rejected"))
    return (
        df.join(F.broadcast(flagged), "gw", "left")
        .where(F.col("_rejected").isNull())
        .drop("_rejected")
    )


class KeyViolationError(ValueError):
    """A batch would write a primary key twice; nothing was written."""
