"""Which rows differ between two versions of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def changed_rows(before: DataFrame, after: DataFrame, by: str = "gw") -> DataFrame:
    """``by, rows_added, rows_removed`` for each value of ``by`` whose rows differ.

    A row with any changed value counts as removed and as added; nulls are
    equal. Both tables need the same columns.
    """
    both = before.withColumn("_side", F.lit(-1)).unionByName(after.withColumn("_side", F.lit(1)))
    surplus = both.groupBy(*before.columns).agg(F.sum("_side").alias("_surplus")).where("_surplus != 0")
    return surplus.groupBy(by).agg(
        F.sum(F.greatest("_surplus", F.lit(0))).alias("rows_added"),
        F.sum(F.greatest(-F.col("_surplus"), F.lit(0))).alias("rows_removed"),
    )
