"""League-table ordering, gaps between places and top-k cuts.

A league table is ordered by total descending (nulls last), then name and
club ascending. ``next`` is the distance to the row above and ``leader`` the
distance to the first row. A plain window over the whole table would send
every manager to one task; instead the window runs over the *distinct*
totals of each table, which are bounded by the range of possible points, and
the result is joined back. Only the first row of a run of equal totals can
differ from the row above; the rest are 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from minileague.runtime import materialize


def table_order(total: str = "total", ties: Sequence[str] = ("name", "club")) -> list[Column]:
    """Sort expressions of a league table: total desc nulls last, then ties asc."""
    return [F.col(total).desc_nulls_last(), *[F.col(c).asc() for c in ties]]


def with_gaps(
    df: DataFrame,
    by: Sequence[str] = (),
    total: str = "total",
    ties: Sequence[str] = ("name", "club"),
) -> DataFrame:
    """Add ``next`` and ``leader`` to every table identified by the ``by`` columns.

    ``next`` is 0 for the first row, for a total equal to the one above and
    for a null total; ``leader`` is null for a null total.
    """
    by = list(by)
    # The table is read twice (distinct totals, then the join back); compute
    # it once.
    df = materialize(df)
    firsts = (
        df.where(F.col(total).isNotNull())
        .groupBy(*by, total)
        .agg(F.min(F.struct(*ties)).alias("_first"))
    )
    ordered = Window.partitionBy(*by).orderBy(F.col(total).desc())
    whole = Window.partitionBy(*by)
    steps = firsts.select(
        *by,
        total,
        "_first",
        F.lag(total).over(ordered).alias("_above"),
        F.max(total).over(whole).alias("_best"),
    )
    joined = df.join(steps, [*by, total], "left")
    is_first = F.struct(*ties) == F.col("_first")
    nxt = (
        F.when(F.col(total).isNull(), F.lit(0))
        .when(is_first, F.coalesce(F.abs(F.col("_above") - F.col(total)), F.lit(0)))
        .otherwise(F.lit(0))
    )
    return joined.withColumns(
        {"next": nxt.cast("bigint"), "leader": F.abs(F.col("_best") - F.col(total)).cast("bigint")}
    ).drop("_first", "_above", "_best")


def top_k(df: DataFrame, measure: str, key: str, k: int | None = 10) -> DataFrame:
    """Groups sorted by ``measure`` descending, ties by ``key`` ascending; first k.

    With ``k`` set this plans as a single TakeOrderedAndProject; ties at the
    cut are cut, not extended.
    """
    ordered = df.orderBy(F.col(measure).desc_nulls_last(), F.col(key).asc())
    return ordered if k is None else ordered.limit(k)


def top_k_per_group(
    df: DataFrame, group: Sequence[str], measure: str, key: str, k: int = 10
) -> DataFrame:
    """``top_k`` computed independently inside every group (e.g. per gameweek)."""
    w = Window.partitionBy(*group).orderBy(F.col(measure).desc_nulls_last(), F.col(key).asc())
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= k).drop("_rank")


def with_rank(df: DataFrame, by: Sequence[str] = (), total: str = "total") -> DataFrame:
    """Add ``rank``: 1 + the number of rows of the same table with a greater total.

    Equal totals share a rank (competition ranking); a null total gets no
    rank. As in ``with_gaps``, only the distinct totals of each table are
    ordered, with the number of rows holding each, so no task sees a whole
    table.
    """
    by = list(by)
    df = materialize(df)
    counts = (
        df.where(F.col(total).isNotNull())
        .groupBy(*by, total)
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    above = Window.partitionBy(*by).orderBy(F.col(total).desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranks = counts.select(
        *by, total, (F.coalesce(F.sum("_n").over(above), F.lit(0)) + 1).alias("rank")
    )
    return df.join(ranks, [*by, total], "left")
