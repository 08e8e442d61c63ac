"""Scalar column functions; all run JVM-side inside whole-stage codegen."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A decimal number as text: optional sign, digits with an optional fraction,
# optional exponent, optional surrounding spaces. Anything else is not a number.
_DECIMAL_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def full_name(first: Column | str, last: Column | str) -> Column:
    """First and last name joined by one space; a null part is left out with its space."""
    return F.concat_ws(" ", first, last)


def metric(text: Column | str) -> Column:
    """A player metric sent as a JSON number or as quoted text, as a double.

    ``from_json`` hands numbers over as their text, so both forms arrive as a
    string here. Null, the empty string and any non-numeric text become null.
    """
    c = F.col(text) if isinstance(text, str) else text
    return F.when(c.rlike(_DECIMAL_TEXT), F.trim(c).try_cast(T.DoubleType()))


def price(now_cost: Column | str) -> Column:
    """Price in tenths to an exact one-decimal amount (``now_cost / 10``)."""
    c = F.col(now_cost) if isinstance(now_cost, str) else now_cost
    return (c.cast(T.DecimalType(7, 0)) / F.lit(10)).cast(T.DecimalType(6, 1))


def fill_zero(df: DataFrame, columns: list[str]) -> DataFrame:
    """Missing numeric values become 0 (string columns are left alone)."""
    return df.na.fill(0, subset=columns)


def weighted_points() -> Column:
    """Points as they count for the manager: multiplier times raw points."""
    return F.col("mult") * F.col("points")


def in_gameweek(gw: int | None, column: str = "gw") -> Column:
    """Keep one gameweek; ``None`` keeps the whole season. A null gw never matches."""
    return F.lit(True) if gw is None else F.col(column) == F.lit(int(gw))


def starters() -> Column:
    """Picks whose points count (captains included)."""
    return F.col("mult") > 0


def bench() -> Column:
    """Picks on the bench (multiplier 0, also after automatic substitutions)."""
    return F.col("mult") == 0


def captains() -> Column:
    """Captain picks: the multiplier is 2 or 3."""
    return F.col("mult") >= 2


def decimal_comma(c: Column | str) -> Column:
    """Render a decimal column as text with a decimal comma (``85.4`` -> ``85,4``)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.translate(col.cast(T.StringType()), ".", ",")
