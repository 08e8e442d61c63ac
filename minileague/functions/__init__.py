"""Column expressions shared by the readers, joins and reports."""

from minileague.functions.scalars import (
    bench,
    captains,
    decimal_comma,
    fill_zero,
    full_name,
    in_gameweek,
    metric,
    price,
    starters,
    weighted_points,
)

__all__ = [
    "bench",
    "captains",
    "decimal_comma",
    "fill_zero",
    "full_name",
    "in_gameweek",
    "metric",
    "price",
    "starters",
    "weighted_points",
]
