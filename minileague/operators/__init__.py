"""Reusable DataFrame operators: joins, validation, ranking and aggregation."""
