"""Every job equals its plain-SQL definition, run by DuckDB on the same tables."""

from __future__ import annotations

import pytest

from minileague import jobs, reference_sql
from tests.conftest import assert_same_rows, data_dir, duckdb_rows

QUERIES = sorted(
    name[: -len("_SQL")].lower()
    for name in dir(reference_sql)
    if name.endswith("_SQL") and name != "BASE_CTES"
)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", QUERIES)
def test_job_matches_reference_sql(spark, name, scale):
    folder = data_dir(scale)
    df = getattr(jobs, name)(spark, folder)
    expected = duckdb_rows(folder, getattr(reference_sql, f"{name.upper()}_SQL"))
    assert_same_rows(df.collect(), expected, df.columns)
