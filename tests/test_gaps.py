"""``with_gaps`` equals the plain whole-table window it replaces."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from minileague.operators.ranking import with_gaps

rows = st.lists(
    st.tuples(
        st.sampled_from(["A", "B"]),
        st.text(alphabet="abcé ", min_size=1, max_size=3),
        st.sampled_from(["Reds", "Blues", "reds"]),
        st.one_of(st.none(), st.integers(min_value=-5, max_value=5)),
    ),
    max_size=25,
    unique_by=lambda r: (r[0], r[1], r[2]),
)


def brute_force(df):
    w = Window.partitionBy("league").orderBy(F.col("total").desc_nulls_last(), "name", "club")
    return df.select(
        "league",
        "name",
        "club",
        "total",
        F.coalesce(F.abs(F.col("total") - F.lag("total").over(w)), F.lit(0)).cast("bigint").alias("next"),
        F.abs(F.col("total") - F.first("total").over(w)).cast("bigint").alias("leader"),
    )


@settings(max_examples=25, deadline=None)
@given(rows)
def test_gaps_match_window(spark, data):
    df = spark.createDataFrame(data, "league string, name string, club string, total bigint")
    got = sorted(map(tuple, with_gaps(df, by=["league"]).select("league", "name", "club", "total", "next", "leader").collect()), key=repr)
    want = sorted(map(tuple, brute_force(df).collect()), key=repr)
    assert got == want


@settings(max_examples=20, deadline=None)
@given(rows)
def test_rank_matches_window(spark, data):
    from minileague.operators.ranking import with_rank

    df = spark.createDataFrame(data, "league string, name string, club string, total bigint")
    w = Window.partitionBy("league").orderBy(F.col("total").desc_nulls_last())
    want = df.select(
        "league", "name", "club", "total",
        F.when(F.col("total").isNotNull(), F.rank().over(w)).cast("bigint").alias("rank"),
    )
    got = with_rank(df, by=["league"]).select(
        "league", "name", "club", "total", F.col("rank").cast("bigint")
    )
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)
