"""Bucketed state tables merged by micro-batches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from minileague.runtime import materialize
from minileague.sinks import TableStore

# Hash buckets of a state table; a micro-batch rewrites only the buckets its
# keys fall in. More buckets mean smaller rewrites per batch.
BUCKETS = 64


def with_bucket(df: DataFrame, key: str, buckets: int = BUCKETS) -> DataFrame:
    return df.withColumn("bucket", F.pmod(F.xxhash64(key), F.lit(int(buckets))).cast("int"))


def read_state(store: TableStore, name: str, buckets: list[int] | None = None) -> DataFrame | None:
    """A state table (all columns, ``bucket`` included), pruned to ``buckets``."""
    if not store.exists(name):
        return None
    try:
        df = store.spark.read.parquet(store.path(name))
    except AnalysisException as err:
        # Written only from empty batches so far: no data file to read a schema from.
        if "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise
    return df if buckets is None else df.where(F.col("bucket").isin(buckets))


def touched_buckets(df: DataFrame) -> list[int]:
    """Distinct buckets of a batch (at most ``BUCKETS`` values)."""
    return sorted(r["bucket"] for r in df.select("bucket").distinct().collect())


def merge_state(
    store: TableStore,
    name: str,
    batch: DataFrame,
    combine: Callable[[DataFrame], DataFrame],
) -> list[int]:
    """Rewrite the buckets touched by ``batch`` with ``combine(stored ∪ batch)``.

    ``batch`` is computed once: it may parse everything that has landed. The
    merged rows are checkpointed to the shared checkpoint folder before the
    overwrite, so the write never reads the files it replaces.
    """
    batch = materialize(batch)
    buckets = touched_buckets(batch)
    if not buckets:
        return []
    stored = read_state(store, name, buckets)
    both = batch if stored is None else stored.unionByName(batch)
    merged = combine(both).checkpoint()
    store.replace_partitions(merged, name, "bucket", buckets)
    return buckets


def replace_buckets(store: TableStore, name: str, rows: DataFrame, buckets: list[int]) -> None:
    """Recomputed rows for ``buckets`` replace what those buckets held."""
    store.replace_partitions(rows.checkpoint(), name, "bucket", buckets)


def run_to_end(stream: DataFrame, process, checkpoint: str, trigger_once: bool = True):
    """Run ``process`` over every micro-batch; with ``trigger_once`` stop when caught up."""
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    if trigger_once:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return None
    return writer.start()
