"""Where jobs keep their output when the caller names no store."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set on the context)."""
    found = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        raise RuntimeError(
            "spark.checkpoint.dir is unset: set it to a folder that every executor can reach"
        )
    return found.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``checkpoint()`` use the configured shared folder."""
    root = checkpoint_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_store_root(spark: SparkSession) -> str:
    """A fresh store folder, unique to this run, under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/minileague-store-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage before it is used several times.

    The rows are written to the checkpoint folder, so they survive the loss
    of an executor and later stages read files instead of the lineage.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
