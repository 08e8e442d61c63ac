"""Access to landed payload tables stored as Parquet under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from minileague import schemas


def _table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_landed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of one landed table (``entry_pages``, ``league_pages``, ...).

    The declared schema is applied, so no footer inference is needed and a
    column-pruned scan reads only what later steps use.
    """
    return spark.read.schema(schemas.LANDED[name]).parquet(_table_path(folder, name))


def stream_landed(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of one landed table.

    ``folder/name.parquet`` may be a single file or a directory that keeps
    receiving part files; both are read through a glob so that Spark lists
    new files on every trigger.
    """
    path = _table_path(folder, name)
    reader = spark.readStream.schema(schemas.LANDED[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    # A one-character class turns the path into a glob whose base is the
    # parent folder; this works for a single file and for a folder of parts.
    parent, leaf = path.rsplit("/", 1)
    return reader.option("basePath", parent).parquet(f"{parent}/{leaf[:-1]}[{leaf[-1]}]")
