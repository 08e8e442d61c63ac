"""Parquet tables under one root folder, with the pipeline's write modes.

* dimensions (managers, teams, positions): insert rows whose key is new;
  stored rows win, so a later rename never changes a stored name;
* players and fixtures: full replacement of rows and schema;
* facts (attributes, picks, entry_history, transfer_history, stat): one
  folder per gameweek (``gw=N``); a write validates the primary key first
  and then replaces only the gameweeks it carries, as one batch, through
  dynamic partition overwrite. A gameweek that is asked for but now has no
  rows is overwritten with an empty part, which removes its old rows.

Parquet tables have neither DELETE nor constraints, so keys are checked
before anything is written and a rejected batch leaves the table as it was.
One writer per table is assumed; a failed job is recovered by rerunning it.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from minileague import schemas
from minileague.operators.validation import KeyViolationError, key_violations


class TableStore:
    """The pipeline's stored tables under ``root`` (a local, HDFS or object-store path)."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(self.path(name))
        return p.getFileSystem(conf).exists(p)

    def read(self, name: str, columns: Sequence[str] | None = None) -> DataFrame:
        """The stored table with its declared schema (or just ``columns``); empty if never written."""
        schema = schemas.TABLES[name]
        wanted = list(columns or schema.fieldNames())
        if not self.exists(name):
            return self.spark.createDataFrame([], schema).select(*wanted)
        return self.spark.read.schema(schema).parquet(self.path(name)).select(*wanted)

    def create_tables(self, names: Iterable[str] | None = None) -> None:
        """Create every missing table empty, with its schema (partitioned by gw for facts)."""
        for name in names or schemas.TABLES:
            if not self.exists(name):
                empty = self.spark.createDataFrame([], schemas.TABLES[name])
                writer = empty.write.mode("errorifexists")
                if name in schemas.GAMEWEEK_TABLES:
                    writer = writer.partitionBy("gw")
                writer.parquet(self.path(name))

    def insert_if_absent(self, df: DataFrame, name: str, keys: Sequence[str] | None = None) -> int:
        """Append rows whose key is not stored yet; returns the number appended.

        ``df`` must already hold one row per key (the readers pick the first
        appearance), so stored rows and first appearances both win.
        """
        keys = list(keys or schemas.KEYS[name])
        self._require_unique(df, keys, name)
        new = df
        if self.exists(name):
            new = df.join(self.read(name).select(*keys), keys, "left_anti")
        new = new.select(*schemas.TABLES[name].fieldNames()).cache()
        try:
            n = new.count()
            new.write.mode("append").parquet(self.path(name))
        finally:
            new.unpersist()
        return n

    def replace_table(self, df: DataFrame, name: str) -> None:
        """Replace all rows (and the schema) of a table."""
        df.select(*schemas.TABLES[name].fieldNames()).write.mode("overwrite").parquet(self.path(name))

    def replace_gameweeks(
        self,
        df: DataFrame,
        name: str,
        gameweeks: Iterable[int] | None = None,
        validated: bool = False,
    ) -> None:
        """Validate, then replace the gameweeks present in ``df`` plus ``gameweeks``.

        Other gameweeks stay untouched. A listed gameweek without rows in
        ``df`` is emptied. ``validated`` skips the key check for plans that
        already reject repeated keys.
        """
        if not validated:
            self._require_unique(df, schemas.KEYS[name], name)
        columns = schemas.TABLES[name].fieldNames()
        self.replace_partitions(df.select(*columns), name, "gw", gameweeks)

    def replace_partitions(
        self, df: DataFrame, name: str, column: str, values: Iterable | None = None
    ) -> None:
        """Replace the ``column=value`` partitions present in ``df`` plus ``values``.

        Partitions listed in ``values`` but without rows in ``df`` are
        overwritten by an empty part; finding them collects the distinct
        listed values present in ``df``, which callers bound (gameweeks, hash
        buckets).
        """
        data = [c for c in df.columns if c != column]
        (
            df.where(F.col(column).isNotNull())
            .select(*data, column)
            # Files follow the size of a partition's data, not the number of tasks.
            .hint("rebalance", F.col(column))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(column)
            .parquet(self.path(name))
        )
        values = set(values or ())
        if not values:
            return
        present = {
            r[column]
            for r in df.where(F.col(column).isin(sorted(values))).select(column).distinct().collect()
        }
        empty = self.spark.createDataFrame([], df.select(*data).schema)
        for value in sorted(values - present):
            empty.write.mode("overwrite").parquet(f"{self.path(name)}/{column}={value}")

    def reset_table(self, name: str) -> None:
        """Empty a table, keeping its schema."""
        empty = self.spark.createDataFrame([], schemas.TABLES[name])
        writer = empty.write.mode("overwrite").option("partitionOverwriteMode", "static")
        if name in schemas.GAMEWEEK_TABLES:
            writer = writer.partitionBy("gw")
        writer.parquet(self.path(name))

    def row_counts(self, name: str, by_gameweek: bool = False) -> DataFrame:
        """Rows per table (or per table and gameweek) as stored."""
        t = self.read(name)
        if by_gameweek:
            return t.groupBy("gw").agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), "gw", "row_count"
            )
        return t.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )

    def write_report(self, df: DataFrame, name: str) -> DataFrame:
        """Replace the report ``name`` and return it as stored."""
        path = self.path(f"reports/{name}")
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def keep_rejected_keys(self, violations: DataFrame, label: str) -> tuple[int, str]:
        """Write every repeated key of a rejected load; returns how many and where they are."""
        path = self.path(f"rejected_keys/{label}")
        violations.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(violations.schema).parquet(path).count(), path

    def _require_unique(self, df: DataFrame, keys: Sequence[str], name: str) -> None:
        violations = key_violations(df, keys) if keys else None
        if violations is not None and not violations.isEmpty():
            n, path = self.keep_rejected_keys(violations, name)
            raise KeyViolationError(f"{name}: {n} keys occur more than once, nothing written; they are listed in {path}")
