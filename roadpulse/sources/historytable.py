"""Keyed history as a catalog table whose rows lie in hash buckets of their id.

The table is a log of loads: `batch_id` partitions, each with one file per bucket. All rows of an id share a bucket number
in every load, so Spark finds the current row of every id without a shuffle, and the rows of one id in one
bucket. Loading a batch again replaces it. The view `<name>` holds the current rows; the log behind it is `<name>_log`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadpulse.sources.batchlog import INITIAL_BATCH, latest_per_key, path_exists

BUCKETS = 16
"""Choose once per table so that a bucket of the largest load suits one task."""


class HistoryTable:
    def __init__(self, spark: SparkSession, name: str, path: str, schema: T.StructType, key: str, buckets: int = BUCKETS):
        """The table `name` with its files at `path`; created, or found again by a new session, if the catalog lacks it."""
        self.spark, self.name, self.path, self.key, self.buckets = spark, name, path, key, buckets
        self.columns = schema.fieldNames()
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        known = spark.catalog.tableExists(self.log)
        if known:
            place = spark.sql(f"DESCRIBE EXTENDED {self.log}").where("col_name = 'Location'").first()["data_type"]
            if place.split(":", 1)[-1].lstrip("/") != path.split(":", 1)[-1].lstrip("/"):
                raise ValueError(f"{self.log} exists at {place}, not at {path}")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.log} ({columns}, batch_id BIGINT) USING parquet PARTITIONED BY (batch_id) "
            f"CLUSTERED BY (`{key}`) SORTED BY (`{key}`) INTO {buckets} BUCKETS LOCATION '{path}'")
        if not known and path_exists(spark, path):
            spark.catalog.recoverPartitions(self.log)
        others = [c for c in self.columns if c != key]
        row = ", ".join(f"`{c}`" for c in others)
        fields = ", ".join(f"`{c}`" if c == key else f"r.`{c}`" for c in self.columns)
        spark.sql(
            f"CREATE VIEW IF NOT EXISTS {name} AS SELECT {fields} FROM "
            f"(SELECT `{key}`, max_by(struct({row}), batch_id) AS r FROM {self.log} GROUP BY `{key}`)")

    @property
    def log(self) -> str:
        return f"{self.name}_log"

    def start_with(self, rows: DataFrame) -> None:
        """Fill a new table with its starting rows; a table that has been filled stays as it is."""
        if not path_exists(self.spark, f"{self.path}/batch_id={INITIAL_BATCH}"):
            self.write(rows, INITIAL_BATCH)

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Replace batch `batch_id` with `rows`, one for each id: one file per bucket."""
        placed = rows.select(*self.columns).repartition(self.buckets, self.key)
        self.spark.sql(
            f"INSERT OVERWRITE TABLE {self.log} PARTITION (batch_id = {int(batch_id)}) SELECT * FROM {{rows}}", rows=placed)

    def batches(self) -> DataFrame:
        return self.spark.table(self.log)

    def current(self, upto: int | None = None) -> DataFrame:
        """The current row of every id, or those after batch `upto`; no shuffle."""
        rows = self.batches() if upto is None else self.batches().where(F.col("batch_id") <= upto)
        return latest_per_key(rows, [self.key], self.columns)
