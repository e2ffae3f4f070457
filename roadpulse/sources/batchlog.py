"""Tables kept as a log of write batches: `path/batch_id=N/` per write.

Writing batch N replaces that folder and nothing else, so a retried batch (a
failed task, a restarted stream) leaves the table as if it had run once. The
first write of a table is batch -1 (its starting content). Readers resolve the
log with one aggregate per key, which Spark combines map-side before the
shuffle:

- keyed tables (history): the row of the latest batch wins, whole, nulls included;
- document collections (raw documents): the first written copy of a document wins;
- statistics documents: the latest batch's version of a group wins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

INITIAL_BATCH = -1


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


class BatchLog:
    """A table stored as one folder per write batch, read with an explicit schema."""

    def __init__(self, path: str, schema: T.StructType, leading: str | None = None):
        """`leading`: a column of `schema` to lay the log out by first (`path/<leading>=v/batch_id=N/`),
        so a reader that needs a few of its values lists only those folders."""
        self.path = path
        self.schema = schema
        self.leading = leading

    def exists(self, spark: SparkSession) -> bool:
        return path_exists(spark, self.path)

    def create_if_absent(self, spark: SparkSession, initial: DataFrame | None = None) -> None:
        """Create the table with its starting rows (none when `initial` is None) unless it exists.

        It exists once its first write is complete; one that was interrupted is done again.
        """
        first = self.path if self.leading else f"{self.path}/batch_id={INITIAL_BATCH}"
        if path_exists(spark, f"{first}/_SUCCESS"):
            return
        rows = initial if initial is not None else spark.createDataFrame([], self.schema)
        self.write(rows, INITIAL_BATCH)

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Replace batch `batch_id` with `rows`."""
        out = rows.select(*self.schema.fieldNames())
        if not self.leading:
            out.write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")
            return
        # Dynamic overwrite replaces exactly the (leading value, batch) folders this batch writes.
        (
            out.withColumn("batch_id", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(self.leading, "batch_id")
            .parquet(self.path)
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """All batches, with `batch_id`; after a compaction, its snapshot plus the later batches."""
        schema = T.StructType(
            [*self.schema.fields, T.StructField("batch_id", T.LongType())]
        )
        if not self.exists(spark):
            return spark.createDataFrame([], schema)
        batches = spark.read.schema(schema).option("basePath", self.path).parquet(self.path)
        upto = self.snapshot_upto(spark)
        if upto is None:
            return batches
        snapshot = spark.read.schema(self.schema).parquet(self._snapshot_path(upto))
        return snapshot.withColumn("batch_id", F.lit(upto).cast("long")).unionByName(
            batches.where(F.col("batch_id") > upto)
        )

    def read_batch(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The rows of one batch, read straight from its folder; none before the first batch."""
        if batch_id < 0:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(f"{self.path}/batch_id={batch_id}")

    # -- compaction ------------------------------------------------------------------------
    # A snapshot folder starts with "_", so Spark's listing of the log skips it; older
    # batches stay where they are (retention is left to the operator of the store).

    def _snapshot_path(self, upto: int) -> str:
        return f"{self.path}/_snapshots/upto={upto}"

    def snapshot_upto(self, spark: SparkSession) -> int | None:
        """The last batch folded into the newest complete snapshot, if any."""
        fs, root = _fs(spark, f"{self.path}/_snapshots")
        if not fs.exists(root):
            return None
        done = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if name.startswith("upto=") and path_exists(spark, f"{self.path}/_snapshots/{name}/_SUCCESS"):
                done.append(int(name[len("upto="):]))
        return max(done) if done else None

    def compact(self, spark: SparkSession, resolve, upto: int) -> None:
        """Fold batches up to `upto` into one snapshot holding only the rows `resolve` keeps.

        `resolve` maps the log (with `batch_id`) to its current rows, e.g. latest per key.
        """
        current = resolve(self.read(spark).where(F.col("batch_id") <= upto)).select(*self.schema.fieldNames())
        w = current.write.mode("overwrite")
        if self.leading:
            w = w.partitionBy(self.leading)
        w.parquet(self._snapshot_path(upto))

    def read_leading(self, spark: SparkSession, values: Sequence) -> DataFrame:
        """The batches holding the given values of the leading column; other folders are not listed."""
        schema = T.StructType([*self.schema.fields, T.StructField("batch_id", T.LongType())])
        paths = [f"{self.path}/{self.leading}={v}" for v in values]
        paths = [p for p in paths if path_exists(spark, p)]
        batches = (
            spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
            if paths else spark.createDataFrame([], schema)
        )
        upto = self.snapshot_upto(spark)
        if upto is None:
            return batches
        snap_root = self._snapshot_path(upto)
        snap_paths = [f"{snap_root}/{self.leading}={v}" for v in values]
        snap_paths = [p for p in snap_paths if path_exists(spark, p)]
        later = batches.where(F.col("batch_id") > upto)
        if not snap_paths:
            return later
        snapshot = spark.read.schema(self.schema).option("basePath", snap_root).parquet(*snap_paths)
        return snapshot.withColumn("batch_id", F.lit(upto).cast("long")).unionByName(later)


def latest_per_key(rows: DataFrame, key: Sequence[str], columns: Sequence[str],
                   order: Sequence[str] = ("batch_id",)) -> DataFrame:
    """Per key, the whole row with the greatest `order`; null key parts form their own key."""
    rest = [c for c in columns if c not in key]
    best = F.max_by(F.struct(*rest), F.struct(*order)).alias("r")
    return rows.groupBy(*key).agg(best).select(*key, *[F.col(f"r.{c}").alias(c) for c in rest]).select(*columns)


def first_per_key(rows: DataFrame, key: Sequence[str], columns: Sequence[str],
                  order: Sequence[str] = ("batch_id",)) -> DataFrame:
    """Per key, the whole row with the least `order`."""
    rest = [c for c in columns if c not in key]
    best = F.min_by(F.struct(*rest), F.struct(*order)).alias("r")
    return rows.groupBy(*key).agg(best).select(*key, *[F.col(f"r.{c}").alias(c) for c in rest]).select(*columns)
