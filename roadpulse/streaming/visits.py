"""Live choice of each visit's last traffic response, emitting every visit once after it ends.

Captures arrive in capture-time order. A visit ends once `gap` of capture
time passes with no new capture of it (the capture clock is the greatest
capture time seen), or when the input ends (`flush`). Each batch hands the
visits still running to the next one, with their last capture time and best
traffic response so far. A capture that comes after its visit was emitted, however
late, is recognised in the log of emitted visits, which is laid out by visit id.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadpulse.feeds import CAPTURE_SCHEMA, TRAFFIC_URL_PATTERN, VISIT_GAP_SECONDS
from roadpulse.operators.captures import CAPTURE_COLUMNS
from roadpulse.sources.batchlog import BatchLog
from roadpulse.streaming.sources import run_through

OPEN_SCHEMA = T.StructType(
    [
        T.StructField("visit_id", T.LongType()),
        T.StructField("last_us", T.LongType()),
        T.StructField("best", CAPTURE_SCHEMA),
    ]
)
CLOCK_SCHEMA = T.StructType([T.StructField("batch", T.LongType()), T.StructField("clock_us", T.LongType())])
VISITS_PER_FOLDER = 10_000


class LastResponseStream:
    def __init__(self, root: str, gap_seconds: int = VISIT_GAP_SECONDS, pattern: str = TRAFFIC_URL_PATTERN):
        self.root = root
        self.gap_us = gap_seconds * 1_000_000
        self.pattern = pattern
        self.open = BatchLog(os.path.join(root, "open_visits"), OPEN_SCHEMA)
        self.clock = BatchLog(os.path.join(root, "clock"), CLOCK_SCHEMA)
        emitted = T.StructType([*CAPTURE_SCHEMA.fields, T.StructField("visits", T.LongType())])
        self.emitted = BatchLog(os.path.join(root, "emitted"), emitted, leading="visits")

    def _emit(self, visits: DataFrame, batch_id: int) -> None:
        rows = visits.where(F.col("best").isNotNull()).select("best.*")
        folder = F.floor(F.col("visit_id") / F.lit(VISITS_PER_FOLDER)).cast("long")
        self.emitted.write(rows.withColumn("visits", folder).hint("rebalance", "visits"), batch_id)

    def process(self, captures: DataFrame, batch_id: int) -> None:
        spark = captures.sparkSession
        matching = F.col("url").contains(self.pattern)
        per_visit = captures.groupBy("visit_id").agg(
            F.max(F.unix_micros("captured_at")).alias("last_us"),
            F.max_by(F.struct(*CAPTURE_COLUMNS), F.when(matching, F.col("seq"))).alias("best"),
        ).persist()
        folder = F.floor(F.col("visit_id") / F.lit(VISITS_PER_FOLDER)).cast("long")
        folders = [r["f"] for r in per_visit.select(folder.alias("f")).distinct().collect()] if batch_id else []
        gone = self.emitted.read_leading(spark, folders).where(F.col("batch_id") < batch_id).select("visit_id")
        merged = (
            self.open.read_batch(spark, batch_id - 1)
            .unionByName(per_visit.join(gone, "visit_id", "left_anti"))
            .groupBy("visit_id")
            .agg(F.max("last_us").alias("last_us"), F.max_by("best", F.col("best.seq")).alias("best"))
            .persist()
        )
        prev = self.clock.read_batch(spark, batch_id - 1).collect()
        seen = per_visit.agg(F.max("last_us").alias("m")).collect()[0]["m"]
        clock = max([v for v in [prev[0]["clock_us"] if prev else None, seen] if v is not None], default=None)
        ended = F.lit(False) if clock is None else F.col("last_us") + F.lit(self.gap_us) <= F.lit(clock)
        self._emit(merged.where(ended), batch_id)
        self.open.write(merged.where(~ended), batch_id)
        self.clock.write(spark.createDataFrame([(batch_id, clock)], CLOCK_SCHEMA), batch_id)
        merged.unpersist()
        per_visit.unpersist()

    def flush(self, spark: SparkSession) -> None:
        """The input has ended: emit every visit still open."""
        last = self.clock.read(spark).agg(F.max("batch")).collect()[0][0]
        if last is None:
            return
        self._emit(self.open.read_batch(spark, last), last + 1)
        self.open.write(spark.createDataFrame([], OPEN_SCHEMA), last + 1)

    def run_available(self, source: DataFrame) -> None:
        run_through(
            source.writeStream.foreachBatch(self.process)
            .option("checkpointLocation", os.path.join(self.root, "checkpoint"))
            .start()
        )

    def read_emitted(self, spark: SparkSession) -> DataFrame:
        return self.emitted.read(spark).select(*CAPTURE_COLUMNS)
