"""Streaming sources of landed topic messages and captures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from roadpulse.feeds import CAPTURE_SCHEMA, TOPIC_MESSAGE_SCHEMA
from roadpulse.sources.landed import LandedRows


def kafka_messages(
    spark: SparkSession,
    servers: str,
    topics: str = "jams,alerts",
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Topic messages from the brokers, in the landed-message layout."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topics)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load().select(
        "topic", F.col("partition").cast("int"), F.col("offset").cast("bigint"), "timestamp", "value"
    )


def _landed(spark: SparkSession, schema: T.StructType, path: str, time: str, start: str, minutes: int | None,
            delay: int) -> DataFrame:
    spark.dataSource.register(LandedRows)
    options = {"path": path, "time": time, "start": start, "delay": delay, **({"minutes": minutes} if minutes else {})}
    return spark.readStream.format(LandedRows.name()).schema(schema).options(**options).load()


def landed_messages(spark: SparkSession, path: str, start: str = "earliest", minutes: int | None = None,
                    delay: int = 0) -> DataFrame:
    """Topic messages in the Parquet files at `path`, by broker minute.

    A new stream starts at `start`: earliest, latest or the minute of an ISO instant. A micro-batch holds at most
    `minutes` minutes, all there are by default. The newest `delay` minutes wait for files that are still to land.
    """
    return _landed(spark, TOPIC_MESSAGE_SCHEMA, path, "timestamp", start, minutes, delay)


def landed_captures(spark: SparkSession, path: str, start: str = "earliest", minutes: int | None = None,
                    delay: int = 0) -> DataFrame:
    """Captured responses in the Parquet files at `path`, by capture minute; options as for messages."""
    return _landed(spark, CAPTURE_SCHEMA, path, "captured_at", start, minutes, delay)


def run_through(query: StreamingQuery) -> None:
    """Let a query take in everything available, in as many micro-batches as its source makes of it, then stop it."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()
