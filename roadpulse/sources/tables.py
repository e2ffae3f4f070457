"""Batch sources: the landed traffic tables, read as Parquet with explicit columns.

Reading through `select` of named columns lets Catalyst prune the scan to those
columns (`ReadSchema`), and filters written after it are pushed into the
Parquet reader (`PushedFilters`).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLE_COLUMNS = {
    "watch_targets": ["url", "city"],
    "page_visits": ["visit_id", "target_url", "city", "started_at"],
    "captures": ["visit_id", "seq", "captured_at", "url", "body"],
    "topic_messages": ["topic", "partition", "offset", "timestamp", "value"],
    "jam_history": [
        "idjam", "commune", "country", "streetname", "streetend", "speedkmh", "length", "timestamp",
    ],
    "alert_history": ["idalert", "commune", "country", "typealert", "streetname", "timestamp"],
    "jam_history_log": [
        "batch_id", "idjam", "commune", "country", "streetname", "streetend", "speedkmh", "length", "timestamp",
    ],
    "jam_stats_docs": [
        "batch_id", "commune", "country", "idjam", "count", "window_start", "window_end",
    ],
}


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One landed table of `folder` (a directory of `<name>.parquet` tables)."""
    df = spark.read.parquet(table_path(folder, name))
    cols = TABLE_COLUMNS.get(name)
    return df.select(*cols) if cols else df


def topic_messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "topic_messages")


def topic(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Messages of one topic; the predicate reaches the Parquet scan."""
    return read_table(spark, folder, "topic_messages").where(F.col("topic") == F.lit(name))
