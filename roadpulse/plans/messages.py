"""Message-level queries over the landed topics: decode, quarantine, dedup, replay, encode.

Each query takes (spark, folder) where folder holds the landed tables, and
returns a DataFrame. The `*_SQL` constants restate the results for DuckDB.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from roadpulse.feeds import ALERTS, JAMS
from roadpulse.operators import messages as M
from roadpulse.plans import oracle_sql as Q
from roadpulse.session import run_dir
from roadpulse.sources import sinks
from roadpulse.sources.tables import topic, topic_messages


def decoded(spark: SparkSession, folder: str, feed) -> DataFrame:
    return M.decode(topic(spark, folder, feed.topic), feed)


def deduped(spark: SparkSession, folder: str, feed) -> DataFrame:
    """First arrival per (id, event time), arrival columns included."""
    return M.dedup_first_arrival(decoded(spark, folder, feed), feed)


def jams_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Every jams message as a typed jam row; broken messages give rows of nulls."""
    return M.feed_rows(decoded(spark, folder, JAMS), JAMS)


def alerts_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Every alerts message as a typed alert row; broken messages give rows of nulls."""
    return M.feed_rows(decoded(spark, folder, ALERTS), ALERTS)


def rejected(spark: SparkSession, folder: str) -> DataFrame:
    return M.rejects(M.decode_any(topic_messages(spark, folder)))


def messages_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine: messages that are unparseable, lack an id or lack a valid event time.

    The rejects are written to a quarantine table and read back.
    """
    path = os.path.join(run_dir(spark, "quarantine"), "rejects")
    sinks.write_quarantine(rejected(spark, folder), path)
    return sinks.read_quarantine(spark, path)


def jams_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """One jam per (idjam, timestamp), the first to arrive."""
    return M.feed_rows(deduped(spark, folder, JAMS), JAMS)


def alerts_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """One alert per (idalert, timestamp), the first to arrive."""
    return M.feed_rows(deduped(spark, folder, ALERTS), ALERTS)


def slow_jams(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated slow jams with arrival columns."""
    return M.slow(deduped(spark, folder, JAMS))


def jams_slow(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated jams strictly slower than 20 km/h."""
    return M.feed_rows(slow_jams(spark, folder), JAMS)


def topic_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Both topics from the earliest offset, one row per message, value as text."""
    return M.replay(topic_messages(spark, folder))


def messages_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated jams and alerts re-published as keyless JSON messages, one output per topic."""
    encoded = M.encode(M.feed_rows(deduped(spark, folder, JAMS), JAMS), JAMS).unionByName(
        M.encode(M.feed_rows(deduped(spark, folder, ALERTS), ALERTS), ALERTS)
    )
    path = os.path.join(run_dir(spark, "publish"), "topics")
    sinks.write_topics(encoded, path)
    return sinks.read_topics(spark, path)


def jams_surrogate_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Every decoded jam with a fresh random UUID in place of its id, landed so ids stay fixed."""
    rows = M.with_surrogate_ids(jams_decode(spark, folder), JAMS)
    path = os.path.join(run_dir(spark, "surrogate"), "jams")
    rows.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


JAMS_DECODE_SQL = f"SELECT {Q.columns_sql(JAMS)} FROM ({Q.decoded_sql(JAMS)}) d"
ALERTS_DECODE_SQL = f"SELECT {Q.columns_sql(ALERTS)} FROM ({Q.decoded_sql(ALERTS)}) d"

_ANY_DECODED_SQL = f"""
SELECT topic, "partition", "offset", broker_time, ok,
       CASE WHEN NOT ok THEN NULL
            WHEN topic = 'jams' THEN json_extract_string(txt, '$.idJam')
            ELSE json_extract_string(txt, '$.idAlert') END AS id,
       {Q.instant_sql(Q.field_sql('txt', '$.timestamp', False))} AS event_time
FROM ({Q.messages_text_sql("topic IN ('jams', 'alerts')")}) m
"""

MESSAGES_REJECTS_SQL = f"""
SELECT DISTINCT topic, "partition", "offset",
       CASE WHEN NOT ok THEN 'unparseable' WHEN id IS NULL THEN 'missing_id'
            ELSE 'bad_timestamp' END AS reason
FROM ({_ANY_DECODED_SQL}) d
WHERE NOT ok OR id IS NULL OR event_time IS NULL
"""

JAMS_DEDUP_SQL = f"SELECT {Q.columns_sql(JAMS)} FROM ({Q.dedup_sql(JAMS)}) d"
ALERTS_DEDUP_SQL = f"SELECT {Q.columns_sql(ALERTS)} FROM ({Q.dedup_sql(ALERTS)}) d"
JAMS_SLOW_SQL = f"SELECT {Q.columns_sql(JAMS)} FROM ({Q.slow_sql(JAMS)}) d"

TOPIC_REPLAY_SQL = """
SELECT DISTINCT topic, "partition", "offset", "timestamp" AS broker_time, decode(value) AS value
FROM topic_messages
"""
