"""Stream queries: the stored topics are replayed in broker order through the live jobs, some days per micro-batch.

The rules of the jobs hold per broker minute, so the results are those of a stream with one micro-batch per minute.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.feeds import ALERTS, JAMS, Feed
from roadpulse.plans import oracle_sql as Q
from roadpulse.plans.captures import CAPTURES_LAST_RESPONSE_SQL
from roadpulse.plans.history import JAM_HISTORY_MERGE_SQL
from roadpulse.plans.streams import HISTORY_TABLES, cut_over, run_dedup_stream, run_feed_job, run_traffic, traffic_stats
from roadpulse.session import run_dir
from roadpulse.sources.tables import read_table, table_path, topic_messages
from roadpulse.streaming.feedjob import FeedStreamJob
from roadpulse.streaming.sources import landed_captures, landed_messages
from roadpulse.streaming.visits import LastResponseStream

REPLAY_MINUTES = 5 * 24 * 60
CUT_OVER = dt.datetime(2026, 3, 5, tzinfo=dt.timezone.utc)


def replayed(spark: SparkSession, folder: str, start: str = "earliest") -> DataFrame:
    """The stored messages of both topics as a stream."""
    return landed_messages(spark, table_path(folder, "topic_messages"), start, REPLAY_MINUTES)


def starting_histories(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {topic: read_table(spark, folder, table) for topic, table in HISTORY_TABLES.items()}


def _job(spark: SparkSession, folder: str, feed: Feed, name: str, **options) -> FeedStreamJob:
    """A feed's job after the whole replay; `options` say which outputs it writes, all by default."""
    history = starting_histories(spark, folder)[feed.topic]
    return run_feed_job(spark, feed, replayed(spark, folder), run_dir(spark, name), history, **options)


def stream_jam_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Slow jams per window, commune, country and id on the live stream, without late rows."""
    return _job(spark, folder, JAMS, "stream_jam_counts", outputs=["stats"]).read_stats(spark)


def stream_alert_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts per window, type, country and id on the live stream, without late rows."""
    return _job(spark, folder, ALERTS, "stream_alert_counts", outputs=["stats"]).read_stats(spark)


def stream_jam_area_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Slow jams per window, commune and country on the live stream."""
    job = _job(spark, folder, JAMS, "stream_jam_area", by_id=False, area=True, outputs=["stats"])
    return job.read_stats(spark, by_id=False)


def _late_rows(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    job = _job(spark, folder, feed, "stream_late", outputs=["late"])
    return job.counter.read_late(spark).withColumnRenamed("id", feed.id_column)


def stream_late_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Slow jam messages that the watermark keeps out of the live counts."""
    return _late_rows(spark, folder, JAMS)


def stream_alert_late_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Alert messages that the watermark keeps out of the live counts."""
    return _late_rows(spark, folder, ALERTS)


def stream_raw_append(spark: SparkSession, folder: str) -> DataFrame:
    """Raw jam documents, each written once however often its message arrives."""
    return _job(spark, folder, JAMS, "stream_raw", outputs=["records"]).read_raw(spark)


def stream_history_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The jam history after every micro-batch upserted its ids."""
    return _job(spark, folder, JAMS, "stream_history", outputs=["records"]).read_history(spark)


def stream_jams_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Jams once per id and event time, with state that the watermark bounds."""
    return run_dedup_stream(spark, JAMS, replayed(spark, folder), run_dir(spark, "stream_dedup")).read_emitted(spark)


def jam_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    """The jam job with all its outputs; returns the statistics."""
    return _job(spark, folder, JAMS, "jam_stream_job").read_stats(spark)


def alert_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    """The alert job with all its outputs; returns the statistics."""
    return _job(spark, folder, ALERTS, "alert_stream_job").read_stats(spark)


def traffic_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    """Both jobs on one stream; returns the statistics of both topics."""
    root = run_dir(spark, "traffic_stream_job")
    return traffic_stats(spark, run_traffic(spark, replayed(spark, folder), root, starting_histories(spark, folder)))


def stream_captures_last_response(spark: SparkSession, folder: str) -> DataFrame:
    """The last traffic response of each visit, emitted once when the visit has ended."""
    stream = LastResponseStream(run_dir(spark, "stream_last_response"))
    stream.run_available(landed_captures(spark, table_path(folder, "captures"), minutes=REPLAY_MINUTES // 2))
    stream.flush(spark)
    return stream.read_emitted(spark)


def stream_cutover_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load the retained topics up to CUT_OVER in one batch, then stream from there; returns both statistics."""
    root = run_dir(spark, "stream_cutover_job")
    source = replayed(spark, folder, CUT_OVER.isoformat())
    jobs = cut_over(spark, topic_messages(spark, folder), source, root, starting_histories(spark, folder), CUT_OVER)
    return traffic_stats(spark, jobs)


def stream_batch_counters(spark: SparkSession, folder: str) -> DataFrame:
    """What became of the messages of each topic and broker minute: rejected, not slow, late, repeated or counted."""
    jobs = run_traffic(spark, replayed(spark, folder), run_dir(spark, "stream_counters"), {}, outputs=["counters"])
    jams, alerts = (
        job.counter.read_counters(spark).select(F.lit(topic).alias("topic"), "*") for topic, job in jobs.items())
    return jams.unionByName(alerts)


_MINUTE_SQL = "epoch_us(broker_time) // 60000000"
# All that arrived before the cut-over counts as one minute.
_CUT_OVER_MINUTE_SQL = f"greatest({_MINUTE_SQL}, {int(CUT_OVER.timestamp()) // 60 - 1})"


def _stream_rows_sql(feed: Feed, slow: bool, minute: str = _MINUTE_SQL) -> str:
    """Kept messages (once each) with their broker minute and that minute's watermark."""
    speed = "AND speedkmh < 20 AND NOT isnan(speedkmh)" if slow else ""
    return f"""
    WITH kept AS (
      SELECT DISTINCT * FROM ({Q.decoded_sql(feed)}) d
      WHERE {feed.id_column} IS NOT NULL AND "timestamp" IS NOT NULL {speed}),
    mins AS (SELECT {minute} AS m, max(epoch_us("timestamp")) AS mmax FROM kept GROUP BY 1),
    wm AS (SELECT m, max(mmax) OVER (ORDER BY m ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 600000000 AS wm
           FROM mins)
    SELECT k.*, wm.wm FROM kept k JOIN wm ON wm.m = {minute}
    """


def _on_time_first_sql(feed: Feed, slow: bool, minute: str = _MINUTE_SQL) -> str:
    return f"""
    SELECT * FROM (
      SELECT *, row_number() OVER (PARTITION BY {feed.id_column}, "timestamp"
                                   ORDER BY broker_time, "partition", "offset") AS rn
      FROM ({_stream_rows_sql(feed, slow, minute)}) r WHERE wm IS NULL OR epoch_us("timestamp") > wm) x
    WHERE rn = 1
    """


def _stream_counts_sql(feed: Feed, keys: list[str], minute: str = _MINUTE_SQL) -> str:
    k = ", ".join(keys)
    return f"""
    SELECT {k}, count(*) AS "count", {Q.bucket_start_sql('"timestamp"', 300)} AS window_start,
           {Q.bucket_end_sql('"timestamp"', 300)} AS window_end
    FROM ({_on_time_first_sql(feed, feed.slow_only, minute)}) s
    GROUP BY {k}, window_start, window_end
    """


STREAM_JAM_WINDOW_COUNTS_SQL = _stream_counts_sql(JAMS, ["commune", "country", "idjam"])
STREAM_ALERT_WINDOW_COUNTS_SQL = _stream_counts_sql(ALERTS, ["typealert", "country", "idalert"])
STREAM_JAM_AREA_COUNTS_SQL = _stream_counts_sql(JAMS, ["commune", "country"])
JAM_STREAM_JOB_SQL = STREAM_JAM_WINDOW_COUNTS_SQL
ALERT_STREAM_JOB_SQL = STREAM_ALERT_WINDOW_COUNTS_SQL


def _traffic_sql(minute: str = _MINUTE_SQL) -> str:
    return f"""
    SELECT 'jams' AS topic, commune, NULL AS typealert, country, idjam AS id, "count", window_start, window_end
    FROM ({_stream_counts_sql(JAMS, ["commune", "country", "idjam"], minute)}) j
    UNION ALL
    SELECT 'alerts', NULL, typealert, country, idalert, "count", window_start, window_end
    FROM ({_stream_counts_sql(ALERTS, ["typealert", "country", "idalert"], minute)}) a
    """


TRAFFIC_STREAM_JOB_SQL = _traffic_sql()
STREAM_CUTOVER_JOB_SQL = _traffic_sql(_CUT_OVER_MINUTE_SQL)

STREAM_LATE_ROWS_SQL = f"""
SELECT topic, "partition", "offset", idjam, "timestamp", to_timestamp(0) + to_microseconds(wm) AS watermark
FROM ({_stream_rows_sql(JAMS, True)}) r WHERE epoch_us("timestamp") <= wm
"""

STREAM_ALERT_LATE_ROWS_SQL = f"""
SELECT topic, "partition", "offset", idalert, "timestamp", to_timestamp(0) + to_microseconds(wm) AS watermark
FROM ({_stream_rows_sql(ALERTS, False)}) r WHERE epoch_us("timestamp") <= wm
"""

STREAM_JAMS_DEDUP_SQL = f"SELECT {Q.columns_sql(JAMS)} FROM ({_on_time_first_sql(JAMS, False)}) d"

STREAM_RAW_APPEND_SQL = f"SELECT {Q.columns_sql(JAMS)} FROM ({Q.dedup_sql(JAMS)}) d"
STREAM_HISTORY_UPSERT_SQL = JAM_HISTORY_MERGE_SQL


def _counters_sql(feed: Feed) -> str:
    speed = "AND speedkmh < 20 AND NOT isnan(speedkmh)" if feed.slow_only else ""
    return f"""
    WITH msgs AS (
      SELECT DISTINCT *, {_MINUTE_SQL} AS m, epoch_us("timestamp") AS us,
             {feed.id_column} IS NOT NULL AND "timestamp" IS NOT NULL AS kept,
             coalesce({feed.id_column} IS NOT NULL AND "timestamp" IS NOT NULL {speed}, false) AS eligible
      FROM ({Q.decoded_sql(feed)}) d),
    wm AS (
      SELECT m, max(top) OVER (ORDER BY m ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 600000000 AS wm
      FROM (SELECT m, max(us) FILTER (eligible) AS top FROM msgs GROUP BY m) t),
    judged AS (SELECT msgs.*, wm.wm, eligible AND wm.wm IS NOT NULL AND us <= wm.wm AS late FROM msgs JOIN wm USING (m)),
    ranked AS (
      SELECT *, row_number() OVER (PARTITION BY eligible AND NOT late, {feed.id_column}, "timestamp"
                                   ORDER BY broker_time, "partition", "offset") AS rn FROM judged)
    SELECT '{feed.topic}' AS topic, to_timestamp(m * 60) AS minute, count(*) AS messages, count(*) FILTER (NOT kept) AS rejected,
           count(*) FILTER (kept AND NOT eligible) AS not_slow, count(*) FILTER (late) AS late,
           count(*) FILTER (eligible AND NOT late AND rn > 1) AS repeated,
           count(*) FILTER (eligible AND NOT late AND rn = 1) AS counted,
           to_timestamp(0) + to_microseconds(any_value(wm)) AS watermark
    FROM ranked GROUP BY m
    """


STREAM_BATCH_COUNTERS_SQL = f"SELECT * FROM ({_counters_sql(JAMS)}) j UNION ALL SELECT * FROM ({_counters_sql(ALERTS)}) a"
STREAM_CAPTURES_LAST_RESPONSE_SQL = CAPTURES_LAST_RESPONSE_SQL
