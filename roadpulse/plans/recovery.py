"""Recovery jobs: rebuild outputs from captures, replay quarantined messages, correct stored statistics."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.feeds import ALERTS, JAMS, Feed
from roadpulse.operators import captures as CP
from roadpulse.operators import counts as C
from roadpulse.operators import history as H
from roadpulse.operators import messages as M
from roadpulse.plans import oracle_sql as Q
from roadpulse.plans.captures import ALERT_RECORDS_SQL, JAM_RECORDS_SQL, captures_last_response, published_records
from roadpulse.plans.counts import JAMS_WINDOW_COUNTS_SQL, jams_window_counts
from roadpulse.plans.history import HISTORY_TABLES, STATS_DOCS_COMPACT_SQL, merge_into_history
from roadpulse.session import run_dir
from roadpulse.sources import sinks
from roadpulse.sources.batchlog import BatchLog, first_per_key, latest_per_key
from roadpulse.sources.historytable import HistoryTable
from roadpulse.sources.tables import read_table, topic


def _written(rows: DataFrame, path: str) -> DataFrame:
    """`rows` written to `path`, replacing an earlier run, and read back."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def rebuild_from_captures(last: DataFrame, feed: Feed, root: str) -> None:
    """Rebuild a feed's outputs from the last response of each visit.

    Writes `rejected` (records without an id), `raw` (the first record of each id and time), `history` (the
    last kept record of each id) and `stats` (window counts) under `root`. A rerun replaces them.
    """
    records = _written(CP.extract(last, feed), os.path.join(root, "records"))
    has_id = F.col(feed.id_column).isNotNull()
    records.where(~has_id).write.mode("overwrite").parquet(os.path.join(root, "rejected"))
    key = [feed.id_column, "timestamp"]
    kept = first_per_key(records.where(has_id), key, [*feed.columns, *CP.RECORD_ORDER], order=CP.RECORD_ORDER)
    raw = _written(kept, os.path.join(root, "raw"))
    counted = M.slow(raw) if feed.slow_only else raw
    current = latest_per_key(counted, [feed.id_column], feed.columns, order=CP.RECORD_ORDER)
    current.write.mode("overwrite").parquet(os.path.join(root, "history"))
    C.window_counts(counted, feed).write.mode("overwrite").parquet(os.path.join(root, "stats"))


def capture_backfill_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild all outputs of both feeds from stored captures, when the topics no longer hold the messages.

    Returns both histories in one layout.
    """
    root = run_dir(spark, "capture_backfill")
    last = _written(captures_last_response(spark, folder), os.path.join(root, "responses"))
    histories = []
    for feed in (JAMS, ALERTS):
        rebuild_from_captures(last, feed, os.path.join(root, feed.topic))
        rows = spark.read.schema(feed.stored_schema).parquet(os.path.join(root, feed.topic, "history"))
        histories.append(M.common_records(rows.withColumn("topic", F.lit(feed.topic)), feed, "topic"))
    return histories[0].unionByName(histories[1])


def quarantine_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined messages decoded again with a wider schema, and why those still rejected can't be kept."""
    messages = read_table(spark, folder, "quarantined_messages").dropDuplicates(M.MESSAGE_KEY)
    jams, alerts = (
        M.common_records(
            rows.withColumn("reason", M.reject_reason(F.col("parse_ok"), F.col(feed.id_column), F.col("timestamp"))),
            feed, *M.MESSAGE_KEY, "reason")
        for feed in (JAMS, ALERTS) for rows in [M.decode_either_name(messages, feed)]
    )
    return jams.unionByName(alerts)


def take_in_quarantined(spark: SparkSession, folder: str, feed: Feed, root: str) -> DataFrame:
    """Bring a feed's outputs to where they were had its readable quarantined messages been readable on arrival.

    Writes `raw`, `stats` and `quarantine` (what is still unreadable, with the reason) under `root` and loads the history
    table, which is returned. All are built from both kinds of message in order of arrival, so a recovered message
    replaces no row of a later one, and a rerun changes nothing.
    """
    key = F.col(feed.id_column)
    arrived = [*feed.columns, *M.ARRIVAL]
    found = _written(M.decode_either_name(
        read_table(spark, folder, "quarantined_messages").dropDuplicates(M.MESSAGE_KEY), feed), os.path.join(root, "decoded"))
    reason = M.reject_reason(F.col("parse_ok"), key, F.col("timestamp"))
    found.select(*M.MESSAGE_KEY, reason.alias("reason")).where("reason is not null").write.mode("overwrite").parquet(
        os.path.join(root, "quarantine"))
    both = M.decode(topic(spark, folder, feed.topic), feed).select(*arrived).unionByName(found.select(*arrived))
    raw = _written(M.dedup_first_arrival(both, feed), os.path.join(root, "raw"))
    counted = M.slow(raw) if feed.slow_only else raw
    C.window_counts(counted, feed).write.mode("overwrite").parquet(os.path.join(root, "stats"))
    table = HistoryTable(spark, f"{feed.kind}_history_{os.path.basename(os.path.dirname(root))}", os.path.join(root, "history"),
                         feed.stored_schema, feed.id_column)
    return merge_into_history(table, read_table(spark, folder, HISTORY_TABLES[feed.topic]), H.current_rows(counted, feed))


def quarantine_reingest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Take the messages that a wider schema can read out of quarantine; returns both histories in one layout."""
    root = run_dir(spark, "quarantine_reingest")
    jams, alerts = (
        M.common_records(take_in_quarantined(spark, folder, feed, os.path.join(root, feed.topic)).withColumn("topic", F.lit(feed.topic)),
                         feed, "topic")
        for feed in (JAMS, ALERTS))
    return jams.unionByName(alerts)


def missing_records(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    """Captured records, once per id and time, whose message is not in the topic although it would still be kept there."""
    key = [feed.id_column, "timestamp"]
    records = CP.extract(captures_last_response(spark, folder), feed).where(F.col(feed.id_column).isNotNull())
    once = first_per_key(records, key, [*feed.columns, *CP.RECORD_ORDER], order=CP.RECORD_ORDER)
    retained = topic(spark, folder, feed.topic)
    earliest = retained.agg(F.min("timestamp")).scalar()
    return once.where(F.col("timestamp") >= earliest).join(M.message_keys(M.decode(retained, feed), feed), key, "left_anti").select(*feed.columns)


def publish_missing(spark: SparkSession, folder: str, out: str, kafka_servers: str | None = None) -> DataFrame:
    """Publish captured records whose message never reached its topic, under `out` or to the brokers, and return them."""
    messages = [M.encode(missing_records(spark, folder, feed), feed) for feed in (JAMS, ALERTS)]
    found = _written(messages[0].unionByName(messages[1]), os.path.join(out, "missing"))
    sinks.write_topics(found, os.path.join(out, "topics"), kafka_servers)
    return published_records(found)


def publish_repair_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publish again what a failed send lost unnoticed; returns the published records."""
    return publish_missing(spark, folder, run_dir(spark, "publish_repair"))


def correct_stats(log: BatchLog, recount: DataFrame, batch_id: int, path: str) -> DataFrame:
    """Store every count that `log` lacks or has otherwise as its batch `batch_id`; other groups stay as they are.

    The corrections are listed at `path` and returned.
    """
    spark = recount.sparkSession
    stored = H.compact_stats(log.read(spark).where(F.col("batch_id") < batch_id))
    corrections = _written(H.count_corrections(stored, recount), path)
    log.write(corrections, batch_id)
    return corrections


def stats_late_correction(spark: SparkSession, folder: str) -> DataFrame:
    """Correct the live slow-jam statistics for late rows by a recount of the retained topic."""
    root = run_dir(spark, "stats_correction")
    log = BatchLog(os.path.join(root, "stats"), JAMS.stats_schema())
    documents = read_table(spark, folder, "jam_stats_docs")
    documents.hint("rebalance", "batch_id").write.partitionBy("batch_id").parquet(log.path)
    last = documents.agg(F.max("batch_id")).first()[0]
    following = 0 if last is None else last + 1
    return correct_stats(log, jams_window_counts(spark, folder), following, os.path.join(root, "corrections"))


def _record_sql(feed: Feed, *others: str) -> str:
    """Columns of one layout for both kinds of record."""
    fields = [f'"{c}"' if c in feed.columns else f'CAST(NULL AS {t}) AS "{c}"' for c, t in M.RECORD.items()]
    return ", ".join([*others, f"{feed.id_column} AS id", *fields])


def _rebuilt_history_sql(feed: Feed, records: str) -> str:
    order = 'captured_at, visit_id, "position"'
    speed = "AND speedkmh < 20 AND NOT isnan(speedkmh)" if feed.slow_only else ""
    return f"""
    SELECT {_record_sql(feed, f"'{feed.topic}' AS topic")} FROM (
      SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY {feed.id_column}, "timestamp" ORDER BY {order}) AS copy
        FROM ({records}) r WHERE {feed.id_column} IS NOT NULL) k
      WHERE copy = 1 {speed}
      QUALIFY row_number() OVER (PARTITION BY {feed.id_column}
                                 ORDER BY captured_at DESC, visit_id DESC, "position" DESC) = 1) h
    """


CAPTURE_BACKFILL_JOB_SQL = (
    f"{_rebuilt_history_sql(JAMS, JAM_RECORDS_SQL)} UNION ALL {_rebuilt_history_sql(ALERTS, ALERT_RECORDS_SQL)}"
)


def _wider_sql(feed: Feed) -> str:
    """Quarantined messages of a feed decoded under either name of each field."""
    number = Q.field_sql("txt", "$.timestamp", True)
    cols = [f"""coalesce({Q.instant_sql(Q.field_sql("txt", "$.timestamp", False))},
                CASE WHEN {number} = floor({number}) AND {number} BETWEEN -62135596800000 AND 253402300799999
                THEN to_timestamp(0) + to_microseconds(CAST({number} AS BIGINT) * 1000) END) AS "timestamp\""""]
    for f in feed.fields:
        if f.payload:
            own, other = (Q.field_sql("txt", f"$.{n}", f.dtype.typeName() == "double") for n in (f.message, f.payload))
            cols.append(f"coalesce({own}, {other}) AS {f.stored}")
    messages = Q.messages_text_sql(f"topic = '{feed.topic}'", "quarantined_messages")
    return f"""
    SELECT topic, "partition", "offset", broker_time, ok, {", ".join(cols)} FROM (SELECT DISTINCT * FROM ({messages}) t) m
    """


def _replayed_sql(feed: Feed) -> str:
    reason = f"""CASE WHEN NOT ok THEN 'unparseable' WHEN {feed.id_column} IS NULL THEN 'missing_id'
                 WHEN "timestamp" IS NULL THEN 'bad_timestamp' END AS reason"""
    return f"""SELECT {_record_sql(feed, "topic", '"partition"', '"offset"', reason)} FROM ({_wider_sql(feed)}) d"""


QUARANTINE_REPLAY_SQL = f"{_replayed_sql(JAMS)} UNION ALL {_replayed_sql(ALERTS)}"

STATS_LATE_CORRECTION_SQL = f"""
SELECT r.commune, r.country, r.idjam, s."count" AS stored_count, r."count", r.window_start, r.window_end
FROM ({JAMS_WINDOW_COUNTS_SQL}) r LEFT JOIN ({STATS_DOCS_COMPACT_SQL}) s
  ON s.window_start = r.window_start AND s.idjam = r.idjam
 AND s.commune IS NOT DISTINCT FROM r.commune AND s.country IS NOT DISTINCT FROM r.country
WHERE s."count" IS DISTINCT FROM r."count"
"""


def _reingested_sql(feed: Feed) -> str:
    """The history after recovered and retained messages were taken in together."""
    columns = f'{Q.columns_sql(feed)}, broker_time, "partition", "offset"'
    speed = "AND speedkmh < 20 AND NOT isnan(speedkmh)" if feed.slow_only else ""
    arrival = 'broker_time {0}, "partition" {0}, "offset" {0}'
    return f"""
    SELECT {_record_sql(feed, f"'{feed.topic}' AS topic")} FROM (
      WITH both_kinds AS (SELECT {columns} FROM ({Q.decoded_sql(feed)}) a UNION ALL SELECT {columns} FROM ({_wider_sql(feed)}) b),
      firsts AS (SELECT * FROM both_kinds WHERE {feed.id_column} IS NOT NULL AND "timestamp" IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY {feed.id_column}, "timestamp" ORDER BY {arrival.format("ASC")}) = 1),
      load AS (SELECT * FROM firsts WHERE true {speed}
        QUALIFY row_number() OVER (PARTITION BY {feed.id_column} ORDER BY {arrival.format("DESC")}) = 1)
      SELECT {Q.columns_sql(feed)} FROM load
      UNION ALL SELECT {Q.columns_sql(feed)} FROM {HISTORY_TABLES[feed.topic]} ANTI JOIN load USING ({feed.id_column})) h
    """


QUARANTINE_REINGEST_JOB_SQL = f"SELECT * FROM ({_reingested_sql(JAMS)}) j UNION ALL SELECT * FROM ({_reingested_sql(ALERTS)}) a"


def _missing_sql(feed: Feed, records: str) -> str:
    return f"""
    SELECT {_record_sql(feed, f"'{feed.topic}' AS topic")} FROM (
      SELECT * FROM ({records}) r WHERE {feed.id_column} IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY {feed.id_column}, "timestamp" ORDER BY captured_at, visit_id, "position") = 1) k
    ANTI JOIN ({Q.decoded_sql(feed)}) d USING ({feed.id_column}, "timestamp")
    WHERE "timestamp" >= (SELECT min("timestamp") FROM topic_messages WHERE topic = '{feed.topic}')
    """


PUBLISH_REPAIR_JOB_SQL = f"SELECT * FROM ({_missing_sql(JAMS, JAM_RECORDS_SQL)}) j UNION ALL SELECT * FROM ({_missing_sql(ALERTS, ALERT_RECORDS_SQL)}) a"
