"""Keyed history tables, raw document collections and statistics compaction."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadpulse.feeds import ALERTS, JAMS, Feed
from roadpulse.operators import history as H
from roadpulse.operators import messages as M
from roadpulse.plans import oracle_sql as Q
from roadpulse.plans.messages import deduped, slow_jams
from roadpulse.session import run_dir
from roadpulse.sources.batchlog import BatchLog, first_per_key, latest_per_key
from roadpulse.sources.historytable import HistoryTable
from roadpulse.sources.tables import read_table

HISTORY_TABLES = {JAMS.topic: "jam_history", ALERTS.topic: "alert_history"}


def history_log(path: str, feed: Feed) -> BatchLog:
    """The keyed history table of a feed at `path` (latest batch wins per id)."""
    return BatchLog(path, feed.stored_schema)


def read_history(spark: SparkSession, log: BatchLog, feed: Feed) -> DataFrame:
    return latest_per_key(log.read(spark), [feed.id_column], feed.columns)


def document_log(path: str, feed: Feed) -> BatchLog:
    """A raw document collection of a feed at `path`, documents carrying their arrival."""
    schema = T.StructType(
        [
            *feed.stored_schema.fields,
            T.StructField("broker_time", T.TimestampType()),
            T.StructField("partition", T.IntegerType()),
            T.StructField("offset", T.LongType()),
        ]
    )
    return BatchLog(path, schema)


def read_documents(spark: SparkSession, log: BatchLog, feed: Feed) -> DataFrame:
    """One document per (id, event time): the first written, so a rewritten batch adds nothing."""
    return first_per_key(
        log.read(spark), [feed.id_column, "timestamp"], feed.columns, order=["batch_id", *M.ARRIVAL]
    )


def history_load(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    """Rows this load writes to the history: the last-written row per id."""
    rows = slow_jams(spark, folder) if feed.slow_only else deduped(spark, folder, feed)
    return H.current_rows(rows, feed)


def jam_history_current(spark: SparkSession, folder: str) -> DataFrame:
    """One current row per jam id from the topic alone: the last slow observation written."""
    return history_load(spark, folder, JAMS)


def alert_history_current(spark: SparkSession, folder: str) -> DataFrame:
    """One current row per alert id from the topic alone: the last observation written."""
    return history_load(spark, folder, ALERTS)


def merge_into_history(table: HistoryTable, stored: DataFrame, load: DataFrame, batch_id: int = 0) -> DataFrame:
    """Fill a new history table from the stored one, upsert this load, and read the table back."""
    table.start_with(stored)
    table.write(load, batch_id)
    return table.current()


def _merge(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    path = run_dir(spark, f"{feed.kind}_history")
    table = HistoryTable(spark, f"{feed.kind}_history_{os.path.basename(path)}", path, feed.stored_schema, feed.id_column)
    return merge_into_history(table, read_table(spark, folder, HISTORY_TABLES[feed.topic]), history_load(spark, folder, feed))


def jam_history_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert this load's slow jams into the jam history table and read it back in full."""
    return _merge(spark, folder, JAMS)


def alert_history_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert this load's alerts into the alert history table and read it back in full."""
    return _merge(spark, folder, ALERTS)


def jam_history_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The keyed jam history table in full."""
    return read_table(spark, folder, "jam_history")


def alert_history_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The keyed alert history table in full."""
    return read_table(spark, folder, "alert_history")


def history_changes(spark: SparkSession, folder: str) -> DataFrame:
    """What this load does to the jam history: ids inserted, updated or rewritten unchanged."""
    return H.changes(read_table(spark, folder, "jam_history"), history_load(spark, folder, JAMS), JAMS)


def history_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every row of the jam history, to read or restore the table as of any batch."""
    return H.versions(read_table(spark, folder, "jam_history_log"), JAMS)


def write_documents(spark: SparkSession, folder: str, feed: Feed, path: str, batch_id: int = 0) -> DataFrame:
    log = document_log(path, feed)
    log.write(deduped(spark, folder, feed), batch_id)
    return read_documents(spark, log, feed)


def _documents(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    """One batch into a new collection; its rows are distinct already, so they are read as written."""
    log = document_log(os.path.join(run_dir(spark, f"{feed.kind}_raw"), "documents"), feed)
    log.write(deduped(spark, folder, feed), 0)
    return log.read_batch(spark, 0).select(*feed.columns)


def jams_raw_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The raw jam collection after this load: every kept jam once, any speed, late ones too."""
    return _documents(spark, folder, JAMS)


def alerts_raw_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The raw alert collection after this load: every kept alert once."""
    return _documents(spark, folder, ALERTS)


def stats_docs_compact(spark: SparkSession, folder: str) -> DataFrame:
    """Appended window-count documents compacted to the latest batch's version per group."""
    compacted = H.compact_stats(read_table(spark, folder, "jam_stats_docs"))
    path = os.path.join(run_dir(spark, "stats_compact"), "jams_stats")
    compacted.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def history_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """The jam history after its logged batches were folded into one snapshot of current rows.

    The snapshot counts only once it is complete, so an interrupted rewrite loses nothing, and batches
    written later still replace its rows.
    """
    log = history_log(os.path.join(run_dir(spark, "history_compaction"), "table"), JAMS)
    writes = read_table(spark, folder, "jam_history_log")
    writes.hint("rebalance", "batch_id").write.partitionBy("batch_id").parquet(log.path)
    last = writes.agg(F.max("batch_id")).first()[0]
    if last is not None:
        log.compact(spark, lambda rows: latest_per_key(rows, ["idjam"], JAMS.columns), last)
    return read_history(spark, log, JAMS)


def _current_sql(feed: Feed, src: str) -> str:
    return f"""
    SELECT {Q.columns_sql(feed)} FROM (
      SELECT *, row_number() OVER (PARTITION BY {feed.id_column}
                                   ORDER BY broker_time DESC, "partition" DESC, "offset" DESC) AS rn
      FROM ({src}) s) x
    WHERE rn = 1
    """


JAM_HISTORY_CURRENT_SQL = _current_sql(JAMS, Q.slow_sql(JAMS))
ALERT_HISTORY_CURRENT_SQL = _current_sql(ALERTS, Q.dedup_sql(ALERTS))


def _merge_sql(feed: Feed, table: str, current: str) -> str:
    return f"""
    SELECT {Q.columns_sql(feed)} FROM {table} h
    WHERE NOT EXISTS (SELECT 1 FROM ({current}) c WHERE c.{feed.id_column} = h.{feed.id_column})
    UNION ALL
    SELECT {Q.columns_sql(feed)} FROM ({current}) c
    """


JAM_HISTORY_MERGE_SQL = _merge_sql(JAMS, "jam_history", JAM_HISTORY_CURRENT_SQL)
ALERT_HISTORY_MERGE_SQL = _merge_sql(ALERTS, "alert_history", ALERT_HISTORY_CURRENT_SQL)
JAM_HISTORY_SCAN_SQL = f"SELECT {Q.columns_sql(JAMS)} FROM jam_history"
ALERT_HISTORY_SCAN_SQL = f"SELECT {Q.columns_sql(ALERTS)} FROM alert_history"

HISTORY_CHANGES_SQL = f"""
SELECT c.idjam,
       CASE WHEN h.idjam IS NULL THEN 'inserted'
            WHEN {" AND ".join(f'c."{x}" IS NOT DISTINCT FROM h."{x}"' for x in JAMS.columns if x != "idjam")}
            THEN 'unchanged' ELSE 'updated' END AS change
FROM ({JAM_HISTORY_CURRENT_SQL}) c LEFT JOIN jam_history h ON h.idjam = c.idjam
"""

JAMS_RAW_DOCUMENTS_SQL = f"SELECT {Q.columns_sql(JAMS)} FROM ({Q.dedup_sql(JAMS)}) d"
ALERTS_RAW_DOCUMENTS_SQL = f"SELECT {Q.columns_sql(ALERTS)} FROM ({Q.dedup_sql(ALERTS)}) d"

STATS_DOCS_COMPACT_SQL = """
SELECT commune, country, idjam, "count", window_start, window_end FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start, commune, country, idjam
                               ORDER BY batch_id DESC) AS rn
  FROM jam_stats_docs) x
WHERE rn = 1
"""

HISTORY_COMPACTION_SQL = f"""
SELECT DISTINCT {Q.columns_sql(JAMS)} FROM jam_history_log w
WHERE batch_id = (SELECT max(batch_id) FROM jam_history_log m WHERE m.idjam = w.idjam)
"""

HISTORY_VERSIONS_SQL = f"""
SELECT idjam, batch_id AS valid_from, lead(batch_id) OVER (PARTITION BY idjam ORDER BY batch_id) AS valid_to,
       {", ".join(f'"{c}"' for c in JAMS.columns if c != "idjam")}
FROM (SELECT DISTINCT * FROM jam_history_log) w
"""
