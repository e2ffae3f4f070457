"""Keyed history tables, versions, change reports and idempotent document logs."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import types as T_

from roadpulse.feeds import JAMS
from roadpulse.operators import history as H
from roadpulse.plans.history import document_log, history_log, merge_into_history, read_documents, read_history
from roadpulse.sources.historytable import HistoryTable

T = dt.datetime(2026, 3, 2)


def _rows(spark, rows):
    return spark.createDataFrame(rows, JAMS.stored_schema)


def test_changes_compare_rows_with_nulls(spark):
    before = _rows(spark, [("1", "C", "XA", "S", "E", 5.0, 1.0, T), ("2", "C", "XA", "S", None, 5.0, 1.0, T)])
    load = _rows(spark, [("1", None, "XA", None, None, 3.0, None, T - dt.timedelta(days=1)),
                         ("3", "D", "XB", "S", "E", 1.0, 2.0, T)])
    changes = dict(tuple(r) for r in H.changes(before, load, JAMS).collect())
    assert changes == {"1": "updated", "3": "inserted"}
    same = dict(tuple(r) for r in H.changes(before, before.where("idjam = '2'"), JAMS).collect())
    assert same == {"2": "unchanged"}


def _table(spark, path, name="jam_history_test"):
    return HistoryTable(spark, name, path, JAMS.stored_schema, "idjam", buckets=4)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_history_table_replaces_whole_rows_and_is_read_by_name(spark, tmp_path):
    table = _table(spark, str(tmp_path / "t"))
    start = _rows(spark, [(str(i), "C", "XA", "S", "E", 5.0, 1.0, T) for i in range(20)])
    load = _rows(spark, [("1", None, "XA", None, None, 3.0, None, T), ("x", "D", "XB", "S", "E", 1.0, 2.0, T)])
    merge_into_history(table, start, load)
    rows = sorted(merge_into_history(table, start.limit(0), load).collect())  # again: nothing changes
    assert rows == sorted([*load.collect(), *start.where("idjam <> '1'").collect()])
    assert sorted(spark.sql("SELECT * FROM jam_history_test").collect()) == rows
    assert sorted(table.current(upto=-1).collect()) == sorted(start.collect())
    assert sorted(_table(spark, str(tmp_path / "t")).current().collect()) == rows
    with pytest.raises(ValueError, match="exists at"):
        _table(spark, str(tmp_path / "elsewhere"))
    for kind, name in (("VIEW", "jam_history_test"), ("TABLE", "jam_history_test_log")):
        spark.sql(f"DROP {kind} {name}")  # as in a new session: the files stay
    assert sorted(_table(spark, str(tmp_path / "t")).current().collect()) == rows


def test_history_is_read_without_shuffle_and_one_id_from_one_bucket(spark, tmp_path):
    table = _table(spark, str(tmp_path / "p"), "jam_history_plan")
    table.start_with(_rows(spark, [(str(i), "C", "XA", "S", "E", 5.0, 1.0, T) for i in range(20)]))
    table.write(_rows(spark, [("1", "D", "XA", "S", "E", 5.0, 1.0, T)]), 0)
    assert "Exchange" not in _plan(table.current()) and "SelectedBucketsCount: 4 out of 4" in _plan(table.current())
    assert "SelectedBucketsCount: 1 out of 4" in _plan(spark.table("jam_history_plan").where("idjam = '1'"))


def test_versions_restore_the_table_as_of_any_batch(spark):
    log = spark.createDataFrame(
        [(b, i, c, "XA", "S", "E", 5.0, 1.0, T) for b, i, c in [
            (0, "1", "A"), (0, "2", "A"), (3, "1", None), (3, "1", None), (7, "1", "B")]],
        T_.StructType([T_.StructField("batch_id", T_.LongType()), *JAMS.stored_schema.fields]))
    found = sorted((r.idjam, r.valid_from, r.valid_to, r.commune) for r in H.versions(log, JAMS).collect())
    assert found == [("1", 0, 3, "A"), ("1", 3, 7, None), ("1", 7, None, "B"), ("2", 0, None, "A")]


def test_history_log_rewrite_of_a_batch_changes_nothing(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="hist-"), "t")
    log = history_log(path, JAMS)
    log.create_if_absent(spark, _rows(spark, [("1", "C", "XA", "S", "E", 5.0, 1.0, T)]))
    load = _rows(spark, [("1", "C", "XA", "S", "E", 4.0, 1.0, T), ("2", "C", "XA", "S", "E", 4.0, 1.0, T)])
    log.write(load, 0)
    first = sorted(tuple(r) for r in read_history(spark, log, JAMS).collect())
    log.create_if_absent(spark, _rows(spark, []))
    log.write(load, 0)
    assert sorted(tuple(r) for r in read_history(spark, log, JAMS).collect()) == first
    assert [r.speedkmh for r in read_history(spark, log, JAMS).where("idjam = '1'").collect()] == [4.0]


def test_documents_first_written_copy_wins(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="docs-"), "d")
    log = document_log(path, JAMS)
    a = spark.createDataFrame([("1", "C", "XA", "S", "E", 5.0, 1.0, T, T, 0, 1)], log.schema)
    b = spark.createDataFrame([("1", "C", "XA", "S", "E", 5.0, 9.0, T, T, 0, 7)], log.schema)
    log.write(a, 0)
    log.write(b, 1)
    log.write(b, 1)
    got = read_documents(spark, log, JAMS).collect()
    assert len(got) == 1 and got[0].length == 1.0


def test_stats_compaction_takes_latest_batch_per_group(spark):
    w = dt.datetime(2026, 3, 2)
    docs = spark.createDataFrame(
        [(0, None, "XA", "1", 1, w, w), (1, None, "XA", "1", 3, w, w), (1, None, "XA", "1", 3, w, w),
         (0, "C", "XA", "1", 2, w, w)],
        "batch_id bigint, commune string, country string, idjam string, count bigint, "
        "window_start timestamp, window_end timestamp",
    )
    got = sorted(H.compact_stats(docs).collect(), key=lambda r: str(r.commune))
    assert [(r.commune, r["count"]) for r in got] == [("C", 2), (None, 3)]
