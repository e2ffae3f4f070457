"""Recovery jobs and the outputs a live job sends elsewhere, on small hand-built rows."""

from __future__ import annotations

import json

from helpers import at, captures, messages
from roadpulse.feeds import JAMS
from roadpulse.operators import analytics as A
from roadpulse.operators import counts as C
from roadpulse.operators import messages as M
from roadpulse.plans import recovery
from roadpulse.session import run_dir
from roadpulse.sources.batchlog import BatchLog


def test_fields_under_payload_names_and_numeric_timestamps_decode(spark):
    values = [
        '{"id":"a","city":"Lyon","speedKMH":7,"timestamp":1704067200000}',
        '{"idJam":"b","id":"x","timestamp":1704067200000.5}',
        '{"idJam":"c","timestamp":"1704067200000"}',
        '{"idJam":"d","speedKmh":"fast","speedKMH":3,"timestamp":"2024-01-01T00:00:00Z"}',
    ]
    rows = M.decode_either_name(messages(spark, [("jams", 0, i, at(), v) for i, v in enumerate(values)]), JAMS)
    got = [(r.idjam, r.commune, r.speedkmh, r.timestamp) for r in rows.orderBy("offset").collect()]
    assert got == [("a", "Lyon", 7.0, at()), ("b", None, None, None), ("c", None, None, None), ("d", None, 3.0, at())]


def test_corrected_statistics_need_no_second_correction(spark):
    root = run_dir(spark, "test_correction")
    log = BatchLog(f"{root}/stats", JAMS.stats_schema())
    row = lambda id_, n: (None, "FR", id_, n, at(), at(5))
    log.write(spark.createDataFrame([row("same", 2), row("late", 1), row("gone", 4)], JAMS.stats_schema()), 0)
    recount = spark.createDataFrame([row("same", 2), row("late", 3), row("new", 1)], JAMS.stats_schema())
    first = recovery.correct_stats(log, recount, 1, f"{root}/first")
    assert {(r.idjam, r.stored_count, r["count"]) for r in first.collect()} == {("late", 1, 3), ("new", None, 1)}
    assert recovery.correct_stats(log, recount, 2, f"{root}/second").count() == 0


def test_captures_rebuild_every_output(spark):
    root = run_dir(spark, "test_rebuild")
    body = lambda *jams: json.dumps({"jams": [{"id": i, "speedKMH": v} for i, v in jams]})
    last = captures(spark, [(1, 1, at(), "u", body(("a", 5), ("a", 6), (None, 1))), (2, 1, at(1), "u", body(("a", 50), ("b", 9)))])
    for _ in range(2):  # a rerun changes nothing
        recovery.rebuild_from_captures(last, JAMS, root)
        read = {name: spark.read.parquet(f"{root}/{name}").collect() for name in ("raw", "history", "stats", "rejected")}
        assert sorted((r.idjam, r.speedkmh) for r in read["raw"]) == [("a", 5.0), ("a", 50.0), ("b", 9.0)]
        assert sorted((r.idjam, r.speedkmh) for r in read["history"]) == [("a", 5.0), ("b", 9.0)]
        assert sorted((r.idjam, r["count"]) for r in read["stats"]) == [("a", 1), ("b", 1)]
        assert len(read["rejected"]) == 1


def test_preceding_alert_limits_and_ties(spark):
    slow = spark.createDataFrame(
        [("j", "c", "s", at(60)), ("j", "c", "other", at(70)), ("early", "c", "s", at(29)), ("lost", None, "s", at(60))],
        "idjam string, commune string, streetname string, timestamp timestamp")
    alerts = spark.createDataFrame(
        [("b", "X", "c", "s", at(30)), ("a", "Y", "c", "s", at(30)), ("z", "X", "c", "s", at(60, 1)), ("n", "X", None, "s", at(60))],
        "idalert string, typealert string, commune string, streetname string, timestamp timestamp")
    got = {r.idjam: r.idalert for r in A.preceding_alert(slow, alerts).collect()}
    assert got == {"j": "a", "early": None, "lost": None}


def test_usual_counts_days_without_rows(spark):
    day = 24 * 60
    rows = spark.createDataFrame(
        [("c", None, at(m)) for m in (0, 1, 2, 2 * day, 4 * day + 60)], "commune string, country string, timestamp timestamp")
    got = {r.window_start: (r.observations, r.usual, r.ratio) for r in C.compared_with_usual(rows).collect()}
    assert got == {at(): (3, 0.25, 12.0), at(2 * day): (1, 0.75, 1 / 0.75), at(4 * day + 60): (1, 0.0, None)}


def test_missing_records_parse_each_text_once(spark, tmp_path):
    body = json.dumps({"jams": [{"id": i, "speedKMH": 5} for i in ("sent", "lost", None)]})
    captures(spark, [(1, 1, at(1), "x/api/georss", body)]).write.parquet(f"{tmp_path}/captures.parquet")
    sent = '{"idJam":"sent","timestamp":"2024-01-01T00:01:00Z"}'
    messages(spark, [("jams", 0, 0, at(), sent), ("jams", 0, 1, at(), None)]).write.parquet(f"{tmp_path}/topic_messages.parquet")
    missing = recovery.missing_records(spark, str(tmp_path), JAMS)
    assert [(r.idjam, r.timestamp) for r in missing.collect()] == [("lost", at(1))]
    # A filter on a parsed field parses the text anew for each condition.
    plan = missing._jdf.queryExecution().optimizedPlan().toString()
    filters = [line for line in plan.splitlines() if line.lstrip(" :+-").startswith("Filter")]
    assert filters and not [f for f in filters if "from_json" in f]
