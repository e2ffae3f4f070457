"""Inputs that are whole, cut off, followed by more text, or half written."""

from __future__ import annotations

import os

import pytest

from helpers import at, captures, messages
from roadpulse.feeds import JAMS
from roadpulse.operators.captures import last_response, valid_payload, visit_status
from roadpulse.operators.messages import decode, decode_any, rejects
from roadpulse.plans.history import history_log, read_history
from roadpulse.sources.targets import read_targets_csv, write_targets_csv

JAM = '{"idJam":1,"timestamp":"2024-01-01T00:00:00.000Z"}'
BROKEN = [JAM + " trailing", JAM + JAM, JAM + "}", JAM + "]", JAM[:-1], f"{JAM},{JAM}", "[]", "5", "null", ""]


def test_only_whole_objects_are_messages(spark):
    texts = [JAM, f" {JAM}\n", JAM[:-1] + ',"idJam":2}', *BROKEN]
    landed = messages(spark, [("jams", 0, i, at(), t) for i, t in enumerate(texts)])
    found = {r.offset: (r.parse_ok, r.idjam) for r in decode(landed, JAMS).collect()}
    assert [found[i] for i in range(3)] == [(True, "1"), (True, "1"), (True, "2")]
    assert {found[i] for i in range(3, len(texts))} == {(False, None)}
    assert {r.offset: r.reason for r in rejects(decode_any(landed)).collect()} == {
        i: "unparseable" for i in range(3, len(texts))}


# Made-up broken texts that a tolerant parser would take for an object.
NEARLY = ["{'idJam':'a'}", '{idJam:1}', '{"idJam":1,}', '{"idJam":01}', '{"idJam":1/*x*/}', '{"idJam":NaN}', JAM + '],"x":[1',
          JAM + '],"value":[{"a":1}', JAM + ",0]", JAM + ",0] more", JAM + '],"whole":true}', JAM + ',{"seal of the text":"1"}]',
          JAM + ',{"a":"', JAM + ',"', "\ufeff" + JAM]


def test_texts_that_only_look_whole_are_rejected(spark):
    landed = messages(spark, [("jams", 0, i, at(), t) for i, t in enumerate(NEARLY)])
    assert [r.offset for r in decode(landed, JAMS).where("parse_ok").collect()] == []
    rows = captures(spark, [(i, 0, at(), "/api/georss", t) for i, t in enumerate(NEARLY)])
    assert valid_payload(last_response(rows)).collect() == []
    status = visit_status(rows.select("visit_id"), last_response(rows))
    assert [r.status for r in status.select("status").distinct().collect()] == ["invalid_json"]


def test_rejects_parse_each_message_once(spark):
    plan = rejects(decode_any(messages(spark, [("jams", 0, 0, at(), JAM)])))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1


def test_only_whole_objects_are_bodies(spark):
    body = '{"jams":[],"alerts":[]}'
    bodies = [body, f" {body} ", body + " x", body + body, body + "}", body + "]", body[:-1]]
    rows = captures(spark, [(i, 0, at(), "/api/georss", b) for i, b in enumerate(bodies)])
    last = last_response(rows)
    assert sorted(r.visit_id for r in valid_payload(last).collect()) == [0, 1]
    assert {r.visit_id for r in visit_status(rows.select("visit_id"), last).where("status = 'ok'").collect()} == {0, 1}


def test_doubled_quotes_in_target_list(spark, tmp_path):
    (tmp_path / "targets.csv").write_text('url,city\nhttps://map/1,"Say ""hi"" town"\nhttps://map/2,"a, b\\"\n')
    read = read_targets_csv(spark, str(tmp_path / "targets.csv"))
    expected = [("https://map/1", 'Say "hi" town'), ("https://map/2", "a, b\\")]
    assert [tuple(r) for r in read.collect()] == expected
    write_targets_csv(read, str(tmp_path / "again"))
    assert sorted(tuple(r) for r in read_targets_csv(spark, str(tmp_path / "again")).collect()) == expected


def test_interrupted_first_write_is_done_again(spark, tmp_path):
    log = history_log(str(tmp_path / "history"), JAMS)
    os.makedirs(tmp_path / "history" / "batch_id=-1" / "_temporary")
    start = spark.createDataFrame([(str(i), *[None] * 6, at(i)) for i in range(61)], JAMS.stored_schema)
    log.create_if_absent(spark, start)
    log.create_if_absent(spark, start.limit(0))  # exists now
    assert read_history(spark, log, JAMS).count() == 61


@pytest.mark.parametrize("late_minutes", [5, 120])
def test_late_capture_does_not_emit_its_visit_again(spark, tmp_path, late_minutes):
    from roadpulse.streaming.visits import LastResponseStream

    stream = LastResponseStream(str(tmp_path))
    stream.process(captures(spark, [(1, 0, at(0), "/api/georss", "a"), (2, 0, at(4), "/api/georss", "b")]), 0)
    stream.process(captures(spark, [(3, 0, at(late_minutes), "/api/georss", "c")]), 1)
    stream.process(captures(spark, [(1, 1, at(late_minutes), "/api/georss", "late")]), 2)
    stream.flush(spark)
    assert sorted((r.visit_id, r.body) for r in stream.read_emitted(spark).collect()) == [(1, "a"), (2, "b"), (3, "c")]
