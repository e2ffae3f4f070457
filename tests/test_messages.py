"""Decoding, quarantine, dedup, slow filter and encoding on hand-written messages."""

from __future__ import annotations

import datetime as dt
import json
import math
import re

from helpers import at, messages
from roadpulse.feeds import ALERTS, JAMS
from roadpulse.operators import messages as M

UUID4 = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")


def _decode_one(spark, value):
    df = messages(spark, [("jams", 0, 0, at(), value)])
    return M.decode(df, JAMS).collect()[0]


def test_number_id_becomes_text_and_int_speed_a_double(spark):
    r = _decode_one(spark, '{"idJam":123,"speedKmh":7,"length":2,"timestamp":"2024-01-01T00:00:00Z"}')
    assert r.idjam == "123" and r.speedkmh == 7.0 and r.length == 2.0
    assert r.timestamp == dt.datetime(2024, 1, 1)


def test_quoted_number_nulls_only_that_field(spark):
    r = _decode_one(spark, '{"idJam":"a","speedKmh":"12.5","length":3,"timestamp":"2024-01-01T00:00:00Z"}')
    assert r.speedkmh is None and r.length == 3.0 and r.idjam == "a"


def test_quoted_nan_is_not_a_speed(spark):
    r = _decode_one(spark, '{"idJam":"a","speedKmh":"NaN","timestamp":"2024-01-01T00:00:00Z"}')
    assert r.speedkmh is None


def test_keys_are_case_sensitive_and_unknown_keys_ignored(spark):
    r = _decode_one(spark, '{"idjam":"a","IDJAM":"b","other":1,"commune":" Alto ","timestamp":"x"}')
    assert r.idjam is None and r.commune == " Alto " and r.timestamp is None


def test_broken_values_give_rows_of_nulls(spark):
    # Made-up broken payloads for the test.
    for value in ["{bad", "null", "[]", "", None, '{"idJam":"a","timestamp":', "\u0000\u0001garbage", "5"]:
        r = _decode_one(spark, value)
        assert not r.parse_ok
        assert all(r[c] is None for c in JAMS.columns)


def test_offset_times_and_bad_times(spark):
    cases = {
        "2024-01-01T00:00:00-03:00": dt.datetime(2024, 1, 1, 3, 0),
        "2024-01-01T00:00:00.5Z": dt.datetime(2024, 1, 1, 0, 0, 0, 500000),
        "2024-01-01T00:04:59.999Z": dt.datetime(2024, 1, 1, 0, 4, 59, 999000),
        "nope": None,
        "": None,
        "2024-01-01 00:00:00": None,
        "2024-01-01": None,
        "2024-02-30T00:00:00Z": None,
    }
    for text, want in cases.items():
        r = _decode_one(spark, json.dumps({"idJam": "a", "timestamp": text}))
        assert r.timestamp == want, text


def test_rejects_reasons_and_landed_twice(spark):
    df = messages(
        spark,
        [
            ("jams", 0, 1, at(), "{bad"),
            ("jams", 0, 1, at(), "{bad"),  # landed twice: one message
            ("jams", 0, 2, at(), '{"timestamp":"2024-01-01T00:00:00Z"}'),
            ("jams", 0, 3, at(), '{"idJam":1,"timestamp":"nope"}'),
            ("alerts", 1, 4, at(), '{"idAlert":"x","timestamp":"2024-01-01T00:00:00Z"}'),
            ("alerts", 1, 5, at(), '{"idJam":"x","timestamp":"2024-01-01T00:00:00Z"}'),
            ("other", 0, 6, at(), "{bad"),
        ],
    )
    got = sorted(tuple(r) for r in M.rejects(M.decode_any(df)).collect())
    assert got == [
        ("alerts", 1, 5, "missing_id"),
        ("jams", 0, 1, "unparseable"),
        ("jams", 0, 2, "missing_id"),
        ("jams", 0, 3, "bad_timestamp"),
    ]


def test_dedup_keeps_first_arrival_and_one_instant_written_two_ways(spark):
    df = messages(
        spark,
        [
            ("jams", 1, 9, at(2), '{"idJam":"a","length":2,"timestamp":"2024-01-01T03:00:00Z"}'),
            ("jams", 0, 5, at(1), '{"idJam":"a","length":1,"timestamp":"2024-01-01T00:00:00-03:00"}'),
            ("jams", 0, 4, at(1), '{"idJam":"a","length":3,"timestamp":"2024-01-01T03:00:00.000Z"}'),
            ("jams", 0, 6, at(1), '{"idJam":"A","length":4,"timestamp":"2024-01-01T03:00:00Z"}'),
        ],
    )
    got = sorted((r.idjam, r.length) for r in M.dedup_first_arrival(M.decode(df, JAMS), JAMS).collect())
    assert got == [("A", 4.0), ("a", 3.0)]


def test_slow_is_strict_and_drops_null_and_nan(spark):
    rows = spark.createDataFrame(
        [(-1.0,), (0.0,), (19.99,), (20.0,), (float("nan"),), (None,), (35.0,)], "speedkmh double"
    )
    got = sorted(r.speedkmh for r in M.slow(rows).collect())
    assert got == [-1.0, 0.0, 19.99]


def test_encode_then_decode_returns_the_rows(spark):
    # Made-up jam rows for the test.
    rows = spark.createDataFrame(
        [
            ("1", "Ñuñoa", None, "S1", "S2", 7.0, 1162.0, dt.datetime(2026, 3, 2, 0, 0, 22, 287000)),
            ("x", None, "XA", None, None, None, 0.1, dt.datetime(2026, 3, 2, 23, 59, 59, 999000)),
        ],
        JAMS.stored_schema,
    )
    encoded = M.encode(rows, JAMS).collect()
    assert {r.topic for r in encoded} == {"jams"}
    values = [json.loads(r.value) for r in encoded]
    assert values[1] == {"idJam": "x", "country": "XA", "length": 0.1, "timestamp": "2026-03-02T23:59:59.999Z"}
    landed = messages(spark, [("jams", 0, i, at(), r.value) for i, r in enumerate(encoded)])
    back = M.decode(landed, JAMS).select(*JAMS.columns).collect()
    assert sorted(map(tuple, back), key=str) == sorted(map(tuple, rows.collect()), key=str)


def test_alert_encoding_uses_alert_names(spark):
    rows = spark.createDataFrame(
        [("a-1", "C", "XA", "HAZARD", "S", dt.datetime(2026, 3, 2))], ALERTS.stored_schema
    )
    v = json.loads(M.encode(rows, ALERTS).collect()[0].value)
    assert v == {"idAlert": "a-1", "commune": "C", "country": "XA", "typeAlert": "HAZARD",
                 "streetName": "S", "timestamp": "2026-03-02T00:00:00.000Z"}


def test_surrogate_ids_are_fresh_uuid4(spark):
    df = messages(spark, [("jams", 0, i, at(), '{"idJam":"same","timestamp":"x"}') for i in range(50)])
    rows = M.with_surrogate_ids(M.decode(df, JAMS), JAMS).select("idjam").collect()
    ids = [r.idjam for r in rows]
    assert len(set(ids)) == 50 and all(UUID4.match(i) for i in ids) and "same" not in ids


def test_replay_decodes_invalid_utf8_with_replacement(spark):
    data = [("jams", 0, 1, at(), bytearray(b"ok\xff\xfeend")), ("jams", 0, 1, at(), bytearray(b"ok\xff\xfeend")),
            ("alerts", 0, 2, at(), None), ("x", 0, 3, at(), bytearray(b"a\x01b"))]
    from roadpulse.feeds import TOPIC_MESSAGE_SCHEMA

    got = sorted(M.replay(spark.createDataFrame(data, TOPIC_MESSAGE_SCHEMA)).collect(), key=lambda r: r.offset)
    assert [r.value for r in got] == [b"ok\xff\xfeend".decode("utf-8", "replace"), None, "a\x01b"]
    assert not any(isinstance(r.value, float) and math.isnan(r.value) for r in got)


def test_published_messages_decode_to_the_deduplicated_rows(spark):
    import os

    from roadpulse.plans import messages as plans

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    published = plans.messages_encode(spark, folder)
    landed = published.selectExpr("topic", "0 AS partition", "0L AS offset", "CAST(NULL AS TIMESTAMP) AS timestamp",
                                  "CAST(value AS BINARY) AS value")
    for feed, rows in ((JAMS, plans.jams_dedup), (ALERTS, plans.alerts_dedup)):
        back = M.decode(landed, feed).select(*feed.columns).collect()
        want = rows(spark, folder).collect()
        assert sorted(map(tuple, back), key=str) == sorted(map(tuple, want), key=str)


def test_surrogate_id_query_keeps_every_row(spark):
    import os

    from roadpulse.plans import messages as plans

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    rows = plans.jams_surrogate_ids(spark, folder)
    decoded = plans.jams_decode(spark, folder)
    ids = [r.idjam for r in rows.select("idjam").collect()]
    assert len(ids) == decoded.count() == len(set(ids))
    assert all(UUID4.match(i) for i in ids)
    assert not set(ids) & {r.idjam for r in decoded.select("idjam").collect()}
