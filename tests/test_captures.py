"""Targets, response choice, record extraction and visit status on hand-written captures."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from helpers import at, captures
from roadpulse.feeds import ALERTS, JAMS
from roadpulse.operators import captures as CP
from roadpulse.plans.captures import load_targets

URL = "https://maps.example.test/api/georss?x=1"
TILE = "https://maps.example.test/tiles/1.png"


def test_targets_csv_keeps_non_empty_then_trims(spark):
    folder = tempfile.mkdtemp(prefix="targets-")
    path = os.path.join(folder, "targets.csv")
    # Made-up target rows: a leading space as in hand-edited lists, tabs, a no-break space and a BOM.
    with open(path, "w", encoding="utf-8") as f:
        f.write("url,city\nu1,Alpha\nu1,Alpha\nu2, Beta Town \n u3 ,Alpha\nu4,\n,Alpha\nu7\n")
        f.write('u6," "\nu8,\t Gamma﻿\n')
    got = sorted(tuple(r) for r in load_targets(spark, path).collect())
    assert got == [("u1", "Alpha"), ("u1", "Alpha"), ("u2", "Beta Town"), ("u3", "Alpha"), ("u6", ""), ("u8", "Gamma")]


def _visit(spark, bodies, urls=None):
    urls = urls or [URL] * len(bodies)
    rows = [(1, i, at(seconds=i), u, b) for i, (u, b) in enumerate(zip(urls, bodies))]
    return captures(spark, rows)


def _outcome(spark, caps):
    last = CP.last_response(CP.matching(caps))
    visits = spark.createDataFrame([(1,)], "visit_id bigint")
    status = tuple(CP.visit_status(visits, last).collect()[0])[1:]
    extracted = (CP.extract(last, JAMS).count(), CP.extract(last, ALERTS).count())
    assert status[1:] == extracted
    return status


def test_visit_cases(spark):
    # Made-up map responses for the test.
    cases = [
        (['{"jams":[{"id":1}]}', '{"jams":[{"id":2},{"id":3}],"alerts":[{"id":"a"}]}', '{"x":1}'],
         [URL, URL, TILE], ("ok", 2, 1)),
        (['{"jams":[],"alerts":[]}', '{"jams":['], None, ("invalid_json", 0, 0)),
        (['{"jams":[{"id":1}]}'], [TILE], ("no_response", 0, 0)),
        (["null"], None, ("invalid_json", 0, 0)),
        (["0"], None, ("invalid_json", 0, 0)),
        (["false"], None, ("invalid_json", 0, 0)),
        (['""'], None, ("invalid_json", 0, 0)),
        ([None], None, ("invalid_json", 0, 0)),
        (["{}"], None, ("no_alerts", 0, 0)),
        (["[1]"], None, ("no_alerts", 0, 0)),
        (["7"], None, ("no_alerts", 0, 0)),
        (['{"jams":[],"alerts":[]}'], None, ("ok", 0, 0)),
        (['{"jams":{"id":1},"alerts":[{"id":"a"}]}'], None, ("ok", 0, 1)),
        (['{"jams":[{"id":1},null,5,[2],{"id":3}],"alerts":[]}'], None, ("ok", 2, 0)),
        # Text after the object makes it invalid; of a repeated key the last value counts.
        (['{"jams":[{"id":1}],"alerts":[]} more'], None, ("invalid_json", 0, 0)),
        (['{"jams":[{"id":1}],"alerts":[]},{}'], None, ("invalid_json", 0, 0)),
        (['{"jams":[],"jams":[{"id":1,"id":2}],"alerts":[]}'], None, ("ok", 1, 0)),
    ]
    for bodies, urls, want in cases:
        assert _outcome(spark, _visit(spark, bodies, urls)) == want, bodies


def test_last_response_is_by_seq_not_time(spark):
    caps = captures(
        spark,
        [(1, 0, at(seconds=5), URL, '{"a":0}'), (1, 1, at(seconds=1), URL, '{"a":1}'),
         (1, 2, at(seconds=9), "https://x/API/GEORSS", '{"a":2}'), (1, 3, at(), None, None)],
    )
    got = CP.last_response(CP.matching(caps)).collect()
    assert [(r.seq, r.body) for r in got] == [(1, '{"a":1}')]


def test_extract_fields_and_millisecond_stamp(spark):
    # A made-up map response for the test.
    body = ('{"jams":[{"id":1000000026015,"city":" Villa ","country":"XA","street":"S","endNode":"E",'
            '"speedKMH":"12","length":7,"level":3}],"alerts":[{"id":"a","type":"HAZARD","city":"C"}]}')
    caps = captures(spark, [(1, 0, dt.datetime(2026, 3, 2, 0, 0, 1, 123456), URL, body)])
    last = CP.last_response(CP.matching(caps))
    j = CP.extract(last, JAMS).collect()[0]
    assert (j.idjam, j.commune, j.streetname, j.streetend, j.speedkmh, j.length) == (
        "1000000026015", " Villa ", "S", "E", None, 7.0)
    assert j.timestamp == dt.datetime(2026, 3, 2, 0, 0, 1, 123000)
    a = CP.extract(last, ALERTS).collect()[0]
    assert (a.idalert, a.typealert, a.commune, a.country, a.streetname) == ("a", "HAZARD", "C", None, None)


def test_field_census_counts_elements_and_responses(spark):
    # Made-up map responses for the test.
    caps = captures(
        spark,
        [(1, 0, at(), URL, '{"jams":[{"id":1,"x":null},{"id":2}],"alerts":[5]}'),
         (1, 1, at(), URL, '{"jams":[{"id":3}]}'), (2, 0, at(), TILE, '{"jams":[{"id":4}]}')],
    )
    got = sorted(tuple(r) for r in CP.field_census(CP.matching(caps)).collect())
    assert got == [("jam", "id", 3, 2), ("jam", "x", 1, 1)]


def test_targets_csv_round_trip_keeps_every_character(spark):
    from roadpulse.sources.targets import read_targets_csv, write_targets_csv

    # Made-up targets with awkward values for the test.
    rows = [
        ("u1", ' quoted "city", with comma '),
        ("u2", "line\nbreak"),
        ("\tu3", "﻿BOM"),
        ("u4", ""),
        ("u5", None),
        (None, "Nowhere"),
        ("u6", "Ñuñoa "),
    ]
    path = os.path.join(tempfile.mkdtemp(prefix="targets-rt-"), "targets.csv")
    write_targets_csv(spark.createDataFrame(rows, "url string, city string"), path)
    def missing_as_none(r):
        return tuple(None if v == "" else v for v in r)

    back = sorted(map(tuple, read_targets_csv(spark, path).collect()), key=lambda r: str(r[0]))
    assert back == sorted(map(missing_as_none, rows), key=lambda r: str(r[0]))


def test_repeated_key_takes_its_last_value_and_the_body_is_parsed_once(spark):
    # Made-up map response for the test.
    last = CP.last_response(_visit(spark, ['{"jams":[],"jams":[{"id":1,"id":2}]}']))
    rows = CP.extract(last, JAMS)
    assert [r.idjam for r in rows.collect()] == ["2"]
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parse_json") + plan.count("parseJson") == 1
