"""Sketch tolerances, skew-safe sessions, graph algorithms and learning quality."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadpulse.operators import analytics as A
from roadpulse.operators import graph as G
from roadpulse.operators import learning as L
from roadpulse.plans import analytics, learning

T0 = dt.datetime(2026, 3, 2)


def test_sessions_split_on_gaps_across_hour_buckets(spark):
    minutes = [0, 10, 25, 41, 57, 73, 89, 90, 200, 215, 231, 1000]  # gaps of 15 join, 16 split
    rows = [("hot", T0 + dt.timedelta(minutes=m)) for m in minutes] + [("cold", T0)]
    df = spark.createDataFrame(rows, "idjam string, timestamp timestamp")
    got = sorted(
        (r.idjam, int((r.session_start - T0).total_seconds() // 60), int((r.session_end - T0).total_seconds() // 60),
         r.observations)
        for r in A.sessions(df, "idjam", gap="15 minutes").collect()
    )
    assert got == [("cold", 0, 0, 1), ("hot", 0, 25, 3), ("hot", 41, 41, 1), ("hot", 57, 57, 1),
                   ("hot", 73, 73, 1), ("hot", 89, 90, 2), ("hot", 200, 215, 2), ("hot", 231, 231, 1),
                   ("hot", 1000, 1000, 1)]


def _folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_approx_distinct_within_tolerance(spark):
    folder = _folder()
    exact = {(r.day, r.commune, r.country): r.distinct_jams for r in analytics.distinct_jams_exact(spark, folder).collect()}
    approx = {(r.day, r.commune, r.country): r.distinct_jams for r in analytics.distinct_jams_approx(spark, folder).collect()}
    assert exact.keys() == approx.keys()
    for k, n in exact.items():
        assert abs(approx[k] - n) <= max(0.05 * n, 1), (k, n, approx[k])


def test_speed_quantiles_within_rank_tolerance(spark):
    folder = _folder()
    jams = analytics._jams(spark, folder).where(F.col("speedkmh").isNotNull() & ~F.isnan("speedkmh"))
    groups = defaultdict(list)
    for r in jams.select(F.window("timestamp", "1 hour").start.alias("w"), "commune", "country", "speedkmh").collect():
        groups[(r.w, r.commune, r.country)].append(r.speedkmh)
    got = analytics.jam_speed_quantiles(spark, folder).collect()
    assert len(got) == len(groups)
    for r in got:
        values = sorted(groups[(r.window_start, r.commune, r.country)])
        n = len(values)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            lo = values[max(1, math.floor((q - 0.01) * n)) - 1]
            hi = values[min(n, math.ceil((q + 0.01) * n)) - 1]
            assert lo <= v <= hi


def test_heavy_hitters_order_and_ties(spark):
    rows = [("b", T0)] * 3 + [("a", T0)] * 3 + [("c", T0)] * 5 + [("d", T0)]
    df = spark.createDataFrame(rows, "idjam string, timestamp timestamp")
    got = [tuple(r) for r in A.heavy_hitters(df, top=3).collect()]
    assert got == [(1, "c", 5), (2, "a", 3), (3, "b", 3)]


def _links(spark, edges):
    rows = [(c, a, b) for c, a, b in edges]
    return G.links(spark.createDataFrame(rows, "commune string, streetname string, streetend string"))


def test_components_chain_and_communes(spark):
    edges = [("C", f"s{i:02d}", f"s{i + 1:02d}") for i in range(12)] + [("C", "x", "y"), ("D", "s05", "a"),
                                                                         ("C", "z", "z")]
    got = {(r.commune, r.street): (r.component, r.component_size) for r in G.components(_links(spark, edges)).collect()}
    assert got[("C", "s12")] == ("s00", 13)
    assert got[("C", "y")] == ("x", 2)
    assert got[("D", "a")] == ("a", 2) and got[("D", "s05")] == ("a", 2)
    assert got[("C", "z")] == ("z", 1)


def test_rank_matches_dense_power_iteration(spark):
    edges = [("C", "a", "b"), ("C", "a", "b"), ("C", "b", "c"), ("C", "c", "a"), ("C", "a", "d"),
             ("D", "p", "q"), ("D", "q", "q")]
    got = {(r.commune, r.street): r.rank for r in G.random_walk_rank(_links(spark, edges)).collect()}
    nodes = sorted(got)
    idx = {n: i for i, n in enumerate(nodes)}
    w = np.zeros((len(nodes), len(nodes)))
    for c, a, b in edges:
        w[idx[(c, a)], idx[(c, b)]] += 1
    out = w.sum(1)
    p = np.divide(w, out[:, None], out=np.zeros_like(w), where=out[:, None] > 0)
    r = np.full(len(nodes), 1 / len(nodes))
    for _ in range(2000):
        r = 0.15 / len(nodes) + 0.85 * (p.T @ r + r[out == 0].sum() / len(nodes))
    for n in nodes:
        assert got[n] == pytest.approx(r[idx[n]], rel=1e-8)
    assert sum(got.values()) == pytest.approx(1.0)


def _auc(scores, labels):
    order = np.argsort(scores, kind="mergesort")
    ranks = np.empty(len(scores))
    s = np.asarray(scores)[order]
    i = 0
    while i < len(s):
        j = i
        while j + 1 < len(s) and s[j + 1] == s[i]:
            j += 1
        ranks[order[i:j + 1]] = (i + j) / 2 + 1
        i = j + 1
    y = np.asarray(labels)
    n1 = y.sum()
    return (ranks[y == 1].sum() - n1 * (n1 + 1) / 2) / (n1 * (len(y) - n1))


def test_classifier_beats_street_share_baseline(spark):
    folder = _folder()
    got = learning.slow_jam_classifier(spark, folder)
    rows = learning._sightings(spark, folder)
    train, scored = learning.split_by_day(rows, learning.last_day_start(rows))
    label = scored.select("idjam", "timestamp", (F.col("speedkmh") < 20).cast("int").alias("y"))
    m = got.join(label, ["idjam", "timestamp"]).collect()
    b = L.street_share_baseline(train, scored).join(label, ["idjam", "timestamp"]).collect()
    assert len(m) == scored.count() and all(0 <= r.p_slow <= 1 for r in m)
    assert _auc([r.p_slow for r in m], [r.y for r in m]) >= _auc([r.p_slow for r in b], [r.y for r in b]) - 0.02


def test_speed_forecast_beats_overall_mean_on_held_out_day(spark):
    rows = learning._sightings(spark, _folder())
    train, scored = learning.split_by_day(rows, learning.last_day_start(rows))
    pred = L.forecast_for(L.fit_speed_forecast(train), scored).select("speedkmh", "predicted").collect()
    mean = train.agg(F.avg("speedkmh")).collect()[0][0]
    mae = np.mean([abs(r.speedkmh - r.predicted) for r in pred])
    assert mae < np.mean([abs(r.speedkmh - mean) for r in pred])


def test_clearance_forecast_moves_from_the_overall_median_toward_the_street(spark):
    schema = "idjam string, timestamp timestamp, commune string, country string, streetname string, streetend string"
    jam = lambda name, street, minutes, commune="c": [
        (name, T0 + dt.timedelta(minutes=m), commune, "cl", street, None) for m in (0, minutes / 2, minutes)]
    past = [r for i in range(20) for r in jam(f"a{i}", "long", 60)] + [r for i in range(40) for r in jam(f"b{i}", None, 10)]
    model = L.fit_clearance(L.jam_courses(spark.createDataFrame(past, schema)))
    new = L.jam_courses(spark.createDataFrame(jam("x", "long", 5) + jam("y", None, 5) + jam("z", "new", 5, None), schema))
    got = {r.idjam: r.minutes for r in L.forecast_clearance(model, new, prior_jams=20).collect()}
    assert got == pytest.approx({"x": 35.0, "y": 10.0, "z": 10.0})
    assert {r.minutes for r in L.forecast_clearance(model.where("false"), new).collect()} == {0.0}


def test_clearance_forecast_stays_near_the_median_where_places_tell_little(spark):
    start = dt.datetime(2026, 3, 7, tzinfo=dt.UTC)
    rows = analytics._jams(spark, _folder())
    actual = {r.idjam: r.minutes for r in L.jam_courses(rows).where(F.col("first_seen") >= F.lit(start)).collect()}
    past = [r.minutes for r in L.jam_courses(rows.where(F.col("timestamp") < F.lit(start))).collect()]
    got = {r.idjam: r.minutes for r in learning.jam_clearance_forecast(spark, _folder(), start).collect()}
    assert got.keys() == actual.keys() and len(got) >= 100 and min(got.values()) >= 0
    error = np.mean([abs(got[k] - actual[k]) for k in actual])
    plain = np.mean([abs(np.median(past) - m) for m in actual.values()])
    assert error <= 1.02 * plain
