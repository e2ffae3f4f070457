"""Physical plans: no Python in the hot path, filters and columns pushed into the scan."""

from __future__ import annotations

import os

from roadpulse.plans import analytics, captures, counts, history, messages


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udfs_in_batch_queries(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    for q in [messages.jams_slow, counts.jams_window_counts, captures.visit_status, history.jam_history_current,
              analytics.jam_sessions, analytics.message_quality_report]:
        plan = _plan(q(spark, folder))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, q.__name__


def test_topic_filter_and_columns_reach_the_scan(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    plan = _plan(messages.jams_decode(spark, folder))
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,jams)]" in plan
    scan = _plan(history.jam_history_scan(spark, folder).select("idjam"))
    assert "ReadSchema: struct<idjam:string>" in scan


def test_days_and_windows_do_not_depend_on_session_time_zone(spark):
    from oracle import assert_same

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    spark.conf.set("spark.sql.session.timeZone", "America/Santiago")
    try:
        assert_same(counts.country_daily_alerts_by_type(spark, folder), folder, counts.COUNTRY_DAILY_ALERTS_BY_TYPE_SQL)
        assert_same(counts.commune_hourly_slow_jams(spark, folder), folder, counts.COMMUNE_HOURLY_SLOW_JAMS_SQL)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
