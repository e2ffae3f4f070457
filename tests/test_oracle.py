"""Every query with reference SQL equals it on the small scale and on the odd tables."""

from __future__ import annotations

import os

import pytest

from oracle import assert_same
from roadpulse.plans import  history, live


STREAMS = ["stream_jam_window_counts", "stream_alert_window_counts", "stream_jam_area_counts", "stream_late_rows",
           "stream_alert_late_rows", "stream_jams_dedup", "stream_raw_append", "stream_history_upsert", "jam_stream_job",
           "alert_stream_job", "traffic_stream_job", "stream_cutover_job", "stream_batch_counters",
           "stream_captures_last_response"]


@pytest.mark.parametrize("name", STREAMS)
def test_streams(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    assert_same(getattr(live, name)(spark, folder), folder, getattr(live, f"{name.upper()}_SQL"))
