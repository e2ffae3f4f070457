"""Small hand-built inputs for edge-case tests."""

from __future__ import annotations

import datetime as dt

from roadpulse.feeds import CAPTURE_SCHEMA, TOPIC_MESSAGE_SCHEMA

T0 = dt.datetime(2024, 1, 1, 0, 0, 0)


def at(minutes: float = 0, seconds: float = 0) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes, seconds=seconds)


def messages(spark, rows):
    """rows: (topic, partition, offset, broker_time, value text or None)."""
    data = [(t, p, o, b, None if v is None else bytearray(v.encode("utf-8"))) for t, p, o, b, v in rows]
    return spark.createDataFrame(data, TOPIC_MESSAGE_SCHEMA)


def captures(spark, rows):
    """rows: (visit_id, seq, captured_at, url, body)."""
    return spark.createDataFrame(rows, CAPTURE_SCHEMA)
