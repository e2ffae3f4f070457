"""Live jobs on a scripted stream: per-minute watermark, late rows, dedup, restart, batching."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import types as T

from helpers import at, messages
from roadpulse.feeds import JAMS, TOPIC_MESSAGE_SCHEMA
from roadpulse.operators import messages as M
from roadpulse.sources.landed import MinuteReader
from roadpulse.streaming.sources import landed_captures
from roadpulse.streaming.visits import LastResponseStream

DAY = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

# Made-up messages for the test: (id, event hour:minute) per broker minute; every jam is slow. Rows e, g, i arrive
# behind the watermark (00:33 - 10 min = 00:23); i is late although its window is still open.
SCRIPT = [
    [("a", "00:01"), ("a", "00:01"), ("b", "00:02"), ("a", "00:03")],
    [("c", "00:32")],
    [("d", "00:33")],
    [("e", "00:03"), ("g", "00:19"), ("i", "00:21"), ("f", "00:24")],
    [("h", "01:00")],
]


def _event(hm: str) -> dt.datetime:
    h, m = hm.split(":")
    return DAY + dt.timedelta(hours=int(h), minutes=int(m))


def _land(folder: str) -> None:
    """One Parquet file per broker minute; their names are not in broker order."""
    offset = 0
    for k, batch in enumerate(SCRIPT):
        rows = []
        for ident, hm in batch:
            value = json.dumps({"idJam": ident, "commune": "C", "country": "XA", "speedKmh": 5,
                                "timestamp": _event(hm).strftime("%Y-%m-%dT%H:%M:%S.000Z")})
            rows.append(("jams", 0, offset, DAY + dt.timedelta(hours=2, minutes=k, seconds=1), value.encode()))
            offset += 1
        cols = list(zip(*rows))
        table = pa.table({
            "topic": pa.array(cols[0], pa.string()),
            "partition": pa.array(cols[1], pa.int32()),
            "offset": pa.array(cols[2], pa.int64()),
            "timestamp": pa.array(cols[3], pa.timestamp("us", tz="UTC")),
            "value": pa.array(cols[4], pa.binary()),
        })
        pq.write_table(table, os.path.join(folder, f"{9 - k}.parquet"))


def _area(job, spark):
    return sorted((r.window_start.strftime("%H:%M"), r["count"]) for r in job.read_stats(spark, by_id=False).collect())


EXPECTED = [("00:00", 3), ("00:20", 1), ("00:30", 2), ("01:00", 1)]


def test_visit_emitted_once_after_it_ends(spark):
    root = tempfile.mkdtemp(prefix="visits-")
    landed = os.path.join(root, "landed")
    os.makedirs(landed)
    url = "https://maps.example.test/api/georss"
    t0 = DAY.replace(tzinfo=None)
    batches = [
        [(1, 0, t0, url, '{"a":1}'), (1, 1, t0 + dt.timedelta(seconds=3), url, '{"a":2}')],
        [(2, 0, t0 + dt.timedelta(seconds=70), url, "{}"), (1, 2, t0 + dt.timedelta(seconds=60), "tile", "x")],
        [(3, 0, t0 + dt.timedelta(seconds=120), "tile", "x"),
         (1, 3, t0 + dt.timedelta(seconds=121), url, '{"late":1}')],  # a straggler of a closed visit
    ]
    schema = pa.schema([("visit_id", pa.int64()), ("seq", pa.int64()), ("captured_at", pa.timestamp("us", tz="UTC")),
                        ("url", pa.string()), ("body", pa.string())])
    for k, rows in enumerate(batches):
        cols = list(zip(*rows))
        table = pa.table([list(cols[0]), list(cols[1]), [t.replace(tzinfo=dt.timezone.utc) for t in cols[2]],
                          list(cols[3]), list(cols[4])], schema=schema)
        pq.write_table(table, os.path.join(landed, f"{9 - k}.parquet"))
    stream = LastResponseStream(os.path.join(root, "job"))
    stream.run_available(landed_captures(spark, landed, minutes=1))
    before_flush = sorted((r.visit_id, r.seq) for r in stream.read_emitted(spark).collect())
    assert before_flush == [(1, 1), (2, 0)]
    stream.flush(spark)
    assert sorted((r.visit_id, r.seq) for r in stream.read_emitted(spark).collect()) == [(1, 1), (2, 0)]


def test_newest_minutes_wait_and_rows_landed_too_late_stop_the_reader():
    root = tempfile.mkdtemp(prefix="delay-")
    _land(root)
    os.rename(os.path.join(root, "8.parquet"), os.path.join(root, "_8"))
    schema = T.StructType([TOPIC_MESSAGE_SCHEMA["timestamp"]])
    reader = MinuteReader({"path": root, "time": "timestamp", "minutes": "3", "delay": "1"}, schema)
    first = reader.initialOffset()["minute"]
    ends = []
    for _ in range(3):
        ends.append(reader.latestOffset()["minute"] - first)
        reader.partitions({"minute": first}, {"minute": first + ends[-1]})
    assert ends == [3, 4, 4]
    os.rename(os.path.join(root, "_8"), os.path.join(root, "8.parquet"))
    with pytest.raises(ValueError, match="landed after its minutes were served"):
        reader.latestOffset()


def test_rows_of_earlier_batches_are_left_out_without_a_join(spark):
    jam = lambda id_, speed: f'{{"idJam":"{id_}","speedKmh":{speed},"timestamp":"2024-01-01T00:00:00Z"}}'
    batch = messages(spark, [("jams", 0, i, at(i), v) for i, v in enumerate([jam("new", 1), jam("old", 2), jam("new", 3), "{}"])])
    known = spark.createDataFrame([("old", at()), ("new", at(5))], "idjam string, timestamp timestamp")
    rows = M.dedup_first_arrival(M.decode(batch, JAMS), JAMS, known)
    assert [(r.idjam, r.speedkmh, r.offset) for r in rows.collect()] == [("new", 1.0, 0)]
    assert "Join" not in rows._jdf.queryExecution().optimizedPlan().toString()
