"""Schemas of the traffic feed and the two feed specs (jams, alerts).

Jams and alerts differ only in data: which message fields they carry, what the
stored columns are called, which column is the id and which columns key the
windowed statistics. Everything downstream is written once against a `Feed`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Default settings of the feed.
SLOW_SPEED_KMH = 20.0          # a jam is slow when strictly below this speed
WINDOW = "5 minutes"           # tumbling statistics window
WATERMARK_DELAY = "10 minutes"  # event-time lateness allowed before counts drop a row
TRAFFIC_URL_PATTERN = "/api/georss"  # case-sensitive url substring of traffic responses
VISIT_GAP_SECONDS = 10         # a visit is over after this much capture time without captures


@dataclass(frozen=True)
class Field:
    message: str      # name in the topic message JSON
    stored: str       # lower-case name in the stored tables
    dtype: T.DataType
    payload: str | None = None  # name in the captured map payload, if it comes from there


@dataclass(frozen=True)
class Feed:
    kind: str                     # 'jam' or 'alert'
    topic: str                    # topic the records are published to
    payload_array: str            # member of the map payload holding the records
    fields: tuple[Field, ...]
    id_column: str                # stored id column
    count_keys: tuple[str, ...]   # group keys of the windowed statistics, id last
    slow_only: bool               # statistics and history keep only slow rows

    @property
    def columns(self) -> list[str]:
        return [f.stored for f in self.fields]

    @property
    def message_schema(self) -> T.StructType:
        """Fixed message schema: every field nullable; numbers as doubles, the rest text."""
        return T.StructType([T.StructField(f.message, f.dtype) for f in self.fields])

    @property
    def stored_schema(self) -> T.StructType:
        return T.StructType(
            [
                T.StructField(f.stored, T.TimestampType() if f.stored == "timestamp" else f.dtype)
                for f in self.fields
            ]
        )

    @property
    def area_keys(self) -> tuple[str, ...]:
        return tuple(k for k in self.count_keys if k != self.id_column)

    def stats_schema(self, by_id: bool = True) -> T.StructType:
        keys = self.count_keys if by_id else self.area_keys
        return T.StructType(
            [T.StructField(k, T.StringType()) for k in keys]
            + [
                T.StructField("count", T.LongType()),
                T.StructField("window_start", T.TimestampType()),
                T.StructField("window_end", T.TimestampType()),
            ]
        )


_S = T.StringType()
_D = T.DoubleType()

# Jam message fields, in message order: (message name, stored name, type, payload name).
JAMS = Feed(
    kind="jam",
    topic="jams",
    payload_array="jams",
    fields=(
        Field("idJam", "idjam", _S, "id"),
        Field("commune", "commune", _S, "city"),
        Field("country", "country", _S, "country"),
        Field("streetName", "streetname", _S, "street"),
        Field("streetEnd", "streetend", _S, "endNode"),
        Field("speedKmh", "speedkmh", _D, "speedKMH"),
        Field("length", "length", _D, "length"),
        Field("timestamp", "timestamp", _S, None),
    ),
    id_column="idjam",
    count_keys=("commune", "country", "idjam"),
    slow_only=True,
)

# Alert message fields, in message order: (message name, stored name, type, payload name).
ALERTS = Feed(
    kind="alert",
    topic="alerts",
    payload_array="alerts",
    fields=(
        Field("idAlert", "idalert", _S, "id"),
        Field("commune", "commune", _S, "city"),
        Field("country", "country", _S, "country"),
        Field("typeAlert", "typealert", _S, "type"),
        Field("streetName", "streetname", _S, "street"),
        Field("timestamp", "timestamp", _S, None),
    ),
    id_column="idalert",
    count_keys=("typealert", "country", "idalert"),
    slow_only=False,
)

FEEDS = {JAMS.topic: JAMS, ALERTS.topic: ALERTS}

# Landed topic messages, one row per message as read from the broker.
TOPIC_MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("value", T.BinaryType()),
    ]
)

CAPTURE_SCHEMA = T.StructType(
    [
        T.StructField("visit_id", T.LongType()),
        T.StructField("seq", T.LongType()),
        T.StructField("captured_at", T.TimestampType()),
        T.StructField("url", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

TARGET_SCHEMA = T.StructType([T.StructField("url", T.StringType()), T.StructField("city", T.StringType())])
