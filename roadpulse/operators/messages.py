"""Topic messages: decode, quarantine, deduplicate, filter, replay and encode.

Every function takes and returns DataFrames and works the same on a batch or a
streaming DataFrame (except the deduplication, whose streaming form lives in
`roadpulse.streaming`).

Decoded rows keep the message's arrival as three extra columns:
`broker_time`, `partition`, `offset`. They order redeliveries (first arrival
wins the dedup) and history writes (last arrival wins the upsert).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadpulse.feeds import ALERTS, JAMS, SLOW_SPEED_KMH, Feed
from roadpulse.functions.jsonvalues import sealed_object, whole_object
from roadpulse.functions.text import utf8_text
from roadpulse.functions.timefmt import iso_utc_millis, parse_iso_instant

ARRIVAL = ["broker_time", "partition", "offset"]
MESSAGE_KEY = ["topic", "partition", "offset"]


def _decoded_columns(feed: Feed, parsed: Column, ok: Column) -> list[Column]:
    cols = []
    for f in feed.fields:
        v = F.when(ok, parsed[f.message])
        if f.stored == "timestamp":
            v = parse_iso_instant(v)
        cols.append(v.alias(f.stored))
    return cols


def decode(messages: DataFrame, feed: Feed) -> DataFrame:
    """Decode landed messages of one feed's topic into typed rows with stored column names.

    One row per input row. A null, empty, unparseable or non-object value gives a
    row of nulls; `parse_ok` tells those apart. Arrival columns are kept.
    """
    text = utf8_text("value")
    staged = messages.where(F.col("topic") == feed.topic).select(
        "topic",
        "partition",
        "offset",
        F.col("timestamp").alias("broker_time"),
        sealed_object(text, feed.message_schema).alias("sealed"),
    ).withColumn("m", whole_object("sealed")).withColumn("parse_ok", F.col("m").isNotNull())
    return staged.select(
        "topic", "partition", "offset", "broker_time", "parse_ok",
        *_decoded_columns(feed, F.col("m"), F.col("parse_ok")),
    )


# Fields of both message kinds, for one parse of a mixed-topic scan.
_ANY_SCHEMA = T.StructType(
    [T.StructField(n, T.StringType()) for n in ("idJam", "idAlert", "timestamp")]
)


def decode_any(messages: DataFrame) -> DataFrame:
    """Decode the id and event time of messages of both topics in one scan and one parse.

    Columns: topic, partition, offset, broker_time, parse_ok, id, event_time.
    Messages of other topics are dropped.
    """
    text = utf8_text("value")
    staged = messages.where(F.col("topic").isin(JAMS.topic, ALERTS.topic)).select(
        "topic",
        "partition",
        "offset",
        F.col("timestamp").alias("broker_time"),
        sealed_object(text, _ANY_SCHEMA).alias("sealed"),
    ).withColumn("m", whole_object("sealed")).withColumn("parse_ok", F.col("m").isNotNull())
    raw_id = F.when(F.col("topic") == JAMS.topic, F.col("m.idJam")).otherwise(F.col("m.idAlert"))
    return staged.select(
        "topic", "partition", "offset", "broker_time", "parse_ok",
        F.when(F.col("parse_ok"), raw_id).alias("id"),
        parse_iso_instant(F.when(F.col("parse_ok"), F.col("m.timestamp"))).alias("event_time"),
    )


def reject_reason(parse_ok: Column, id_col: Column, time_col: Column) -> Column:
    """Why a decoded message cannot be kept, or null when it can."""
    return (
        F.when(~parse_ok, F.lit("unparseable"))
        .when(id_col.isNull(), F.lit("missing_id"))
        .when(time_col.isNull(), F.lit("bad_timestamp"))
    )


def rejects(decoded_any: DataFrame) -> DataFrame:
    """Messages (once each, however often landed) that cannot be kept, with the reason.

    Only rejected rows (a small share) reach the shuffle that collapses rows landed
    twice. The reason is exploded from an array of one element or none: a filter on
    it would be pushed below the parse and repeat it.
    """
    reason = reject_reason(F.col("parse_ok"), F.col("id"), F.col("event_time"))
    return (
        decoded_any.select(*MESSAGE_KEY, F.explode(F.array_compact(F.array(reason))).alias("reason"))
        .dropDuplicates(MESSAGE_KEY)
    )


def kept(decoded: DataFrame, feed: Feed) -> DataFrame:
    """Decoded rows with an id and a valid event time."""
    return decoded.where(F.col(feed.id_column).isNotNull() & F.col("timestamp").isNotNull())


def message_keys(decoded: DataFrame, feed: Feed) -> DataFrame:
    """Id and event time of each decoded row, for joins.

    They are exploded from an array of one element: the filters that a join adds on its keys would be pushed below the
    parse and repeat it.
    """
    key = F.struct(feed.id_column, "timestamp")
    return decoded.select(F.explode(F.array(key)).alias("k")).select("k.*")


def dedup_first_arrival(decoded: DataFrame, feed: Feed, known: DataFrame | None = None) -> DataFrame:
    """One row per (id, event time): the first to arrive (broker time, partition, offset).

    Keys that stand in `known` are left out. They meet the rows in the same aggregate, so that needs no join.

    An aggregate with a map-side partial min_by, so repeated keys collapse
    before the shuffle (sort-based: the buffer is a struct, so it spills
    rather than fails on a hot key). Arrival columns of the kept message are
    returned.
    """
    key = [feed.id_column, "timestamp"]
    first = F.min_by(F.struct(*feed.columns, *ARRIVAL), F.struct(*ARRIVAL)).alias("r")
    # Rows without an id or time form null-key groups, dropped after grouping
    # through an aggregate flag, and every output column (the key included) is
    # read from the aggregate result. A filter on the grouping keys, written here
    # or inferred later from a join on the id, would otherwise be pushed under
    # the parse into the scan and parse every message a second time.
    complete = F.col(feed.id_column).isNotNull() & F.col("timestamp").isNotNull()
    rows = decoded
    if known is not None:
        rows = decoded.select(*feed.columns, *ARRIVAL, F.lit(True).alias("new")).unionByName(
            known.select(*key, F.lit(False).alias("new")), allowMissingColumns=True)
        complete = complete & F.col("new")
    complete = F.bool_and(complete).alias("complete")
    return (
        rows.groupBy(*key)
        .agg(first, complete)
        .where(F.col("complete"))
        .select(*[F.col(f"r.{c}").alias(c) for c in feed.columns + ARRIVAL])
    )


def is_slow(max_speed: float = SLOW_SPEED_KMH) -> Column:
    speed = F.col("speedkmh")
    return (speed < F.lit(max_speed)) & ~F.isnan(speed)


def slow(rows: DataFrame, max_speed: float = SLOW_SPEED_KMH) -> DataFrame:
    """Rows moving strictly slower than max_speed; null and NaN speeds are dropped."""
    return rows.where(is_slow(max_speed))


def feed_rows(rows: DataFrame, feed: Feed) -> DataFrame:
    """Only the stored columns of a feed, in order."""
    return rows.select(*feed.columns)


# Fields of both kinds of record, in one layout.
RECORD = {
    "commune": "string", "country": "string", "streetname": "string", "streetend": "string",
    "speedkmh": "double", "length": "double", "typealert": "string", "timestamp": "timestamp",
}


def common_records(rows: DataFrame, feed: Feed, *others: str) -> DataFrame:
    """Rows of either feed in one layout: `others`, the id, and the fields of both kinds, null where a kind has none."""
    fields = [(F.col(c) if c in feed.columns else F.lit(None)).cast(t).alias(c) for c, t in RECORD.items()]
    return rows.select(*others, F.col(feed.id_column).alias("id"), *fields)


def decode_either_name(messages: DataFrame, feed: Feed) -> DataFrame:
    """Decode messages whose fields may stand under their names in the map payload.

    A field that is null under its message name is read under its payload name. The timestamp may also be a
    number: whole milliseconds since the epoch, in the years 1 to 9999. Other rules are those of `decode`.
    """
    text = utf8_text("value")
    payload = T.StructType([
        *[T.StructField(f.payload, f.dtype) for f in feed.fields if f.payload], T.StructField("timestamp", T.DoubleType()),
    ])
    parsed = (
        messages.where(F.col("topic") == feed.topic)
        .select(*MESSAGE_KEY, F.col("timestamp").alias("broker_time"), sealed_object(text, feed.message_schema).alias("m"),
                sealed_object(text, payload).alias("p"))
        .select(*MESSAGE_KEY, "broker_time", whole_object("m").alias("m"), whole_object("p").alias("p"))
    )
    millis = F.col("p.timestamp")
    instant = F.when(
        (millis == F.rint(millis)) & millis.between(-62_135_596_800_000, 253_402_300_799_999),
        F.timestamp_millis(millis.cast("bigint")),
    )
    fields = [
        F.coalesce(F.col("m")[f.message], F.col("p")[f.payload]) if f.payload
        else F.coalesce(parse_iso_instant(F.col("m")[f.message]), instant)
        for f in feed.fields
    ]
    return parsed.select(
        *MESSAGE_KEY, "broker_time", F.col("m").isNotNull().alias("parse_ok"), *[c.alias(f.stored) for c, f in zip(fields, feed.fields)])


def replay(messages: DataFrame) -> DataFrame:
    """Every message once, its value decoded to text for inspection; nothing parsed or filtered."""
    return messages.dropDuplicates(MESSAGE_KEY).select(
        *MESSAGE_KEY, F.col("timestamp").alias("broker_time"), utf8_text("value").alias("value")
    )


def encode(rows: DataFrame, feed: Feed) -> DataFrame:
    """Rows as keyless JSON messages in the producer's field names, routed to the feed's topic.

    A null field is omitted; timestamps are ISO-8601 UTC text with milliseconds.
    """
    fields = []
    for f in feed.fields:
        c = F.col(f.stored)
        if f.stored == "timestamp":
            c = iso_utc_millis(c)
        fields.append(c.alias(f.message))
    return rows.select(F.lit(feed.topic).alias("topic"), F.to_json(F.struct(*fields)).alias("value"))


def with_surrogate_ids(decoded: DataFrame, feed: Feed) -> DataFrame:
    """Replace the id with a fresh random version-4 UUID per row.

    `uuid()` is nondeterministic, so Catalyst evaluates it once per row; callers
    that reuse the rows in several outputs must land them first (a retried task
    would draw new ids).
    """
    return decoded.withColumn(feed.id_column, F.expr("uuid()"))

