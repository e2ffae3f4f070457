"""Delivery and validation reports over the landed topics.

A message is (topic, partition, offset); a row landed twice is the same
message. Reports first collapse rows to messages with an aggregate on that key
(combined map-side), then summarise per partition, hour or day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.feeds import WATERMARK_DELAY
from roadpulse.functions.timefmt import interval_micros, utc_day
from roadpulse.operators.messages import MESSAGE_KEY, reject_reason

REASONS = ["unparseable", "missing_id", "bad_timestamp"]


def duplicate_delivery(messages: DataFrame) -> DataFrame:
    """Per topic partition: rows landed, messages, null values and distinct non-null values."""
    per_message = messages.groupBy(*MESSAGE_KEY).agg(
        F.count(F.lit(1)).alias("n"), F.first("value").alias("value")
    )
    per_partition = per_message.groupBy("topic", "partition").agg(
        F.sum("n").alias("landed_rows"),
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("value").isNull(), F.lit(1))).alias("null_values"),
    )
    distinct_values = (
        per_message.where(F.col("value").isNotNull())
        .groupBy("topic", "partition", "value")
        .agg(F.count(F.lit(1)).alias("copies"))
        .groupBy("topic", "partition")
        .agg(F.count(F.lit(1)).alias("distinct_values"))
    )
    return per_partition.join(distinct_values, ["topic", "partition"], "left").select(
        "topic",
        "partition",
        "landed_rows",
        "messages",
        "null_values",
        F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"),
    )


def offset_gaps(messages: DataFrame) -> DataFrame:
    """Per topic partition: first and last offset, distinct offsets and how many are missing."""
    per_message = messages.select(*MESSAGE_KEY).distinct()
    return (
        per_message.groupBy("topic", "partition")
        .agg(
            F.min("offset").alias("first_offset"),
            F.max("offset").alias("last_offset"),
            F.count(F.lit(1)).alias("messages"),
        )
        .withColumn("missing", F.col("last_offset") - F.col("first_offset") + 1 - F.col("messages"))
    )


def quality_by_hour(decoded_any: DataFrame) -> DataFrame:
    """Per topic and UTC broker hour: messages, each reject reason, and kept messages."""
    reason = reject_reason(F.col("parse_ok"), F.col("id"), F.col("event_time"))
    per_message = (
        decoded_any.select(
            *MESSAGE_KEY, F.window("broker_time", "1 hour").start.alias("hour_start"), reason.alias("reason")
        )
        .groupBy(*MESSAGE_KEY, "hour_start")
        .agg(F.first("reason").alias("reason"))
    )
    counts = [F.count(F.when(F.col("reason") == r, F.lit(1))).alias(r) for r in REASONS]
    return per_message.groupBy("topic", "hour_start").agg(
        F.count(F.lit(1)).alias("messages"),
        *counts,
        F.count(F.when(F.col("reason").isNull(), F.lit(1))).alias("kept"),
    )


def delay_audit(decoded_any: DataFrame, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Per topic and UTC event day: kept messages, late and early ones, and the longest delay."""
    reason = reject_reason(F.col("parse_ok"), F.col("id"), F.col("event_time"))
    kept = (
        decoded_any.select(*MESSAGE_KEY, "broker_time", "event_time", reason.alias("reason"))
        .groupBy(*MESSAGE_KEY)
        .agg(
            F.first("broker_time").alias("broker_time"),
            F.first("event_time").alias("event_time"),
            F.first("reason").alias("reason"),
        )
        .where(F.col("reason").isNull())
    )
    delay_us = F.unix_micros("broker_time") - F.unix_micros("event_time")
    return (
        kept.select("topic", utc_day("event_time").alias("day"), delay_us.alias("delay_us"))
        .groupBy("topic", "day")
        .agg(
            F.count(F.lit(1)).alias("kept"),
            F.count(F.when(F.col("delay_us") > interval_micros(delay), F.lit(1))).alias("late"),
            F.count(F.when(F.col("delay_us") < 0, F.lit(1))).alias("ahead"),
            (F.max("delay_us") / F.lit(1_000_000.0)).alias("max_delay_seconds"),
        )
    )
