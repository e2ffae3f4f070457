"""Keyed history: one current row per id, versions, change reports and document compaction."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.feeds import Feed
from roadpulse.operators.messages import ARRIVAL
from roadpulse.sources.batchlog import latest_per_key

STATS_GROUP = ["window_start", "commune", "country", "idjam"]


def current_rows(rows: DataFrame, feed: Feed) -> DataFrame:
    """Per id, the row written last: greatest (broker time, partition, offset), whole, nulls included."""
    return latest_per_key(rows, [feed.id_column], feed.columns, order=ARRIVAL)


def versions(writes: DataFrame, feed: Feed) -> DataFrame:
    """Each logged write as a version of its row: valid from its own batch until the next one that wrote the id.

    A write that was appended twice is one version. Null in `valid_to` marks the current version.
    """
    key, others = feed.id_column, [c for c in feed.columns if c != feed.id_column]
    once = latest_per_key(writes, [key, "batch_id"], [key, "batch_id", *others])
    following = F.lead("batch_id").over(Window.partitionBy(key).orderBy("batch_id"))
    return once.select(key, F.col("batch_id").alias("valid_from"), following.alias("valid_to"), *others)


def changes(before: DataFrame, load: DataFrame, feed: Feed) -> DataFrame:
    """For each id the load wrote: inserted, updated (any column differs, null-safe) or unchanged."""
    key = feed.id_column
    others = [c for c in feed.columns if c != key]
    old = before.select(key, *[F.col(c).alias(f"old_{c}") for c in others], F.lit(True).alias("present"))
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"old_{c}")) for c in others])
    return load.join(old, on=key, how="left").select(
        key,
        F.when(F.col("present").isNull(), F.lit("inserted"))
        .when(same, F.lit("unchanged"))
        .otherwise(F.lit("updated"))
        .alias("change"),
    )


def count_corrections(stored: DataFrame, recount: DataFrame, group: list[str] | None = None) -> DataFrame:
    """Recounted groups whose stored count is missing or different, in the statistics layout plus `stored_count`.

    Groups found only in the store are not listed: their messages may no longer exist. Null keys match null.
    """
    group = group or STATS_GROUP
    old = stored.select(*group, F.col("count").alias("stored_count"))
    both = old.unionByName(recount.select(*group, "count", "window_end"), allowMissingColumns=True)
    return (
        both.groupBy(*group)
        .agg(*[F.max(c).alias(c) for c in ("stored_count", "count", "window_end")])
        .where(F.col("count").isNotNull() & ~F.col("count").eqNullSafe(F.col("stored_count")))
        .select(*[c for c in group if c != "window_start"], "stored_count", "count", "window_start", "window_end")
    )


def compact_stats(docs: DataFrame, group: list[str] | None = None) -> DataFrame:
    """Per statistics group, the values of the document written by the latest batch."""
    group = group or STATS_GROUP
    cols = [c for c in docs.columns if c != "batch_id"]
    return latest_per_key(docs, group, cols, order=["batch_id"])
