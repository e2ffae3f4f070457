"""Event-time window counts and summaries.

All windows are epoch-aligned in UTC and cover [start, end). Null group keys
form their own group and text compares exactly. Distinct counts are computed in
two aggregation levels (group + id, then group) rather than with a DISTINCT
aggregate, so Spark needs no Expand of the input and both levels combine
map-side before their shuffle; a hot id collapses to one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.feeds import SLOW_SPEED_KMH, WINDOW, Feed
from roadpulse.functions.text import unicode_trim
from roadpulse.functions.timefmt import utc_day


def _windowed(rows: DataFrame, size: str, slide: str | None = None) -> DataFrame:
    w = F.window("timestamp", size, slide) if slide else F.window("timestamp", size)
    return rows.withColumn("w", w)


def window_counts(rows: DataFrame, feed: Feed, by_id: bool = True, size: str = WINDOW) -> DataFrame:
    """Rows per tumbling window and feed keys (with or without the id), in the stats layout."""
    keys = list(feed.count_keys if by_id else feed.area_keys)
    return (
        _windowed(rows, size)
        .groupBy("w", *keys)
        .count()
        .select(*keys, "count", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"))
    )


def unique_row_counts(rows: DataFrame, feed: Feed, size: str = WINDOW) -> DataFrame:
    """Window counts where every row carries a fresh unique id, so each row is its own group.

    Grouping on a key that is unique per row is the identity: each row yields
    count 1 in the window of its event time. It is computed as a projection,
    with no shuffle; the id itself is not returned.
    """
    keys = list(feed.area_keys)
    return _windowed(rows.where(F.col("timestamp").isNotNull()), size).select(
        *keys,
        F.lit(1).cast("bigint").alias("count"),
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
    )


def sliding_counts(rows: DataFrame, keys: list[str], size: str, slide: str) -> DataFrame:
    """Rows per overlapping window (each row lands in size/slide windows) and keys."""
    return (
        _windowed(rows, size, slide)
        .groupBy("w", *keys)
        .count()
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *keys, "count")
    )


def hourly_slow_summary(slow_rows: DataFrame) -> DataFrame:
    """Per hour, commune and country: observations, distinct jams, min and mean speed."""
    per_jam = (
        _windowed(slow_rows, "1 hour")
        .groupBy("w", "commune", "country", "idjam")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("speedkmh").alias("min_speed"),
            F.sum("speedkmh").alias("sum_speed"),
            F.count("speedkmh").alias("n_speed"),
        )
    )
    return per_jam.groupBy("w", "commune", "country").agg(
        F.sum("n").alias("observations"),
        F.count(F.lit(1)).alias("distinct_jams"),
        F.min("min_speed").alias("min_speedkmh"),
        (F.sum("sum_speed") / F.sum("n_speed")).alias("avg_speedkmh"),
    ).select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "commune",
        "country",
        "observations",
        "distinct_jams",
        "min_speedkmh",
        "avg_speedkmh",
    )


def compared_with_usual(rows: DataFrame) -> DataFrame:
    """Rows per hour, commune and country beside the usual number at that hour of the UTC day.

    Usual is the mean over all other days from the first to the last day of `rows`, days without rows included.
    It is null if there is one day only. Only hourly counts are compared, never the rows themselves.
    """
    hourly = _windowed(rows, "1 hour").groupBy("w", "commune", "country").agg(F.count("*").alias("observations"))
    hours = hourly.withColumn("hour", F.floor(F.unix_seconds("w.start") / 3600))
    day = F.floor(F.col("hour") / 24)
    days = hours.agg(F.max(day) - F.min(day) + 1).scalar()
    same_hour = Window.partitionBy("commune", "country", F.pmod("hour", F.lit(24)))
    others = F.sum("observations").over(same_hour) - F.col("observations")
    compared = hours.withColumn("usual", F.try_divide(others.cast("double"), days - 1))
    return compared.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "commune", "country", "observations",
        "usual", F.try_divide(F.col("observations").cast("double"), F.col("usual")).alias("ratio"),
    )


def normalised_type(col: str = "typealert"):
    """Alert type with surrounding white space removed and upper-cased, so variants fall together."""
    return F.upper(unicode_trim(col))


def daily_alerts_by_type(alerts: DataFrame) -> DataFrame:
    """Per UTC day, country and normalised type: alerts and distinct alert ids."""
    per_alert = (
        alerts.select(
            utc_day("timestamp").alias("day"), "country", normalised_type().alias("typealert"), "idalert"
        )
        .groupBy("day", "country", "typealert", "idalert")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_alert.groupBy("day", "country", "typealert").agg(
        F.sum("n").alias("alerts"), F.count(F.lit(1)).alias("distinct_alerts")
    )


AREAS = {"street": ["country", "commune", "streetname"], "commune": ["country", "commune"], "country": ["country"], "all": []}


def daily_report(slow_rows: DataFrame, alerts: DataFrame) -> DataFrame:
    """Slow observations, slow jams and alerts per UTC day and area, with subtotals up to the whole feed.

    Columns finer than a row's `level` are null. Rows shrink to one for each id and area before the subtotals repeat
    them, and an area's ids are counted in a second step, so no area is gathered in one task.
    """
    areas = AREAS["street"]
    rows = slow_rows.select(utc_day("timestamp").alias("day"), *areas, F.lit("jam").alias("kind"), F.col("idjam").alias("id")).unionByName(
        alerts.select(utc_day("timestamp").alias("day"), *areas, F.lit("alert").alias("kind"), F.col("idalert").alias("id")))
    each = rows.groupBy("day", *areas, "kind", "id").agg(F.count("*").alias("n"))
    levels = [["day", *own, "kind", "id"] for own in AREAS.values()]
    per_id = each.groupingSets(levels, "day", *areas, "kind", "id").agg(
        F.sum("n").alias("n"), (F.grouping("country") + F.grouping("commune") + F.grouping("streetname")).alias("coarser"))
    level = F.element_at(F.array(*map(F.lit, AREAS)), F.col("coarser") + 1)
    jam = F.col("kind") == "jam"
    return per_id.groupBy("day", level.alias("level"), *areas).agg(
        F.sum(F.when(jam, F.col("n")).otherwise(0)).alias("slow_observations"), F.count_if(jam).alias("slow_jams"),
        F.count_if(~jam).alias("alerts"))


def is_slow(max_speed: float = SLOW_SPEED_KMH):
    speed = F.col("speedkmh")
    return F.coalesce((speed < F.lit(max_speed)) & ~F.isnan(speed), F.lit(False))
