"""Per-jam, per-street and per-area analytics over deduplicated records.

Hot keys are expected: one jam id can carry a large share of all rows. Every
aggregate here combines map-side before its shuffle, distinct counts use two
aggregation levels, and ordered per-id logic (sessions) splits each id by time
bucket so no task ever holds all rows of one id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.feeds import SLOW_SPEED_KMH, WINDOW
from roadpulse.functions.text import name_key
from roadpulse.functions.timefmt import interval_micros, utc_day
from roadpulse.operators.counts import is_slow


def jam_lifetimes(jams: DataFrame, max_speed: float = SLOW_SPEED_KMH) -> DataFrame:
    """Per jam id: first and last sighting, observations, slow observations, speed range."""
    return jams.groupBy("idjam").agg(
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        F.count(F.lit(1)).alias("observations"),
        F.count(F.when(is_slow(max_speed), F.lit(1))).alias("slow_observations"),
        F.min("speedkmh").alias("min_speedkmh"),
        F.max("speedkmh").alias("max_speedkmh"),
    )


def alert_lifetimes(alerts: DataFrame) -> DataFrame:
    """Per alert id: first and last sighting, sightings, distinct non-null types (exact text)."""
    per_type = alerts.groupBy("idalert", "typealert").agg(
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        F.count(F.lit(1)).alias("n"),
    )
    return per_type.groupBy("idalert").agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("n").alias("sightings"),
        F.count("typealert").alias("types"),
    )


def sessions(rows: DataFrame, key: str, gap: str = "15 minutes", bucket: str = "1 hour") -> DataFrame:
    """Episodes per key: maximal runs of sightings each at most `gap` after the previous one.

    Rows are split by (key, time bucket), so no task holds all rows of a hot key.
    One window pass over each bucket's rows marks the starts that lie inside the
    bucket (a gap from the previous row of the same bucket). A per-(key, bucket)
    summary, at most (time span / bucket) rows per key, settles the rest: a
    bucket's first row starts an episode when the previous bucket's last
    sighting is more than `gap` before it, and a row's episode is the latest
    start at or before it (starts only grow with time).
    """
    gap_us = interval_micros(gap)
    bucket_us = interval_micros(bucket)
    us = F.unix_micros("timestamp")
    t = rows.select(key, "timestamp", us.alias("us"), F.floor(us / bucket_us).alias("bucket"))

    in_bucket = Window.partitionBy(key, "bucket").orderBy("us")
    marked = (
        t.withColumn("prev_in_bucket", F.lag("us").over(in_bucket))
        .withColumn(
            "inner_start",
            F.when(F.col("us") - F.col("prev_in_bucket") > gap_us, F.col("us")),
        )
        .withColumn("local_start", F.max("inner_start").over(in_bucket.rowsBetween(Window.unboundedPreceding, 0)))
    )
    earlier = Window.partitionBy(key).orderBy("bucket")
    summary = (
        marked.groupBy(key, "bucket")
        .agg(F.min("us").alias("first_us"), F.max("us").alias("last_us"), F.max("inner_start").alias("inner_max"))
        .withColumn("prev_last", F.lag("last_us").over(earlier))
        .withColumn(
            "first_start",
            F.when(F.col("prev_last").isNull() | (F.col("first_us") - F.col("prev_last") > gap_us), F.col("first_us")),
        )
        .withColumn("bucket_max_start", F.greatest("inner_max", "first_start"))
        .withColumn(
            "carried",
            F.max("bucket_max_start").over(earlier.rowsBetween(Window.unboundedPreceding, -1)),
        )
        .select(key, "bucket", "first_start", "carried")
    )
    assigned = marked.join(summary, [key, "bucket"]).withColumn(
        "session_us", F.coalesce("local_start", "first_start", "carried")
    )
    return assigned.groupBy(key, "session_us").agg(
        F.min("timestamp").alias("session_start"),
        F.max("timestamp").alias("session_end"),
        F.count(F.lit(1)).alias("observations"),
    ).select(key, "session_start", "session_end", "observations")


def street_slow_share(jams: DataFrame, max_speed: float = SLOW_SPEED_KMH) -> DataFrame:
    """Per (commune, country, street): sightings, slow sightings and their share."""
    return jams.groupBy("commune", "country", "streetname").agg(
        F.count(F.lit(1)).alias("observations"),
        F.count(F.when(is_slow(max_speed), F.lit(1))).alias("slow_observations"),
    ).withColumn("slow_share", F.col("slow_observations") / F.col("observations"))


def same_street_windows(slow_jams: DataFrame, alerts: DataFrame, size: str = WINDOW) -> DataFrame:
    """Windows and (commune, street) with both slow jams and alerts, with both counts.

    Each side is aggregated to one row per window and street before the join.
    """

    def per_street(rows: DataFrame, name: str) -> DataFrame:
        return (
            rows.where(F.col("commune").isNotNull() & F.col("streetname").isNotNull())
            .groupBy(F.window("timestamp", size).alias("w"), "commune", "streetname")
            .agg(F.count(F.lit(1)).alias(name))
        )

    return per_street(slow_jams, "slow_jams").join(per_street(alerts, "alerts"), ["w", "commune", "streetname"]).select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "commune",
        "streetname",
        "slow_jams",
        "alerts",
    )


def distinct_jams_per_day(jams: DataFrame) -> DataFrame:
    """Exact distinct jam ids per UTC day, commune and country."""
    per_id = jams.select(utc_day("timestamp").alias("day"), "commune", "country", "idjam").distinct()
    return per_id.groupBy("day", "commune", "country").agg(F.count(F.lit(1)).alias("distinct_jams"))


def approx_distinct_jams_per_day(jams: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct jam ids per UTC day, commune and country.

    One pass, fixed-size sketches merged map-side: no per-id shuffle at all.
    """
    return jams.groupBy(utc_day("timestamp").alias("day"), "commune", "country").agg(
        F.approx_count_distinct("idjam", rsd).alias("distinct_jams")
    )


def heavy_hitters(jams: DataFrame, top: int = 20) -> DataFrame:
    """The `top` jam ids with most sightings (ties by id), ranked 1, 2, ..."""
    counts = jams.groupBy("idjam").agg(F.count(F.lit(1)).alias("observations"))
    best = counts.orderBy(F.col("observations").desc(), F.col("idjam").asc()).limit(top)
    ranked = Window.orderBy(F.col("observations").desc(), F.col("idjam").asc())
    return best.select(F.row_number().over(ranked).cast("int").alias("rank"), "idjam", "observations")


def speed_quantiles(jams: DataFrame, size: str = "1 hour", accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of speed per hour, commune and country.

    percentile_approx keeps a bounded quantile summary per group (rank error
    1/accuracy) that merges map-side, so a hot group costs no more memory.
    """
    speed = F.col("speedkmh")
    return (
        jams.where(speed.isNotNull() & ~F.isnan(speed))
        .groupBy(F.window("timestamp", size).alias("w"), "commune", "country")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx("speedkmh", [0.5, 0.9], accuracy).alias("q"),
        )
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "commune",
            "country",
            "n",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
        )
    )


def commune_name_variants(rows: DataFrame) -> DataFrame:
    """Name keys (trimmed, lower-cased commune) spelt two or more ways, with row counts."""
    per_spelling = (
        rows.where(F.col("commune").isNotNull())
        .groupBy("commune")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("name_key", name_key("commune"))
    )
    return (
        per_spelling.groupBy("name_key")
        .agg(F.count(F.lit(1)).alias("spellings"), F.sum("n").alias("rows"))
        .where(F.col("spellings") >= 2)
    )


def preceding_alert(slow_rows: DataFrame, alerts: DataFrame, within: str = "30 minutes") -> DataFrame:
    """For each jam id, the alert last seen on its street at most `within` before the jam was first slow.

    Time is cut into spans of `within`. An alert counts in its own span and the next, so each jam finds all
    its candidates in one span, and one ordered pass replaces a join of all jams and alerts of a street. Of alerts seen
    at the same time the least id wins. A jam without a commune or street has no candidates.
    """
    span_us = interval_micros(within)
    span = F.floor(F.unix_micros("at") / F.lit(span_us))
    first = F.min_by(F.struct("commune", "streetname"), "timestamp").alias("first")
    jams = slow_rows.groupBy("idjam").agg(first, F.min("timestamp").alias("at")).select(
        "idjam", "at", "first.commune", "first.streetname", F.lit(True).alias("is_jam"))
    seen = alerts.where(F.col("commune").isNotNull() & F.col("streetname").isNotNull()).select(
        F.col("timestamp").alias("at"), "commune", "streetname", F.lit(False).alias("is_jam"), "idalert",
        F.struct("idalert", "typealert", F.col("timestamp").alias("alert_seen")).alias("alert"))
    events = jams.withColumn("span", span).unionByName(
        seen.withColumn("span", F.explode(F.array(span, span + 1))), allowMissingColumns=True)
    so_far = Window.partitionBy("commune", "streetname", "span").orderBy("at", "is_jam", F.desc("idalert")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    last = events.withColumn("last", F.last("alert", ignorenulls=True).over(so_far)).where("is_jam")
    near = F.unix_micros("at") - F.unix_micros("last.alert_seen") <= span_us
    return last.select("idjam", F.col("at").alias("slow_since"), "commune", "streetname", F.when(near, F.col("last")).alias("a")).select(
        "idjam", "slow_since", "commune", "streetname", "a.idalert", "a.typealert", "a.alert_seen")
