"""Windowed statistics queries: the slow-jam and alert counts and their summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadpulse.feeds import ALERTS, JAMS
from roadpulse.operators import counts as C
from roadpulse.operators import messages as M
from roadpulse.plans import oracle_sql as Q
from roadpulse.plans.messages import alerts_decode, deduped, jams_decode, slow_jams


def jams_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Slow-jam observations per 5-minute window, commune, country and jam id."""
    return C.window_counts(slow_jams(spark, folder), JAMS, by_id=True)


def alerts_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Alert observations per 5-minute window, type, country and alert id."""
    return C.window_counts(deduped(spark, folder, ALERTS), ALERTS, by_id=True)


def jams_area_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Slow-jam observations per 5-minute window, commune and country (area totals)."""
    return C.window_counts(slow_jams(spark, folder), JAMS, by_id=False)


def alerts_area_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts per 5-minute window, type and country (area totals)."""
    return C.window_counts(deduped(spark, folder, ALERTS), ALERTS, by_id=False)


def jams_surrogate_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Slow-jam window counts when every row gets a fresh id: no dedup, each row counts once."""
    return C.unique_row_counts(M.slow(M.with_surrogate_ids(jams_decode(spark, folder), JAMS)), JAMS)


def alerts_surrogate_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Alert window counts when every row gets a fresh id: each row counts once."""
    return C.unique_row_counts(M.with_surrogate_ids(alerts_decode(spark, folder), ALERTS), ALERTS)


def commune_hourly_slow_jams(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly slow observations, distinct slow jams and speeds per commune and country."""
    return C.hourly_slow_summary(slow_jams(spark, folder))


def jam_sliding_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Slow-jam observations per commune in 15-minute windows starting every 5 minutes."""
    return C.sliding_counts(slow_jams(spark, folder), ["commune", "country"], "15 minutes", "5 minutes")


def country_daily_alerts_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Daily alerts and distinct alerts per country and normalised alert type."""
    return C.daily_alerts_by_type(deduped(spark, folder, ALERTS))


def congestion_vs_usual(spark: SparkSession, folder: str) -> DataFrame:
    """Slow observations per commune and hour against the usual number at that hour: abnormal congestion stands out."""
    return C.compared_with_usual(slow_jams(spark, folder))


def daily_traffic_report(spark: SparkSession, folder: str) -> DataFrame:
    """Daily slow jams and alerts per street, with subtotals per commune, country and overall."""
    return C.daily_report(slow_jams(spark, folder), deduped(spark, folder, ALERTS))


def _counts_sql(src: str, keys: list[str], seconds: int = 300) -> str:
    k = ", ".join(keys)
    return f"""
    SELECT {k}, count(*) AS "count", {Q.bucket_start_sql('"timestamp"', seconds)} AS window_start,
           {Q.bucket_end_sql('"timestamp"', seconds)} AS window_end
    FROM ({src}) s
    GROUP BY {k}, window_start, window_end
    """


JAMS_WINDOW_COUNTS_SQL = _counts_sql(Q.slow_sql(JAMS), ["commune", "country", "idjam"])
ALERTS_WINDOW_COUNTS_SQL = _counts_sql(Q.dedup_sql(ALERTS), ["typealert", "country", "idalert"])
JAMS_AREA_COUNTS_SQL = _counts_sql(Q.slow_sql(JAMS), ["commune", "country"])
ALERTS_AREA_COUNTS_SQL = _counts_sql(Q.dedup_sql(ALERTS), ["typealert", "country"])

JAMS_SURROGATE_COUNTS_SQL = f"""
SELECT commune, country, 1::BIGINT AS "count", {Q.bucket_start_sql('"timestamp"', 300)} AS window_start,
       {Q.bucket_end_sql('"timestamp"', 300)} AS window_end
FROM ({Q.decoded_sql(JAMS)}) d
WHERE speedkmh < 20 AND NOT isnan(speedkmh) AND "timestamp" IS NOT NULL
"""

ALERTS_SURROGATE_COUNTS_SQL = f"""
SELECT typealert, country, 1::BIGINT AS "count", {Q.bucket_start_sql('"timestamp"', 300)} AS window_start,
       {Q.bucket_end_sql('"timestamp"', 300)} AS window_end
FROM ({Q.decoded_sql(ALERTS)}) d
WHERE "timestamp" IS NOT NULL
"""

COMMUNE_HOURLY_SLOW_JAMS_SQL = f"""
SELECT {Q.bucket_start_sql('"timestamp"', 3600)} AS window_start,
       {Q.bucket_end_sql('"timestamp"', 3600)} AS window_end,
       commune, country, count(*) AS observations, count(DISTINCT idjam) AS distinct_jams,
       min(speedkmh) AS min_speedkmh, avg(speedkmh) AS avg_speedkmh
FROM ({Q.slow_sql(JAMS)}) s
GROUP BY window_start, window_end, commune, country
"""

JAM_SLIDING_COUNTS_SQL = f"""
SELECT to_timestamp(b * 300) AS window_start, to_timestamp(b * 300 + 900) AS window_end,
       commune, country, count(*) AS "count"
FROM (SELECT commune, country, epoch_us("timestamp") // 300000000 - k AS b
      FROM ({Q.slow_sql(JAMS)}) s, (VALUES (0), (1), (2)) t(k)) x
GROUP BY b, commune, country
"""

COUNTRY_DAILY_ALERTS_BY_TYPE_SQL = f"""
SELECT {Q.utc_day_sql('"timestamp"')} AS day, country,
       upper(regexp_replace(typealert, '^[\\s\\x{{00A0}}\\x{{FEFF}}]+|[\\s\\x{{00A0}}\\x{{FEFF}}]+$', '', 'g')) AS typealert,
       count(*) AS alerts, count(DISTINCT idalert) AS distinct_alerts
FROM ({Q.dedup_sql(ALERTS)}) a
GROUP BY 1, 2, 3
"""

CONGESTION_VS_USUAL_SQL = f"""
WITH hourly AS (SELECT epoch_us("timestamp") // 3600000000 AS h, commune, country, count(*) AS n
                FROM ({Q.slow_sql(JAMS)}) s GROUP BY ALL),
span AS (SELECT max(h // 24) - min(h // 24) + 1 AS days FROM hourly),
compared AS (
  SELECT a.h, a.commune, a.country, a.n, coalesce(sum(b.n), 0) / nullif((SELECT days FROM span) - 1, 0) AS usual
  FROM hourly a LEFT JOIN hourly b ON b.h % 24 = a.h % 24 AND b.h <> a.h
   AND b.commune IS NOT DISTINCT FROM a.commune AND b.country IS NOT DISTINCT FROM a.country
  GROUP BY a.h, a.commune, a.country, a.n)
SELECT to_timestamp(h * 3600) AS window_start, to_timestamp(h * 3600 + 3600) AS window_end, commune, country,
       n AS observations, usual, n / nullif(usual, 0) AS ratio
FROM compared
"""

DAILY_TRAFFIC_REPORT_SQL = f"""
WITH seen AS (
  SELECT {Q.utc_day_sql('"timestamp"')} AS day, country, commune, streetname, idjam, NULL AS idalert FROM ({Q.slow_sql(JAMS)}) j
  UNION ALL
  SELECT {Q.utc_day_sql('"timestamp"')}, country, commune, streetname, NULL, idalert FROM ({Q.dedup_sql(ALERTS)}) a)
SELECT day, CASE GROUPING(country, commune, streetname) WHEN 0 THEN 'street' WHEN 1 THEN 'commune' WHEN 3 THEN 'country' ELSE 'all' END AS level,
       country, commune, streetname, count(idjam) AS slow_observations, count(DISTINCT idjam) AS slow_jams,
       count(DISTINCT idalert) AS alerts
FROM seen
GROUP BY GROUPING SETS ((day, country, commune, streetname), (day, country, commune), (day, country), (day))
"""
