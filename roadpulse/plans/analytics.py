"""Analytics and delivery-report queries over the decoded feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadpulse.feeds import ALERTS, JAMS
from roadpulse.operators import analytics as A
from roadpulse.operators import graph as G
from roadpulse.operators import messages as M
from roadpulse.operators import reports as R
from roadpulse.plans import oracle_sql as Q
from roadpulse.plans.messages import deduped, slow_jams
from roadpulse.sources.tables import topic_messages


def _jams(spark: SparkSession, folder: str) -> DataFrame:
    return M.feed_rows(deduped(spark, folder, JAMS), JAMS)


def _alerts(spark: SparkSession, folder: str) -> DataFrame:
    return M.feed_rows(deduped(spark, folder, ALERTS), ALERTS)


def jam_lifetimes(spark: SparkSession, folder: str) -> DataFrame:
    """First and last sighting, observations and speed range per jam id."""
    return A.jam_lifetimes(_jams(spark, folder))


def alert_lifetimes(spark: SparkSession, folder: str) -> DataFrame:
    """First and last sighting, sightings and distinct types per alert id."""
    return A.alert_lifetimes(_alerts(spark, folder))


def jam_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Congestion episodes per jam id, split by quiet gaps of more than 15 minutes."""
    return A.sessions(_jams(spark, folder), "idjam", gap="15 minutes")


def alert_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Episodes per alert id, split by quiet gaps of more than 15 minutes: how often an incident reappears."""
    return A.sessions(_alerts(spark, folder), "idalert", gap="15 minutes")


def street_slow_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of sightings per street that were slow."""
    return A.street_slow_share(_jams(spark, folder))


def jams_alerts_same_street(spark: SparkSession, folder: str) -> DataFrame:
    """Streets with slow jams and alerts in the same five-minute window."""
    return A.same_street_windows(slow_jams(spark, folder), _alerts(spark, folder))


def jam_preceding_alert(spark: SparkSession, folder: str) -> DataFrame:
    """For each slow jam, the alert last seen on its street in the half hour before it began, as a likely cause."""
    return A.preceding_alert(slow_jams(spark, folder), _alerts(spark, folder))


def distinct_jams_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct jams per commune, country and UTC day."""
    return A.distinct_jams_per_day(_jams(spark, folder))


def distinct_jams_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate (HyperLogLog++) distinct jams per commune, country and UTC day."""
    return A.approx_distinct_jams_per_day(_jams(spark, folder))


def heavy_hitter_jams(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty jam ids with the most sightings."""
    return A.heavy_hitters(_jams(spark, folder), 20)


def jam_speed_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of speed per commune and hour."""
    return A.speed_quantiles(_jams(spark, folder))


def commune_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Communes spelt several ways (case or surrounding spaces) across jams and alerts."""
    rows = _jams(spark, folder).select("commune").unionByName(_alerts(spark, folder).select("commune"))
    return A.commune_name_variants(rows)


def duplicate_delivery_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows landed twice and redelivered values per topic partition."""
    return R.duplicate_delivery(topic_messages(spark, folder))


def offset_gap_report(spark: SparkSession, folder: str) -> DataFrame:
    """Missing offsets per topic partition."""
    return R.offset_gaps(topic_messages(spark, folder))


def message_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly messages, rejects by reason and kept messages per topic."""
    return R.quality_by_hour(M.decode_any(topic_messages(spark, folder)))


def late_row_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Daily late and early deliveries per topic, against the ten-minute watermark delay."""
    return R.delay_audit(M.decode_any(topic_messages(spark, folder)))


_J = f"SELECT {Q.columns_sql(JAMS)} FROM ({Q.dedup_sql(JAMS)}) d"
_A = f"SELECT {Q.columns_sql(ALERTS)} FROM ({Q.dedup_sql(ALERTS)}) d"
_S = f"SELECT {Q.columns_sql(JAMS)} FROM ({Q.slow_sql(JAMS)}) d"
_SLOW = "(speedkmh < 20 AND NOT isnan(speedkmh))"

JAM_LIFETIMES_SQL = f"""
SELECT idjam, min("timestamp") AS first_seen, max("timestamp") AS last_seen, count(*) AS observations,
       count(*) FILTER (WHERE {_SLOW}) AS slow_observations,
       min(speedkmh) AS min_speedkmh, max(speedkmh) AS max_speedkmh
FROM ({_J}) j GROUP BY idjam
"""

ALERT_LIFETIMES_SQL = f"""
SELECT idalert, min("timestamp") AS first_seen, max("timestamp") AS last_seen, count(*) AS sightings,
       count(DISTINCT typealert) AS types
FROM ({_A}) a GROUP BY idalert
"""

JAM_SESSIONS_SQL = f"""
SELECT idjam, min("timestamp") AS session_start, max("timestamp") AS session_end, count(*) AS observations
FROM (
  SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us("timestamp") - epoch_us(prev) > 900000000 THEN 1 ELSE 0 END)
              OVER (PARTITION BY idjam ORDER BY "timestamp" ROWS UNBOUNDED PRECEDING) AS sid
  FROM (SELECT idjam, "timestamp", lag("timestamp") OVER (PARTITION BY idjam ORDER BY "timestamp") AS prev
        FROM ({_J}) j) x) y
GROUP BY idjam, sid
"""

ALERT_SESSIONS_SQL = f"""
SELECT idalert, min("timestamp") AS session_start, max("timestamp") AS session_end, count(*) AS observations
FROM (
  SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us("timestamp") - epoch_us(prev) > 900000000 THEN 1 ELSE 0 END)
              OVER (PARTITION BY idalert ORDER BY "timestamp" ROWS UNBOUNDED PRECEDING) AS sid
  FROM (SELECT idalert, "timestamp", lag("timestamp") OVER (PARTITION BY idalert ORDER BY "timestamp") AS prev
        FROM ({_A}) a) x) y
GROUP BY idalert, sid
"""

STREET_SLOW_SHARE_SQL = f"""
SELECT commune, country, streetname, count(*) AS observations,
       count(*) FILTER (WHERE {_SLOW}) AS slow_observations,
       (count(*) FILTER (WHERE {_SLOW}))::DOUBLE / count(*) AS slow_share
FROM ({_J}) j GROUP BY commune, country, streetname
"""

JAMS_ALERTS_SAME_STREET_SQL = f"""
WITH s AS (SELECT {Q.bucket_start_sql('"timestamp"', 300)} AS ws, commune, streetname, count(*) AS n
           FROM ({_S}) x WHERE commune IS NOT NULL AND streetname IS NOT NULL GROUP BY 1, 2, 3),
     a AS (SELECT {Q.bucket_start_sql('"timestamp"', 300)} AS ws, commune, streetname, count(*) AS n
           FROM ({_A}) x WHERE commune IS NOT NULL AND streetname IS NOT NULL GROUP BY 1, 2, 3)
SELECT s.ws AS window_start, s.ws + INTERVAL 5 MINUTE AS window_end, s.commune, s.streetname,
       s.n AS slow_jams, a.n AS alerts
FROM s JOIN a ON s.ws = a.ws AND s.commune = a.commune AND s.streetname = a.streetname
"""

DISTINCT_JAMS_EXACT_SQL = f"""
SELECT {Q.utc_day_sql('"timestamp"')} AS day, commune, country, count(DISTINCT idjam) AS distinct_jams
FROM ({_J}) j GROUP BY 1, 2, 3
"""

HEAVY_HITTER_JAMS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY observations DESC, idjam ASC) AS INTEGER) AS rank, idjam, observations
FROM (SELECT idjam, count(*) AS observations FROM ({_J}) j GROUP BY idjam) c
ORDER BY observations DESC, idjam ASC
LIMIT 20
"""

OFFSET_GAP_REPORT_SQL = """
SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset,
       count(DISTINCT "offset") AS messages,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing
FROM topic_messages GROUP BY topic, "partition"
"""

DUPLICATE_DELIVERY_REPORT_SQL = """
SELECT topic, "partition", sum(n)::BIGINT AS landed_rows, count(*) AS messages,
       count(*) FILTER (WHERE value IS NULL) AS null_values, count(DISTINCT value) AS distinct_values
FROM (SELECT topic, "partition", "offset", count(*) AS n, any_value(value) AS value
      FROM topic_messages GROUP BY 1, 2, 3) m
GROUP BY topic, "partition"
"""

_REASONS = f"""
SELECT DISTINCT topic, "partition", "offset", broker_time, event_time,
       CASE WHEN NOT ok THEN 'unparseable' WHEN id IS NULL THEN 'missing_id'
            WHEN event_time IS NULL THEN 'bad_timestamp' END AS reason
FROM ({Q.messages_text_sql("topic IN ('jams', 'alerts')")}) m0
CROSS JOIN LATERAL (
  SELECT CASE WHEN NOT m0.ok THEN NULL
              WHEN m0.topic = 'jams' THEN json_extract_string(m0.txt, '$.idJam')
              ELSE json_extract_string(m0.txt, '$.idAlert') END AS id,
         {Q.instant_sql(Q.field_sql('m0.txt', '$.timestamp', False).replace('WHEN ok', 'WHEN m0.ok'))} AS event_time) d
"""

MESSAGE_QUALITY_REPORT_SQL = f"""
SELECT topic, {Q.bucket_start_sql('broker_time', 3600)} AS hour_start, count(*) AS messages,
       count(*) FILTER (WHERE reason = 'unparseable') AS unparseable,
       count(*) FILTER (WHERE reason = 'missing_id') AS missing_id,
       count(*) FILTER (WHERE reason = 'bad_timestamp') AS bad_timestamp,
       count(*) FILTER (WHERE reason IS NULL) AS kept
FROM ({_REASONS}) r GROUP BY 1, 2
"""

LATE_ROW_AUDIT_SQL = f"""
SELECT topic, {Q.utc_day_sql('event_time')} AS day, count(*) AS kept,
       count(*) FILTER (WHERE epoch_us(broker_time) - epoch_us(event_time) > 600000000) AS late,
       count(*) FILTER (WHERE epoch_us(broker_time) - epoch_us(event_time) < 0) AS ahead,
       max(epoch_us(broker_time) - epoch_us(event_time)) / 1000000.0 AS max_delay_seconds
FROM ({_REASONS}) r WHERE reason IS NULL GROUP BY 1, 2
"""

_NK = r"lower(regexp_replace(commune, '^[\s\x{00A0}\x{FEFF}]+|[\s\x{00A0}\x{FEFF}]+$', '', 'g'))"
COMMUNE_NAME_VARIANTS_SQL = f"""
SELECT {_NK} AS name_key, count(DISTINCT commune) AS spellings, count(*) AS "rows"
FROM (SELECT commune FROM ({_J}) j UNION ALL SELECT commune FROM ({_A}) a) c
WHERE commune IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT commune) >= 2
"""


def street_graph_components(spark: SparkSession, folder: str) -> DataFrame:
    """Clusters of streets linked by slow jams running from one street to the next."""
    return G.components(G.links(slow_jams(spark, folder)))


def street_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Random-walk rank of streets by slow traffic flowing into them along jam links."""
    return G.random_walk_rank(G.links(slow_jams(spark, folder)), damping=0.85)

JAM_PRECEDING_ALERT_SQL = f"""
WITH jams AS (SELECT idjam, min("timestamp") AS slow_since, arg_min(struct_pack(c := commune, s := streetname), "timestamp") AS f
              FROM ({Q.slow_sql(JAMS)}) j GROUP BY idjam),
ranked AS (
  SELECT j.idjam, j.slow_since, j.f.c AS commune, j.f.s AS streetname, a.idalert, a.typealert, a."timestamp" AS alert_seen,
         row_number() OVER (PARTITION BY j.idjam ORDER BY a."timestamp" DESC NULLS LAST, a.idalert) AS rn
  FROM jams j LEFT JOIN ({Q.dedup_sql(ALERTS)}) a
    ON a.commune = j.f.c AND a.streetname = j.f.s
   AND a."timestamp" BETWEEN j.slow_since - INTERVAL 30 MINUTE AND j.slow_since)
SELECT * EXCLUDE rn FROM ranked WHERE rn = 1
"""
