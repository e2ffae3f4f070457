"""Producer-side queries: targets, captured responses, record extraction, visit status."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.feeds import ALERTS, JAMS
from roadpulse.operators import captures as CP
from roadpulse.operators import messages as M
from roadpulse.session import run_dir
from roadpulse.sources import sinks
from roadpulse.sources.tables import read_table
from roadpulse.sources.targets import read_targets_csv


def load_targets(spark: SparkSession, csv_path: str) -> DataFrame:
    """The target list from a headed CSV, keeping rows with a url and a city, trimmed."""
    return CP.clean_targets(read_targets_csv(spark, csv_path))


def captures_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Captured responses from the traffic endpoint."""
    return CP.matching(read_table(spark, folder, "captures"))


def captures_last_response(spark: SparkSession, folder: str) -> DataFrame:
    """The last traffic response of each visit, before any check of its body."""
    return CP.last_response(captures_matching(spark, folder))


def captures_valid_payload(spark: SparkSession, folder: str) -> DataFrame:
    """Last traffic responses whose body is a JSON object, with the record arrays it holds."""
    return CP.valid_payload(captures_last_response(spark, folder))


def extracted(spark: SparkSession, folder: str, feed) -> DataFrame:
    return CP.extract(captures_last_response(spark, folder), feed)


def jams_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Jam records of each visit's last traffic response, stamped with the capture time."""
    return extracted(spark, folder, JAMS).select(*JAMS.columns)


def alerts_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Alert records of each visit's last traffic response, stamped with the capture time."""
    return extracted(spark, folder, ALERTS).select(*ALERTS.columns)


def visit_status(spark: SparkSession, folder: str) -> DataFrame:
    """Each page visit labelled no_response, invalid_json, no_alerts or ok, with record counts."""
    return CP.visit_status(read_table(spark, folder, "page_visits"), captures_last_response(spark, folder))


def visit_yield_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Capture success and record yield per target city."""
    return CP.yield_by_city(read_table(spark, folder, "page_visits"), visit_status(spark, folder))


def payload_field_census(spark: SparkSession, folder: str) -> DataFrame:
    """Which fields jam and alert objects carry across all traffic responses."""
    return CP.field_census(captures_matching(spark, folder))


def target_visit_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per loaded target: how often its url was visited and when last."""
    targets = CP.clean_targets(read_table(spark, folder, "watch_targets"))
    return CP.target_coverage(targets, read_table(spark, folder, "page_visits"))


def publish_records(spark: SparkSession, folder: str, out: str, kafka_servers: str | None = None) -> DataFrame:
    """Producer job: last traffic response per visit -> keyless JSON messages per topic.

    Writes the messages under `out/topics`, or to the brokers if `kafka_servers` are given, and each visit's
    status under `out/visit_status`; returns the published records as they decode.
    """
    last = captures_last_response(spark, folder).persist()
    jams, alerts = CP.extract(last, JAMS), CP.extract(last, ALERTS)
    messages = M.encode(jams, JAMS).unionByName(M.encode(alerts, ALERTS))
    topics_path = os.path.join(out, "topics")
    sinks.write_topics(messages, topics_path, kafka_servers)
    status = CP.visit_status(read_table(spark, folder, "page_visits"), last)
    status.write.mode("overwrite").parquet(os.path.join(out, "visit_status"))
    last.unpersist()
    return published_records(messages if kafka_servers else sinks.read_topics(spark, topics_path))


def published_records(published: DataFrame) -> DataFrame:
    """Decode published (topic, value) messages back into one record layout for both kinds."""
    landed = published.select(
        "topic",
        F.lit(None).cast("int").alias("partition"),
        F.lit(None).cast("bigint").alias("offset"),
        F.lit(None).cast("timestamp").alias("timestamp"),
        F.col("value"),
    )
    jams, alerts = (M.common_records(M.decode(landed, feed), feed, "topic") for feed in (JAMS, ALERTS))
    return jams.unionByName(alerts)


def target_unique_yield(spark: SparkSession, folder: str) -> DataFrame:
    """What each map target yields that no other target does: a target without any is redundant."""
    return CP.unique_yield(read_table(spark, folder, "page_visits"), CP.yielded_ids(captures_last_response(spark, folder)))


def capture_publish_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the producer job into a new folder and return the published records."""
    return publish_records(spark, folder, run_dir(spark, "capture_publish"))


def congestion_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    """Where captured jams and alerts lie, on a grid of hundredths of a degree."""
    return CP.heatmap(captures_last_response(spark, folder))


_MATCHING = "SELECT * FROM captures WHERE contains(url, '/api/georss')"
_LAST = f"""
SELECT visit_id, seq, captured_at, url, body FROM (
  SELECT *, row_number() OVER (PARTITION BY visit_id ORDER BY seq DESC) AS rn FROM ({_MATCHING}) m) x
WHERE rn = 1
"""
_LAST_OBJECTS = f"""
SELECT * FROM ({_LAST}) l
WHERE CASE WHEN body IS NULL THEN false WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
"""
_NUM = "('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')"


def _extract_sql(feed) -> str:
    cols = []
    for f in feed.fields:
        if f.stored == "timestamp":
            cols.append("date_trunc('millisecond', captured_at) AS \"timestamp\"")
        elif f.dtype.typeName() == "double":
            cols.append(
                f"CASE WHEN json_type(e, '$.{f.payload}') IN {_NUM} "
                f"THEN CAST(json_extract(e, '$.{f.payload}') AS DOUBLE) END AS {f.stored}"
            )
        else:
            cols.append(f"json_extract_string(e, '$.{f.payload}') AS {f.stored}")
    return f"""
    SELECT {", ".join(cols)}, captured_at, visit_id, "position" FROM (
      SELECT visit_id, captured_at, unnest(json_extract(body, '$.{feed.payload_array}[*]')) AS e,
             unnest(range(json_array_length(body, '$.{feed.payload_array}')::BIGINT)) AS "position"
      FROM ({_LAST_OBJECTS}) o
      WHERE json_type(body, '$.{feed.payload_array}') = 'ARRAY') x
    WHERE json_type(e) = 'OBJECT'
    """


CAPTURES_MATCHING_SQL = _MATCHING
CAPTURES_LAST_RESPONSE_SQL = _LAST
CAPTURES_VALID_PAYLOAD_SQL = f"""
SELECT visit_id, seq, captured_at,
       coalesce(json_type(body, '$.jams') = 'ARRAY', false) AS has_jams,
       coalesce(json_type(body, '$.alerts') = 'ARRAY', false) AS has_alerts
FROM ({_LAST_OBJECTS}) o
"""
JAMS_EXTRACT_SQL = f"SELECT {', '.join(JAMS.columns)} FROM ({_extract_sql(JAMS)}) j"
ALERTS_EXTRACT_SQL = f"SELECT {', '.join(ALERTS.columns)} FROM ({_extract_sql(ALERTS)}) a"

_STATUS = f"""
SELECT v.visit_id,
       CASE WHEN l.visit_id IS NULL THEN 'no_response'
            WHEN l.body IS NULL OR NOT json_valid(l.body) THEN 'invalid_json'
            WHEN json_type(l.body) = 'NULL' THEN 'invalid_json'
            WHEN json_type(l.body) = 'BOOLEAN' AND NOT CAST(l.body AS BOOLEAN) THEN 'invalid_json'
            WHEN json_type(l.body) = 'VARCHAR' AND json_extract_string(l.body, '$') = '' THEN 'invalid_json'
            WHEN json_type(l.body) IN {_NUM} AND CAST(json_extract(l.body, '$') AS DOUBLE) = 0 THEN 'invalid_json'
            WHEN json_type(l.body) = 'OBJECT' AND json_type(l.body, '$.alerts') = 'ARRAY' THEN 'ok'
            ELSE 'no_alerts' END AS status,
       coalesce(j.n, 0)::BIGINT AS jams, coalesce(a.n, 0)::BIGINT AS alerts
FROM page_visits v
LEFT JOIN ({_LAST}) l ON l.visit_id = v.visit_id
LEFT JOIN (SELECT visit_id, count(*) AS n FROM ({_extract_sql(JAMS)}) x GROUP BY 1) j ON j.visit_id = v.visit_id
LEFT JOIN (SELECT visit_id, count(*) AS n FROM ({_extract_sql(ALERTS)}) x GROUP BY 1) a ON a.visit_id = v.visit_id
"""
VISIT_STATUS_SQL = _STATUS
VISIT_YIELD_BY_CITY_SQL = f"""
SELECT v.city, count(*) AS visits,
       count(*) FILTER (WHERE status = 'ok') AS ok,
       count(*) FILTER (WHERE status = 'no_alerts') AS no_alerts,
       count(*) FILTER (WHERE status = 'invalid_json') AS invalid_json,
       count(*) FILTER (WHERE status = 'no_response') AS no_response,
       sum(jams)::BIGINT AS jams, sum(alerts)::BIGINT AS alerts
FROM page_visits v JOIN ({_STATUS}) s ON s.visit_id = v.visit_id
GROUP BY v.city
"""


def _census_kind(kind: str, member: str) -> str:
    return f"""
    SELECT '{kind}' AS kind, visit_id, seq, e FROM (
      SELECT visit_id, seq, unnest(json_extract(body, '$.{member}[*]')) AS e
      FROM ({_MATCHING}) m
      WHERE body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
        AND json_type(body, '$.{member}') = 'ARRAY') x
    WHERE json_type(e) = 'OBJECT'
    """


PAYLOAD_FIELD_CENSUS_SQL = f"""
SELECT kind, field, count(*) AS elements, count(DISTINCT (visit_id, seq)) AS responses
FROM (SELECT kind, visit_id, seq, unnest(json_keys(e)) AS field
      FROM ({_census_kind('jam', 'jams')} UNION ALL {_census_kind('alert', 'alerts')}) k) f
GROUP BY kind, field
"""

TARGET_VISIT_COVERAGE_SQL = r"""
WITH t AS (
  SELECT DISTINCT
    regexp_replace(url, '^[\s\x{00A0}\x{FEFF}\x{2000}-\x{200A}\x{3000}\x{202F}\x{205F}\x{1680}\x{2028}\x{2029}\x{85}\x{0B}\x{0C}]+|[\s\x{00A0}\x{FEFF}\x{2000}-\x{200A}\x{3000}\x{202F}\x{205F}\x{1680}\x{2028}\x{2029}\x{85}\x{0B}\x{0C}]+$', '', 'g') AS url,
    regexp_replace(city, '^[\s\x{00A0}\x{FEFF}\x{2000}-\x{200A}\x{3000}\x{202F}\x{205F}\x{1680}\x{2028}\x{2029}\x{85}\x{0B}\x{0C}]+|[\s\x{00A0}\x{FEFF}\x{2000}-\x{200A}\x{3000}\x{202F}\x{205F}\x{1680}\x{2028}\x{2029}\x{85}\x{0B}\x{0C}]+$', '', 'g') AS city
  FROM watch_targets
  WHERE url IS NOT NULL AND url <> '' AND city IS NOT NULL AND city <> '')
SELECT t.url, t.city, count(v.visit_id)::BIGINT AS visits, max(v.started_at) AS last_visit
FROM t LEFT JOIN page_visits v ON v.target_url = t.url
GROUP BY t.url, t.city
"""

CAPTURE_PUBLISH_JOB_SQL = f"""
SELECT 'jams' AS topic, idjam AS id, commune, country, streetname, streetend, speedkmh, length,
       NULL::VARCHAR AS typealert, "timestamp"
FROM ({_extract_sql(JAMS)}) j
UNION ALL
SELECT 'alerts' AS topic, idalert AS id, commune, country, streetname, NULL::VARCHAR AS streetend,
       NULL::DOUBLE AS speedkmh, NULL::DOUBLE AS length, typealert, "timestamp"
FROM ({_extract_sql(ALERTS)}) a
"""

_TARGET_IDS = f"""
SELECT DISTINCT kind, id, target_url FROM (
  SELECT 'jam' AS kind, idjam AS id, visit_id FROM ({_extract_sql(JAMS)}) j
  UNION ALL SELECT 'alert', idalert, visit_id FROM ({_extract_sql(ALERTS)}) a) r
JOIN page_visits USING (visit_id) WHERE id IS NOT NULL
"""

TARGET_UNIQUE_YIELD_SQL = f"""
WITH ids AS ({_TARGET_IDS}),
counted AS (
  SELECT i.*, NOT EXISTS (SELECT 1 FROM ids o WHERE o.kind = i.kind AND o.id = i.id AND o.target_url <> i.target_url) AS alone
  FROM ids i)
SELECT v.target_url, v.visits, count(*) FILTER (kind = 'jam') AS jams, count(*) FILTER (kind = 'jam' AND alone) AS only_jams,
       count(*) FILTER (kind = 'alert') AS alerts, count(*) FILTER (kind = 'alert' AND alone) AS only_alerts
FROM (SELECT target_url, count(*) AS visits FROM page_visits GROUP BY 1) v LEFT JOIN counted c USING (target_url)
GROUP BY v.target_url, v.visits
"""

JAM_RECORDS_SQL = _extract_sql(JAMS)
ALERT_RECORDS_SQL = _extract_sql(ALERTS)


def _points_sql(kind: str, member: str, points: str) -> str:
    """Points of the elements of a payload's member, with the element's id and speed."""
    return f"""
    SELECT '{kind}' AS kind, json_extract_string(e, '$.id') AS id,
           CASE WHEN json_type(e, '$.speedKMH') IN {_NUM} THEN CAST(json_extract(e, '$.speedKMH') AS DOUBLE) END AS speed,
           unnest({points}) AS p
    FROM (SELECT unnest(json_extract(body, '$.{member}[*]')) AS e FROM ({_LAST_OBJECTS}) o
          WHERE json_type(body, '$.{member}') = 'ARRAY') x
    WHERE json_type(e) = 'OBJECT'
    """


CONGESTION_HEATMAP_SQL = f"""
WITH points AS (
  {_points_sql("jam", "jams", "CASE WHEN json_type(e, '$.line') = 'ARRAY' THEN json_extract(e, '$.line[*]') END")}
  UNION ALL {_points_sql("alert", "alerts", "[json_extract(e, '$.location')]")}),
cells AS (
  SELECT kind, id, speed, CAST(floor(CAST(json_extract(p, '$.x') AS DECIMAL(30, 18)) * 100) AS BIGINT) AS cell_x,
         CAST(floor(CAST(json_extract(p, '$.y') AS DECIMAL(30, 18)) * 100) AS BIGINT) AS cell_y
  FROM points WHERE id IS NOT NULL AND json_type(p, '$.x') IN {_NUM} AND json_type(p, '$.y') IN {_NUM})
SELECT cell_x, cell_y, count(DISTINCT id) FILTER (kind = 'jam') AS jams,
       count(DISTINCT id) FILTER (kind = 'jam' AND speed < 20) AS slow_jams, count(DISTINCT id) FILTER (kind = 'alert') AS alerts
FROM cells GROUP BY cell_x, cell_y
"""
