"""Building blocks of the DuckDB reference SQL that tests compare queries with.

The SQL runs in DuckDB over the landed tables registered as views under their
own names. It restates each result independently of Spark: JSON checks with
`json_valid`/`json_type`, first arrival with `row_number()`, windows with epoch
arithmetic. Instants are TIMESTAMPTZ and all bucketing is UTC epoch arithmetic,
so no DuckDB time-zone setting matters.
"""

from __future__ import annotations

from roadpulse.feeds import Feed

ISO_RE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$"
_NUMBER_TYPES = "('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')"


def messages_text_sql(topic_filter: str, table: str = "topic_messages") -> str:
    """Messages with their value as text and a strict is-object flag."""
    return f"""
    SELECT topic, "partition", "offset", "timestamp" AS broker_time, txt,
           CASE WHEN txt IS NULL THEN false
                WHEN json_valid(txt) THEN json_type(txt) = 'OBJECT'
                ELSE false END AS ok
    FROM (SELECT topic, "partition", "offset", "timestamp", decode(value) AS txt
          FROM {table} WHERE {topic_filter}) s
    """


def field_sql(src: str, path: str, as_double: bool) -> str:
    if as_double:
        return (
            f"CASE WHEN ok AND json_type({src}, '{path}') IN {_NUMBER_TYPES} "
            f"THEN CAST(json_extract({src}, '{path}') AS DOUBLE) END"
        )
    return f"CASE WHEN ok THEN json_extract_string({src}, '{path}') END"


def instant_sql(text_expr: str) -> str:
    return (
        f"CASE WHEN regexp_matches({text_expr}, '{ISO_RE}') "
        f"THEN TRY_CAST({text_expr} AS TIMESTAMPTZ) END"
    )


def decoded_sql(feed: Feed) -> str:
    """Decoded rows of one feed, with broker_time, partition, offset and ok."""
    cols = []
    for f in feed.fields:
        if f.stored == "timestamp":
            cols.append(f"{instant_sql(field_sql('txt', '$.timestamp', False))} AS \"timestamp\"")
        else:
            cols.append(f"{field_sql('txt', '$.' + f.message, f.dtype.typeName() == 'double')} AS {f.stored}")
    return f"""
    SELECT topic, "partition", "offset", broker_time, ok, {", ".join(cols)}
    FROM ({messages_text_sql(f"topic = '{feed.topic}'")}) m
    """


def columns_sql(feed: Feed, alias: str | None = None) -> str:
    p = f"{alias}." if alias else ""
    return ", ".join(f'{p}"{c}"' for c in feed.columns)


def dedup_sql(feed: Feed) -> str:
    """First arrival per (id, event time), with broker_time, partition, offset."""
    return f"""
    SELECT {columns_sql(feed)}, broker_time, "partition", "offset" FROM (
      SELECT *, row_number() OVER (PARTITION BY {feed.id_column}, "timestamp"
                                   ORDER BY broker_time, "partition", "offset") AS rn
      FROM ({decoded_sql(feed)}) d
      WHERE {feed.id_column} IS NOT NULL AND "timestamp" IS NOT NULL) x
    WHERE rn = 1
    """


def slow_sql(feed: Feed, max_speed: float = 20.0) -> str:
    return f"SELECT * FROM ({dedup_sql(feed)}) s WHERE speedkmh < {max_speed} AND NOT isnan(speedkmh)"


def bucket_start_sql(ts: str, seconds: int) -> str:
    """Epoch-aligned bucket start of a TIMESTAMPTZ, in UTC."""
    return f"to_timestamp((epoch_us({ts}) // {seconds * 1_000_000}) * {seconds})"


def bucket_end_sql(ts: str, seconds: int) -> str:
    return f"to_timestamp((epoch_us({ts}) // {seconds * 1_000_000} + 1) * {seconds})"


def utc_day_sql(ts: str) -> str:
    return f"CAST(timezone('UTC', {ts}) AS DATE)"
