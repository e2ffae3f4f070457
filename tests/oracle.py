"""Compare a Spark result with DuckDB reference SQL over the same landed tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = [
    "watch_targets", "page_visits", "captures", "topic_messages",
    "jam_history", "alert_history", "jam_stats_docs", "jam_history_log",
    "quarantined_messages",
]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits)
    if isinstance(v, bytearray):
        return bytes(v)
    return v


def normalise(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def _close(a: tuple, b: tuple) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9):
                return False
        elif x != y:
            return False
    return True


def compare(df, folder: str, sql: str, digits: int = 6) -> tuple[Counter, Counter]:
    """(rows only in Spark, rows only in DuckDB), as multisets; floats match within 1e-9."""
    got = Counter(tuple(_norm(v, 12) for v in r) for r in df.collect())
    want = Counter(tuple(_norm(v, 12) for v in r) for r in duck(folder).execute(sql).fetchall())
    extra, missing = got - want, want - got
    for row in list(extra):
        for other in list(missing):
            while extra[row] and missing[other] and _close(row, other):
                extra[row] -= 1
                missing[other] -= 1
    return +extra, +missing


def assert_same(df, folder: str, sql: str, digits: int = 6) -> None:
    extra, missing = compare(df, folder, sql, digits)
    assert not extra and not missing, (
        f"{sum(extra.values())} rows only in Spark, e.g. {list(extra)[:3]}; "
        f"{sum(missing.values())} only in DuckDB, e.g. {list(missing)[:3]}"
    )
