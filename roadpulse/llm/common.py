"""Shared helpers: words of a text, row keys, landed intermediate tables, size-checked broadcasts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.session import run_dir
from roadpulse.sources.tables import table_path

WHITE_SPACE = r"[\x20\x09-\x0D]+"

BROADCAST_ROWS = 200_000
"""A join side is broadcast only when it is known to have at most this many slim rows."""


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; null and blank texts have none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), "")


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case; other letters stay as they are."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def row_key(*columns: str) -> Column:
    """A key of a row's content, defined for null ids and shared only by repeated rows."""
    return F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("\x00")) for c in columns])


def wrapped(docs: DataFrame) -> DataFrame:
    """The rows as one struct column `doc` beside their key `row`, so joined names can't clash with theirs."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), row_key("doc_id", "text").alias("row"))


def without_rows(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """`docs` without those whose key is in `rows` (a landed table with the column `row`)."""
    return wrapped(docs).join(small_if_proven(rows), "row", "left_anti").select("doc.*")


def span_text(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def land(df: DataFrame, job: str) -> DataFrame:
    """Write `df` to the shared work folder and read it back: computed once, safe from lost executors."""
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_if_proven(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a landed table for broadcast if it has at most `rows` rows; else joins shuffle it."""
    return F.broadcast(df) if df.count() <= rows else df
