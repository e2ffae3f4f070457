"""Find secrets in text and tell live-looking ones from examples by who else holds them.

A credential that leaked sits with one owner. A sample key from a manual is copied by many. So every
candidate value is hashed and counted over the whole corpus: in how many documents
(repositories) and sources (owners) does it stand? Widely owned values are examples.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm.common import land, row_key, small_if_proven, span_text, table, wrapped

ASSIGNED = (
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
BASE_KINDS = ("assign", "access", "hex")
# A private key reaches through its END line. Without one it ends with its lines of base64, which may follow
# headers such as `DEK-Info: ...`, stand in quotes or be indented; the last line may be short.
KEY_TYPE = r"[A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----"
KEY_BLOCK = (
    rf"-----BEGIN {KEY_TYPE}([^-]*+(?:-(?!----)[^-]*+)*+-----END {KEY_TYPE}"
    r"|(?:[^A-Za-z0-9-]{0,40}[A-Z][A-Za-z-]{3,20}:\x20[^\r\n\\]*+){0,9}+(?:[^A-Za-z0-9+/=-]{0,40}+[A-Za-z0-9+/=]{20,}+)++"
    r"(?:[^A-Za-z0-9+/=-]{1,40}+[A-Za-z0-9+/=]++(?=[\x20\t\r]*+(?:\n|\z)))?)"
)
# Kind, pattern, group that holds the value, least length of the value. For runs of one character class
# a least length in the pattern finds the same matches as a filter afterwards.
PATTERNS = (
    ("assign", ASSIGNED, 1, 12),
    ("access", r"AKIA[A-Z0-9]{14,}", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
    # Tokens with a vendor's own prefix, and private keys with their header.
    ("vendor", r"\b(?:gh[opsu]_|glpat-|xox[abp]-|sk_live_)[A-Za-z0-9_-]{16,}", 0, 20),
    ("pem", KEY_BLOCK, 1, 20),
)
SPAN = "struct<start:int,rank:int,kind:string,end:int,value:string>"


def _key_material(block: Column) -> Column:
    """The base64 lines of a private key, the same however they are indented, quoted or escaped."""
    lines = F.regexp_extract_all(F.regexp_replace(block, r"\\[nrt]", " "), F.lit("[A-Za-z0-9+/=]{20,}"), F.lit(0))
    return F.array_join(lines, "")


def _spans(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """Spans of all matches: the text between matches and the matches add up to every position."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
    if kind == "pem":
        values = F.transform(values, _key_material)
    rank = [p[0] for p in PATTERNS].index(kind)
    pieces = F.arrays_zip(
        F.transform(F.split(text, pattern, -1), F.length).alias("gap"), found.alias("found"), values.alias("value"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))

    def step(s: Column, x: Column) -> Column:
        begin = s["at"] + F.coalesce(x["gap"], F.lit(0))
        end = begin + F.coalesce(F.length(x["found"]), F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"),
                        end.alias("end"), x["value"].alias("value")).cast(SPAN)
        keep = F.length(x["value"]) >= least
        return F.struct(end.alias("at"), F.when(keep, F.array_append(s["spans"], span)).otherwise(s["spans"]).alias("spans"))

    none = F.array().cast(f"array<{SPAN}>")
    return F.when(text.rlike(pattern), F.aggregate(pieces, start, step, lambda s: s["spans"])).otherwise(none)


def secret_spans(docs: DataFrame) -> DataFrame:
    """Candidate spans of each text, by start and kind: doc_id, source, key, found."""
    text = F.coalesce(F.col("text"), F.lit(""))
    found = F.array_sort(F.concat(*[_spans(text, *p) for p in PATTERNS]))
    return docs.select("doc_id", F.col("source").cast("string").alias("source"),
                       row_key("doc_id", "text").alias("key"), found.alias("found"))


def ownership(spans: DataFrame, example_owners: int = 3) -> DataFrame:
    """Per candidate hash: repositories (documents), owners (sources) and whether it is an example.

    Counted in two steps, so a value copied by a third of the corpus never meets in one task.
    """
    rows = spans.select("source", "key", F.explode("found").alias("s")).select(
        F.sha2(F.col("s.value"), 256).alias("hash"), "source", "key")
    per_owner = rows.distinct().groupBy("hash", "source").agg(F.count("*").alias("repositories"))
    return (
        per_owner.groupBy("hash").agg(F.sum("repositories").alias("repositories"), F.count("*").alias("owners"))
        .withColumn("example", F.col("owners") >= example_owners)
    )


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")


def scan(docs: DataFrame, example_owners: int = 3) -> DataFrame:
    """Every document with its candidate spans, each marked `example` or live.

    Columns: doc_id, source, key, judged (array of spans with repositories, owners, example). A null or
    empty text has no spans. Repeated rows keep their own result. A value is an example once
    `example_owners` sources hold it; a null source counts as one owner.
    """
    spans = land(secret_spans(docs), "secrets")
    known = land(ownership(spans, example_owners), "secrets").withColumnRenamed("hash", "known")
    rows = spans.select("key", F.explode("found").alias("s")).distinct()
    judged = (
        rows.join(small_if_proven(known), F.sha2(F.col("s.value"), 256) == F.col("known"))
        .groupBy(F.col("key").alias("judged_key"))
        .agg(F.array_sort(F.collect_list(F.struct(
            "s.start", "s.rank", "s.kind", "s.end", "repositories", "owners", "example"))).alias("judged"))
    )
    return (
        spans.join(judged, F.col("key") == F.col("judged_key"), "left")
        .select("doc_id", "source", "key", F.coalesce("judged", F.array().cast(judged.schema["judged"].dataType)).alias("judged"))
    )


def corpus_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document of the corpus: counts and spans, and how many look live.

    Spans of the base kinds always stay. Spans of further kinds are reported unless they are examples.
    """
    found = scan(table(spark, folder, "documents"))
    base = F.filter("judged", lambda s: s["kind"].isin(*BASE_KINDS))
    kept = F.filter("judged", lambda s: s["kind"].isin(*BASE_KINDS) | ~s["example"])
    counts = [_count(base, kind).alias(f"n_{kind}") for kind in BASE_KINDS]
    return found.select(
        "doc_id", *counts, F.sha2(span_text(base), 256).alias("base_sha256"), span_text(kept).alias("spans"),
        F.size(F.filter("judged", lambda s: ~s["example"])).cast("bigint").alias("n_live"),
    )


def masked(docs: DataFrame, **options) -> DataFrame:
    """The documents with live-looking secrets replaced by asterisks of the same length."""
    live = F.filter("judged", lambda s: ~s["example"])
    found = land(
        scan(docs, **options).select(F.col("key").alias("row"), live.alias("live")).where("size(live) > 0").distinct(),
        "secrets",
    )
    text = F.aggregate("live", F.col("doc.text"), lambda t, s: F.overlay(
        t, F.repeat(F.lit("*"), s["end"] - s["start"]), s["start"] + 1, s["end"] - s["start"]))
    text = F.when(F.col("live").isNotNull(), text).otherwise(F.col("doc.text"))
    joined = wrapped(docs).join(small_if_proven(found), "row", "left")
    return joined.select(*[(text if c == "text" else F.col(f"doc.`{c}`")).alias(c) for c in docs.columns])
