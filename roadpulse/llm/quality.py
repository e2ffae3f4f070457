"""Quality rules for documents, and verdicts on the hosts (sources) that publish them.

A host with many failing documents is suspect as a whole. But a host with two documents, one of them
bad, is no worse than others: its rate is shrunk towards the corpus by a beta prior that is
fitted to the rates of all hosts. The host's verdict is joined back to its documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm.common import land, small_if_proven, table, words

WINDOW = 5


def repeated_words(hashed: DataFrame) -> DataFrame:
    """Add n_repeat_words: words in 5-word windows that stand twice or more, the first time included.

    `h` has a hash for each window of a text. Sorted with their positions, equal windows are neighbours. Texts
    without a repeated window skip all of this. Each step is a column of its own, so it runs once.
    """
    n = F.size("h")
    placed = F.array_sort(F.arrays_zip(F.col("h"), F.sequence(F.lit(0), n - 1).alias("i")))
    steps = hashed.withColumn("placed", F.when(F.size(F.array_distinct("h")) < n, placed))
    before = F.concat(F.array(F.lit(None).cast("bigint")), F.slice("placed.h", 1, n - 1))
    twice = F.filter(
        F.arrays_zip(F.col("placed.h").alias("h"), F.col("placed.i").alias("i"), before.alias("b"),
                     F.slice("placed.h", 2, n).alias("a")),
        lambda x: x["h"].eqNullSafe(x["b"]) | x["h"].eqNullSafe(x["a"]),
    )
    at = F.when(F.col("placed").isNotNull(), F.array_sort(F.transform(twice, lambda x: x["i"])))
    steps = steps.withColumn("at", at)
    # Each repeated window adds the words up to the next repeated window, five at most.
    gaps = F.arrays_zip(F.col("at").alias("i"), F.slice("at", 2, F.size("at")).alias("next"))
    total = F.aggregate(gaps, F.lit(0), lambda n, x: n + F.least(
        F.lit(WINDOW), F.coalesce(x["next"] - x["i"], F.lit(WINDOW))))
    return steps.withColumn("n_repeat_words", F.when(F.col("at").isNotNull(), total).otherwise(0)).drop("placed", "at")


def measures(docs: DataFrame) -> DataFrame:
    """doc_id, host and the counts that the rules use. Null texts and sources are allowed."""
    text = F.coalesce(F.col("text"), F.lit(""))
    split = docs.select(
        "doc_id", F.col("source").cast("string").alias("host"), words(text).alias("w"),
        (F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]", ""))).alias("n_symbols"),
        F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
    )
    n = F.size("w")
    each = split.withColumn("g", F.transform("w", lambda x: F.xxhash64(x)))
    windows = F.arrays_zip(*[F.slice("g", i + 1, F.greatest(n - WINDOW + 1, F.lit(0))).alias(f"g{i}") for i in range(WINDOW)])
    hashed = each.withColumn("h", F.transform(windows, lambda x: F.xxhash64(x)))
    counts = {
        "n_words": n, "word_chars": F.length(F.array_join("w", "")), "n_symbols": F.col("n_symbols"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")), "n_repeat_words": F.col("n_repeat_words"),
    }
    return repeated_words(hashed).select("doc_id", "host", *[c.cast("bigint").alias(k) for k, c in counts.items()])


def host_verdicts(judged: DataFrame, max_rate: float = 0.5) -> DataFrame:
    """Per host: documents, failures, shrunk failure rate and whether the host passes.

    Small hosts differ by chance alone. So the beta prior has the corpus's own rate as its mean, and its strength comes
    from how much more the hosts' rates spread than chance explains (moments weighted by documents). If they don't
    spread more, no host is told apart from the corpus.
    """
    hosts = judged.groupBy("host").agg(
        F.count("*").alias("docs"), F.sum(F.col("base_failed").cast("int")).alias("failures"))
    sums = hosts.agg(
        F.sum("docs").alias("n"), F.sum("failures").alias("f"), F.count("*").alias("k"),
        F.sum(F.col("docs") * F.col("docs")).alias("n2"), F.sum(F.col("failures") * F.col("failures") / F.col("docs")).alias("f2"))
    m = F.col("f") / F.col("n")
    spread = F.try_divide(F.col("f2") - F.col("n") * m * m, m * (1 - m)) - (F.col("k") - 1)
    alike = F.try_divide(spread, F.col("n") - F.col("n2") / F.col("n") - (F.col("k") - 1))  # correlation within a host
    strength = F.when(alike > 0, F.greatest(1 / alike - 1, F.lit(0.0)))
    rates = sums.select(m.alias("m"), strength.alias("strength"))
    shrunk = (F.col("failures") + F.col("m") * F.col("strength")) / (F.col("docs") + F.col("strength"))
    rate = F.coalesce(shrunk, F.col("m"))
    # `rates` is a single row.
    return hosts.join(F.broadcast(rates)).select(
        "host", "docs", "failures", rate.alias("host_rate"), (rate <= max_rate).alias("host_passes"))


def judge(docs: DataFrame, min_words: int = 10, max_repeated: int = 20, max_rate: float = 0.5) -> DataFrame:
    """Measures, `base_failed`, `host_rate` and `kept` of every document.

    A document fails with fewer than `min_words` words, or if more than `max_repeated` percent of its words
    repeat. It is kept if it passes and its host does. Null or blank texts fail. Documents without a
    source share a host. Repeated rows are judged, and counted for their host, one by one.
    """
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    judged = land(measures(docs).withColumn("base_failed", failed), "quality")
    hosts = land(host_verdicts(judged, max_rate).withColumnRenamed("host", "of"), "quality")
    return (
        judged.join(small_if_proven(hosts), F.col("host").eqNullSafe(F.col("of")), "left")
        .withColumn("kept", ~F.col("base_failed") & F.col("host_passes")).drop("of", "docs", "failures")
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Rule measures and verdict of every document of the corpus."""
    return judge(table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "host", "host_rate",
    )
