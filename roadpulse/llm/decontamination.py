"""Find benchmark passages in a corpus with spaced seeds.

A seed is a fixed mask over neighbouring words: it hashes some positions and ignores the others, so
a changed word spoils only the seeds that look at it. Seeds of the benchmark and of the corpus
meet in a join; each hit places a benchmark item at one offset of a document, and there the
item is compared with the document word by word, whatever was substituted in between.

Phrases that many items share ("which of the following") would place all these items in every document that uses
them. They are looked up only for items that largely consist of such phrases; other items have seeds of their own.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm.common import land, lower_ascii, row_key, small_if_proven, table, without_rows, words

# Whichever 8 of 16 neighbouring words stand in place (or 9 of 18), one of these masks sees only such words.
MASKS = (
    (0, 1, 2, 3), (0, 1, 2, 4), (0, 1, 3, 4), (0, 1, 3, 5), (0, 1, 3, 6), (0, 1, 4, 5), (0, 1, 4, 6), (0, 1, 4, 9),
    (0, 1, 5, 6), (0, 1, 5, 9), (0, 1, 7, 8), (0, 2, 3, 4), (0, 2, 3, 5), (0, 2, 4, 5), (0, 2, 5, 8), (0, 2, 6, 8),
    (0, 2, 6, 9), (0, 2, 7, 9), (0, 3, 4, 5),
)

SECONDS = max(mask[1] for mask in MASKS)
"""The second word that a mask looks at is at most this far from the first."""

COMMON_ITEMS = 50
"""A seed of more items than this is common."""

SEED_ROWS = 2_000_000
"""Benchmark seeds that are broadcast together; the corpus is read once for each such part."""

BROADCAST_WORDS = 2_000_000
"""Items with at most this many words in all are broadcast for the comparison."""


def seeds(words_: Column) -> Column:
    """Array of a text's neighbouring words at every offset that some mask looks at."""
    offsets = sorted({o for mask in MASKS for o in mask})
    return F.arrays_zip(*[
        F.slice(words_, o + 1, F.greatest(F.size(words_), F.lit(1))).alias(f"w{o}") for o in offsets
    ])


def _lead_rows(texts: DataFrame, *keep: str) -> DataFrame:
    """One row per offset and pair of words that a mask can begin with: `keep`, pos, w, second, lead."""
    hashes = texts.select(*keep, F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    rows = hashes.select(*keep, F.posexplode(seeds(F.col("hashes"))).alias("pos", "w"))
    pairs = [F.when(F.col(f"w.w{o}").isNotNull(), F.xxhash64("w.w0", f"w.w{o}")) for o in range(1, SECONDS + 1)]
    return rows.select(*keep, "pos", "w", F.posexplode(F.array(*pairs)).alias("second", "lead")).where("lead is not null")


def _seed_rows(leads: DataFrame, *keep: str) -> DataFrame:
    """One row per offset and mask with all its words present: `keep`, pos, lead, mask, seed."""
    hashed = lambda i: F.struct(F.lit(i).alias("mask"), F.when(
        F.col(f"w.w{MASKS[i][-1]}").isNotNull(), F.xxhash64(F.lit(i), *[F.col(f"w.w{o}") for o in MASKS[i]])).alias("seed"))
    of_pair = F.coalesce(*[
        F.when(F.col("second") == o - 1, F.array(*[hashed(i) for i, mask in enumerate(MASKS) if mask[1] == o]))
        for o in range(1, SECONDS + 1)])
    return leads.select(*keep, "pos", "lead", F.inline(of_pair)).where("seed is not null")


def telling_seeds(items: DataFrame, enough: Column, common_items: int = COMMON_ITEMS) -> DataFrame:
    """The seeds to look items up by: item, item_pos, lead, seed.

    `items` has item and words. Seeds of at most `common_items` items always count. Common ones count for items in which they
    cover `enough` words, a condition on `covered` and `words`: such an item can be held in full measure
    without a seed of its own.
    """
    every = land(_seed_rows(_lead_rows(items, "item"), "item").withColumnRenamed("pos", "item_pos"), "seeds")
    common = land(every.groupBy("seed").agg(F.countDistinct("item").alias("n")).where(F.col("n") > common_items).select("seed"),
                  "common")
    side = small_if_proven(common)
    places = F.array(*[F.array(*[F.lit(o) for o in mask]) for mask in MASKS])
    covered = (
        every.join(side, "seed").select("item", F.explode(F.get(places, F.col("mask"))).alias("o"), "item_pos")
        .groupBy("item").agg(F.countDistinct(F.col("item_pos") + F.col("o")).alias("covered"))
    )
    formulaic = covered.join(items, "item").where(enough).select("item")
    own = every.join(side, "seed", "left_anti")
    shared = every.join(side, "seed", "left_semi").join(formulaic, "item", "left_semi")
    return land(own.unionByName(shared).select("item", "item_pos", "lead", "seed"), "telling")


def _seeds_met(corpus: DataFrame, known: DataFrame, seed_rows: int) -> DataFrame:
    """Join the seeds of the corpus, given by its leading pairs, with those of the benchmark.

    Most places of a corpus hold no pair of words that a benchmark seed begins with, and need no further look. Seeds
    are met in parts small enough to be broadcast.
    """
    parts = max(1, -(-known.count() // seed_rows))

    def met(part: int) -> DataFrame:
        ours = known.where(F.pmod("lead", F.lit(parts)) == part)
        leads = small_if_proven(ours.select("lead").distinct(), 2 * seed_rows)
        near = _seed_rows(corpus.join(leads, "lead", "left_semi"), "key")
        return near.select("key", "pos", "seed").join(small_if_proven(ours.drop("lead"), 2 * seed_rows), "seed")

    return reduce(DataFrame.unionByName, map(met, range(parts)))


def longest_stretch(places: Column, min_share: float) -> Column:
    """Most places, of an ascending array, in one stretch of which they make up at least `min_share`."""
    start = F.struct(F.lit(-1).alias("last"), F.lit(0.0).alias("lead"), F.lit(0).alias("held"), F.lit(0).alias("most"))

    def step(s: Column, i: Column) -> Column:
        # The lead of equal words over the share they need; once it is lost, a new stretch starts.
        lead = s["lead"] - min_share * (i - s["last"] - 1)
        held = F.when(lead >= 0, s["held"]).otherwise(0) + 1
        return F.struct(i.alias("last"), (F.greatest(lead, F.lit(0.0)) + (1 - min_share)).alias("lead"),
                        held.alias("held"), F.greatest(s["most"], held).alias("most"))

    return F.aggregate(places, start, step, lambda s: s["most"])


def benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, min_share: float = 0.5, min_words: int = 8, min_stretch: int = 30,
    common_items: int = COMMON_ITEMS, seed_rows: int = SEED_ROWS,
) -> DataFrame:
    """Documents that hold a benchmark item or a long part of one: doc_id, item_id, matched_words, item_words, share.

    A pair is reported if at least `min_share` of the item's words, and `min_words` of them, stand in the
    document in place, at any of the offsets where a seed hit. It is also reported, whatever the item's length, if
    `min_stretch` words stand in place at one offset within a stretch of which they are `min_share`. Phrases of more than
    `common_items` items place an item only if they alone could reach these numbers. Words compare without A-Z case.
    Null and blank texts, and items or documents with fewer words than a seed needs, overlap with nothing.
    Repeated rows are reported once; items of equal text are compared once and each reported. Long texts are read whole.
    """
    keyed = docs.select(
        F.col("doc_id"), row_key("doc_id", "text").alias("key"), words(lower_ascii(F.col("text"))).alias("words"))
    named = benchmark.select("item_id", words(lower_ascii(F.col("text"))).alias("words")).distinct().withColumn(
        "item", F.xxhash64("words"))
    items = named.select("item", "words").distinct()
    enough = (F.col("covered") >= F.greatest(F.lit(min_share) * F.size("words"), F.lit(min_words))) | (
        F.col("covered") >= min_stretch)
    known = telling_seeds(items, enough, common_items)
    hits = land(
        _seeds_met(_lead_rows(keyed, "key"), known, seed_rows)
        .select("key", "item", (F.col("pos") - F.col("item_pos")).alias("offset")).distinct(),
        "hits",
    )
    near = small_if_proven(hits)
    placed = items.withColumnRenamed("words", "item_words")
    if (items.agg(F.sum(F.size("words"))).first()[0] or 0) <= BROADCAST_WORDS:
        placed = F.broadcast(placed)
    # Align the item with the document at the offset; a negative offset cuts the item's start.
    start = F.greatest(F.col("offset"), F.lit(0))
    skipped = F.greatest(-F.col("offset"), F.lit(0))
    aligned = F.arrays_zip(
        F.sequence(skipped, F.size("item_words") - 1).alias("i"),
        F.slice("item_words", skipped + 1, F.size("item_words")).alias("a"),
        F.slice("words", start + 1, F.size("item_words") - skipped).alias("b"),
    )
    same = F.transform(F.filter(aligned, lambda x: x["a"] == x["b"]), lambda x: x["i"])
    return (
        keyed.join(near, "key").join(placed, "item")
        .select("doc_id", "key", "item", F.size("item_words").alias("item_words"), same.alias("same"))
        .select("doc_id", "key", "item", "item_words", longest_stretch(F.col("same"), min_share).alias("stretch"),
                F.explode("same").alias("i"))
        .groupBy("doc_id", "key", "item", "item_words")
        .agg(F.countDistinct("i").alias("matched_words"), F.max("stretch").alias("stretch"))
        .withColumn("share", F.col("matched_words") / F.col("item_words"))
        .where(((F.col("share") >= min_share) & (F.col("matched_words") >= min_words)) | (F.col("stretch") >= min_stretch))
        .join(named.select("item", "item_id"), "item")
        .select("doc_id", "item_id", "matched_words", F.col("item_words").cast("bigint").alias("item_words"),
                "share", "key")
    )


def without_benchmark(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents that hold no benchmark item, with their columns unchanged."""
    leaks = benchmark_overlaps(docs, benchmark, **options).select(F.col("key").alias("row")).distinct()
    return without_rows(docs, land(leaks, "leaks"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in the corpus, one row per document and item."""
    return benchmark_overlaps(table(spark, folder, "documents"), table(spark, folder, "benchmark")).drop("key")
