"""Mix sources to target weights by pivotal dependent rounding.

Every source gets a target number of words; each of its documents should appear
`target / source size` times on average. The whole part of that ratio is given to every
document, and the fractional part is rounded so that the number of copies stays right: two
documents meet, one hands its fraction to the other until one of them is settled at 0 or 1, and
the unsettled one meets the next. Documents of similar size meet first, so words balance too.

The meetings form a reduction tree: groups of about `FAN` documents are settled in parallel, each
leaving at most one unsettled document, which moves up to the next level. No group grows with
the data, however large a source is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from roadpulse.llm.common import land, small_if_proven, table, words, wrapped

FAN = 64

# Settle a sorted list of (p, size, id) one by one; `open` is the unsettled document.
# Below one unit of mass the winner takes both fractions; from one unit on, the winner is
# settled at one copy and the loser keeps the rest. The draw depends on the two ids alone.
SETTLE = """
aggregate(
  members,
  named_struct('p', 0D, 'size', 0L, 'id', cast(null as bigint), 'taken', cast(array() as array<struct<size:bigint,id:bigint>>)),
  (s, x) -> CASE
    WHEN s.p + x.p < 1 - 1e-9 THEN
      CASE WHEN {draw} * (s.p + x.p) < s.p
        THEN named_struct('p', s.p + x.p, 'size', s.size, 'id', s.id, 'taken', s.taken)
        ELSE named_struct('p', s.p + x.p, 'size', x.size, 'id', x.id, 'taken', s.taken) END
    ELSE
      CASE WHEN {draw} * (2 - s.p - x.p) < 1 - x.p
        THEN named_struct('p', greatest(s.p + x.p - 1, 0D), 'size', x.size, 'id', x.id,
                          'taken', array_append(s.taken, named_struct('size', s.size, 'id', s.id)))
        ELSE named_struct('p', greatest(s.p + x.p - 1, 0D), 'size', s.size, 'id', s.id,
                          'taken', array_append(s.taken, named_struct('size', x.size, 'id', x.id))) END
  END)
"""
DRAW = "((xxhash64({seed}, s.id, s.size, x.id, x.size) & 4503599627370495) / 4503599627370496D)"


def source_targets(
    sizes: DataFrame, share: float = 1.5, weights: tuple[float, ...] = (3, 1, 2), most: float = 2.0
) -> DataFrame:
    """Target words per source: `share` of all words split by weight, at most `most` times its size.

    `sizes` has `source` (null is a source too) and `source_size`. Weights repeat over the sources in
    code-point order, null last. What a capped source can't take is shared among the others by weight.
    """
    alone = W.partitionBy(F.lit(0))
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    place = F.row_number().over(alone.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = sizes.withColumn("weight", F.element_at(cycle, (place % len(weights) + 1).cast("int")))
    weighed = weighed.withColumn("cap", F.col("source_size") * most)
    by_ratio = alone.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    capped_before = F.sum("cap").over(by_ratio.rowsBetween(W.unboundedPreceding, 0)) - F.col("cap")
    weight_left = F.sum("weight").over(by_ratio.rowsBetween(0, W.unboundedFollowing))
    total = F.sum("source_size").over(alone) * share
    leveled = weighed.withColumn("level", (total - capped_before) / weight_left)
    level = F.max("level").over(alone)
    return leveled.select(
        "source", "source_size", F.least("cap", F.col("weight") * level).alias("target")
    )


def round_copies(units: DataFrame, seed: int = 17) -> DataFrame:
    """Ids settled at one more copy. `units`: source, id, size, p (the fraction, above 0 and below 1)."""
    spark = units.sparkSession
    settle = SETTLE.format(draw=DRAW.format(seed=seed))
    # A size class spans a factor of 2^(1/8), so that partners have nearly equal sizes.
    units = units.withColumn("class", F.floor(F.log2(F.col("size") + 1.0) * 8).cast("int"))
    groups = units.groupBy(F.col("source").alias("s_"), F.col("class").alias("c_")).agg(
        F.ceil(F.count("*") / FAN).alias("groups"))
    same = F.col("source").eqNullSafe(F.col("s_")) & (F.col("class") == F.col("c_"))
    level = units.join(groups, same).select(
        "source", "class",
        F.expr(f"pmod(xxhash64({seed}, id, size), groups)").alias("part"), "p", "size", "id",
    )
    widest = groups.agg(F.max("groups")).first()[0] or 0
    settled = []
    while widest:
        last = widest == -1
        keys = ["source"] if last else ["source", "class", "part"]
        order = ["class", "size", "p", "id"] if last else ["size", "p", "id"]
        met = land(
            level.groupBy(*keys)
            .agg(F.array_sort(F.collect_list(F.struct(*order))).alias("members"))
            .select(*keys, F.expr(settle).alias("s")),
            "mixing",
        )
        settled.append(met.select("source", F.explode("s.taken").alias("t")).select("source", "t.*"))
        if last:
            # One unsettled document is left per source: a last draw against its fraction.
            left = F.expr(f"(xxhash64({seed}, s.id) & 4503599627370495) / 4503599627370496D") < F.col("s.p")
            settled.append(met.where(left).select("source", "s.size", "s.id"))
            break
        open_ = met.where(F.col("s.p") > 1e-9)
        part = F.floor(F.col("part") / FAN)
        level = open_.select("source", "class", part.alias("part"), "s.p", "s.size", "s.id")
        widest = -1 if widest == 1 else -(-widest // FAN)
    if not settled:
        return spark.createDataFrame([], units.select("source", "size", "id").schema)
    out = settled[0]
    for more in settled[1:]:
        out = out.unionByName(more)
    return out


def identity(doc_id: str, text: str) -> Column:
    """The id of a document, or a hash of its text if it has none."""
    return F.coalesce(F.col(doc_id).cast("bigint"), F.xxhash64(text))


def mix(
    docs: DataFrame, share: float = 1.5, weights: tuple[float, ...] = (3, 1, 2), seed: int = 17
) -> DataFrame:
    """How often the mix takes each document: doc_id, id, source, size, source_size, target, copies, taken.

    `size` counts words; a null or blank text has none and is taken `copies` times for nothing. A null
    source is a source of its own. Repeated rows of one id and size share one decision; where ids are null, the text
    takes their place. An empty table gives an empty result. Reruns agree: every draw is a hash of the ids that meet.
    """
    sized = land(docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.col("source").cast("string").alias("source"),
        F.size(words(F.col("text"))).cast("bigint").alias("size"), identity("doc_id", "text").alias("id"),
    ), "mixing")
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = land(source_targets(totals, share, weights), "mixing")
    near = small_if_proven(targets).withColumnRenamed("source", "of")
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    shared = sized.join(near, F.col("source").eqNullSafe(F.col("of"))).drop("of").withColumn("ratio", ratio)
    part = F.col("ratio") - F.floor("ratio")
    units = (
        shared.where((F.col("size") > 0) & (part > 1e-9) & (part < 1 - 1e-9))
        .select("source", "id", "size", part.alias("p")).distinct()
    )
    extra = round_copies(units, seed).select(
        F.col("source").alias("s_"), F.col("size").alias("n_"), F.col("id").alias("i_"), F.lit(1).alias("more"))
    match = (
        F.col("source").eqNullSafe(F.col("s_")) & (F.col("size") == F.col("n_"))
        & (F.col("id") == F.col("i_"))
    )
    whole = F.floor(F.col("ratio") + 1e-9)
    copies = (whole + F.coalesce("more", F.lit(0))).cast("bigint")
    return (
        shared.join(extra, match, "left").withColumn("copies", copies)
        .select("doc_id", "id", "source", "size", "source_size", "target", "copies",
                (F.col("copies") * F.col("size")).alias("taken"))
    )


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words the training mix takes from each document of the corpus."""
    return mix(table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def mixed_corpus(docs: DataFrame, **options) -> DataFrame:
    """The documents that the mix takes, each once, with the number of `copies` to train on."""
    size = F.size(words(F.col("doc.text"))).cast("bigint")
    taken = mix(docs, **options).where("copies > 0").select("id", "source", "size", "copies").distinct()
    same = (
        (identity("doc.doc_id", "doc.text") == F.col("id")) & (size == F.col("size"))
        & F.col("doc.source").cast("string").eqNullSafe(F.col("source"))
    )
    return wrapped(docs.drop("copies")).join(taken, same).select("doc.*", "copies")
