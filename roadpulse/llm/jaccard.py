"""Exact join of documents on the Jaccard similarity of their 5-word shingles.

Nearly all shingles of a corpus stand in one text only, and such a shingle can't be shared. So:

1. Count, over all texts, which shingles stand in two different sets. A set that shares less than
   three quarters of its shingles with the rest of the corpus has no partner and leaves.
2. Index the remaining sets by their rarest shared shingles. Two similar sets meet in at least one list.
3. Each list has a hub, its most shared set. Sets similar to the hub take over the hub's answer instead of
   searching on their own: they are linked through it.
4. The others search the lists for sets outside their own component. A list is cut into blocks by size;
   a block's least size and position tell whether it can hold a partner, and most are skipped unread.

Groups of equal sets count as one set throughout, and no step lists the pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm.common import land, row_key, small_if_proven, table, without_rows, wrapped
from roadpulse.llm.shingles import mix, set_key, shingle_sets

PERCENT = 75
"""Two sets link if their intersection has at least this share of their union."""

SMALL = 128
"""Sets up to this size have all shingles counted in step 1, larger ones half of them, chosen by hash."""

FLUSH = 500_000
"""Shingles that a task gathers before it hands them on. It needs over 100 bytes for each while it sorts them."""

COUNTED = "row long, doc_id long, n long, need long, key long, shared long"


def _counted_part(shingles: np.ndarray) -> np.ndarray:
    return shingles if len(shingles) <= SMALL else shingles[shingles < np.uint64(2**63)]


def _need(shingles: np.ndarray) -> int:
    """How many counted shingles must be shared: at most a quarter of a set may be missing in a partner.

    A partner of a set above three quarters of SMALL may have only half of its shingles counted.
    """
    few = len(shingles) <= SMALL * PERCENT // 100
    counted = len(shingles) if few else int(np.searchsorted(shingles, np.uint64(2**63)))
    return counted - len(shingles) * (100 - PERCENT) // 100


def _deal(buckets: int):
    """Hand each counted shingle, with its set's key, to a bucket chosen by the shingle's hash."""

    def hand_on(held: list[tuple], seen: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        keys = np.array(list(seen), np.uint64)
        sizes = [len(x) for x in seen.values()]
        shingles = np.concatenate([*seen.values(), np.zeros(0, np.uint64)])
        owner = np.repeat(keys, sizes)
        bucket = (mix(shingles) % np.uint64(buckets)).astype(np.int32)
        order = np.argsort(bucket, kind="stable")
        cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
        docs = np.array(held, dtype=np.int64).reshape(-1, 5)
        home = (docs[:, 4].view(np.uint64) % np.uint64(buckets)).astype(np.int64)
        rows = []
        for b in range(buckets):
            part = order[cuts[b] : cuts[b + 1]]
            mine = docs[home == b]
            if len(part) or len(mine):
                low = (shingles[part] & np.uint64(0xFFFFFFFF)).astype(np.uint32)
                rows.append((b, low.tobytes(), owner[part].tobytes(), mine.tobytes()))
        yield pa.RecordBatch.from_pylist(
            [dict(zip(("bucket", "shingles", "owners", "docs"), r)) for r in rows],
            schema=pa.schema([("bucket", pa.int32()), ("shingles", pa.binary()), ("owners", pa.binary()), ("docs", pa.binary())]),
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, seen, size = [], {}, 0
        for batch in batches:
            ids = batch.column("doc_id").fill_null(np.iinfo(np.int64).min).to_pylist()
            rows = batch.column("row").to_pylist()
            for row, doc, shingles in zip(rows, ids, shingle_sets(batch.column("text"))):
                if not len(shingles):
                    held.append((row, doc, 0, 1, 0))
                    continue
                key = int(set_key(shingles))
                held.append((row, doc, len(shingles), _need(shingles), int(np.uint64(key).view(np.int64))))
                if key not in seen:
                    seen[key] = _counted_part(shingles)
                    size += len(seen[key])
                if size >= FLUSH:
                    yield from hand_on(held, seen)
                    held, seen, size = [], {}, 0
        if held:
            yield from hand_on(held, seen)

    return run


def _count_shared(bucket: pa.Table) -> pa.Table:
    """For one bucket: how many of its shingles each set shares with a different set."""
    join = lambda name, kind: np.frombuffer(b"".join(bucket.column(name).to_pylist()), kind)
    shingles, owners, docs = join("shingles", np.uint32), join("owners", np.uint64), join("docs", np.int64).reshape(-1, 5)
    order = np.argsort(shingles, kind="stable")
    shingles, owners = shingles[order], owners[order]
    begins = np.flatnonzero(np.r_[True, shingles[1:] != shingles[:-1]][: len(shingles)])
    if len(begins):
        differ = np.minimum.reduceat(owners, begins) != np.maximum.reduceat(owners, begins)
        both = np.repeat(differ, np.diff(np.r_[begins, len(shingles)]))
        shingles, owners = shingles[both], owners[both]
        pairs = np.unique(np.rec.fromarrays([owners, shingles])) if len(owners) else None  # copies count once
        keys, times = np.unique(pairs.f0, return_counts=True) if len(owners) else (owners, owners)
    else:
        keys, times = owners, owners
    none = np.full(len(keys), 0, np.int64)
    columns = [np.r_[docs[:, i], none] for i in range(4)] + [np.r_[docs[:, 4], keys.view(np.int64)], np.r_[np.zeros(len(docs), np.int64), times.astype(np.int64)]]
    names = ["row", "doc_id", "n", "need", "key", "shared"]
    out = pa.table(dict(zip(names, columns)))
    real = pa.array(np.r_[np.ones(len(docs), bool), np.zeros(len(keys), bool)])
    lost = pa.scalar(None, pa.int64())
    known = pa.compute.and_(real, pa.compute.not_equal(out["doc_id"], np.iinfo(np.int64).min))
    out = out.set_column(1, "doc_id", pa.compute.if_else(known, out["doc_id"], lost))
    return out.set_column(2, "n", pa.compute.if_else(real, out["n"], lost))


def _whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [s for s in shingle_sets(batch.column("text"))]
        yield pa.RecordBatch.from_arrays(
            [pa.array([int(set_key(s).view(np.int64)) for s in sets], pa.int64()),
             pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))], ["key", "shingles"])


def similar(both: Column, a: Column, b: Column) -> Column:
    return 100 * both >= PERCENT * (a + b - both)


def components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """Least node reachable from each node of `edges` (a, b): columns node, root.

    Every node repeatedly points to the least root among its neighbours, and then to its root's root.
    """
    edges = land(edges.union(edges.select("b", "a")).where("a <> b").distinct(), "links")
    roots = land(edges.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("root")), "links")
    while True:
        near = roots.select(F.col("node").alias("b"), "root")
        step = edges.join(near, "b").groupBy(F.col("a").alias("node")).agg(F.min("root").alias("seen"))
        lower = roots.join(step, "node").select("node", F.least("root", "seen").alias("root"), F.col("root").alias("old"))
        up = roots.select(F.col("node").alias("root"), F.col("root").alias("top"))
        jumped = land(lower.join(up, "root", "left").select(
            "node", F.least("root", F.coalesce("top", "root")).alias("root"), "old"), "links")
        roots = jumped.select("node", "root")
        if not jumped.where("root <> old").limit(1).count():
            return roots


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) of set keys whose sets are similar."""
    side = lambda x: sets.select(F.col("key").alias(x), F.col("n").alias(f"n_{x}"), F.col("shingles").alias(f"s_{x}"))
    both = F.size(F.array_intersect("s_a", "s_b"))
    return pairs.join(side("a"), "a").join(side("b"), "b").where(similar(both, F.col("n_a"), F.col("n_b"))).select("a", "b")


def _possible(n: Column, at: Column, m: Column, to: Column) -> Column:
    """Whether sets of n and m shingles that first meet at these positions can still be similar."""
    return (100 + PERCENT) * F.least(n - at, m - to) >= PERCENT * (n + m)


def link_documents(docs: DataFrame) -> DataFrame:
    """Set size and component of every document: doc_id, n_shingles, component_id, row, group.

    `group` is the component's own key, null for documents without words.
    `component_id` is the least doc_id reachable over links. Documents without words are linked with nothing.
    Repeated rows are linked with each other; a document without an id is linked, but names no component
    unless its component has no other id. Hashes have 64 bits.
    """
    spark = docs.sparkSession
    buckets = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), row_key("doc_id", "text").alias("row"), "text")
    dealt = texts.mapInArrow(_deal(buckets), "bucket int, shingles binary, owners binary, docs binary")
    counted = land(dealt.groupBy("bucket").applyInArrow(_count_shared, COUNTED), "jaccard")
    members = counted.where("n is not null")
    alive = (
        counted.groupBy("key").agg(F.sum("shared").alias("shared"), F.max("need").alias("need"), F.max("n").alias("n"),
                                   F.min(F.when(F.col("n") > 0, F.col("row"))).alias("row"))
        .where("n > 0 and shared >= need").select("row", "key", "n")
    )
    alive = land(alive, "jaccard")
    sets = texts.join(small_if_proven(alive.select("row").distinct()), "row", "left_semi").select("text")
    sets = land(sets.mapInArrow(_whole_sets, "key long, shingles array<long>").dropDuplicates(["key"]), "jaccard")

    # Keep shared shingles only, the rarest first; the others take the first places in a set's order.
    spread = sets.select("key", F.explode("shingles").alias("s"))
    often = spread.groupBy("s").agg(F.count("*").alias("df")).where("df > 1")
    ranked = spread.join(often, "s").groupBy("key").agg(F.array_sort(F.collect_list(F.struct("df", "s"))).alias("r"))
    n = F.col("n")
    left_out = F.floor(n * (100 - PERCENT) / 100).cast("int")
    shared = land(
        sets.select("key", F.size("shingles").alias("n")).join(ranked, "key")
        .select("key", "n", F.col("r.s").alias("shingles"), (n - F.size("r")).alias("own"))
        .where(F.col("own") <= left_out), "jaccard")
    postings = land(
        shared.select("key", "n", "own", F.posexplode(F.slice("shingles", 1, left_out - F.col("own") + 1)).alias("i", "s"))
        .select("s", "key", "n", "own", (F.col("own") + F.col("i")).alias("at")), "jaccard")

    hubs = land(postings.groupBy("s").agg(F.min(F.struct(F.col("own") / n, "key")).alias("hub"), F.count("*").alias("c"))
                .where("c > 1").select("s", F.col("hub.key").alias("hub")), "jaccard")
    to_hub = postings.join(hubs, "s").where("key <> hub").select(F.col("key").alias("a"), F.col("hub").alias("b")).distinct()
    links = land(_linked(to_hub, shared), "jaccard")
    roots = components(spark, links)

    known = postings.join(roots.withColumnRenamed("node", "key"), "key", "left").withColumn("root", F.coalesce("root", "key"))
    known = land(known.withColumn("band", F.floor(F.log(n.cast("double")) / F.log(F.lit(100 / PERCENT))).cast("int")), "jaccard")
    hub_roots = hubs.join(roots.withColumnRenamed("node", "hub"), "hub", "left").select(
        "s", F.coalesce("root", "hub").alias("hub_root"))
    blocks = known.groupBy("s", F.col("band").alias("block")).agg(F.min("n").alias("least"), F.min("at").alias("first"))
    # A partner's size is within a factor of 4/3, so it lies in the same band or the next one.
    searching = (
        known.join(hub_roots, "s").where("root <> hub_root").withColumn("block", F.explode(F.array(
            F.col("band") - 1, F.col("band"), F.col("band") + 1)))
        .join(blocks, ["s", "block"])
        .where((100 + PERCENT) * (n - F.col("at")) >= PERCENT * (n + F.col("least")))
        .select("s", "block", F.col("key").alias("a"), F.col("n").alias("n_a"), F.col("at").alias("at_a"), F.col("root").alias("root_a"))
    )
    found = (
        searching.join(known.withColumnRenamed("band", "block"), ["s", "block"])
        .where((F.col("root") != F.col("root_a")) & _possible(F.col("n_a"), F.col("at_a"), n, F.col("at")))
        .select(F.least("a", "key").alias("a"), F.greatest("a", "key").alias("b")).distinct()
    )
    more = land(_linked(found, shared), "jaccard")
    if more.limit(1).count():
        roots = components(spark, links.union(more))

    placed = members.join(roots.withColumnRenamed("node", "key"), "key", "left").withColumn(
        "group", F.when(F.col("n") > 0, F.coalesce("root", "key")))
    placed = land(placed.select("row", "doc_id", "n", "group"), "jaccard")
    least = placed.where("group is not null").groupBy(F.col("group").alias("g")).agg(F.min("doc_id").alias("component_id"))
    return placed.join(least, F.col("group") == F.col("g"), "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"), "row", "group")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate component of every document of the corpus."""
    return link_documents(table(spark, folder, "documents")).drop("row", "group")


def one_of_each(docs: DataFrame) -> DataFrame:
    """One document of each component, the one with the least id; all columns stay.

    Documents without words are copies of nothing and all stay. Of rows that repeat both id and text one stays.
    """
    found = link_documents(docs).where("group is not null")
    rows = land(found.groupBy("group", "row").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("times")), "jaccard")
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row", "times")
    kept = land(rows.groupBy("group").agg(F.min(order).alias("kept")).select("kept.row", "kept.times"), "jaccard")
    single = without_rows(docs, land(rows.select("row").join(kept, "row", "left_anti"), "jaccard"))
    repeated = land(kept.where("times > 1").select("row"), "jaccard")
    if repeated.isEmpty():
        return single
    repeated = small_if_proven(repeated)
    once = wrapped(single).join(repeated, "row", "left_semi").groupBy("row").agg(F.min_by("doc", F.xxhash64("doc")).alias("doc"))
    return wrapped(single).join(repeated, "row", "left_anti").select("doc.*").unionByName(once.select("doc.*"))
