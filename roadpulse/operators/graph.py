"""Street graphs from jam links: connected clusters and a random-walk rank.

A jam row links (commune, streetname) to (commune, streetend). Rows are first
aggregated into distinct weighted links, so the graph grows with the street
vocabulary, not with the number of sightings. Both algorithms iterate on
DataFrames and cut lineage with `checkpoint()` into the shared checkpoint
folder, so a lost executor recomputes at most a few iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.session import ensure_checkpoint_dir

NODE = ["commune", "street"]


def links(rows: DataFrame) -> DataFrame:
    """Directed weighted links (commune, src, dst, weight) from rows with all three names."""
    return (
        rows.where(F.col("commune").isNotNull() & F.col("streetname").isNotNull() & F.col("streetend").isNotNull())
        .groupBy("commune", F.col("streetname").alias("src"), F.col("streetend").alias("dst"))
        .agg(F.count(F.lit(1)).alias("weight"))
    )


def nodes(link_rows: DataFrame) -> DataFrame:
    return (
        link_rows.select("commune", F.col("src").alias("street"))
        .unionByName(link_rows.select("commune", F.col("dst").alias("street")))
        .distinct()
    )


def components(link_rows: DataFrame) -> DataFrame:
    """Per node: the least street name connected to it (its cluster) and the cluster size.

    Min-label propagation over undirected links, with a shortcut step (a node
    adopts its label's label) that halves long chains each round. Stops when no
    label changes.
    """
    ensure_checkpoint_dir(link_rows.sparkSession)
    link_rows = link_rows.checkpoint()
    undirected = (
        link_rows.select("commune", "src", "dst")
        .unionByName(link_rows.select("commune", F.col("dst").alias("src"), F.col("src").alias("dst")))
        .distinct()
        .checkpoint()
    )
    labels = nodes(link_rows).withColumn("label", F.col("street")).checkpoint()
    while True:
        offered = (
            undirected.join(labels.select("commune", F.col("street").alias("src"), "label"), ["commune", "src"])
            .groupBy("commune", F.col("dst").alias("street"))
            .agg(F.min("label").alias("offered"))
        )
        stepped = labels.join(offered, NODE, "left").select(
            *NODE, F.least("label", F.coalesce("offered", "label")).alias("label")
        )
        jumped = stepped.alias("n").join(
            stepped.select("commune", F.col("street").alias("label"), F.col("label").alias("label_of_label")),
            ["commune", "label"],
            "left",
        ).select(*NODE, F.least("label", F.coalesce("label_of_label", "label")).alias("label"))
        new_labels = jumped.checkpoint()
        changed = (
            new_labels.join(labels.withColumnRenamed("label", "old"), NODE)
            .where(F.col("label") != F.col("old"))
            .count()
        )
        labels = new_labels
        if changed == 0:
            break
    sizes = labels.groupBy("commune", "label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, ["commune", "label"]).select(
        "commune", "street", F.col("label").alias("component"), "component_size"
    )


def random_walk_rank(link_rows: DataFrame, damping: float = 0.85, tolerance: float = 1e-10,
                     check_every: int = 5) -> DataFrame:
    """Stationary rank with uniform teleport and dangling nodes spread uniformly.

    With uniform teleport the solution is r = x / sum(x), where x solves
    x = 1 + d * Q^T x and Q holds each non-dangling node's outgoing weights
    divided by their total. Iterating on x needs no global sum per step; the
    normalising sum is taken once at the end.
    """
    ensure_checkpoint_dir(link_rows.sparkSession)
    link_rows = link_rows.checkpoint()
    out_weight = link_rows.groupBy("commune", "src").agg(F.sum("weight").alias("total"))
    q = (
        link_rows.join(out_weight, ["commune", "src"])
        .select("commune", "src", "dst", (F.col("weight") / F.col("total")).alias("q"))
        .checkpoint()
    )
    all_nodes = nodes(link_rows).checkpoint()
    x = all_nodes.withColumn("x", F.lit(1.0))
    while True:
        previous = x
        for _ in range(check_every):
            flow = (
                q.join(x.select("commune", F.col("street").alias("src"), "x"), ["commune", "src"])
                .groupBy("commune", F.col("dst").alias("street"))
                .agg(F.sum(F.col("q") * F.col("x")).alias("inflow"))
            )
            x = all_nodes.join(flow, NODE, "left").select(
                *NODE, (F.lit(1.0) + F.lit(damping) * F.coalesce("inflow", F.lit(0.0))).alias("x")
            )
        x = x.checkpoint()
        change = (
            x.join(previous.withColumnRenamed("x", "old"), NODE)
            .agg(F.max(F.abs(F.col("x") - F.col("old")) / F.col("x")).alias("d"))
            .collect()[0]["d"]
        )
        if change is None or change < tolerance:
            break
    total = x.agg(F.sum("x").alias("t")).collect()[0]["t"]
    return x.select(*NODE, (F.col("x") / F.lit(total)).alias("rank"))
