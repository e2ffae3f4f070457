"""Allow or block urls by host rules and, where no rule fits, by trust that flows over links.

Hosts that rules allow lend trust to the hosts they link to. Hosts that link to blocked hosts inherit
distrust, so distrust flows against the links. Both are personalised PageRanks over the host graph.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm.common import land, lower_ascii, small_if_proven, table

RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))

PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
LINK = r"""(?i)\bhref\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""


def host(url: Column) -> Column:
    """The part after the first `://`, up to the path, in lower case; empty without `://`."""
    return lower_ascii(F.regexp_extract(F.coalesce(url, F.lit("")), PARTS, 1))


def path(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), PARTS, 2)


def host_rules(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """The rules that fit each host by its own name or a parent's: host, rules (longest first)."""
    labels = F.split("host", r"\.")
    names = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    near = rules.select(
        "rule", F.col("verdict").alias("rule_verdict"), F.substring_index("rule", "/", 1).alias("name"),
        F.regexp_extract("rule", r"^[^/]*(.*)$", 1).alias("rule_path"))
    fits = hosts.select("host", F.explode(names).alias("name")).join(near, "name")
    entry = F.struct(F.length("rule").alias("length"), "rule", "rule_path", "rule_verdict")
    return fits.groupBy(F.col("host").alias("of")).agg(F.sort_array(F.collect_set(entry), asc=False).alias("rules"))


def link_edges(pages: DataFrame) -> DataFrame:
    """Links between different hosts in the pages' html: src, dst, weight."""
    links = pages.select(host(F.col("url")).alias("src"), F.explode(
        F.regexp_extract_all(F.coalesce("html", F.lit("")), F.lit(LINK), F.lit(1))).alias("to"))
    return links.select("src", lower_ascii(F.col("to")).alias("dst")).where("src <> dst and src <> ''").groupBy(
        "src", "dst").agg(F.count("*").cast("double").alias("weight"))


def personalised_rank(edges: DataFrame, seeds: DataFrame, backwards: bool = False, damping: float = 0.85,
                      rounds: int = 20) -> DataFrame:
    """PageRank that restarts at `seeds` (host): host, rank, gained (without what the host itself brings in as a seed).

    Every seed brings in `1 - damping` per round, so what a host gets from a seed doesn't depend on how many others
    there are. Rank flows along links, shared among the links of the host it leaves; ends of links keep nothing.
    `backwards`, a host takes on the rank of the hosts it links to, each by its share of the host's own links, so it
    doesn't matter how many others link there too.
    """
    start = land(seeds.select("host").distinct(), "rank")
    if not start.limit(1).count():
        return start.select("host", F.lit(0.0).alias("rank"), F.lit(0.0).alias("gained"))
    out = edges.groupBy(F.col("src").alias("s_")).agg(F.sum("weight").alias("all"))
    ends = ("dst", "src") if backwards else ("src", "dst")
    steps = land(edges.join(out, F.col("src") == F.col("s_")).select(
        F.col(ends[0]).alias("from_"), F.col(ends[1]).alias("to_"), (F.col("weight") / F.col("all")).alias("share")), "rank")
    back = start.select("host", F.lit(1 - damping).alias("rank"), F.lit(0.0).alias("gained"))
    ranks = start.select("host", F.lit(1.0).alias("rank"))
    for _ in range(rounds if steps.limit(1).count() else 1):
        moved = steps.join(ranks, steps["from_"] == ranks["host"]).select(
            F.col("to_").alias("host"), (F.col("share") * F.col("rank") * damping).alias("rank")).withColumn("gained", F.col("rank"))
        ranks = land(moved.unionByName(back).groupBy("host").agg(F.sum("rank").alias("rank"), F.sum("gained").alias("gained")), "rank")
    return ranks


def judge_urls(
    pages: DataFrame, rules: DataFrame, edges: DataFrame | None = None, min_distrust: float = 0.01, **options
) -> DataFrame:
    """Every url with host, path, the rule that decides it, and verdict: page_id, host, path, rule, verdict, trust, distrust.

    The longest fitting rule decides. Without one, a host is blocked if its distrust is above both its trust
    and `min_distrust`, which a host reaches that gives a twelfth of its links to blocked ones. Null urls, urls without
    `://` and hosts that no link reaches are allowed. Repeated rows are judged each; urls of any length are judged whole.
    `edges` (src, dst, weight) default to the links in the pages' html.
    """
    parts = land(pages.select("page_id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path")), "urls")
    edges = land(link_edges(pages) if edges is None else edges, "urls")
    linked = land(edges.select(F.col("src").alias("host")).union(edges.select("dst")).distinct(), "urls")
    by_host = land(host_rules(parts.select("host").union(linked).distinct(), rules), "urls")
    fit = F.filter("rules", lambda r: F.startswith(F.col("path"), r["rule_path"]))
    ruled = parts.join(small_if_proven(by_host), F.col("host") == F.col("of"), "left").select(
        "page_id", "host", "path", F.get(fit, F.lit(0)).alias("r"))
    ruled = land(ruled.select("page_id", "host", "path", "r.rule", "r.rule_verdict"), "urls")

    # Pages with a rule speak for their host. Other linked hosts, most of them never crawled, go by rules for whole hosts.
    crawled = ruled.where("rule_verdict is not null").select("host", "rule_verdict").distinct()
    whole = F.get(F.filter("rules", lambda r: r["rule_path"].isin("", "/")), F.lit(0))
    others = by_host.select(F.col("of").alias("host"), whole["rule_verdict"].alias("rule_verdict")).join(
        linked, "host", "left_semi").join(crawled, "host", "left_anti")
    known = land(crawled.union(others), "urls")
    seeds = lambda verdict: known.where(F.col("rule_verdict") == verdict).select("host")
    # What a seed itself brings in says nothing about its other pages, for which it has no rule.
    trust = personalised_rank(edges, seeds("allow"), **options).select("host", F.col("gained").alias("trust"))
    distrust = personalised_rank(edges, seeds("block"), backwards=True, **options).select("host", F.col("gained").alias("distrust"))
    ranks = land(linked.join(trust, "host", "left").join(distrust, "host", "left").select(
        F.col("host").alias("of"), F.coalesce("trust", F.lit(0.0)).alias("trust"),
        F.coalesce("distrust", F.lit(0.0)).alias("distrust")), "urls")
    bad = (F.col("distrust") > F.col("trust")) & (F.col("distrust") > min_distrust)
    return ruled.join(small_if_proven(ranks), F.col("host") == F.col("of"), "left").select(
        "page_id", "host", "path", "rule",
        F.coalesce("rule_verdict", F.when(bad, "block").otherwise("allow")).alias("verdict"), "trust", "distrust")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every crawled page's url."""
    return judge_urls(table(spark, folder, "pages"), spark.createDataFrame(list(RULES), "rule string, verdict string"))
