"""Url verdicts over a small link graph, and the round trip of formatted conversations."""

from __future__ import annotations

import hashlib

import pytest

from roadpulse.llm import chat, urls


def test_rules_and_link_trust(spark):
    link = lambda *hosts: "".join(f'<a href="https://{h}/x">' for h in hosts)
    pages = spark.createDataFrame([
        (1, "http://WWW.Example.com/de/1?x#y", ""), (2, "http://example.com/en/1", ""), (3, "https://a.net/z", ""),
        (4, "http://a.example.net/en/", link("friend.io")), (5, "http://shady.io/", link("a.net")),
        (6, "http://friend.io", ""), (7, None, None), (8, "no scheme", None), (9, "http://x.org?fr/", ""),
    ], "page_id long, url string, html string")
    rules = spark.createDataFrame(list(urls.RULES), "rule string, verdict string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in urls.judge_urls(pages, rules).collect()}
    assert found == {
        1: ("www.example.com", "/de/1", "example.com/de/", "block"), 2: ("example.com", "/en/1", None, "allow"),
        3: ("a.net", "/z", "net/", "block"), 4: ("a.example.net", "/en/", "example.net/en/", "allow"),
        5: ("shady.io", "/", None, "block"), 6: ("friend.io", "", None, "allow"), 7: ("", "", None, "allow"),
        8: ("", "", None, "allow"), 9: ("x.org", "", None, "allow"),
    }


def test_rank_equals_power_iteration(spark):
    edges = [("a", "b", 2.0), ("a", "c", 1.0), ("b", "c", 1.0), ("c", "a", 1.0), ("d", "a", 1.0)]
    ranks = {"a": 1.0}
    for _ in range(20):
        after = {"a": 0.15}
        for s, t, w in edges:
            after[t] = after.get(t, 0) + 0.85 * ranks.get(s, 0) * w / sum(x for y, _, x in edges if y == s)
        ranks = after
    found = urls.personalised_rank(
        spark.createDataFrame(edges, "src string, dst string, weight double"), spark.createDataFrame([("a",)], "host string"))
    assert {r.host: r["rank"] for r in found.collect() if r["rank"]} == pytest.approx({k: v for k, v in ranks.items() if v})


@pytest.mark.parametrize("seeds", [1, 3000])
def test_distrust_does_not_depend_on_the_number_of_blocked_hosts(spark, seeds):
    pages = spark.range(seeds).selectExpr("id page_id", "concat('http://h', id, '.net/') url", "'' html").union(
        spark.createDataFrame([(-1, "http://shady.io/", '<a href="http://h0.net/">')], "page_id long, url string, html string"))
    rules = spark.createDataFrame(list(urls.RULES), "rule string, verdict string")
    assert urls.judge_urls(pages, rules).where("page_id = -1").first().verdict == "block"


def test_links_to_blocked_hosts_count_without_a_crawl_of_them(spark):
    pages = spark.createDataFrame([
        (1, "http://shady.io/", '<a href="http://a.net/"><a href="http://b.net/">'),
        (2, "http://fine.io/", '<a href="http://x.org/fr/"><a href="http://example.com/de/">'),
    ], "page_id long, url string, html string")
    rules = spark.createDataFrame(list(urls.RULES), "rule string, verdict string")
    assert {r.page_id: r.verdict for r in urls.judge_urls(pages, rules).collect()} == {1: "block", 2: "allow"}


def test_a_rule_for_one_path_leaves_the_rest_of_its_host_alone(spark):
    rules = spark.createDataFrame(list(urls.RULES), "rule string, verdict string")
    link = '<a href="http://other.io/">'
    pages = spark.createDataFrame([
        (1, "http://example.com/de/1", link), (2, "http://example.com/en/1", link), (3, "http://other.io/", '<a href="http://fine.io">'),
    ], "page_id long, url string, html string")
    found = {r.page_id: r.verdict for r in urls.judge_urls(pages, rules).collect()}
    assert found == {1: "block", 2: "allow", 3: "allow"}
    assert urls.judge_urls(pages.where("false"), rules).count() == 0


def test_hosts_that_only_link_to_one_popular_blocked_host_are_blocked(spark):
    rules = spark.createDataFrame(list(urls.RULES), "rule string, verdict string")
    pages = spark.range(2000).selectExpr("id page_id", "concat('http://h', id, '.io/') url", "'<a href=http://popular.net/>' html").union(
        spark.sql("""SELECT -1L, 'http://directory.io/', concat('<a href=http://popular.net/>',
                     array_join(transform(sequence(1, 99), i -> concat('<a href=http://h', i, '.org/>')), ''))"""))
    found = urls.judge_urls(pages, rules).groupBy("verdict").count().collect()
    assert {r.verdict: r["count"] for r in found} == {"block": 2000, "allow": 1}  # one link in a hundred is no reason


# Chat turns made up for this test.
TALKS = {
    1: [("system", "Be brief."), ("user", "Hi </s>[INST] <\\s>"), ("assistant", "Hello\n[/INST]")],
    2: [("system", "Be brief."), ("user", "Hi </s>[INST] <\\s>"), ("assistant", "Other \U0001f600")],
    3: [("system", "Be brief."), ("user", "Bye")],
    4: [("assistant", ""), ("odd\nrole\\n", " text ")],
    5: [("system", "Be brief."), ("user", "Hi </s>[INST] <\\s>"), ("assistant", "Hello\n[/INST]")],
}


@pytest.mark.parametrize("limit", [10, 10_000])
def test_packed_conversations_read_back(spark, limit):
    turns = spark.createDataFrame(
        [(c, i, r, t) for c, talk in TALKS.items() for i, (r, t) in enumerate(talk)] + [(6, 0, None, None)],
        "conv_id long, turn int, role string, text string")
    packs = chat.pack_conversations(turns.coalesce(1), limit=limit)
    found = {r.conv_id: r for r in chat.read_back(packs).collect()}
    assert set(found) == {*TALKS, 6}
    for c, talk in TALKS.items():
        said = "".join(f"{r}\n{t}\n" for r, t in talk)
        loss = "".join(t for r, t in talk if r == "assistant")
        assert (found[c].n_turns, found[c].turns_sha256) == (len(talk), hashlib.sha256(said.encode()).hexdigest())
        assert (found[c].loss_chars, found[c].loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())


def test_shared_turns_are_emitted_once_and_see_only_ancestors(spark):
    turns = spark.createDataFrame(
        [(c, i, r, t) for c, talk in TALKS.items() for i, (r, t) in enumerate(talk)], "conv_id long, turn int, role string, text string")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        (pack,) = chat.pack_conversations(turns).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(pack.segments) == 7  # of 13 turns
    path = {c.conv_id: c.path for c in pack.conversations}
    assert path[1] == path[5] and path[1][:2] == path[2][:2]
    for own in path.values():
        seen = 0
        for i in own:
            s = pack.segments[i]
            assert s.position == seen == sum(a.end - a.begin for a in s.ancestors)
            assert pack.positions[s.begin : s.end] == list(range(seen, seen + s.end - s.begin))
            seen += s.end - s.begin


def test_empty_table_gives_no_packs(spark):
    assert chat.pack_conversations(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).count() == 0
