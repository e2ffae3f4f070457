"""The command line runs a batch query and a backfill into the given folders."""

from __future__ import annotations

import json
import os
import tempfile

from helpers import at
from roadpulse import cli
from roadpulse.cli import main
from roadpulse.feeds import JAMS
from roadpulse.plans import captures, messages
from roadpulse.sources import sinks
from roadpulse.sources.tables import topic_messages


def test_publish_and_replay_commands_reach_the_brokers(spark, monkeypatch):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    out = tempfile.mkdtemp(prefix="cli-")
    main(["publish", "--tables", folder, "--out", out])
    published = sinks.read_topics(spark, os.path.join(out, "topics")).count()
    sent = {}
    # Stand-ins for a broker, which tests don't have.
    monkeypatch.setattr(captures.sinks, "write_topics", lambda rows, path, servers: sent.update({servers: rows.count()}))
    monkeypatch.setattr(cli, "kafka_replay", lambda spark, servers: topic_messages(spark, folder))
    main(["publish", "--tables", folder, "--out", tempfile.mkdtemp(prefix="cli-"), "--kafka", "broker:9092"])
    assert sent == {"broker:9092": published} and published
    main(["replay", "--kafka", "broker:9092", "--out", os.path.join(out, "replay")])
    assert spark.read.parquet(os.path.join(out, "replay")).count() == messages.topic_replay(spark, folder).count()


def test_area_totals_reach_the_store(spark, monkeypatch):
    rows = spark.createDataFrame([("A", None, 2, at(), at(5)), (None, "A", 1, at(), at(5))], JAMS.stats_schema(by_id=False))
    ids = []
    monkeypatch.setattr(sinks, "write_documents", lambda rows, resource, nodes, key: ids.extend(r[key] for r in rows.collect()))
    sinks.external_store(JAMS, "k", "c", "e")("stats", rows)
    assert len(set(ids)) == 2
