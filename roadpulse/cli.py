"""Command line: batch queries, live feed jobs, backfills, publishing, topic replay and log compaction.

    spark-submit --py-files roadpulse.zip roadpulse/cli.py query jams_window_counts \
        --tables /data/traffic --out /out/counts
    spark-submit --py-files roadpulse.zip roadpulse/cli.py stream --feed jams \
        --root /shared/jobs/jams --kafka broker:9092
    spark-submit --py-files roadpulse.zip roadpulse/cli.py backfill --feed jams \
        --tables /data/traffic --root /shared/jobs/jams-backfill

With plain Python, `python -m roadpulse.cli ...` starts a local session from the environment.
"""

from __future__ import annotations

import argparse
import json

from roadpulse.feeds import FEEDS
from roadpulse.operators.messages import replay
from roadpulse.plans import analytics, captures, counts, history, learning, messages, recovery, streams
from roadpulse.session import build_session
from roadpulse.sources.sinks import external_store, kafka_replay
from roadpulse.sources.tables import read_table
from roadpulse.streaming.feedjob import FeedStreamJob
from roadpulse.streaming.sources import kafka_messages, landed_messages

BATCH_MODULES = [messages, counts, captures, history, analytics, learning, recovery]


def batch_query(name: str):
    for module in BATCH_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    if name == "jam_batch_backfill":
        return streams.jam_batch_backfill
    raise SystemExit(f"unknown query: {name}")


def print_counters(topic: str, batch: int, counters: dict[str, int]) -> None:
    """One JSON line for each micro-batch, for whoever watches the running jobs."""
    print(json.dumps({"topic": topic, "batch": batch, **counters}), flush=True)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="roadpulse")
    sub = parser.add_subparsers(dest="command", required=True)

    q = sub.add_parser("query", help="run one batch query and write its result as Parquet")
    q.add_argument("name")
    q.add_argument("--tables", required=True, help="folder of landed tables (<name>.parquet)")
    q.add_argument("--out", required=True)

    s = sub.add_parser("stream", help="run the live job of one feed, or of both")
    s.add_argument("--feed", choices=[*sorted(FEEDS), "both"], required=True)
    s.add_argument("--root", required=True, help="shared folder for checkpoint, state and outputs")
    src = s.add_mutually_exclusive_group(required=True)
    src.add_argument("--kafka", help="bootstrap servers")
    src.add_argument("--landed", help="folder where topic message files are dropped")
    s.add_argument("--history", help="folder of tables holding the starting history table")
    s.add_argument("--trigger", default="1 minute", help="processing-time trigger interval")
    s.add_argument("--available", action="store_true", help="process what is available now, then stop")
    s.add_argument("--offsets", default="earliest",
                   help="where a new job starts: earliest, latest, offsets as JSON (Kafka) or an ISO instant (files)")
    s.add_argument("--max-offsets", type=int, help="rate limit per micro-batch (Kafka)")
    s.add_argument("--minutes", type=int, help="most broker minutes per micro-batch (files)")
    s.add_argument("--delay", type=int, default=1, help="broker minutes that wait for files still to land (files)")
    s.add_argument("--cassandra", help="host that also receives the histories")
    s.add_argument("--elasticsearch", help="nodes that also receive raw documents and statistics")
    s.add_argument("--keyspace", default="traffic", help="keyspace of the histories (Cassandra)")

    b = sub.add_parser("backfill", help="rebuild every output of a feed from the retained topic")
    b.add_argument("--feed", choices=sorted(FEEDS), required=True)
    b.add_argument("--tables", required=True)
    b.add_argument("--root", required=True)
    b.add_argument("--per-minute", action="store_true", help="apply the live per-minute watermark")

    p = sub.add_parser("publish", help="turn captured map responses into topic messages")
    p.add_argument("--tables", required=True)
    p.add_argument("--out", required=True, help="folder for the visits' status and, without --kafka, the messages")
    p.add_argument("--kafka", help="bootstrap servers to publish to")
    p.add_argument("--missing", action="store_true", help="publish only records whose message is not in the landed topics")

    r = sub.add_parser("replay", help="write every message of both topics as text, for inspection")
    r.add_argument("--kafka", required=True, help="bootstrap servers")
    r.add_argument("--out", required=True)

    c = sub.add_parser("compact", help="fold the logs of a feed's job into snapshots that reads start from")
    c.add_argument("--feed", choices=sorted(FEEDS), required=True)
    c.add_argument("--root", required=True, help="folder of the job: <root of the stream>/<feed>")
    c.add_argument("--upto", type=int, required=True, help="last micro-batch to fold; it must be committed")

    args = parser.parse_args(argv)
    if args.command == "stream" and bool(args.cassandra) != bool(args.elasticsearch):
        parser.error("--cassandra and --elasticsearch go together")
    spark = build_session()

    if args.command == "query":
        batch_query(args.name)(spark, args.tables).write.mode("overwrite").parquet(args.out)
    elif args.command == "stream":
        topics = sorted(FEEDS) if args.feed == "both" else [args.feed]
        if args.kafka:
            source = kafka_messages(spark, args.kafka, ",".join(topics), args.offsets, args.max_offsets)
        else:
            delay = 0 if args.available else args.delay
            source = landed_messages(spark, args.landed, args.offsets, args.minutes, delay)
        starting = {t: read_table(spark, args.history, streams.HISTORY_TABLES[t]) for t in topics} if args.history else {}
        stores = {t: external_store(FEEDS[t], args.keyspace, args.cassandra, args.elasticsearch) for t in topics} \
            if args.cassandra else {}
        every = None if args.available else args.trigger
        streams.run_traffic(spark, source, args.root, starting, every, topics, store=stores, report=print_counters)
    elif args.command == "publish":
        publish = recovery.publish_missing if args.missing else captures.publish_records
        publish(spark, args.tables, args.out, args.kafka)
    elif args.command == "replay":
        replay(kafka_replay(spark, args.kafka)).write.mode("overwrite").parquet(args.out)
    elif args.command == "compact":
        FeedStreamJob(FEEDS[args.feed], args.root).compact(spark, args.upto)
    else:
        streams.backfill(spark, FEEDS[args.feed], args.tables, args.root, per_minute=args.per_minute)


if __name__ == "__main__":
    main()
