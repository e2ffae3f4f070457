"""Sinks: quarantine, topic outputs, keyed tables and document collections.

File-backed forms are used where no broker or store is attached; each has the
connector form beside it as options of the same writer. A write that fails
raises, so the job or micro-batch fails with it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadpulse.feeds import Feed

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("reason", T.StringType()),
    ]
)


def write_quarantine(rejects: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Rejected messages, partitioned by topic so each topic's quarantine reads alone."""
    rejects.select("topic", "partition", "offset", "reason").write.mode(mode).partitionBy("topic").parquet(path)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(path).select("topic", "partition", "offset", "reason")


def write_topics(messages: DataFrame, path: str | None = None, kafka_servers: str | None = None) -> None:
    """Publish (topic, value) rows as keyless messages, each routed to its own topic.

    With `kafka_servers` the rows go to the brokers (the writer routes by the
    `topic` column); otherwise to one folder per topic under `path`.
    """
    if kafka_servers:
        (
            messages.select("topic", F.col("value").cast("binary").alias("value"))
            .write.format("kafka")
            .option("kafka.bootstrap.servers", kafka_servers)
            .save()
        )
        return
    messages.select("topic", "value").write.mode("overwrite").partitionBy("topic").parquet(path)


def read_topics(spark: SparkSession, path: str) -> DataFrame:
    schema = T.StructType([T.StructField("value", T.StringType()), T.StructField("topic", T.StringType())])
    return spark.read.schema(schema).parquet(path).select("topic", "value")


def write_keyed_table(rows: DataFrame, keyspace: str, table: str, host: str | None = None) -> None:
    """Append rows to a Cassandra table; a repeated primary key overwrites the stored row.

    Needs the Cassandra connector on the classpath. The file-backed form of the
    same table is `roadpulse.sources.batchlog.BatchLog` read with `latest_per_key`.
    """
    w = rows.write.format("org.apache.spark.sql.cassandra").options(keyspace=keyspace, table=table).mode("append")
    if host:
        w = w.option("spark.cassandra.connection.host", host)
    w.save()


def write_documents(rows: DataFrame, resource: str, nodes: str, id_column: str | None = None) -> None:
    """Index rows into an Elasticsearch resource; with `id_column` a document is upserted by id.

    Needs the Elasticsearch connector on the classpath. The file-backed form is a
    `BatchLog` read with `first_per_key` (raw documents) or `latest_per_key` (statistics).
    """
    w = rows.write.format("org.elasticsearch.spark.sql").option("es.resource", resource).option("es.nodes", nodes)
    if id_column:
        w = w.option("es.mapping.id", id_column).option("es.write.operation", "upsert")
    w.mode("append").save()


def external_store(feed: Feed, keyspace: str, host: str, nodes: str, table: str | None = None, raw: str | None = None,
                   stats: str | None = None) -> Callable[[str, DataFrame], None]:
    """Where a live job of `feed` sends its outputs: history to Cassandra, documents and statistics to Elasticsearch.

    By default the table has the name of the topic, and the resources are `<topic>_raw` and `<topic>_stats_processed`.
    A document's id is a hash of its key columns, so a repeated write replaces it; statistics are keyed by their
    window and group, whether they count ids or areas.
    """
    resources = {"raw": raw or f"{feed.topic}_raw", "stats": stats or f"{feed.topic}_stats_processed"}

    def store(output: str, rows: DataFrame) -> None:
        if output == "history":
            write_keyed_table(rows, keyspace, table or feed.topic, host)
            return
        keys = [feed.id_column, "timestamp"] if output == "raw" else [c for c in rows.columns if c not in ("count", "window_end")]
        key = F.to_json(F.struct(*sorted(keys)), {"ignoreNullFields": "false"})
        write_documents(rows.withColumn("doc_id", F.sha2(key, 256)), resources[output], nodes, "doc_id")

    return store


def kafka_replay(spark: SparkSession, servers: str, topics: str = "jams,alerts") -> DataFrame:
    """Both topics from the earliest offset as a bounded batch, in the landed-message layout."""
    return (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topics)
        .option("startingOffsets", "earliest")
        .option("endingOffsets", "latest")
        .load()
        .select("topic", F.col("partition").cast("int"), F.col("offset").cast("bigint"), "timestamp", "value")
    )
