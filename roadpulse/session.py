"""Spark session settings and the shared work folder for written tables and checkpoints."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

REPEATED_KEYS = "spark.sql.variant.allowDuplicateKeys"

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # A captured body may repeat a key of an object; its last value counts.
    REPEATED_KEYS: "true",
}


def build_session(
    master: str | None = None,
    app_name: str = "roadpulse",
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """A session with UTC time, AQE on and the UI off; `master=None` leaves it to spark-submit."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        b = b.config(k, v)
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return b.getOrCreate()


def accept_repeated_keys(spark: SparkSession) -> None:
    """Let variants accept repeated keys in this session, unless they do already."""
    if spark.conf.get(REPEATED_KEYS) != "true":
        spark.conf.set(REPEATED_KEYS, "true")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder named by `spark.checkpoint.dir`.

    When the setting is absent and Spark runs in local mode (tests, laptops), a
    fresh folder is created under the system temp folder and registered as the
    checkpoint folder. On a cluster the setting is required: executors must see it.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if base:
        return base
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="roadpulse-")
    sc.setCheckpointDir(folder)
    return folder


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Register the shared folder for `checkpoint()` unless one is registered."""
    folder = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of `job` under the shared folder."""
    return os.path.join(shared_dir(spark), "roadpulse", job, uuid.uuid4().hex)
