"""Learning queries: which sightings will be slow, how fast a street runs by hour of week, how long a jam will last."""

from __future__ import annotations

import os
from datetime import UTC, date, datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.feeds import JAMS
from roadpulse.functions.timefmt import utc_day
from roadpulse.operators import learning as L
from roadpulse.operators import messages as M
from roadpulse.plans.messages import deduped
from roadpulse.session import run_dir


def _sightings(spark: SparkSession, folder: str) -> DataFrame:
    speed = F.col("speedkmh")
    return M.feed_rows(deduped(spark, folder, JAMS), JAMS).where(speed.isNotNull() & ~F.isnan(speed))


def last_day_start(rows: DataFrame):
    """UTC midnight starting the last day with sightings."""
    return rows.agg(F.max(utc_day("timestamp")).alias("d")).collect()[0]["d"]


def split_by_day(rows: DataFrame, first_scored_day) -> tuple[DataFrame, DataFrame]:
    day = utc_day("timestamp")
    return rows.where(day < F.lit(first_scored_day)), rows.where(day >= F.lit(first_scored_day))


def classify_from(spark: SparkSession, folder: str, first_scored_day: date, model_path: str) -> DataFrame:
    """Train on sightings before a UTC day, save the model, load it and score the sightings from that day on."""
    path = os.path.join(run_dir(spark, "slow_classifier"), "sightings")
    _sightings(spark, folder).write.parquet(path)
    train, scored = split_by_day(spark.read.parquet(path), first_scored_day)
    L.train_slow_classifier(train, model_path)
    return L.score_slow(PipelineModel.load(model_path), scored)


def slow_jam_classifier(spark: SparkSession, folder: str, first_scored_day: date = date(2026, 3, 8)) -> DataFrame:
    """P(slow) for every sighting from a UTC day on, from a model trained on the days before."""
    return classify_from(spark, folder, first_scored_day, os.path.join(run_dir(spark, "slow_classifier"), "model"))


def fit_speed_model(spark: SparkSession, folder: str, model_path: str) -> DataFrame:
    """Fit the speed forecast on every sighting with a speed and save it as a table."""
    L.fit_speed_forecast(_sightings(spark, folder)).write.mode("overwrite").parquet(model_path)
    return spark.read.parquet(model_path)


def jam_speed_model(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast speed per commune, country, street and UTC hour of week."""
    return fit_speed_model(spark, folder, os.path.join(run_dir(spark, "speed_model"), "model"))


def forecast_clearance_from(spark: SparkSession, folder: str, start: datetime, model_path: str) -> DataFrame:
    """Learn from sightings before `start`, save the model, load it and forecast the jams first seen from then on."""
    path = os.path.join(run_dir(spark, "clearance"), "sightings")
    M.feed_rows(deduped(spark, folder, JAMS), JAMS).write.parquet(path)
    rows = spark.read.parquet(path)
    past = L.jam_courses(rows.where(F.col("timestamp") < F.lit(start)))
    L.fit_clearance(past).write.mode("overwrite").parquet(model_path)
    new = L.jam_courses(rows).where(F.col("first_seen") >= F.lit(start))
    return L.forecast_clearance(spark.read.parquet(model_path), new)


def jam_clearance_forecast(
    spark: SparkSession, folder: str, start: datetime = datetime(2026, 3, 7, tzinfo=UTC)
) -> DataFrame:
    """How many minutes each jam first seen from `start` on will last, told at its first sighting."""
    return forecast_clearance_from(spark, folder, start, os.path.join(run_dir(spark, "clearance"), "model"))
