"""From raw documents to a training mix, in five stages.

Each stage works on what the one before it kept, and its result is written before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadpulse.llm import decontamination, jaccard, language, mixing, secrets
from roadpulse.llm.common import land, table


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts in no language that the corpus is labelled with."""
    return language.in_known_language(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return jaccard.one_of_each(docs)


def benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold items of the benchmark."""
    return decontamination.without_benchmark(docs, table(spark, folder, "benchmark"))


def live_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mask credentials that only few owners hold."""
    return secrets.masked(docs)


def source_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents so that sources reach their target weights; `copies` says how often to train on each."""
    return mixing.mixed_corpus(docs)


STAGES = [
    ("language", known_language),
    ("near duplicates", near_duplicates),
    ("benchmark passages", benchmark_passages),
    ("secrets", live_secrets),
    ("mix", source_mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The training mix of the `documents` table in `folder`."""
    docs = table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = land(stage(spark, docs, folder), "pipeline")
    return docs
