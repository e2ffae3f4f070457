"""The list of map targets: a headed two-column CSV (url, city), read with a fixed schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadpulse.feeds import TARGET_SCHEMA

# Keep every character of a value: spaces, tabs and line breaks are trimmed later
# by rules that also cover no-break spaces and U+FEFF.
CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "escape": '"',  # a quote inside a value is doubled
}


def read_targets_csv(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.options(**CSV_OPTIONS).schema(TARGET_SCHEMA).csv(path)


def write_targets_csv(targets: DataFrame, path: str) -> None:
    """Write a target list as a headed CSV that reads back to the same values.

    Spaces, tabs, line breaks, quotes and U+FEFF survive; an empty value reads
    back as null (both count as missing for the target list).
    """
    targets.select("url", "city").write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
