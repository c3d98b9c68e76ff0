"""Parquet readers for the landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

GRANT_ROWS = "grant_rows"
GRANT_MESSAGES = "grant_messages"
API_POLLS = "api_polls"
FLAT_FILES = "flat_files"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``{folder}/{name}.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def grant_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, GRANT_ROWS)


def grant_messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, GRANT_MESSAGES)


def api_polls(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, API_POLLS)


def flat_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, FLAT_FILES)
