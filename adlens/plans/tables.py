"""Reading the input tables of one data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.session import tune
from adlens.sources.logs import ingest_json_log


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``<folder>/<name>.parquet``; applies the jobs' session settings."""
    tune(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def bid_log(spark: SparkSession, folder: str) -> DataFrame:
    """The landed bid log with its fixed schema and empty defaults."""
    tune(spark)
    return ingest_json_log(spark, f"{folder.rstrip('/')}/bid_events.parquet")
