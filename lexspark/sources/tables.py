"""Access to the raw input tables stored as Parquet under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw input table, ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
