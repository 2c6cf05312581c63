"""Tables written to the shared scratch folder between steps, so that lost executors cost no earlier work."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import scratch_path


def staged(df: DataFrame, label: str, partition_by: str | None = None, **options: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder, in one table per value of ``partition_by``, and read it back."""
    path = scratch_path(df.sparkSession, label)
    df.write.options(**options).parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def partitions(df: DataFrame) -> int:
    """The session's number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def text_or_empty(column: str = "text"):
    return F.coalesce(F.col(column), F.lit("")).alias(column)
