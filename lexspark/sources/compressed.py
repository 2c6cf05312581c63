"""Dictionary documents read straight from plain or compressed files.

A dictionary document is one XML file: perhaps a DTD, then records (such as
``<entry>``) inside a root element.  Spark's text reader decompresses by file
extension (gzip, bzip2, ...).  Records are cut at their end tags while
reading; a gzip file is a single split, so records are repartitioned by
their document position before the (expensive) XML parsing.  Plain text and
bzip2 files are read in several splits, which are put in order by their
place in the file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.sequence import dense_ids, plan_buckets


def read_word_document(spark: SparkSession, path: str) -> DataFrame:
    """(position, xml): every ``<entry>`` record of the document(s) under ``path``, 1-based in document order."""
    return read_document(spark, path, "entry")


def read_document(spark: SparkSession, path: str, element: str) -> DataFrame:
    """(position, xml): every ``element`` of the document(s) under ``path``, 1-based in document order.

    The element must not stand within itself, and its tag has no attributes.
    With several files, documents are taken in path order.
    """
    start, end = f"<{element}>", f"</{element}>"
    chunks = (
        spark.read.option("lineSep", end)
        .text(path)
        .select(
            F.col("_metadata.file_path").alias("file_path"),
            F.col("_metadata.file_block_start").alias("block_start"),
            F.monotonically_increasing_id().alias("_mid"),
            "value",
        )
    )
    records = chunks.filter(F.col("value").contains(start)).select(
        "file_path",
        "block_start",
        "_mid",
        F.concat(F.lit(start), F.substring_index("value", start, -1), F.lit(end)).alias("xml"),
    )
    # Rows of a split are numbered without gaps, so its first number and the rows of earlier splits
    # place every record; there is one row for each split here.
    keys = ["file_path", "block_start"]
    splits = chunks.groupBy(*keys).agg(F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = F.coalesce(F.sum("_n").over(Window.orderBy(*keys).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ordered = records.join(splits.select(*keys, "_first", before.alias("_before")), keys).select(
        (F.col("_before") + F.col("_mid") - F.col("_first")).alias("_ord"), "xml"
    )
    plan = plan_buckets(ordered, "_ord")
    return dense_ids(ordered, ["_ord"], plan, "position").select("position", "xml")
