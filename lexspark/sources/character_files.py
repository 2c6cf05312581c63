"""The character dictionary and the radical map read from the files that they are delivered in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .compressed import read_document


def read_character_document(spark: SparkSession, path: str) -> DataFrame:
    """(rec_no, xml): every ``<character>`` element of the XML document, numbered from 1 in its order."""
    return read_document(spark, path, "character").select(F.col("position").alias("rec_no"), "xml")


def read_radical_object(spark: SparkSession, path: str) -> DataFrame:
    """(radical, key_order, members) of a file with one JSON object; ``members`` is the value as JSON text.

    The object is a fixed vocabulary of a few hundred radicals, so it is one row.
    """
    entries = F.from_json("value", "MAP<STRING, VARIANT>")
    rows = spark.read.text(path, wholetext=True).select(F.posexplode(entries).alias("place", "radical", "v"))
    return rows.select("radical", (F.col("place") + 1).alias("key_order"), F.to_json("v").alias("members"))
