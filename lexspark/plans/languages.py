"""The language dimension of a run: requested codes, numbered by position."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def parse_languages(langs: str, width: int | None = None) -> list[str]:
    """Split and trim a comma list of language codes; duplicates are rejected."""
    codes = [c.strip() for c in langs.split(",") if c.strip()]
    if not codes:
        raise ValueError("no language requested")
    if len(set(codes)) != len(codes):
        raise ValueError(f"language listed twice: {langs!r}")
    return codes


def language_dimension(spark: SparkSession, codes: list[str]) -> DataFrame:
    """``lang`` table: (id, code) with id the 1-based position of the code in the request."""
    arr = F.array(*[F.lit(c) for c in codes])
    return spark.range(1).select(F.posexplode(arr).alias("pos", "code")).select(
        (F.col("pos") + 1).cast("int").alias("id"), "code"
    )
