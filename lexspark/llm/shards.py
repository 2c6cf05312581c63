"""Shards that all hold the same mixture of sources.

Rows are shuffled by a seeded hash and ranked within their source.  The
fractional rank (rank - 0.5) / (rows of the source) interleaves the sources in
proportion; cutting that order into equal runs gives shards whose row counts
and whose shares of each source differ by about one row.

Both rankings are counted by hash or rank range first, so no task sees a whole
source: a range is a task's unit, and its offset comes from the counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .staging import staged

SEED = 7
N_SHARDS = 40
RANGE_ROWS = 100_000
LEAST_RANGES = 1024


def _positions(df: DataFrame, group: list[str], range_column: str, order: list[Column]) -> DataFrame:
    """Add ``_position``, the row number (from 0) of each row within ``group`` by range, then ``order``; and ``_rows``, the group's size."""
    keys = [*group, range_column]
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*group).orderBy(range_column).rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(*keys, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"), F.sum("_n").over(Window.partitionBy(*group)).alias("_rows"))
    ranked = df.withColumn("_position", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) - 1)
    return ranked.join(counts, keys).withColumn("_position", F.col("_position") + F.col("_before")).drop("_before")


def assign_shards(rows: DataFrame, key: str, source: str, n_shards: int = N_SHARDS, seed: int = SEED) -> DataFrame:
    """The rows with ``shard`` (0 to n_shards - 1) and ``slot`` (gapless from 0 within its shard).

    Row counts of shards differ by one at most.  Repeated and null keys are
    rows like any other; a null source is a source of its own.  Fewer rows than
    shards leave some shards empty.  Keep the columns few: they are shuffled.
    """
    rows = staged(
        rows.withColumn("_source", F.xxhash64(F.lit(seed), source)).withColumn("_hash", F.xxhash64(F.lit(seed), *rows.columns)),
        "shard-rows",
    )
    total = rows.count()
    ranges = max(LEAST_RANGES, total // RANGE_ROWS)
    by_hash = rows.withColumn("_range", F.floor((F.shiftright("_hash", 12) + F.lit(1 << 51)) * F.lit(ranges / (1 << 52))))
    ranked = _positions(by_hash, ["_source"], "_range", [F.col("_hash"), F.col(key)])
    ranked = ranked.withColumn("_rank", (F.col("_position") + 0.5) / F.col("_rows")).drop("_position", "_rows", "_range")
    ranked = staged(ranked.withColumn("_all", F.lit(0)).withColumn("_range", F.floor(F.col("_rank") * ranges)), "shard-ranks")
    placed = _positions(ranked, ["_all"], "_range", [F.col("_rank"), F.col("_source"), F.col("_hash"), F.col(key)])
    shard = F.expr(f"(_position * {n_shards}L) div {max(total, 1)}L")
    first = F.expr(f"(shard * {total}L + {n_shards - 1}L) div {n_shards}L")
    return placed.withColumn("shard", shard.cast("int")).withColumn("slot", (F.col("_position") - first).cast("long")).drop("_source", "_hash", "_rank", "_range", "_all", "_position", "_rows")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document; ``size`` is its text's bytes plus 16 for its header."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", "source", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return assign_shards(rows, "doc_id", "source").select(
        "doc_id", "source", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
