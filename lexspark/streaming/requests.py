"""Streaming enrichment of lookup requests with dictionary match counts.

Requests arrive as a stream, in any order and with repeated deliveries of
the same ``request_id``.  The dictionary side is static and small per request, so
each micro-batch is enriched with ordinary batch joins (``foreachBatch``)
against match-count tables staged once before the stream starts.

Exactly-once results:

* repeated deliveries are dropped inside each micro-batch, and once more by
  ``request_id`` when the results are read, however late they come;
* each micro-batch writes a new folder ``epoch=<id>/attempt=<uuid>``.  A
  batch that is replayed after a failure writes a second attempt of the
  same epoch with the same rows; readers take exactly one attempt per epoch
  (the smallest name), so a restart from the checkpoint neither loses nor
  repeats rows, and nothing written earlier is ever deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ..plans.characters import CharacterDictionary
from ..plans.lookups import enrich_requests, match_count_tables, radical_set_counts, radical_sets
from ..plans.words import WordDictionary

# Bounds what a micro-batch keeps in memory, however many files have arrived.
BATCH_BYTES = 512 * 1024 * 1024


def stage_match_counts(wd: WordDictionary, cd: CharacterDictionary, path: str) -> DataFrame:
    """Write the term-based match-count table once and return it read back."""
    match_count_tables(wd, cd).write.mode("errorifexists").parquet(path)
    return wd.spark.read.parquet(path)


def start_enrichment(
    spark: SparkSession,
    source: str,
    schema: StructType,
    cd: CharacterDictionary,
    term_counts: DataFrame,
    output: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the streaming job reading the Parquet request files that ``source`` (a folder, or a glob of files or folders) names.

    A micro-batch takes ``max_files_per_trigger`` files, or else as many as have ``BATCH_BYTES`` together.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    stream = reader.parquet(source)

    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        # Only what the counts need: these rows are sorted and kept, and the text around a request is most of it.
        unique = batch.select("request_id", "kind", "term", "radicals").dropDuplicates(["request_id"]).persist()
        enriched = enrich_requests(unique, term_counts, radical_set_counts(cd, radical_sets(unique)))
        enriched.write.mode("errorifexists").parquet(f"{output}/epoch={epoch_id}/attempt={uuid.uuid4().hex}")
        unique.unpersist()

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_results(spark: SparkSession, output: str) -> DataFrame:
    """The result table written by the streaming job: (request_id, kind, matches).

    One attempt per epoch is read, and one row per request.
    """
    written = spark.read.parquet(output)
    chosen = written.groupBy("epoch").agg(F.min("attempt").alias("attempt"))
    results = written.join(chosen, ["epoch", "attempt"], "left_semi").select("request_id", "kind", "matches")
    return results.dropDuplicates(["request_id"])
