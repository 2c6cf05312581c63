"""Streaming enrichment of lookup requests: duplicates, late rows, restarts and replayed batches."""

from __future__ import annotations

import datetime as dt
import glob
import os
import shutil

from helpers import rows
from samples import char_frames, word_frames

from lexspark import jobs
from lexspark.plans.characters import CharacterDictionary
from lexspark.plans.lookups import request_match_counts
from lexspark.plans.words import WordDictionary
from lexspark.streaming import requests as stream

SCHEMA = (
    "request_id BIGINT, session_id BIGINT, requested_at TIMESTAMP, kind STRING, term STRING, "
    "gloss_lang STRING, radicals ARRAY<STRING>, context STRING"
)


def req(i, day, kind, term=None, radicals=None):
    return (i, 1, dt.datetime(2026, 1, day, 12), kind, term, None, radicals, None)


def test_restart_neither_loses_nor_repeats(spark, scratch):
    word_xml, tag_dtd = word_frames(spark)
    char_xml, radical_map = char_frames(spark)
    wd = WordDictionary(word_xml, tag_dtd)
    cd = CharacterDictionary(char_xml, radical_map)
    counts = stream.stage_match_counts(wd, cd, f"{scratch}/counts")
    first = [req(1, 10, "reading", "あがる"), req(2, 10, "gloss", "test"), req(1, 10, "reading", "あがる")]
    # The second delivery holds a repeat of request 2 and a request two days late.
    second = [req(3, 12, "character", "多"), req(2, 10, "gloss", "test"), req(4, 10, "radicals", radicals=["二", "女"])]
    third = [req(5, 13, "reading", None), req(6, 11, "gloss", "nothing")]
    src = f"{scratch}/source"
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"

    def deliver(n, data):
        spark.createDataFrame(data, SCHEMA).coalesce(1).write.parquet(f"{scratch}/stage{n}")
        os.makedirs(src, exist_ok=True)
        (part,) = glob.glob(f"{scratch}/stage{n}/part-*.parquet")
        shutil.copy(part, f"{src}/requests-{n}.parquet")

    def run():
        schema = spark.createDataFrame([], SCHEMA).schema
        stream.start_enrichment(spark, src, schema, cd, counts, out, ckpt, max_files_per_trigger=1).awaitTermination()

    deliver(1, first)
    deliver(2, second)
    run()
    deliver(3, third)
    run()  # a restart from the same checkpoint picks up only the new file

    # A batch replayed after a failure writes a second attempt of its epoch; readers take one.
    (epoch0,) = glob.glob(f"{out}/epoch=0/attempt=*")
    shutil.copytree(epoch0, f"{out}/epoch=0/attempt=zzzz")

    got = rows(stream.read_results(spark, out))
    everything = spark.createDataFrame(first + second + third, SCHEMA)
    assert got == rows(request_match_counts(wd, cd, everything))
    assert [r[0] for r in sorted(got)] == [1, 2, 3, 4, 5, 6]
    assert sorted(got)[:4] == [(1, "reading", 1), (2, "gloss", 2), (3, "character", 1), (4, "radicals", 1)]


def test_any_arrival_order_and_any_table_layout(spark, scratch, data_root):
    """Newest requests first, one file per batch, and a table that is a folder: nothing is lost."""
    folder = f"{data_root}/sf0.001"
    source = spark.read.parquet(f"{folder}/lookup_requests.parquet")
    for name in ("word_xml", "tag_dtd", "char_xml", "radical_map"):
        spark.read.parquet(f"{folder}/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    source.orderBy("requested_at", ascending=False).repartitionByRange(3, source.requested_at.desc()).write.parquet(f"{scratch}/lookup_requests.parquet")
    want = rows(jobs.request_match_counts(spark, folder))
    assert rows(jobs.stream_request_match_counts(spark, scratch)) == want
    assert rows(jobs.stream_request_match_counts(spark, folder)) == want
    wd, cd = jobs.words(spark, folder, stage=True), jobs.characters(spark, folder, stage=True)
    counts = stream.stage_match_counts(wd, cd, f"{scratch}/counts")
    args = f"{scratch}/lookup_requests.parquet", source.schema, cd, counts, f"{scratch}/out", f"{scratch}/ckpt"
    stream.start_enrichment(spark, *args, max_files_per_trigger=1).awaitTermination()
    assert rows(stream.read_results(spark, f"{scratch}/out")) == want


def test_many_files_are_taken_in_several_batches(spark, scratch, monkeypatch):
    wd, cd = WordDictionary(*word_frames(spark)), CharacterDictionary(*char_frames(spark))
    counts = stream.stage_match_counts(wd, cd, f"{scratch}/counts")
    # Requests made up for the test; the first one comes again in the last file.
    requests = [req(1, 10, "reading", "あがる"), req(2, 10, "gloss", "test"), req(1, 10, "reading", "あがる")]
    for one in requests:
        spark.createDataFrame([one], SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/source")
    monkeypatch.setattr(stream, "BATCH_BYTES", 1)
    schema = spark.createDataFrame([], SCHEMA).schema
    stream.start_enrichment(spark, f"{scratch}/source", schema, cd, counts, f"{scratch}/out", f"{scratch}/ckpt").awaitTermination()
    assert len(glob.glob(f"{scratch}/out/epoch=*")) == 3
    assert rows(stream.read_results(spark, f"{scratch}/out")) == [(1, "reading", 1), (2, "gloss", 2)]
