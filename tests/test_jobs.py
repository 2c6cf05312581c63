"""Jobs over the smallest dataset folder: consistency between jobs, and plan checks."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from lexspark import jobs


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_normalize_counts_match_the_tables(spark, folder):
    counts = {r["table_name"]: r["row_count"] for r in jobs.normalize_words(spark, folder).collect()}
    assert len(counts) == 22
    assert counts["k_ele"] == jobs.word_spellings(spark, folder).count()
    assert counts["gloss"] == jobs.word_glosses(spark, folder).count()
    chars = {r["table_name"]: r["row_count"] for r in jobs.normalize_characters(spark, folder).collect()}
    assert chars["character"] == jobs.character_attributes(spark, folder).count() + 6


def test_normalized_tables_are_consistent(spark, folder):
    assert jobs.check_foreign_keys(spark, folder).count() == 0
    keys = jobs.check_keys(spark, folder)
    # Repeated records repeat their entry key (and character literal); generated ids never repeat.
    assert keys.filter(~F.col("table_name").isin("entry", "character", "radical")).count() == 0


def test_csv_reload_round_trips_every_table(spark, folder):
    report = jobs.reload_csv_tables(spark, folder).collect()
    assert len(report) == 29
    assert all(r["mismatches"] == 0 for r in report)


def test_requests_are_enriched_once_each(spark, folder):
    got = jobs.request_match_counts(spark, folder)
    raw = spark.read.parquet(f"{folder}/lookup_requests.parquet")
    assert got.count() == raw.select("request_id").distinct().count()
    assert got.select("request_id").distinct().count() == got.count()


@pytest.mark.parametrize(
    "name",
    ["lookup_by_reading", "lookup_by_gloss", "character_cards", "characters_with_radicals", "request_match_counts", "sense_tag_names"],
)
def test_plans_stay_in_the_jvm_without_pairwise_joins(spark, folder, name):
    plan = plan_text(getattr(jobs, name)(spark, folder))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad
