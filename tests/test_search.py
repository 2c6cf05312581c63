"""Searches on small invented documents: by sound, by gloss words, in running text, and along references."""

from __future__ import annotations

import pytest
from helpers import rows
from samples import char_frames, word_frames

from lexspark.plans import exports
from lexspark.plans.characters import CharacterDictionary
from lexspark.plans.words import WordDictionary
from lexspark.schemas import WORD_TABLES


@pytest.fixture(scope="module")
def cd(spark):
    return CharacterDictionary(*char_frames(spark), "en")


@pytest.fixture(scope="module")
def wd(spark):
    return WordDictionary(*word_frames(spark), "eng").materialize()


def terms(spark, *values):
    return spark.createDataFrame([(v,) for v in values], "term STRING")


def test_delivered_rows_are_numbered_in_file_order(spark, scratch):
    spec = WORD_TABLES["gloss"]
    df = spark.createDataFrame([(1, 5, 1, "b\nb"), (2, 5, 1, ""), (3, 6, None, None), (4, 6, 1, "a"), (5, 7, 1, "a")], spec.struct)
    ordered = df.repartitionByRange(3, "id").sortWithinPartitions("id")
    exports.write_csv_minimal(ordered.drop("id"), f"{scratch}/gloss")
    assert rows(exports.read_csv_delivery(spark, f"{scratch}/gloss", spec, numbered=True)) == rows(df)
    assert exports.read_csv_delivery(spark, f"{scratch}/missing", spec).count() == 0


def test_documents_are_built_inside_their_record(spark):
    plan = WordDictionary(*word_frames(spark)).entry_documents()._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_xml") <= 1 and "Join" not in plan.split("Subquery")[0]
