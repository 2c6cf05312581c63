"""Scalar text functions, dense ids and the integrity rules."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from helpers import rows
from pyspark.sql import functions as F

from lexspark.functions.text import headword_label, reference_label, split_reference, sql_literal, tag_name
from lexspark.operators.sequence import add_bases, cluster_by_bucket, dense_ids, plan_buckets
from lexspark.schemas import CHARACTER_TABLES
from lexspark.sources.xml_records import parse_xml


def one(spark, col, value, dtype="STRING"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(col(F.col("v")).alias("r")).first()["r"]


def test_split_reference_cases(spark):
    cases = {
        "終わる・2": ("終わる", None, 2),
        " 下がる・さがる・1 ": ("下がる", "さがる", 1),
        "あ・い・う": ("あ", "い", None),
        "語・２": ("語", None, None),
        "語・": ("語", "", None),
        "語": ("語", None, None),
        "a・b・c・d": ("a", None, None),
        "　語・ご　": ("語", "ご", None),
    }
    df = spark.createDataFrame([(k,) for k in cases], "v STRING").select("v", split_reference(F.col("v")).alias("r"))
    got = {r["v"]: tuple(r["r"]) for r in df.collect()}
    assert got == cases


def test_tag_and_label_functions(spark):
    assert one(spark, tag_name, " &vi; ") == "vi"
    df = spark.createDataFrame([("k", "r"), (None, "r"), ("k", None), (None, None)], "keb STRING, reb STRING")
    got = df.select(headword_label(F.col("keb"), F.col("reb")), reference_label(F.col("keb"), F.col("reb"))).collect()
    assert [tuple(r) for r in got] == [("k:r", "k:r"), ("r", ":r"), (None, "k"), (None, None)]


def test_sql_literals(spark):
    df = spark.createDataFrame([("it's", 7), (None, None)], "t STRING, n INT")
    got = [tuple(r) for r in df.select(sql_literal(F.col("t"), True), sql_literal(F.col("n"), False)).collect()]
    assert got == [("'it''s'", "7"), ("NULL", "NULL")]


def test_custom_entities_stay_literal(spark):
    xml = "<e><a>&abc; &amp; &lt; &#x41;</a><a>&zz;</a></e>"
    df = spark.createDataFrame([(xml,)], "xml STRING").select(parse_xml(F.col("xml"), "a ARRAY<STRING>").alias("p"))
    assert df.first()["p"]["a"] == ["&abc; & < A", "&zz;"]


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    keys=st.lists(st.integers(min_value=-10**9, max_value=10**9), min_size=1, max_size=60, unique=True),
    parts=st.integers(min_value=1, max_value=9),
)
def test_dense_ids_are_ranks_whatever_the_partitioning(spark, keys, parts):
    df = spark.createDataFrame([(k,) for k in keys], "k BIGINT").repartition(parts)
    plan = plan_buckets(df, "k", rows_per_bucket=7)
    got = {r["k"]: r["id"] for r in dense_ids(df, ["k"], plan).collect()}
    assert got == {k: i + 1 for i, k in enumerate(sorted(keys))}


def test_each_bucket_has_a_partition_of_its_own(spark):
    df = spark.range(3, 903)
    plan = plan_buckets(df, "id", rows_per_bucket=20)
    sizes = [r["count"] for r in cluster_by_bucket(df, "id", plan).groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) == plan.buckets >= 45 and max(sizes) <= 20


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(sizes=st.lists(st.integers(min_value=0, max_value=5), min_size=1, max_size=40))
def test_bases_are_running_counts(spark, sizes):
    df = spark.createDataFrame([(i * 3, n) for i, n in enumerate(sizes)], "k BIGINT, n INT")
    plan = plan_buckets(df, "k", rows_per_bucket=4)
    got = {r["k"]: r["base_x"] for r in add_bases(df, "k", {"x": F.col("n")}, plan).collect()}
    assert got == {i * 3: sum(sizes[:i]) for i in range(len(sizes))}


def character_tables(spark):
    schemas = {n: CHARACTER_TABLES[n].struct for n in CHARACTER_TABLES}
    data = {
        "lang": [(1, "en"), (2, "en"), (3, "fra")],
        "character": [("多", 6, 10, 4), ("多", 6, None, 9), ("思", 9, None, None), ("xy", 70000, None, None)],
        "radical": [("多", 6)],
        "character_radical": [("思", "多"), ("無", "多")],
        "on_yomi": [(1, "多", "タ"), (2, "思", None)],
        "kun_yomi": [(1, "思", "おも.う")],
        "meaning": [(1, "多", 1, "many"), (2, "思", 4, "think")],
    }
    return {n: (CHARACTER_TABLES[n], spark.createDataFrame(data[n], schemas[n])) for n in data}


def test_concatenating_aggregates(spark):
    from lexspark.operators.aggregates import concat_all, concat_distinct, concat_filtered_agg

    df = spark.createDataFrame(
        [(1, "b", "x"), (1, "a", "y"), (1, "b", "x"), (2, None, "x"), (3, "𠮟", "y"), (3, "z", "y")],
        "k INT, v STRING, t STRING",
    )
    assert rows(concat_distinct(df, ["k"], ["v"])) == [(1, "a,b"), (2, None), (3, "z,𠮟")]
    assert rows(concat_all(df, ["k"], "v")) == [(1, "a,b,b"), (2, None), (3, "z,𠮟")]
    got = rows(df.groupBy("k").agg(concat_filtered_agg(F.col("v"), F.col("t") == "x").alias("g")))
    assert got == [(1, "b"), (2, None), (3, None)]
