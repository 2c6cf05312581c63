"""Sinks and readers: CSV in both styles, INSERT scripts, catalog tables, compressed copies."""

from __future__ import annotations

import glob
import gzip
import uuid

from helpers import bag, rows

from lexspark.plans import exports
from lexspark.schemas import CHARACTER_TABLES, WORD_TABLES

# Made-up values chosen to stress quoting: separators, quotes, line breaks, padding,
# empty text, NULL and a character outside the Basic Multilingual Plane.
AWKWARD = [
    (1, 10, 1, "plain"),
    (2, 10, 1, "a, b"),
    (3, 10, 1, 'say "hi"'),
    (4, 10, 1, "two\nlines"),
    (5, 10, 1, "cr\rhere"),
    (6, 10, 1, "  padded  "),
    (7, 10, 1, ""),
    (8, 10, None, None),
    (9, 10, 1, "𠮟る"),
    (10, 10, 1, "it's"),
]


def gloss_df(spark):
    return spark.createDataFrame(AWKWARD, WORD_TABLES["gloss"].struct)


def test_minimal_csv_round_trip(spark, scratch):
    df = gloss_df(spark)
    exports.write_csv_minimal(df, f"{scratch}/gloss")
    back = exports.read_csv_table(spark, f"{scratch}/gloss", WORD_TABLES["gloss"])
    assert bag(back) == bag(df)
    text = "".join(open(p, encoding="utf-8").read() for p in sorted(glob.glob(f"{scratch}/gloss/*.csv")))
    assert text.startswith("id,id_sense,id_lang,content\n")
    assert '2,10,1,"a, b"\n' in text and '3,10,1,"say ""hi"""\n' in text
    assert '7,10,1,""\n' in text and "8,10,,\n" in text and "6,10,1,  padded  \n" in text


def test_quoted_csv_round_trip(spark, scratch):
    spec = CHARACTER_TABLES["meaning"]
    df = spark.createDataFrame([(1, "多", 1, 'say "x", then'), (2, "思", None, ""), (3, "𠮟", 1, None)], spec.struct)
    exports.write_csv_quoted(df.coalesce(1), spec, f"{scratch}/meaning")
    lines = open(glob.glob(f"{scratch}/meaning/part-*")[0], encoding="utf-8").read().splitlines()
    assert lines == ["id,id_character,id_lang,content", '1,"多",1,"say ""x"", then"', '2,"思",,""', '3,"𠮟",1,']
    assert bag(exports.read_csv_table(spark, f"{scratch}/meaning", spec)) == bag(df)


def test_round_trip_report_counts_differences(spark):
    a = gloss_df(spark)
    b = a.filter("id != 3").unionByName(a.filter("id = 4"))
    got = exports.round_trip_report(a, b).first()
    assert (got["row_count"], got["mismatches"]) == (10, 2)


def test_insert_statements_batches(spark):
    spec = CHARACTER_TABLES["on_yomi"]
    df = spark.createDataFrame([(3, "思", "シ"), (1, "多", "タ"), (2, "多", "it's")], spec.struct)
    single = rows(exports.insert_statements(df, spec, 1))
    assert single == [
        ("on_yomi", 1, "INSERT INTO on_yomi (id,id_character,reading) VALUES (1,'多','タ');"),
        ("on_yomi", 2, "INSERT INTO on_yomi (id,id_character,reading) VALUES (2,'多','it''s');"),
        ("on_yomi", 3, "INSERT INTO on_yomi (id,id_character,reading) VALUES (3,'思','シ');"),
    ]
    two = rows(exports.insert_statements(df, spec, 2))
    assert [r[1] for r in two] == [1, 2]
    assert two[0][2].endswith("VALUES (1,'多','タ'),(2,'多','it''s');")
    everything = rows(exports.insert_statements(df, spec, 0))
    assert len(everything) == 1 and everything[0][2].count("),(") == 2


def test_insert_script_loads_into_sqlite(spark, scratch):
    import sqlite3

    spec = WORD_TABLES["gloss"]
    df = gloss_df(spark)
    exports.write_statements(exports.insert_statements(df, spec, 3), f"{scratch}/gloss")
    script = "".join(open(p, encoding="utf-8", newline="").read() for p in sorted(glob.glob(f"{scratch}/gloss/part-*")))
    db = sqlite3.connect(":memory:")
    db.execute("CREATE TABLE gloss (id INTEGER, id_sense INTEGER, id_lang INTEGER, content TEXT)")
    db.executescript(script)
    assert sorted(db.execute("SELECT * FROM gloss").fetchall()) == sorted(AWKWARD)


def test_publish_twice_replaces(spark):
    database = f"pub_{uuid.uuid4().hex[:8]}"
    tables = {"lang": spark.createDataFrame([(1, "eng")], WORD_TABLES["lang"].struct)}
    for _ in range(2):
        counts = rows(exports.publish_tables(spark, tables, database, ["lang"]))
        assert counts == [("lang", 1)]
    assert rows(spark.table(f"{database}.lang")) == [(1, "eng")]


def test_compressed_copies(spark, scratch):
    df = gloss_df(spark)
    spec = WORD_TABLES["gloss"]
    for codec in ("gzip", "zstd"):
        back = exports.write_compressed(df, spec, f"{scratch}/{codec}", codec)
        assert bag(back) == bag(df)
    files = glob.glob(f"{scratch}/gzip/*.csv.gz")
    assert files and all(gzip.open(p).read() for p in files)
    assert glob.glob(f"{scratch}/zstd/*.zstd.parquet")


def test_clustered_layout_keeps_rows(spark, scratch):
    df = gloss_df(spark)
    back = exports.write_clustered(df, ["content"], f"{scratch}/by_content")
    assert bag(back) == bag(df)


def test_dense_ids_need_no_renumbering(spark):
    spec = WORD_TABLES["gloss"]
    df = gloss_df(spark).repartition(3)
    for max_rows in (1, 4):
        fast = rows(exports.insert_statements(df, spec, max_rows, ids_are_dense=True))
        assert fast == rows(exports.insert_statements(df, spec, max_rows))


def test_published_tables_join_without_a_shuffle(spark):
    sense = spark.range(100).selectExpr("id", "id % 7 AS id_entry")
    gloss = spark.range(300).selectExpr("id", "id % 100 AS id_sense", "'x' AS content")
    for _ in range(2):
        exports.publish_tables(spark, {"sense": sense, "gloss": gloss}, "bucketed", ["sense", "gloss"], join_keys={"sense": "id", "gloss": "id_sense"})
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = spark.table("bucketed.gloss").join(spark.table("bucketed.sense").withColumnRenamed("id", "id_sense"), "id_sense")
        assert joined.count() == 300
        plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    assert sorted(t.name for t in spark.catalog.listTables("bucketed")) == ["gloss", "sense"]
