"""Documents read in several splits, validation of damaged records, and exports of empty tables."""

from __future__ import annotations

from pathlib import Path

from lexspark.plans.diagnostics import validate_word_records
from lexspark.plans.exports import write_csv_quoted
from lexspark.schemas import CHARACTER_TABLES
from lexspark.sources.compressed import read_word_document

ENTRY = "<entry>\n<ent_seq>{}</ent_seq>\n<r_ele>\n<reb>よむ</reb>\n</r_ele>\n</entry>"


def test_positions_follow_the_document_over_all_splits(spark, scratch):
    Path(f"{scratch}/docs").mkdir()
    records = [ENTRY.format(i) for i in range(600)]
    Path(f"{scratch}/docs/a.xml").write_text("<!-- <entry> -->\n<dict>\n" + "\n".join(records[:400]) + "\n</dict>\n", encoding="utf-8")
    Path(f"{scratch}/docs/b.xml").write_text("<dict>\n" + "\n".join(records[400:]) + "\n</dict>\n", encoding="utf-8")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    try:
        df = read_word_document(spark, f"{scratch}/docs")
        got = sorted((r["position"], r["xml"]) for r in df.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == list(enumerate(records, start=1))


def test_a_long_record_of_rare_characters_is_read(spark, scratch):
    text = ENTRY.format(1).replace("よむ", "\U00020b9f" * 200_000)
    Path(f"{scratch}/long.xml").write_text(f"<dict>{text}</dict>", encoding="utf-8")
    assert [tuple(r) for r in read_word_document(spark, f"{scratch}/long.xml").collect()] == [(1, text)]


def test_damaged_records_are_reported(spark):
    """The damaged records are made up for this test."""
    good = ENTRY.format(1)
    cases = {1: good, 2: good + ENTRY.format(2), 3: good + " rest", 4: good[:-3], 5: ENTRY.format("x"), 6: good.replace("<reb>よむ</reb>", ""), 7: ENTRY.format(7)}
    df = spark.createDataFrame([(k, v) for k, v in cases.items()], "rec_no long, xml string")
    catalog = spark.createDataFrame([("pos", 1, "n", "noun")], "type string, id int, name string, description string")
    got = {(r["rec_no"], r["problem"]) for r in validate_word_records(df, catalog).collect()}
    assert {p for p in got if p[1] == "unparsable"} == {(2, "unparsable"), (3, "unparsable"), (4, "unparsable")}
    assert (5, "no_ent_seq") in got and (6, "no_reb") in got and not any(p[0] == 7 for p in got)


def test_an_empty_table_has_its_header(spark, scratch):
    spec = CHARACTER_TABLES["meaning"]
    write_csv_quoted(spark.createDataFrame([], spec.struct), spec, f"{scratch}/meaning")
    assert [r["value"] for r in spark.read.text(f"{scratch}/meaning").collect()] == [",".join(spec.columns)]
