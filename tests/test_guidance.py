"""The stored index, release notes, learners' queries and releases, on small dictionaries made up for the tests."""

from __future__ import annotations

import os

import pytest
from helpers import rows
from pyspark.sql import functions as F
from samples import CHAR_RECORDS, WORD_RECORDS, char_frames, word_frames

from lexspark import jobs
from lexspark.operators.sequence import positions
from lexspark.plans import deliveries, guidance, lookup_index, release
from lexspark.plans.characters import CharacterDictionary
from lexspark.plans.exports import jdbc_names
from lexspark.plans.words import WordDictionary
from lexspark.schemas import CHARACTERS, WORDS, load_order
from lexspark.session import scratch_path
from lexspark.sources.character_files import read_character_document, read_radical_object


def entry(key, keb=None, reb=None, gloss=None):
    parts = [f"<k_ele><keb>{keb}</keb></k_ele>" if keb else "", f"<r_ele><reb>{reb}</reb></r_ele>" if reb else "", f"<sense><gloss>{gloss}</gloss></sense>" if gloss else ""]
    return f"<entry><ent_seq>{key}</ent_seq>{''.join(parts)}</entry>"


def test_texts_of_white_space_stay(spark):
    record = '<entry><ent_seq>1</ent_seq><r_ele><reb> </reb></r_ele><sense><gloss>  </gloss><gloss xml:lang="eng">\n</gloss><gloss/><gloss></gloss><gloss> a </gloss></sense></entry>'
    wd = WordDictionary(*word_frames(spark, [record]))
    assert [r["content"] for r in wd.gloss().orderBy("id").collect()] == ["  ", "\n", "", "", " a "]
    assert wd.r_ele().first()["reb"] == " "


def test_index_follows_deliveries(spark):
    word_xml, tag_dtd = word_frames(spark)
    root = scratch_path(spark, "index")
    lookup_index.create_index(WordDictionary(word_xml, tag_dtd), root)
    index = lookup_index.read_index(spark, root)
    assert {("reading", "てすと", 100), ("gloss", "test", 100), ("gloss", "test", 300), ("spelling", "犬", 200)} <= set(rows(index))
    batch = spark.createDataFrame([(1, "f", entry(100, reb="　アラタ ", gloss="New")), (2, "f", entry(200)), (3, "f", entry(9, "犬"))], "rec_no long, file_name string, xml string")
    for _ in range(2):
        lookup_index.update_index(root, WordDictionary(batch, tag_dtd))
        now = set(rows(lookup_index.read_index(spark, root)))
        assert {r for r in now if r[2] != 300} == {("reading", "あらた", 100), ("gloss", "new", 100), ("spelling", "犬", 9)}
        assert {r for r in now if r[2] == 300} == {r for r in rows(index) if r[2] == 300}
    asked = spark.createDataFrame([(" NEW",), ("あらタ",), ("none",)], "term string")
    assert rows(lookup_index.find_entries(lookup_index.read_index(spark, root), asked)) == [(" NEW", "gloss", 100), ("あらタ", "reading", 100)]
    assert rows(lookup_index.read_index(spark, root, 1)) == rows(index)


def test_changes_of_each_delivery(spark):
    word_xml, tag_dtd = word_frames(spark, [entry(1, "a", "b", "c"), entry(1, "a", "b", "c"), entry(2, reb="x")])
    updates = [(1, 1, entry(1, "a", "new", "c")), (2, 1, entry(1, "a", "b2", "c")), (3, 1, entry(2, reb="x")), (4, 2, entry(1)), (5, 3, entry(1, reb="back")), (6, 3, entry(7, gloss="g")), (7, 3, entry(8))]
    got = rows(deliveries.delivery_changes(word_xml, spark.createDataFrame(updates, "rec_no long, delivery_no long, xml string"), tag_dtd))
    assert got == [
        (1, 1, "revised", ("b2",), ("b",), (), ()),
        (2, 1, "withdrawn", (), ("a", "b2"), (), ("c",)),
        (3, 1, "added", ("back",), (), (), ()),
        (3, 7, "added", (), (), ("g",), ()),
    ]


REQUESTS = "request_id long, kind string, term string"


def test_suggestions_and_ranking(spark):
    word_xml, tag_dtd = word_frames(spark, [entry(i, reb=r) for i, r in enumerate(["かき", "カキ", "かさ", "き", "かきね", "さかな", "かき", "みち"])])
    wd = WordDictionary(word_xml, tag_dtd)
    asked = spark.createDataFrame([(1, "reading", "か　キ"), (2, "reading", "カキ"), (2, "reading", "カキ"), (3, "reading", "ちみ"), (4, "reading", "かき"), (5, "reading", " "), (6, "gloss", "かき")], REQUESTS)
    assert rows(guidance.reading_suggestions(wd, asked)) == [("か　キ", 1, "かき", 0), ("か　キ", 2, "カキ", 0), ("か　キ", 3, "かきね", 1), ("か　キ", 4, "かさ", 1), ("か　キ", 5, "き", 1)]
    choices = spark.createDataFrame([(1, 4, 6), (1, 4, 6), (2, 4, None), (3, 6, 0), (4, 2, 1), (5, 4, 5)], "choice_id long, request_id long, id_entry long")
    ranked = guidance.homophone_ranking(wd, asked, choices).filter("reb IN ('かき', 'カキ')")
    assert rows(ranked) == [("かき", 1, 6, 1), ("かき", 2, 0, 0), ("カキ", 1, 1, 1)]


def test_positions_in_groups_that_span_tasks(spark):
    df = spark.range(3000).selectExpr("IF(id % 3 = 0, 'small' || id % 7, 'large') AS g", "id % 1000 AS a", "id").repartition(5)
    found = positions(df, "g", [F.desc("a"), F.asc("id")]).collect()
    for group in {r["g"] for r in found}:
        own = sorted((r for r in found if r["g"] == group), key=lambda r: (-r["a"], r["id"]))
        assert [r["position"] for r in own] == list(range(1, len(own) + 1))


def test_levels_of_words(spark):
    character = "<character><literal>{}</literal><misc><jlpt>{}</jlpt></misc></character>".format
    cd = CharacterDictionary(*char_frames(spark, [character("犬", 4), character("犬", 3), character("小", 2), character("大", 7)]))
    wd = WordDictionary(*word_frames(spark, [entry(1, "小犬"), entry(2, "犬ころ"), entry(3, "大犬"), entry(4, "ころ"), entry(5, "猫")]))
    assert rows(guidance.vocabulary_by_level(wd, cd)) == [(1, "小犬", 2, False), (2, "犬ころ", 3, False)]


def test_delivered_character_files(spark, scratch):
    os.makedirs(f"{scratch}/chars")
    for i, part in enumerate(["<all>\n" + "\n".join(CHAR_RECORDS[:3]), "".join(CHAR_RECORDS[3:]) + "</all>"]):
        with open(f"{scratch}/chars/part-{i}.xml", "w", encoding="utf-8") as f:
            f.write(part)
    with open(f"{scratch}/radicals.json", "w", encoding="utf-8") as f:
        f.write('{ "\\u7530": ["思",\n "田"],\n"ノ": "多\\ud842\\udf9f", "心"\n: ["心", "思"]}')
    cd = CharacterDictionary(read_character_document(spark, f"{scratch}/chars"), read_radical_object(spark, f"{scratch}/radicals.json"))
    got = [tuple(r) for r in cd.with_radicals().orderBy("position").collect()]
    assert got[:4] == [(1, "多", 6, ["ノ"]), (2, "思", 9, ["田", "心"]), (3, "佞", 7, []), (4, "𠮟", 5, ["ノ"])] and len(got) == len(CHAR_RECORDS)


def test_a_release_is_seen_as_a_whole(spark, monkeypatch):
    long = entry(5, reb="r" * 300)
    wd = WordDictionary(*word_frames(spark, [*WORD_RECORDS, WORD_RECORDS[0], long, entry(6), "<entry>"]))
    bad = ["<character><misc/></character>", "<character><literal>ノ</literal></character>", CHAR_RECORDS[0], "<character><literal>外</literal><misc><jlpt>9</jlpt></misc></character>"]
    cd = CharacterDictionary(*char_frames(spark, [*CHAR_RECORDS, *bad]))
    counts = {(s, t): n for s, t, n in rows(release.publish_release(wd, cd, "small_release"))}
    assert len(counts) == 29 and counts[WORDS, "entry"] == 3 and counts[CHARACTERS, "character"] == len(CHAR_RECORDS) + 6
    aside = rows(spark.table("small_release.set_aside"), ["source", "reason"])
    assert aside == [("char_xml", r) for r in ("character.jlpt", "no literal", "repeated key", "seed character")] + [("word_xml", r) for r in ("no_reb", "r_ele.reb", "repeated key", "unparsable")]

    # A second release fails in its last table: readers keep the first one, whole.
    smaller = WordDictionary(*word_frames(spark, WORD_RECORDS[:1]))
    tables = release.release_tables(smaller, cd)
    tables[0][CHARACTERS]["meaning"] = tables[0][CHARACTERS]["meaning"].selectExpr("id", "id_character", "id_lang", "raise_error('stopped') AS content")
    with monkeypatch.context() as m:
        m.setattr(release, "release_tables", lambda *_: tables)
        with pytest.raises(Exception, match="stopped"):
            release.publish_release(smaller, cd, "small_release")
    assert spark.table("small_release.expression_entry").count() == 3
    release.publish_release(smaller, cd, "small_release")
    assert spark.table("small_release.expression_entry").count() == 1


def test_one_database_takes_both_schemas():
    names = [n for schema in (WORDS, CHARACTERS) for n in jdbc_names(load_order(schema), schema).values()]
    assert len(set(names)) == 29 and names.index('"expression"."entry"') < names.index('"expression"."k_ele"') < names.index('"kanji"."lang"')
    assert jdbc_names(["lang"]) == {"lang": '"lang"'}


def test_suggestions_read_records_that_are_parsed_already(spark, scratch, capsys):
    # Requests made up for the test: one reading that the dictionary lacks by one character.
    for name, df in zip(("word_xml", "tag_dtd"), word_frames(spark)):
        df.write.parquet(f"{scratch}/{name}.parquet")
    asked = spark.createDataFrame([(1, "reading", "あがろ"), (2, "reading", "あがる")], "request_id long, kind string, term string")
    asked.write.parquet(f"{scratch}/lookup_requests.parquet")
    found = jobs.reading_suggestions(spark, scratch)
    found.explain(True)
    assert "from_xml" not in capsys.readouterr().out
    assert rows(found) == [("あがろ", 1, "あがる", 1), ("あがろ", 2, "アガル", 1)]
