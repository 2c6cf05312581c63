"""Character tables and the bulk lookups, on the small invented documents in ``samples``."""

from __future__ import annotations

import pytest
from helpers import rows
from samples import char_frames, word_frames

from lexspark.plans import lookups
from lexspark.plans.characters import CharacterDictionary, radical_map_rows
from lexspark.plans.words import WordDictionary


@pytest.fixture(scope="module")
def cd(spark):
    char_xml, radical_map = char_frames(spark)
    return CharacterDictionary(char_xml, radical_map, "en")


@pytest.fixture(scope="module")
def wd(spark):
    word_xml, tag_dtd = word_frames(spark)
    return WordDictionary(word_xml, tag_dtd, "eng")


def terms(spark, *values):
    return spark.createDataFrame([(v,) for v in values], "term STRING")


def test_character_attributes_take_the_first_values(cd):
    got = rows(cd.character_attributes())
    assert ("多", 6, 10, 4) in got and ("思", 9, None, None) in got
    assert ("𠮟", 5, None, None) in got
    assert len(got) == 8


def test_seed_glyphs_are_added(cd):
    got = rows(cd.table("character"))
    assert len(got) == 14
    assert ("ノ", 1, None, None) in got and ("ヨ", 3, None, None) in got


def test_readings_and_meanings(spark, cd):
    assert rows(cd.table("on_yomi")) == [(1, "多", "タ"), (2, "思", "シ")]
    assert rows(cd.table("kun_yomi")) == [(1, "多", "おお.い")]
    assert rows(cd.table("meaning")) == [(1, "多", 1, "many"), (2, "思", 1, "think")]
    char_xml, radical_map = char_frames(spark)
    two = CharacterDictionary(char_xml, radical_map, "en,fr").table("meaning")
    assert rows(two) == [(1, "多", 1, "many"), (2, "多", 2, "beaucoup"), (3, "思", 1, "think")]


def test_radical_map_rows_decode_escapes_and_dedupe(spark):
    _, radical_map = char_frames(spark)
    got = rows(radical_map_rows(radical_map))
    assert ("ノ", 1, 2, "𠮟") in got
    assert [r for r in got if r[0] == "女"] == [("女", 3, 1, "女"), ("女", 3, 2, "佞")]
    assert ("田", 5, 1, "田") in got and ("田", 5, 2, "思") in got


def test_radicals_and_links(cd):
    # ノ is a radical key that only the seed glyphs provide.
    assert sorted(rows(cd.table("radical")), key=lambda r: r[1]) == [("ノ", 1), ("二", 2), ("女", 3), ("心", 4), ("田", 5)]
    # 仁 is a member of 二 but not a character of the source, so it gets no link.
    assert rows(cd.table("character_radical")) == sorted(
        [
            ("多", "ノ"),
            ("𠮟", "ノ"),
            ("二", "二"),
            ("佞", "二"),
            ("女", "女"),
            ("佞", "女"),
            ("心", "心"),
            ("思", "心"),
            ("田", "田"),
            ("思", "田"),
        ],
        key=repr,
    )


def test_characters_with_all_radicals(spark, cd):
    req = spark.createDataFrame(
        [
            (1, "radicals", ["二", "女"]),
            (2, "radicals", ["心", "田", None]),
            (3, "radicals", ["ノ"]),
            (4, "radicals", ["ノ", "二"]),
            (5, "radicals", [None]),
            (1, "radicals", ["二", "女"]),
        ],
        "request_id BIGINT, kind STRING, radicals ARRAY<STRING>",
    )
    assert rows(lookups.characters_with_radicals(cd, req)) == [(1, "佞"), (2, "思"), (3, "多"), (3, "𠮟")]


def test_radicals_of_character_and_cards(spark, cd):
    assert rows(lookups.radicals_of_character(cd, terms(spark, "思", "无"))) == [("思", "心", 4), ("思", "田", 5)]
    cards = rows(lookups.character_cards(cd, terms(spark, "多", "无")))
    assert cards == [("多", 6, 10, 4, "ノ", "タ", "おお.い", "many")]


def test_lookup_by_reading_ignores_restrictions(spark, wd):
    got = rows(lookups.lookup_by_reading(wd, terms(spark, "あがる", "ない")))
    assert got == [
        ("あがる", 300, 1, "上がる:あがる,揚がる:あがる", "to climb,to rise", "v,vi", None, "kid", None, None, "下がる:さがる"),
        ("あがる", 300, 2, "上がる:あがる,揚がる:あがる", "test", "v,vi", "west", "kid", None, "終わる", None),
    ]


def test_lookup_by_gloss_returns_every_sense_of_matching_entries(spark, wd):
    heads = "アガル,上がる:あがる,上がる:あげる,揚がる:あげる"
    got = rows(lookups.lookup_by_gloss(wd, terms(spark, "test", "Test")))
    assert got == sorted(
        [
            ("test", 300, 1, heads, "to climb,to rise", "v,vi", None, "kid", None),
            ("test", 300, 2, heads, "test", "v,vi", "west", "kid", None),
            ("test", 100, 3, "テスト", "Q&A,test", None, None, None, "comp"),
        ],
        key=repr,
    )


def test_entry_headwords_respect_restrictions(wd):
    got = dict(rows(lookups.entry_headwords(wd)))
    assert got == {300: "アガル,上がる:あがる,上がる:あげる,揚がる:あげる", 100: "テスト", 200: "犬:いぬ"}


def test_sense_tag_names_keep_untagged_senses(spark):
    record = "<entry><ent_seq>1</ent_seq><r_ele><reb>か</reb></r_ele><sense><gloss>a</gloss></sense></entry>"
    word_xml, tag_dtd = word_frames(spark, [record])
    assert rows(lookups.sense_tag_names(WordDictionary(word_xml, tag_dtd))) == [(1, None, None)]


def test_entry_sense_gloss_rows_pair_readings_with_glosses(wd):
    got = rows(lookups.entry_sense_gloss_rows(wd))
    # Entry 300: three readings x three kept glosses; entry 100: one reading x three glosses.
    assert len(got) == 12
    assert (100, 4, "テスト", 3, 6, "Q&A") in got


def test_reading_lookup_misses_count_requests_once(spark, wd):
    req = spark.createDataFrame(
        [(1, "reading", "ない"), (1, "reading", "ない"), (2, "reading", "ない"), (3, "reading", " あがる"), (4, "reading", "あがる")],
        "request_id BIGINT, kind STRING, term STRING",
    )
    assert rows(lookups.reading_lookup_misses(wd, req)) == [(" あがる", 1), ("ない", 2)]
