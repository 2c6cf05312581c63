"""Word tables built from the small invented documents in ``samples``."""

from __future__ import annotations

import pytest
from helpers import rows
from samples import WORD_DTD, WORD_RECORDS, word_frames

from lexspark.plans.words import WordDictionary
from lexspark.sources.dtd import tag_catalog


@pytest.fixture(scope="module")
def wd(spark):
    word_xml, tag_dtd = word_frames(spark)
    return WordDictionary(word_xml, tag_dtd, "eng")


@pytest.fixture(scope="module")
def wd2(spark):
    word_xml, tag_dtd = word_frames(spark)
    return WordDictionary(word_xml, tag_dtd, "eng,fre")


def test_entries_keep_every_record(wd):
    assert rows(wd.table("entry")) == [(100,), (200,), (300,)]


def test_spellings_and_readings_have_document_order_ids(wd):
    assert rows(wd.table("k_ele")) == [(1, 300, 1, "上がる"), (2, 300, None, "揚がる"), (3, 200, 4, "犬")]
    assert rows(wd.table("r_ele")) == [
        (1, 300, 2, "あがる"),
        (2, 300, None, "あげる"),
        (3, 300, None, "アガル"),
        (4, 100, 3, "テスト"),
        (5, 200, None, "いぬ"),
    ]


def test_priority_pivot(wd):
    # news1 then news2: the last code of a prefix wins; nf07 is 7; an unknown prefix gives an all-NULL row.
    assert rows(wd.table("pri")) == [
        (1, 300, 2, None, None, None, 7),
        (2, 300, None, 1, None, None, None),
        (3, 100, None, None, 2, 1, None),
        (4, 200, None, None, None, None, None),
    ]


def test_senses_follow_the_first_gloss_language(wd, wd2):
    assert rows(wd.table("sense")) == [(1, 300), (2, 300), (3, 100)]
    assert rows(wd.table("gloss")) == [
        (1, 1, 1, "to rise"),
        (2, 1, 1, "to climb"),
        (3, 2, 1, "test"),
        (4, 3, 1, "test"),
        (5, 3, 1, "test"),
        (6, 3, 1, "Q&A"),
    ]
    # With French requested the fifth sense is kept; its English gloss stays under French.
    assert rows(wd2.table("sense")) == [(1, 300), (2, 300), (3, 300), (4, 100)]
    assert (4, 3, 2, "l'essor") in rows(wd2.table("gloss"))
    assert (5, 3, 2, "boom") in rows(wd2.table("gloss"))


def test_restrictions_and_links(wd):
    assert rows(wd.reading_restrictions()) == [
        (1, 300, "あがる", "restricted", ("上がる", "無い")),
        (2, 300, "あげる", "all", ()),
        (3, 300, "アガル", "none", ()),
        (4, 100, "テスト", "all", ()),
        (5, 200, "いぬ", "all", ()),
    ]
    # The absent spelling 無い is skipped; the re_nokanji reading links nothing.
    assert rows(wd.table("r_ele_k_ele")) == [(1, 1), (2, 1), (2, 2), (5, 3)]


def test_later_setting_of_a_repeated_reading_wins(spark):
    record = """<entry><ent_seq>1</ent_seq>
      <k_ele><keb>甲</keb></k_ele><k_ele><keb>乙</keb></k_ele>
      <r_ele><reb>こう</reb><re_restr>甲</re_restr></r_ele>
      <r_ele><reb>こう</reb><re_nokanji/></r_ele>
      <r_ele><reb>こう</reb><re_restr>乙</re_restr></r_ele>
      <sense><gloss>x</gloss></sense></entry>"""
    word_xml, tag_dtd = word_frames(spark, [record])
    links = WordDictionary(word_xml, tag_dtd).table("r_ele_k_ele")
    # Links start from the first reading with the text; the last setting (乙) wins.
    assert rows(links) == [(1, 2)]


def test_tag_catalog_sections(spark):
    _, tag_dtd = word_frames(spark)
    got = rows(tag_catalog(tag_dtd))
    assert ("pos", 2, "v", "verb") in got
    assert ("pos", 3, "vi", "verb, intransitive") in got
    assert ("ke_inf", 1, "rare", "rare spelling") in got and ("re_inf", 1, "rare", "rare reading") in got
    assert len(got) == 8


def test_tag_catalog_ignores_entities_outside_sections(spark):
    lines = [
        '<!ENTITY early "before any section">',
        "<!-- <pos> part-of-speech entities -->",
        '   <!ENTITY adj "adjective (it\'s, (sic))">',
        "",
        '<!ENTITY n "noun">',
    ]
    df = spark.createDataFrame([(i + 1, x) for i, x in enumerate(lines)], "line_no BIGINT, line STRING")
    assert rows(tag_catalog(df)) == [("pos", 1, "adj", "adjective (it's, (sic))"), ("pos", 2, "n", "noun")]


def test_tags_are_inherited_from_earlier_kept_senses(wd):
    # Sense 2 has only a dialect tag: it inherits pos and misc from sense 1.  The field tag of
    # the dropped (gloss-less) sense between them is not passed on.
    assert rows(wd.sense_tag_bridges()) == [
        ("dial", 2, 1),
        ("field", 3, 1),
        ("misc", 1, 1),
        ("misc", 2, 1),
        ("pos", 1, 2),
        ("pos", 1, 3),
        ("pos", 2, 2),
        ("pos", 2, 3),
    ]
    assert rows(wd.element_info_bridges()) == [("ke_inf", 2, 1), ("re_inf", 2, 1)]


def test_dropped_senses_pass_nothing_on(spark):
    record = """<entry><ent_seq>5</ent_seq><r_ele><reb>か</reb></r_ele>
      <sense><pos>&n;</pos><gloss>a</gloss></sense>
      <sense><pos>&v;</pos><gloss xml:lang="ger">b</gloss></sense>
      <sense><gloss>c</gloss></sense></entry>"""
    word_xml, tag_dtd = word_frames(spark, [record])
    # The German sense is dropped, so the third sense inherits n (id 1), not v.
    assert rows(WordDictionary(word_xml, tag_dtd).sense_tag_bridges()) == [("pos", 1, 1), ("pos", 2, 1)]


def test_undeclared_tag_fails_naming_the_record(spark):
    record = "<entry><ent_seq>9</ent_seq><r_ele><reb>か</reb></r_ele><sense><pos>&zz;</pos><gloss>a</gloss></sense></entry>"
    word_xml, tag_dtd = word_frames(spark, [record], first_rec_no=77)
    with pytest.raises(Exception, match="rec_no=77"):
        WordDictionary(word_xml, tag_dtd).sense_tag_bridges().collect()


def test_references_are_split(wd):
    assert rows(wd.table("sense_xref")) == [(1, 2, "終わる", None, 2)]
    assert rows(wd.table("sense_ant")) == [(1, 1, "下がる", "さがる", 1)]


def test_all_tables_have_declared_schemas(wd):
    from lexspark.schemas import WORD_TABLE_ORDER, WORD_TABLES

    tables = wd.tables()
    assert list(tables) == list(WORD_TABLE_ORDER)
    for name, df in tables.items():
        assert df.schema.simpleString() == WORD_TABLES[name].struct.simpleString(), name


def test_ids_do_not_depend_on_partitioning(spark):
    word_xml, tag_dtd = word_frames(spark, WORD_RECORDS * 5, WORD_DTD, first_rec_no=1, step=3)
    a = WordDictionary(word_xml.coalesce(1), tag_dtd).table("gloss")
    b = WordDictionary(word_xml.repartition(7), tag_dtd).table("gloss")
    assert rows(a) == rows(b)
    assert sorted(r[0] for r in rows(a)) == list(range(1, 31))
