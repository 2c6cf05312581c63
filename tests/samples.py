"""Small invented dictionary documents used by the tests (made up for the tests)."""

WORD_DTD = """<?xml version="1.0" encoding="UTF-8"?>
<!DOCTYPE words [
<!-- <dial> sample entities -->
<!ENTITY west "western dialect">
<!-- <field> sample entities -->
<!ENTITY comp "computing">
<!-- <ke_inf> sample entities -->
<!ENTITY rare "rare spelling">
<!-- <misc> sample entities -->
<!ENTITY kid "children's speech">
<!-- <pos> sample entities -->
<!ENTITY n "noun">
<!ENTITY v "verb">
<!ENTITY vi "verb, intransitive">
<!-- <re_inf> sample entities -->
<!ENTITY rare "rare reading">
]>""".split("\n")

WORD_RECORDS = [
    """<entry>
  <ent_seq>300</ent_seq>
  <k_ele><keb>上がる</keb><ke_pri>news1</ke_pri><ke_pri>news2</ke_pri><ke_pri>nf07</ke_pri></k_ele>
  <k_ele><keb>揚がる</keb><ke_inf>&rare;</ke_inf></k_ele>
  <r_ele><reb>あがる</reb><re_restr>上がる</re_restr><re_restr>無い</re_restr><re_pri>ichi1</re_pri></r_ele>
  <r_ele><reb>あげる</reb><re_inf>&rare;</re_inf></r_ele>
  <r_ele><reb>アガル</reb><re_nokanji/></r_ele>
  <sense><pos>&v;</pos><pos>&vi;</pos><misc>&kid;</misc><ant>下がる・さがる・1</ant>
    <gloss>to rise</gloss><gloss>to climb</gloss></sense>
  <sense><pos>&n;</pos><gloss xml:lang="ger">steigen</gloss></sense>
  <sense><field>&comp;</field></sense>
  <sense><dial>&west;</dial><xref>終わる・2</xref><gloss>test</gloss></sense>
  <sense><pos>&n;</pos><gloss xml:lang="fre">l'essor</gloss><gloss>boom</gloss></sense>
</entry>""",
    """<entry>
  <ent_seq>100</ent_seq>
  <r_ele><reb>テスト</reb><re_pri>gai1</re_pri><re_pri>spec2</re_pri></r_ele>
  <sense><field>&comp;</field><gloss>test</gloss><gloss>test</gloss><gloss>Q&amp;A</gloss></sense>
</entry>""",
    """<entry>
  <ent_seq>200</ent_seq>
  <k_ele><keb>犬</keb><ke_pri>other3</ke_pri></k_ele>
  <r_ele><reb>いぬ</reb></r_ele>
  <sense><gloss xml:lang="ger">Hund</gloss></sense>
</entry>""",
]

CHAR_RECORDS = [
    """<character><literal>多</literal>
  <misc><stroke_count>6</stroke_count><stroke_count>7</stroke_count><freq>10</freq><jlpt>4</jlpt></misc>
  <reading_meaning><rmgroup>
    <reading r_type="pinyin">duo1</reading><reading r_type="ja_on">タ</reading>
    <reading r_type="ja_kun">おお.い</reading>
    <meaning>many</meaning><meaning m_lang="es">mucho</meaning><meaning m_lang="fr">beaucoup</meaning>
  </rmgroup></reading_meaning></character>""",
    """<character><literal>思</literal><misc><stroke_count>9</stroke_count></misc>
  <reading_meaning>
    <rmgroup><reading r_type="ja_on">シ</reading></rmgroup>
    <rmgroup><meaning>think</meaning></rmgroup>
  </reading_meaning></character>""",
    "<character><literal>佞</literal><misc><stroke_count>7</stroke_count></misc></character>",
    "<character><literal>𠮟</literal><misc><stroke_count>5</stroke_count></misc></character>",
    "<character><literal>二</literal><misc><stroke_count>2</stroke_count></misc></character>",
    "<character><literal>女</literal><misc><stroke_count>3</stroke_count></misc></character>",
    "<character><literal>心</literal><misc><stroke_count>4</stroke_count></misc></character>",
    "<character><literal>田</literal><misc><stroke_count>5</stroke_count></misc></character>",
]

# Radical map values: arrays and strings, one with \u escapes including a surrogate pair.
RADICAL_MAP = [
    ("ノ", 1, '["多", "\\ud842\\udf9f"]'),
    ("二", 2, '["二", "佞", "仁"]'),
    ("女", 3, '"女佞佞"'),
    ("心", 4, '["心", "思"]'),
    ("田", 5, '"\\u7530思"'),
]


def word_frames(spark, records=WORD_RECORDS, dtd=WORD_DTD, first_rec_no=10, step=7):
    word_xml = spark.createDataFrame(
        [(first_rec_no + i * step, "part-0.xml", x) for i, x in enumerate(records)],
        "rec_no BIGINT, file_name STRING, xml STRING",
    )
    tag_dtd = spark.createDataFrame([(i + 1, x) for i, x in enumerate(dtd)], "line_no BIGINT, line STRING")
    return word_xml, tag_dtd


def char_frames(spark, records=CHAR_RECORDS, radicals=RADICAL_MAP):
    char_xml = spark.createDataFrame([(100 + i, x) for i, x in enumerate(records)], "rec_no BIGINT, xml STRING")
    radical_map = spark.createDataFrame(radicals, "radical STRING, key_order INT, members STRING")
    return char_xml, radical_map
