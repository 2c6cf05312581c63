"""Entity-safe parsing of one-record-per-row XML with a declared schema.

Word records use tag entities such as ``&abc;`` that are declared only in
the dictionary's DTD.  A standard XML parser rejects them, so before
parsing every reference that is not one of the five predefined entities
or a numeric character reference is escaped to ``&amp;abc;``; the parser
then yields the literal text ``&abc;``.  Parsing runs inside the JVM
(``from_xml``), record by record, with no Python in the path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# References that a standard XML parser decodes: the five predefined
# entities and numeric character references.  Anything else is protected.
_CUSTOM_ENTITY = r"&(?!(?:amp|lt|gt|quot|apos);|#)([^;\s&<>]+);"

XML_OPTIONS = {"ignoreSurroundingSpaces": "false", "mode": "PERMISSIVE"}

# Fields of which the first occurrence counts are declared as arrays.
WORD_ENTRY_SCHEMA = """
ent_seq ARRAY<STRING>,
k_ele ARRAY<STRUCT<keb: ARRAY<STRING>, ke_inf: ARRAY<STRING>, ke_pri: ARRAY<STRING>>>,
r_ele ARRAY<STRUCT<reb: ARRAY<STRING>, re_nokanji: ARRAY<STRING>, re_restr: ARRAY<STRING>,
                   re_inf: ARRAY<STRING>, re_pri: ARRAY<STRING>>>,
sense ARRAY<STRUCT<pos: ARRAY<STRING>, misc: ARRAY<STRING>, dial: ARRAY<STRING>,
                   field: ARRAY<STRING>, xref: ARRAY<STRING>, ant: ARRAY<STRING>,
                   gloss: ARRAY<STRUCT<_VALUE: STRING, `_xml:lang`: STRING>>>>
"""

CHARACTER_SCHEMA = """
literal ARRAY<STRING>,
misc ARRAY<STRUCT<stroke_count: ARRAY<STRING>, freq: ARRAY<STRING>, jlpt: ARRAY<STRING>>>,
reading_meaning ARRAY<STRUCT<rmgroup: ARRAY<STRUCT<
  reading: ARRAY<STRUCT<_VALUE: STRING, _r_type: STRING>>,
  meaning: ARRAY<STRUCT<_VALUE: STRING, _m_lang: STRING>>>>>>
"""


def protect_entities(xml: Column) -> Column:
    """Escape custom entity references so that they parse as literal text."""
    return F.regexp_replace(xml, _CUSTOM_ENTITY, "&amp;$1;")


# Spark reads an element that holds only white space as empty.  Such texts are
# marked with a noncharacter before the parse, and ``unmarked`` takes it off.
BLANK = "\ufdd0"
_BLANK_TEXT = r"(<(?:gloss|keb|reb)(?:\s[^<>]*)?(?<!/)>)(?=\s+</)"


def mark_blank_texts(xml: Column) -> Column:
    return F.regexp_replace(xml, _BLANK_TEXT, f"$1{BLANK}")


def unmarked(text: str) -> str:
    """SQL: the text of a gloss, keb or reb element as it was written."""
    return f"ltrim('{BLANK}', {text})"


def parse_xml(xml: Column, schema: str) -> Column:
    return F.from_xml(protect_entities(xml), schema, XML_OPTIONS)


def parse_word_records(word_xml: DataFrame) -> DataFrame:
    """``(rec_no, file_name, xml)`` rows -> ``(rec_no, file_name, xml, e)`` with ``e`` the parsed entry."""
    return word_xml.withColumn("e", parse_xml(mark_blank_texts(F.col("xml")), WORD_ENTRY_SCHEMA))


def parse_character_records(char_xml: DataFrame) -> DataFrame:
    """``(rec_no, xml)`` rows -> ``(rec_no, xml, c)`` with ``c`` the parsed character."""
    return char_xml.withColumn("c", parse_xml(F.col("xml"), CHARACTER_SCHEMA))
