"""Record-level diagnostics: scans, duplicates, validation, usage and coverage reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import code_points, tag_name
from ..operators.broadcast import small_dimension
from ..schemas import TAG_KINDS
from ..sources.xml_records import XML_OPTIONS, parse_xml, protect_entities
from .characters import SEED_CHARACTERS, CharacterDictionary
from .words import WordDictionary

# CJK ideograph blocks: Extension A, Unified Ideographs, Compatibility Ideographs,
# and the supplementary ideographic planes 2 and 3 (bounds as code points).
CJK_RANGES = ((0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x3FFFF))

_VALIDATION_SCHEMA = """
ent_seq ARRAY<STRING>,
k_ele ARRAY<STRUCT<keb: ARRAY<STRING>, ke_inf: ARRAY<STRING>>>,
r_ele ARRAY<STRUCT<reb: ARRAY<STRING>, re_inf: ARRAY<STRING>>>,
sense ARRAY<STRUCT<pos: ARRAY<STRING>, misc: ARRAY<STRING>, dial: ARRAY<STRING>, field: ARRAY<STRING>>>,
_corrupt_record STRING
"""

_COUNT_SCHEMA = "ent_seq ARRAY<STRING>, k_ele ARRAY<STRING>, r_ele ARRAY<STRING>, sense ARRAY<STRING>"


def scan_word_entries(word_xml: DataFrame) -> DataFrame:
    """(rec_no, ent_seq, n_k_ele, n_r_ele, n_sense) for every record, custom entities kept as text."""
    e = parse_xml(F.col("xml"), _COUNT_SCHEMA)
    return word_xml.select("rec_no", e.alias("e")).select(
        "rec_no",
        F.get(F.col("e.ent_seq"), 0).alias("ent_seq"),
        *[F.size(F.coalesce(F.col(f"e.{c}"), F.array())).cast("int").alias(f"n_{c}") for c in ("k_ele", "r_ele", "sense")],
    )


def _ent_seq_of(word_xml: DataFrame) -> DataFrame:
    e = parse_xml(F.col("xml"), "ent_seq ARRAY<STRING>")
    return word_xml.select("rec_no", "xml", F.get(e["ent_seq"], 0).alias("ent_seq"))


def duplicate_entry_records(word_xml: DataFrame) -> DataFrame:
    """Entry keys held by several records, with the first record and whether all copies are byte-equal.

    Keys are counted on narrow rows first; only records of repeated keys
    carry their text into the comparison.
    """
    recs = _ent_seq_of(word_xml).filter(F.col("ent_seq").isNotNull())
    dup = (
        recs.groupBy("ent_seq")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("rec_no").alias("first_rec_no"))
        .filter(F.col("copies") > 1)
    )
    same = (
        recs.join(dup.select("ent_seq"), "ent_seq", "left_semi")
        .groupBy("ent_seq")
        .agg((F.min("xml") == F.max("xml")).alias("identical"))
    )
    return dup.join(same, "ent_seq").select("ent_seq", "copies", "first_rec_no", "identical")


def validate_word_records(word_xml: DataFrame, catalog: DataFrame) -> DataFrame:
    """(rec_no, problem, ent_seq) for records that would break normalization or the keys.

    Also returns the record text (``xml``) so that callers can set the
    failing records aside in a quarantine table.
    """
    opts = {**XML_OPTIONS, "columnNameOfCorruptRecord": "_corrupt_record"}
    e = F.from_xml(protect_entities(F.col("xml")), _VALIDATION_SCHEMA, opts)
    recs = word_xml.select("rec_no", "xml", e.alias("e")).withColumn("ent_seq", F.get(F.col("e.ent_seq"), 0))
    well_formed = F.col("e._corrupt_record").isNull() & F.col("xml").rlike(r"\A\s*<entry(\s[^>]*)?>[\s\S]*</entry>\s*\z")
    # One record is one element: a second one, or text after the first, would be lost in the parse.
    well_formed &= (F.size(F.split("xml", r"<entry[\s>]")) == 2) & (F.size(F.split("xml", "</entry>")) == 2)
    k = F.coalesce(F.col("e.k_ele"), F.array())
    r = F.coalesce(F.col("e.r_ele"), F.array())
    checks = {
        "unparsable": ~well_formed,
        "no_ent_seq": well_formed & F.col("ent_seq").try_cast("long").isNull(),
        "no_reb": well_formed & ((F.size(r) == 0) | F.exists(r, lambda x: F.get(x["reb"], 0).isNull())),
        "no_keb": well_formed & F.exists(k, lambda x: F.get(x["keb"], 0).isNull()),
    }
    flagged = recs.select(
        "rec_no", "ent_seq", "xml", F.explode(F.array(*[F.when(c, F.lit(n)) for n, c in checks.items()])).alias("problem")
    ).filter(F.col("problem").isNotNull())

    def field_of(kind: str):
        return lambda x: F.coalesce(x[kind], F.array())

    s = F.coalesce(F.col("e.sense"), F.array())

    def tags_of(kind: str):
        tags = F.flatten(F.transform({"ke_inf": k, "re_inf": r}.get(kind, s), field_of(kind)))
        return F.transform(tags, lambda raw: F.struct(F.lit(kind).alias("type"), tag_name(raw).alias("name")))

    tag_rows = recs.select("rec_no", "ent_seq", "xml", F.inline(F.concat(*[tags_of(kind) for kind in TAG_KINDS])))
    declared = catalog.select("type", "name").distinct()
    undeclared = (
        tag_rows.join(small_dimension(declared), ["type", "name"], "left_anti")
        .select("rec_no", "ent_seq", "xml", F.lit("undeclared_tag").alias("problem"))
        .dropDuplicates(["rec_no"])
    )

    keyed = recs.filter(F.col("ent_seq").isNotNull()).select("rec_no", "ent_seq", "xml")
    repeated_keys = keyed.groupBy("ent_seq").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
    repeated = keyed.join(repeated_keys.select("ent_seq"), "ent_seq", "left_semi").select(
        "rec_no", "ent_seq", "xml", F.lit("repeated_ent_seq").alias("problem")
    )
    return flagged.unionByName(undeclared).unionByName(repeated).select("rec_no", "problem", "ent_seq", "xml")


def tag_usage_counts(wd: WordDictionary) -> DataFrame:
    """Every declared tag of the six kinds with its number of bridge rows (0 when unused)."""
    sense = wd.sense_tag_bridges()
    elem = wd.element_info_bridges().select("tag_type", F.col("id_element").alias("id_sense"), "id_tag")
    uses = sense.unionByName(elem).groupBy("tag_type", "id_tag").agg(F.count(F.lit(1)).alias("uses"))
    tags = wd.catalog.filter(F.col("type").isin(*TAG_KINDS)).select(
        F.col("type").alias("tag_type"), F.col("id").alias("id_tag"), "name"
    )
    return tags.join(uses, ["tag_type", "id_tag"], "left").select(
        "tag_type", "name", F.coalesce(F.col("uses"), F.lit(0)).cast("long").alias("uses")
    )


def reading_homophone_counts(wd: WordDictionary) -> DataFrame:
    """Readings held by at least two distinct entry ids, with the number of those entries."""
    return (
        wd.parsed.select("id_entry", F.explode("r.reb").alias("reb"))
        .filter(F.col("reb").isNotNull() & F.col("id_entry").isNotNull())
        .select("reb", "id_entry")
        .distinct()
        .groupBy("reb")
        .agg(F.count(F.lit(1)).alias("entries"))
        .filter(F.col("entries") >= 2)
    )


def is_ideograph(c):
    cp = F.ascii(c)
    cond = None
    for lo, hi in CJK_RANGES:
        t = cp.between(lo, hi)
        cond = t if cond is None else cond | t
    return cond


def spelling_character_coverage(wd: WordDictionary, cd: CharacterDictionary) -> DataFrame:
    """CJK ideographs used in spellings that no character row describes, with their spelling counts."""
    chars = (
        wd.parsed.select(F.explode("k.keb").alias("keb"))
        .select(F.explode(F.array_distinct(code_points("keb"))).alias("character"))
        .filter((F.col("character") != "") & is_ideograph(F.col("character")))
    )
    known = cd.character().select(F.col("id").alias("character")).distinct()
    # Count first: a common character is then one row of the anti join.
    per_character = chars.groupBy("character").agg(F.count(F.lit(1)).alias("spellings"))
    return per_character.join(known, "character", "left_anti")


def radical_member_check(cd: CharacterDictionary) -> DataFrame:
    """Radical map members that are neither source characters nor seed glyphs."""
    known = cd.character_attributes().select(F.col("id").alias("member")).unionByName(
        cd.spark.createDataFrame([(c,) for c, _ in SEED_CHARACTERS], "member STRING")
    ).distinct()
    return cd.member_rows().join(known, "member", "left_anti").select("radical", "radical_pos", "member")
