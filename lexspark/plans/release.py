"""One database with the word and the character tables, in which every declared key and limit holds.

Records that would break one are set aside whole, with the reason; the tables
are made of the others.

Each table of the database is a view of a stored table that holds all releases
as partitions.  The views show the release that the table ``releases`` names
last.  A new release is written beside the earlier ones and becomes visible with
that one row, in all tables at once; if the job fails before, nothing has
changed for readers.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.integrity import breaks
from ..schemas import CHARACTER_TABLES, CHARACTERS, WORD_TABLES, WORDS, Rule, load_order
from ..session import scratch_path
from .characters import SEED_CHARACTERS, CharacterDictionary
from .diagnostics import validate_word_records
from .exports import run_parallel
from .words import WordDictionary

TABLES = {WORDS: WORD_TABLES, CHARACTERS: CHARACTER_TABLES}
SET_ASIDE = "set_aside"

# Where a parsed record holds the values of each column that has limits.
WORD_VALUES = {("k_ele", "keb"): "k.keb", ("r_ele", "reb"): "r.reb"}
CHARACTER_VALUES = {
    **{("character", c): f"array({v})" for c, v in {"id": "literal", "stroke_count": "stroke_count", "freq": "freq", "jlpt": "jlpt"}.items()},
    ("on_yomi", "reading"): "on",
    ("kun_yomi", "reading"): "kun",
    ("meaning", "content"): "meaning.content",
    ("meaning", "id_lang"): "meaning.id_lang",
}


def _broken_limits(values: dict[tuple[str, str], str], tables: dict) -> Column:
    """The first column whose limits a record's rows would break, else NULL."""

    def broken(value: str, rule: Rule) -> Column:
        return F.exists(F.expr(value), lambda v: breaks(rule, v))

    checks = [
        F.when(broken(value, rule), f"{table}.{column}")
        for (table, column), value in values.items()
        for rule in tables[table].rules
        if rule.column == column
    ]
    return F.coalesce(*checks)


def _judged(records: DataFrame, key: str, reason: Column) -> DataFrame:
    """(rec_no, reason) of the records to set aside: for ``reason``, or because an earlier good record has the same key."""
    path = scratch_path(records.sparkSession, "judged")
    records.select("rec_no", F.col(key).alias("key"), reason.alias("reason")).write.parquet(path)
    judged = records.sparkSession.read.parquet(path)
    first = judged.filter("reason IS NULL").groupBy("key").agg(F.min("rec_no").alias("rec_no"))
    again = judged.filter("reason IS NULL").join(first, ["key", "rec_no"], "left_anti")
    return judged.filter("reason IS NOT NULL").select("rec_no", "reason").unionByName(again.select("rec_no", F.lit("repeated key").alias("reason")))


def unfit_words(wd: WordDictionary) -> DataFrame:
    """(rec_no, reason) of the word records that can't be released."""
    problems = validate_word_records(wd.word_xml, wd.catalog).filter("problem != 'repeated_ent_seq'")
    problems = problems.groupBy("rec_no").agg(F.min("problem").alias("problem"))
    records = wd.parsed.join(problems, "rec_no", "left")
    return _judged(records, "id_entry", F.coalesce("problem", _broken_limits(WORD_VALUES, WORD_TABLES)))


def unfit_characters(cd: CharacterDictionary) -> DataFrame:
    """(rec_no, reason) of the character records that can't be released."""
    seed = F.col("literal").isin(*(c for c, _ in SEED_CHARACTERS))
    reason = F.when(F.col("literal").isNull(), "no literal").when(seed, "seed character")
    return _judged(cd.parsed, "literal", F.coalesce(reason, _broken_limits(CHARACTER_VALUES, CHARACTER_TABLES)))


def release_tables(wd: WordDictionary, cd: CharacterDictionary) -> tuple[dict[str, dict[str, DataFrame]], DataFrame]:
    """The tables of both schemas from all fit records, and the records set aside: source, rec_no, reason, xml."""
    spark = wd.spark
    path = scratch_path(spark, "set-aside")
    for source, found, records in (("word_xml", unfit_words(wd), wd.word_xml), ("char_xml", unfit_characters(cd), cd.char_xml)):
        found.join(records, "rec_no").select(F.lit(source).alias("source"), "rec_no", "reason", "xml").write.mode("append").parquet(path)
    aside = spark.read.parquet(path)

    def fit(records: DataFrame, source: str) -> DataFrame:
        return records.join(aside.filter(F.col("source") == source).select("rec_no"), "rec_no", "left_anti")

    words = WordDictionary(fit(wd.word_xml, "word_xml"), wd.tag_dtd, wd.langs).materialize().tables()
    characters = CharacterDictionary(fit(cd.char_xml, "char_xml"), cd.radical_map, cd.langs).materialize().tables()
    radicals = characters["radical"].select(F.col("id").alias("id_radical"))
    links = characters["character_radical"]
    characters["character_radical"] = links.join(radicals, "id_radical", "left_semi").select(*links.columns)
    return {WORDS: words, CHARACTERS: characters}, aside


def publish_release(wd: WordDictionary, cd: CharacterDictionary, database: str) -> DataFrame:
    """Publish both schemas' tables as ``<schema>_<table>`` in one database; returns schema_name, table_name, row_count."""
    spark = wd.spark
    tables, aside = release_tables(wd, cd)
    named = {f"{schema}_{n}": tables[schema][n] for schema in tables for n in load_order(schema)} | {SET_ASIDE: aside}
    release = uuid.uuid4().hex
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.releases (number BIGINT, release STRING) USING parquet")

    def store(name: str, df: DataFrame) -> None:
        columns = ", ".join(f"`{c}` {t}" for c, t in df.dtypes)
        spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.all_{name} ({columns}, release STRING) USING parquet PARTITIONED BY (release)")
        df.withColumn("release", F.lit(release)).write.insertInto(f"`{database}`.all_{name}")
        shown = ", ".join(f"`{c}`" for c in df.columns)
        newest = f"(SELECT max_by(release, number) FROM `{database}`.releases)"
        # Views of the same text are left alone, so readers never miss one.
        if not spark.catalog.tableExists(f"{database}.{name}"):
            spark.sql(f"CREATE VIEW `{database}`.{name} AS SELECT {shown} FROM `{database}`.all_{name} WHERE release = {newest}")

    run_parallel([lambda n=n, df=df: store(n, df) for n, df in named.items()])
    number = spark.table(f"`{database}`.releases").agg(F.coalesce(F.max("number"), F.lit(0)) + 1).first()[0]
    spark.createDataFrame([(number, release)], "number long, release string").coalesce(1).write.insertInto(f"`{database}`.releases")
    counts = [
        spark.table(f"`{database}`.{schema}_{n}").agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(schema).alias("schema_name"), F.lit(n).alias("table_name"), "row_count")
        for schema in tables
        for n in load_order(schema)
    ]
    rows = counts[0]
    for other in counts[1:]:
        rows = rows.unionByName(other)
    return rows
