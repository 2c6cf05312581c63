"""What each later delivery of word records changed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .words import WordDictionary

ENTRY_KEY = r"<ent_seq>\s*(\d+)\s*</ent_seq>"
ONLY_A_KEY = r"\A\s*<entry[^<>]*>\s*<ent_seq>[^<]*</ent_seq>\s*</entry>\s*\z"


def entry_key(xml: Column) -> Column:
    """The entry key of a record, read without parsing it."""
    return F.regexp_extract(xml, ENTRY_KEY, 1).try_cast("long")


def delivery_changes(word_xml: DataFrame, updates: DataFrame, tag_dtd: DataFrame, langs: str = "eng") -> DataFrame:
    """One row per delivery and entry that it changed: the kind of change, and the words and glosses that came or went.

    Of a delivery's records for an entry the last one counts, and it replaces
    all that the entry had; one with a key and nothing else withdraws the entry.
    Only records of entries that some delivery names are parsed.
    """
    late = (
        updates.select(entry_key(F.col("xml")).alias("key"), "delivery_no", F.struct("rec_no", "xml").alias("record"))
        .filter("key IS NOT NULL")
        .groupBy("key", "delivery_no")
        .agg(F.max("record").alias("record"))
        .select("record.rec_no", "delivery_no", "record.xml")
    )
    named = updates.select(entry_key(F.col("xml")).alias("key")).filter("key IS NOT NULL").distinct()
    early = word_xml.withColumn("key", entry_key(F.col("xml"))).join(named, "key", "left_semi")
    records = late.unionByName(early.select("rec_no", F.lit(None).cast("long").alias("delivery_no"), "xml"))
    parsed = WordDictionary(records.withColumn("text", F.col("xml")), tag_dtd, langs).parsed

    def gathered(texts: Column) -> Column:
        return F.array_sort(F.array_distinct(F.flatten(F.collect_list(F.filter(texts, lambda t: t.isNotNull())))))

    there = F.when(F.col("text").rlike(ONLY_A_KEY), F.array().cast("array<string>")).otherwise(F.array("text"))
    glosses = F.flatten(F.transform("ks", lambda s: s["gloss"]))
    states = parsed.groupBy("id_entry", "delivery_no").agg(
        gathered(there).alias("texts"), gathered(F.concat("k.keb", "r.reb")).alias("words"), gathered(glosses).alias("glosses")
    )
    # The state from the dictionary itself has no delivery and comes first.
    order = Window.partitionBy("id_entry").orderBy(F.asc_nulls_first("delivery_no"))
    nothing = F.array().cast("array<string>")
    before = {c: F.coalesce(F.lag(c).over(order), nothing).alias(f"old_{c}") for c in ("texts", "words", "glosses")}
    change = F.when(F.size("old_texts") == 0, "added").when(F.size("texts") == 0, "withdrawn").otherwise("revised")
    return (
        states.select("*", *before.values())
        .filter("delivery_no IS NOT NULL AND texts != old_texts")
        .select(
            "delivery_no",
            "id_entry",
            change.alias("change"),
            F.array_except("words", "old_words").alias("words_added"),
            F.array_except("old_words", "words").alias("words_removed"),
            F.array_except("glosses", "old_glosses").alias("glosses_added"),
            F.array_except("old_glosses", "glosses").alias("glosses_removed"),
        )
    )
