"""A stored search index from every spelling, reading and translation to its entries.

The index is one table (kind, term, id_entry) in a store of versions (see
``operators.file_versions``).  Its files are sorted by term and carry Bloom
filters, so a lookup reads only row groups that may hold its terms, and never
the dictionary.  A later delivery rewrites only files that name its entries.

Terms are kept in one form: without white space at the ends, in lower case, and
with hiragana in place of katakana.  Searched texts take the same form.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import trim_space
from ..operators import file_versions
from .search import as_hiragana
from .words import WordDictionary

SCHEMA = {"lookup_index": "kind string, term string, id_entry long"}
NAME = "lookup_index"
OPTIONS = {"parquet.bloom.filter.enabled#term": "true"}


def search_form(text: Column) -> Column:
    return as_hiragana(F.lower(trim_space(text)))


def index_rows(wd: WordDictionary) -> DataFrame:
    """(kind, term, id_entry) of all records; texts that are empty give none."""

    def terms(kind: str, texts: Column) -> Column:
        return F.transform(texts, lambda t: F.struct(F.lit(kind).alias("kind"), search_form(t).alias("term")))

    glosses = F.flatten(F.transform("ks", lambda s: s["gloss"]))
    every = F.concat(terms("spelling", F.col("k.keb")), terms("reading", F.col("r.reb")), terms("gloss", glosses))
    rows = wd.parsed.filter("id_entry IS NOT NULL").select("id_entry", F.inline(F.array_distinct(every)))
    return rows.filter("term != ''").select("kind", "term", "id_entry").distinct()


def _by_term(rows: DataFrame) -> DataFrame:
    return rows.repartitionByRange("term", "kind", "id_entry").sortWithinPartitions("term", "kind", "id_entry")


def create_index(wd: WordDictionary, root: str) -> int:
    """Write the index of a dictionary as the first version of a new store."""
    return file_versions.create({NAME: _by_term(index_rows(wd))}, root, **OPTIONS)


def update_index(root: str, delivery: WordDictionary) -> int:
    """Add a version in which the delivery's records replace all that the index holds of their entries.

    An entry whose record has a key and nothing else leaves the index.  The
    same delivery may come again; it changes nothing then.
    """
    spark = delivery.spark
    version, files = file_versions.files_of(spark, root)
    replaced = delivery.parsed.select("id_entry").distinct()

    def stored(some: list[str], with_file: bool = False) -> DataFrame:
        return file_versions.read_files(spark, root, some, SCHEMA[NAME], with_file)

    touched = file_versions.files_with(stored(files[NAME], True).join(replaced, "id_entry", "left_semi"))
    kept = stored(touched).join(replaced, "id_entry", "left_anti").select("kind", "term", "id_entry")
    new = file_versions.write_files(_by_term(kept.unionByName(index_rows(delivery))), root, NAME, **OPTIONS)
    return file_versions.add_version(spark, root, version + 1, {NAME: sorted(set(files[NAME]) - set(touched)) + new})


def read_index(spark: SparkSession, root: str, version: int | None = None) -> DataFrame:
    return file_versions.read_version(spark, root, SCHEMA, version)[NAME]


def find_entries(index: DataFrame, terms: DataFrame) -> DataFrame:
    """(term, kind, id_entry): the entries that the index has for each searched text of ``terms`` (term)."""
    asked = terms.select("term", search_form(F.col("term")).alias("_form")).distinct()
    return asked.join(index.withColumnRenamed("term", "_form"), "_form").select("term", "kind", "id_entry")
