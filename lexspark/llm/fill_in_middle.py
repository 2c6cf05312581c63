"""Fill-in-the-middle training texts: a document is cut in three and put together with its middle last.

A *unit* is what a text is measured in: a code point by default, or anything
that a regular expression describes.  Counting its matches gives the length n.
Each row then gets a pattern of its own, ``(unit{a})(unit{b-a})(rest)``, with
the row's cuts a and b as repeat counts, so one match yields all three parts.
The counts are possessive: they never give back what they took, so a match
takes one pass and no stack, however long the text is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CODE_POINT = r"[\s\S]"
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SENTINELS = f"{PREFIX}|{SUFFIX}|{MIDDLE}"

# Units are counted in blocks first, so that a very long text makes few matches.
BLOCK = 512


def count_units(text: Column, unit: str = CODE_POINT) -> Column:
    """The number of units that follow each other from the start of ``text``."""
    block = f"(?:{unit}){{{BLOCK}}}+"
    rest = F.regexp_replace(text, rf"\A(?:{block})*+", "")
    return (F.regexp_count(text, F.lit(rf"\G{block}")) * BLOCK + F.regexp_count(rest, F.lit(rf"\G(?:{unit})"))).cast("long")


def random_number(doc_id: Column, seed: int, i: int) -> Column:
    """The ``i``-th number below 2^32 that belongs to a document: 8 hexadecimal digits of a SHA-256."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))).cast("binary"), 256)
    return F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long")


def fill_in_middle(docs: DataFrame, seed: int = 1, rate: int = 90, suffix_first: int = 20, unit: str = CODE_POINT) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): doc_id, text, n, form, prefix_units, middle_units, output.

    ``rate`` percent of the texts are transformed, and ``suffix_first`` percent
    of those begin with the suffix (form ``spm``, else ``psm``); the others,
    empty texts and texts that hold a sentinel stay as they are (``plain``).
    Both cuts fall on any of the n + 1 places with equal chance, by the
    document's id alone, so rows that share an id are cut by the same numbers.
    A null text counts as empty, a null id as an empty one.  Other columns of
    ``docs`` are left out.
    """
    at = [random_number(F.col("doc_id"), seed, i).alias(f"h{i + 1}") for i in range(4)]
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", text.alias("text")).select("*", count_units(F.col("text"), unit).alias("n"), *at)
    cuts = [F.col(h) % (F.col("n") + 1) for h in ("h1", "h2")]
    plain = (F.col("n") == 0) | F.col("text").rlike(SENTINELS) | (F.col("h3") % 100 >= rate)
    form = F.when(plain, "plain").when(F.col("h4") % 100 < suffix_first, "spm").otherwise("psm")
    rows = rows.select("doc_id", "text", "n", form.alias("form"), F.least(*cuts).alias("a"), F.greatest(*cuts).alias("b"))

    def units(count: Column) -> Column:
        return F.concat(F.lit(f"((?:{unit}){{"), count.cast("string"), F.lit("}+)"))

    pattern = F.concat(F.lit(r"\A"), units(F.col("a")), units(F.col("b") - F.col("a")), F.lit(r"([\s\S]*+)"))
    parts = F.when(F.col("form") == "psm", f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2").otherwise(f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2")
    output = F.when(F.col("form") == "plain", F.col("text")).otherwise(F.regexp_replace("text", pattern, parts))
    cut = F.col("form") != "plain"
    return rows.select(
        "doc_id",
        "text",
        "n",
        "form",
        F.when(cut, F.col("a")).alias("prefix_units"),
        F.when(cut, F.col("b") - F.col("a")).alias("middle_units"),
        output.alias("output"),
    )


def restored(output: Column, form: Column) -> Column:
    """The original text, from an output and its form alone."""
    part = F.split(output, SENTINELS, -1)
    first, second, middle = (F.get(part, i) for i in (1, 2, 3))
    return F.when(form == "plain", output).when(form == "psm", F.concat(first, middle, second)).otherwise(F.concat(second, middle, first))


def document_middles(spark: SparkSession, folder: str) -> DataFrame:
    """How every document is cut, with digests of the training text and of the text rebuilt from it."""
    rows = fill_in_middle(spark.read.parquet(f"{folder}/documents.parquet"))
    return rows.select(
        "doc_id",
        "n",
        "form",
        F.col("prefix_units").alias("prefix_chars"),
        F.col("middle_units").alias("middle_chars"),
        F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")).cast("binary"), 256).alias("restored_sha256"),
    )
