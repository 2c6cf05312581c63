"""Quality rules: length, repetition, and how far a text's make-up diverges from its language.

Each text gets two histograms: character classes (lower-case and other
letters, capitals, digits, punctuation, symbols, space) and common words.  The
common words of a language are found in its own documents and compared as they are written.  The
reference of a language is the mean share of each bin over all its documents
that are long enough.  A document is rejected if the Jensen-Shannon distance
(base 2, so 0 to 1) to its reference exceeds a limit in either histogram.
Short texts have noisy histograms, so the limits widen by ``NOISE /
sqrt(n_words)``, and texts below ``MIN_WORDS`` words fail the base rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.broadcast import small_dimension
from .staging import staged

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_CLASS_DISTANCE = 0.17
MAX_WORD_DISTANCE = 0.29
NOISE = 0.6

SPACE = r"[\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"

COMMON_WORDS = 24
# So many frequent words of each language are counted exactly, from which the most common ones are taken.
CANDIDATES = 64
# The search for candidates misses no word that is more than about one in 5,000 words.
TRACKED_WORDS = 20_000


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("double"), lambda a, x: a + x)


def _some(n: Column) -> Column:
    """A count as a divisor."""
    return F.greatest(n, F.lit(1))


def _matches(text: Column, pattern: str) -> Column:
    return F.char_length(text) - F.char_length(F.regexp_replace(text, pattern, ""))


def _with_text_columns(docs: DataFrame) -> DataFrame:
    """Add ``_text``, ``_words``, ``_symbols`` and ``_word_chars``."""
    return (
        docs.withColumn("_text", F.coalesce("text", F.lit("")))
        .withColumn("_words", F.filter(F.split("_text", f"{SPACE}+", -1), lambda w: w != ""))
        .withColumn("_symbols", _matches(F.col("_text"), SYMBOLS))
        .withColumn("_word_chars", F.char_length(F.array_join("_words", "")))
    )


def _with_histograms(df: DataFrame, common_words: list[str]) -> DataFrame:
    """Add ``_classes`` (counts by class) and ``_common`` (an array of (word, n) for the words in ``common_words``)."""
    capitals, digits, marks = (_matches(F.col("_text"), p) for p in ("[A-Z]", "[0-9]", r"""[.,;:!?'"()\-]"""))
    space = F.char_length("_text") - F.col("_word_chars")
    return (
        df.withColumn("_few", F.array(capitals, digits, marks, F.col("_symbols"), space))
        .withColumn("_classes", F.concat(F.array(F.char_length("_text") - F.aggregate("_few", F.lit(0), lambda a, x: a + x)), F.col("_few")))
        .withColumn("_found", F.sort_array(F.filter("_words", lambda w: w.isin(common_words))))
        .withColumn("_runs", F.filter(F.transform("_found", lambda w, i: F.when(w == F.coalesce(F.get("_found", i - 1), F.lit("")), -1).otherwise(i)), lambda i: i >= 0))
        .withColumn("_common", F.transform("_runs", lambda s, i: F.struct(F.get("_found", s).alias("word"), (F.coalesce(F.get("_runs", i + 1), F.size("_found")) - s).alias("n"))))
        .drop("_few", "_found", "_runs")
    )


def frequent_words(docs: DataFrame, n: int = CANDIDATES) -> DataFrame:
    """(word): about the ``n`` most frequent words of each value of ``lang``."""
    words = docs.select("lang", F.explode(F.split("text", f"{SPACE}+", -1)).alias("word")).filter("word != ''")
    top = words.groupBy("lang").agg(F.call_function("approx_top_k", "word", F.lit(n), F.lit(TRACKED_WORDS)).alias("top"))
    return top.select(F.explode("top.item").alias("word")).distinct()


def language_references(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """One row for each value of ``lang``, from all its texts of ``min_words`` or more.

    ``_class_shares`` are the mean shares of the character classes,
    ``_top_words`` the most common words, and ``_word_shares`` the mean share
    of all other words, then of each of these.
    """
    candidates = [r["word"] for r in frequent_words(docs).collect()]
    own = _with_histograms(_with_text_columns(docs.select("lang", "text")), candidates)
    classes = F.transform("_classes", lambda n, i: F.struct(i.alias("class"), F.lit(None).cast("string").alias("word"), (n / _some(F.char_length("_text"))).alias("share")))
    common = F.transform("_common", lambda b: F.struct(F.lit(None).cast("int").alias("class"), b["word"].alias("word"), (b["n"] / _some(F.size("_words"))).alias("share")))
    # The outer form, and the filter after it, keep the optimizer from computing the histograms again in a filter of its own.
    shares = own.select("lang", F.inline_outer(F.when(F.size("_words") >= min_words, F.concat(classes, common)))).filter("share IS NOT NULL")
    bins = shares.groupBy("lang", "class", "word").agg(F.sum("share").alias("share"))
    both = bins.groupBy("lang").agg(
        F.sort_array(F.collect_list(F.when(F.col("class").isNotNull(), F.struct("class", "share")))).alias("classes"),
        F.sort_array(F.collect_list(F.when(F.col("word").isNotNull(), F.struct("share", "word"))), asc=False).alias("words"),
    )
    # The shares of a text's classes add up to 1, so those of all texts add up to their number.
    share = lambda b: b["share"] / F.col("n")
    return (
        both.withColumn("n", _total(F.col("classes.share")))
        .withColumn("words", F.slice("words", 1, COMMON_WORDS))
        .withColumn("shares", F.transform("words", share))
        .select("lang", F.transform("classes", share).alias("_class_shares"), F.col("words.word").alias("_top_words"), F.concat(F.array(1 - _total(F.col("shares"))), "shares").alias("_word_shares"))
    )


def _distance(pairs: Column) -> Column:
    """Jensen-Shannon distance from (p, q) for all bins with p > 0; bins with p = 0 add half of their q, and all q add up to 1."""

    def part(x: Column) -> Column:
        p, q = x["p"], x["q"]
        m = (p + q) / 2
        return p * F.log2(p / m) + F.when(q > 0, q * F.log2(q / m)).otherwise(0.0) - q

    return F.sqrt(F.greatest(F.lit(0.0), (_total(F.transform(pairs, part)) + 1) / 2))


def judge(docs: DataFrame, references: DataFrame | None = None) -> DataFrame:
    """All columns and rows of ``docs`` (text, lang, others) with the counts behind the rules and the verdict ``kept``.

    Added: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    class_distance, word_distance, base_failed, kept.  A null text has no
    words and fails.  A null language is a language of its own.  Repeated rows
    are judged alike.  If all documents of a language are short, the distances
    are null and only the base rule decides.
    """
    columns = docs.columns
    references = staged(language_references(docs), "language-references") if references is None else references
    # As many as the languages have; the driver makes them part of the plan.
    common_words = [r[0] for r in references.select(F.explode("_top_words")).distinct().collect()]
    lines = F.filter(F.split("_text", "\n", -1), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    window = lambda w, i: F.xxhash64(w, F.get("_words", i + 1), F.get("_words", i + 2))
    same = lambda p, i: (p["h"] == F.get("_sorted", i - 1)["h"]) | (p["h"] == F.get("_sorted", i + 1)["h"])
    df = (
        _with_histograms(_with_text_columns(docs), common_words)
        .withColumn("n_words", F.size("_words").cast("long"))
        .withColumn("_lines", lines)
        .withColumn("_windows", F.slice(F.transform("_words", window), F.lit(1), F.greatest(F.lit(0), F.size("_words") - 2)))
        .withColumn("_sorted", F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
        .withColumn("_at", F.sort_array(F.transform(F.filter("_sorted", lambda p, i: F.coalesce(same(p, i), F.lit(False))), lambda p: p["i"])))
        .withColumn("n_repeat_words", F.coalesce(F.aggregate(F.transform("_at", lambda p, i: F.least(F.lit(3), F.coalesce(F.get("_at", i + 1) - p, F.lit(3)))), F.lit(0), lambda a, x: a + x), F.lit(0)).cast("long"))
    )
    df = df.join(small_dimension(references.withColumnRenamed("lang", "_lang")), F.col("lang").eqNullSafe(F.col("_lang")), "left")
    classes = F.zip_with("_classes", "_class_shares", lambda n, q: F.struct((n / _some(F.char_length("_text"))).alias("p"), q.alias("q")))
    placed = F.transform("_common", lambda b: F.struct(F.array_position("_top_words", b["word"]).cast("int").alias("bin"), b["n"].alias("n")))
    df = df.withColumn("_own", F.filter(placed, lambda b: b["bin"] > 0))
    others = F.struct(F.lit(0).alias("bin"), (F.size("_words") - F.aggregate("_own", F.lit(0), lambda a, b: a + b["n"])).alias("n"))
    common = F.transform(F.concat(F.array(others), "_own"), lambda b: F.struct((b["n"] / _some(F.size("_words"))).alias("p"), F.get("_word_shares", b["bin"]).alias("q")))
    noise = F.lit(NOISE) / F.sqrt(_some(F.col("n_words")))
    enough = F.col("n_words") >= MIN_WORDS
    added = {
        "n_words": F.col("n_words"),
        "word_chars": F.col("_word_chars").cast("long"),
        "n_symbols": F.col("_symbols").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": F.col("n_repeat_words"),
        "class_distance": F.when(enough, _distance(F.filter(classes, lambda x: x["p"] > 0))),
        "word_distance": F.when(enough, _distance(F.filter(common, lambda x: x["p"] > 0))),
        "base_failed": ~enough | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")),
    }
    df = df.select(*(F.col(c) for c in columns if c not in added and c != "kept"), *(v.alias(k) for k, v in added.items()), noise.alias("_noise"))
    near = lambda c, limit: F.coalesce(F.col(c) <= limit + F.col("_noise"), F.lit(True))
    # A column that isn't deterministic stays where it is: a filter on the verdict must not copy all that leads to it.
    once = F.spark_partition_id() >= 0
    return df.withColumn("kept", once & ~F.col("base_failed") & near("class_distance", MAX_CLASS_DISTANCE) & near("word_distance", MAX_WORD_DISTANCE)).drop("_noise")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every document, with the counts behind it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang", "text")
    return judge(docs).drop("lang", "text")
