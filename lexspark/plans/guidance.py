"""Help for people who look words up or learn them: likely entries first, close readings, graded vocabulary."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import code_points
from ..operators.broadcast import small_dimension
from ..operators.sequence import positions
from .characters import CharacterDictionary
from .diagnostics import is_ideograph
from .lookups import reading_lookup_misses
from .search import as_hiragana
from .words import WordDictionary

SUGGESTIONS = 5


def _reading_requests(requests: DataFrame) -> DataFrame:
    """(request_id, term) of each reading lookup, once."""
    asked = requests.filter((F.col("kind") == "reading") & F.col("term").isNotNull())
    return asked.select("request_id", "term").dropDuplicates(["request_id"])


def homophone_ranking(wd: WordDictionary, requests: DataFrame, choices: DataFrame) -> DataFrame:
    """(reb, position, id_entry, choices): the entries of each reading, those that users chose most often first.

    Ties go to entries where the reading is a common one, then to the smaller id.
    """
    entries = (
        wd.parsed.filter("id_entry IS NOT NULL")
        .select("id_entry", F.inline(F.transform("r", lambda r: F.struct(r["reb"].alias("reb"), r["has_pri"].alias("common")))))
        .filter("reb IS NOT NULL")
        .groupBy("reb", "id_entry")
        .agg(F.max("common").alias("common"))
    )
    chosen = choices.filter("id_entry IS NOT NULL").select("choice_id", "request_id", "id_entry").dropDuplicates(["choice_id"])
    # Counted by reading and entry before they meet the dictionary, so popular readings stay small.
    counts = (
        chosen.join(_reading_requests(requests), "request_id")
        .groupBy(F.col("term").alias("reb"), "id_entry")
        .agg(F.count(F.lit(1)).alias("choices"))
    )
    rows = entries.join(counts, ["reb", "id_entry"], "left").withColumn("choices", F.coalesce("choices", F.lit(0)))
    ranked = positions(rows, "reb", [F.desc("choices"), F.desc("common"), F.asc("id_entry")])
    return ranked.select("reb", F.col("position").cast("int").alias("position"), "id_entry", "choices")


def bare_sound(text: Column) -> Column:
    """A reading without white space and in hiragana."""
    return as_hiragana(F.regexp_replace(text, r"(?U)\s+", ""))


def _shortened(text: Column) -> Column:
    """A text and all that is left of it without one of its code points.

    Two texts that differ by one insertion, deletion or replacement have one of these in common.
    """
    without = F.transform(
        F.sequence(F.lit(1), F.length(text)), lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text)))
    )
    return F.array_distinct(F.concat(F.array(text), without))


def reading_suggestions(wd: WordDictionary, requests: DataFrame, best: int = SUGGESTIONS) -> DataFrame:
    """(term, position, reb, distance): the closest readings for each requested one that the dictionary lacks.

    Script and white space don't count, and one code point may differ.  Of
    equally close readings the most requested ones come first.
    """
    missed = reading_lookup_misses(wd, requests).select("term", bare_sound(F.col("term")).alias("asked")).filter("asked != ''")
    known = wd.parsed.select(F.explode("r.reb").alias("reb")).filter("reb IS NOT NULL").distinct()
    known = known.select("reb", bare_sound(F.col("reb")).alias("sound")).filter("sound != ''")
    # Pairs are found on distinct sounds by what they have in common, then measured.
    left = missed.select("asked").distinct().select("asked", F.explode(_shortened(F.col("asked"))).alias("part"))
    right = known.select("sound").distinct().select("sound", F.explode(_shortened(F.col("sound"))).alias("part"))
    close = left.join(right, "part").select("asked", "sound").distinct()
    close = close.withColumn("distance", F.levenshtein("asked", "sound")).filter("distance <= 1")
    popular = _reading_requests(requests).groupBy(F.col("term").alias("reb")).agg(F.count(F.lit(1)).alias("n"))
    offers = close.join(known, "sound").join(popular, "reb", "left").withColumn("n", F.coalesce("n", F.lit(0)))
    order = Window.partitionBy("asked").orderBy("distance", F.desc("n"), "reb")
    top = offers.withColumn("position", F.row_number().over(order)).filter(F.col("position") <= best)
    return missed.join(top, "asked").select("term", "position", "reb", "distance")


def vocabulary_by_level(wd: WordDictionary, cd: CharacterDictionary) -> DataFrame:
    """(id_entry, keb, level, common) of the spellings whose ideographs all have an exam level.

    Level 1 is the hardest; a word has the level of its hardest character.
    """
    levels = cd.character_attributes().filter("jlpt BETWEEN 1 AND 5").groupBy(F.col("id").alias("character")).agg(F.min("jlpt").alias("level"))
    spellings = (
        wd.parsed.filter("id_entry IS NOT NULL")
        .select("id_entry", F.inline(F.transform("k", lambda k: F.struct(k["keb"].alias("keb"), k["has_pri"].alias("common")))))
        .groupBy("id_entry", "keb")
        .agg(F.max("common").alias("common"))
    )
    ideographs = F.filter(F.array_distinct(code_points(F.col("keb"))), lambda c: (c != "") & is_ideograph(c))
    used = spellings.select("id_entry", "keb", "common", F.explode(ideographs).alias("character"))
    # The character list is a fixed vocabulary, so the spellings stay where they are for this join.
    graded = used.join(small_dimension(levels), "character", "left").groupBy("id_entry", "keb")
    words = graded.agg(F.min("level").alias("level"), F.max("common").alias("common"), F.bool_and(F.col("level").isNotNull()).alias("complete"))
    return words.filter("complete").select("id_entry", "keb", "level", "common")
