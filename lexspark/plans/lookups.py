"""Bulk lookups over the normalized tables.

Every lookup takes a DataFrame of search terms (or requests), so a batch
of any size is one join, not a loop.  Children of a sense (glosses, tags,
references) are reduced to one row per sense *before* joining, so the
join never multiplies children against each other.  Terms are made
distinct first, which also folds a very frequent term into one row before
any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.aggregates import concat_distinct_agg
from ..operators.broadcast import small_dimension
from ..operators.skew import skew_aware_join
from ..schemas import SENSE_TAG_KINDS
from .characters import CharacterDictionary
from .words import WordDictionary


def request_terms(requests: DataFrame, kind: str) -> DataFrame:
    """Distinct non-null ``term`` of the requests of one kind."""
    return requests.filter((F.col("kind") == kind) & F.col("term").isNotNull()).select("term").distinct()


def entries_with_reading(wd: WordDictionary, terms: DataFrame) -> DataFrame:
    """Distinct (term, id_entry) where some reading of the entry equals the term exactly."""
    readings = wd.parsed.select("id_entry", F.explode("r.reb").alias("term"))
    return terms.join(readings, "term").select("term", "id_entry").distinct()


def lookup_by_reading(wd: WordDictionary, terms: DataFrame) -> DataFrame:
    """One row per (term, kept sense of an entry having a reading equal to the term).

    Headword labels pair the searched reading with every spelling of the
    entry, whatever the reading's restrictions.
    """
    matches = entries_with_reading(wd, terms)
    kebs = (
        wd.parsed.select("id_entry", F.explode("k.keb").alias("keb"))
        .join(matches.select("id_entry").distinct(), "id_entry", "left_semi")
        .groupBy("id_entry")
        .agg(F.collect_set("keb").alias("kebs"))
    )
    rows = matches.join(wd.sense_cards(), "id_entry").join(kebs, "id_entry", "left")
    labels = F.transform(F.coalesce(F.col("kebs"), F.array().cast("array<string>")), lambda k: F.concat(k, F.lit(":"), F.col("term")))
    keb_reb = F.when(F.size(labels) > 0, F.array_join(F.array_sort(labels), ",")).otherwise(F.col("term"))
    return rows.select(
        "term",
        F.col("id_entry").alias("entry_id"),
        F.col("id_sense").alias("sense_id"),
        keb_reb.alias("keb_reb_group"),
        "gloss_group",
        "pos_group",
        "dial_group",
        "misc_group",
        "field_group",
        "xref_group",
        "ant_group",
    )


def entries_with_gloss(wd: WordDictionary, terms: DataFrame) -> DataFrame:
    """Distinct (term, id_entry) where some kept gloss of the entry equals the term exactly."""
    glosses = wd.gloss_entries().select(F.col("content").alias("term"), "id_entry")
    return terms.join(glosses, "term").select("term", "id_entry").distinct()


def entry_headwords(wd: WordDictionary) -> DataFrame:
    """One headword list per entry id (the first record's, when several records share the id)."""
    per_record = wd.entry_headwords_per_record()
    return per_record.groupBy("id_entry").agg(
        F.min_by("keb_reb_group", "rec_no").alias("keb_reb_group")
    )


def lookup_by_gloss(wd: WordDictionary, terms: DataFrame) -> DataFrame:
    """All kept senses of every entry having a gloss equal to the term; headwords respect restrictions."""
    matches = entries_with_gloss(wd, terms)
    heads = entry_headwords(wd).join(matches.select("id_entry").distinct(), "id_entry", "left_semi")
    rows = matches.join(wd.sense_cards(), "id_entry").join(heads, "id_entry", "left")
    return rows.select(
        "term",
        F.col("id_entry").alias("entry_id"),
        F.col("id_sense").alias("sense_id"),
        "keb_reb_group",
        "gloss_group",
        "pos_group",
        "dial_group",
        "misc_group",
        "field_group",
    )


def sense_gloss_lists(wd: WordDictionary) -> DataFrame:
    return wd.sense_cards().select("id_sense", "id_entry", "gloss_group")


def entry_sense_gloss_rows(wd: WordDictionary) -> DataFrame:
    """Each reading of an entry record joined to each gloss of that record's kept senses.

    Both sides come from the same record, so the pairs are formed inside
    the record row (no join, no shuffle).
    """
    pairs = F.expr(
        "flatten(transform(r, (x, i) -> flatten(transform(ks, s -> transform(s.gloss, (g, j) -> "
        "named_struct('i', i, 'reb', x.reb, 'rank', s.rank, 'content', g))))))"
    )
    # Pair n of the record is (reading n div ng, gloss n mod ng) with ng glosses in the record.
    n_gloss = F.expr("aggregate(ks, 0, (a, s) -> a + size(s.gloss))")
    rows = wd.records.select(
        "id_entry", "base_r", "base_sense", "base_gloss", F.posexplode(pairs).alias("n", "p"), n_gloss.alias("ng")
    )
    return rows.select(
        "id_entry",
        (F.col("base_r") + F.col("p.i") + 1).alias("id_r_ele"),
        F.col("p.reb").alias("reb"),
        (F.col("base_sense") + F.col("p.rank") + 1).alias("id_sense"),
        (F.col("base_gloss") + F.col("n") % F.col("ng") + 1).alias("id_gloss"),
        F.col("p.content").alias("content"),
    )


def sense_tag_names(wd: WordDictionary) -> DataFrame:
    """(id_sense, tag_type, name) per effective tag; a sense without any tag once with NULLs."""
    tags = F.concat(
        *[
            F.transform(f"{t}_names", lambda name: F.struct(F.lit(t).alias("tag_type"), name.alias("name")))
            for t in SENSE_TAG_KINDS
        ]
    )
    return wd.tagged_senses().select("id_sense", F.inline_outer(tags))


# ---------------------------------------------------------------------- characters
def _char_group(df: DataFrame, key: str, value: str, alias: str) -> DataFrame:
    return df.groupBy(F.col(key).alias("id")).agg(concat_distinct_agg(F.col(value)).alias(alias))


def character_cards(cd: CharacterDictionary, terms: DataFrame) -> DataFrame:
    """One card per distinct character row matching a term, with radicals, readings and meanings."""
    chars = cd.character().join(terms.select(F.col("term").alias("id")), "id", "left_semi").distinct()
    ids = chars.select("id").distinct()

    def child(df: DataFrame, value: str, alias: str) -> DataFrame:
        return _char_group(df.join(ids.withColumnRenamed("id", "id_character"), "id_character", "left_semi"), "id_character", value, alias)

    cards = (
        chars.join(child(cd.character_radical(), "id_radical", "radicals"), "id", "left")
        .join(child(cd.on_yomi(), "reading", "on_reading"), "id", "left")
        .join(child(cd.kun_yomi(), "reading", "kun_reading"), "id", "left")
        .join(child(cd.meaning(), "content", "meanings"), "id", "left")
    )
    return cards.select("id", "stroke_count", "freq", "jlpt", "radicals", "on_reading", "kun_reading", "meanings")


def radical_sets(requests: DataFrame) -> DataFrame:
    """(request_id, R): the distinct non-null radicals of each radical request, as a sorted array."""
    r = F.array_sort(F.array_distinct(F.filter(F.col("radicals"), lambda x: x.isNotNull())))
    return (
        requests.filter(F.col("kind") == "radicals")
        .select("request_id", r.alias("R"))
        .filter(F.size("R") > 0)
        .distinct()
    )


def characters_matching_sets(cd: CharacterDictionary, sets: DataFrame) -> DataFrame:
    """(R, id_character) for every distinct radical set R and character linked to all of R.

    A first radical with thousands of members would make "explode the set,
    join every radical's characters, count per character" produce a row
    for every (set, radical, member).  Instead each set is solved from its
    rarest radical: only that radical's characters are candidates, and a
    candidate is kept when its own radical list holds every radical of R.
    The result is exact; the work per set is the size of its smallest
    member list.  The link table belongs to the character dictionary, which
    does not grow with the request feed, so the per-character radical lists
    and the per-radical degrees are size-checked dimensions.
    """
    links = cd.character_radical()
    degree = small_dimension(links.groupBy("id_radical").agg(F.count(F.lit(1)).alias("degree")))
    radicals_of = small_dimension(
        links.groupBy("id_character").agg(F.collect_set("id_radical").alias("radicals"))
    )
    distinct_sets = sets.select("R").distinct()
    # Radicals without any character have degree 0, so a set holding one matches nothing.
    pivots = (
        distinct_sets.select("R", F.explode("R").alias("id_radical"))
        .join(degree, "id_radical", "left")
        .groupBy("R")
        .agg(F.min_by("id_radical", F.struct(F.coalesce(F.col("degree"), F.lit(0)), F.col("id_radical"))).alias("id_radical"))
    )
    candidates = pivots.join(links, "id_radical").select("R", "id_character")
    return (
        candidates.join(radicals_of, "id_character")
        .filter(F.forall("R", lambda x: F.array_contains(F.col("radicals"), x)))
        .select("R", "id_character")
    )


def characters_with_radicals(cd: CharacterDictionary, requests: DataFrame) -> DataFrame:
    """(request_id, id_character): characters containing all radicals of the request.

    Requests are first reduced to their distinct radical sets, so a set
    asked for many times is solved once.
    """
    sets = radical_sets(requests)
    # One row per set, as long as the character list at most, so that a very frequent set can be spread over tasks.
    solved = characters_matching_sets(cd, sets).groupBy("R").agg(F.collect_list("id_character").alias("found"))
    return skew_aware_join(sets, solved, ["R"], "inner").select("request_id", F.explode("found").alias("id_character"))


def radicals_of_character(cd: CharacterDictionary, terms: DataFrame) -> DataFrame:
    links = terms.join(cd.character_radical().withColumnRenamed("id_character", "term"), "term")
    rad = cd.radical().withColumnRenamed("id", "id_radical")
    return (
        links.join(rad, "id_radical")
        .select("term", F.col("id_radical").alias("id"), "stroke_count")
        .distinct()
    )


# ---------------------------------------------------------------------- request feeds
def match_count_tables(wd: WordDictionary, cd: CharacterDictionary) -> DataFrame:
    """(kind, term, matches) for the term-based request kinds."""
    r = wd.elements("r").select("rec_no", F.col("x.reb").alias("term"))
    by_reading = r.groupBy("term").agg(F.countDistinct("rec_no").alias("matches")).withColumn("kind", F.lit("reading"))
    g = wd.gloss_entries().select("rec_no", F.col("content").alias("term"))
    by_gloss = g.groupBy("term").agg(F.countDistinct("rec_no").alias("matches")).withColumn("kind", F.lit("gloss"))
    by_char = (
        cd.character().groupBy(F.col("id").alias("term")).agg(F.count(F.lit(1)).alias("matches"))
        .withColumn("kind", F.lit("character"))
    )
    return by_reading.unionByName(by_gloss).unionByName(by_char).filter(F.col("term").isNotNull())


def radical_set_counts(cd: CharacterDictionary, sets: DataFrame) -> DataFrame:
    return characters_matching_sets(cd, sets).groupBy("R").agg(F.count(F.lit(1)).alias("matches"))


def enrich_requests(requests: DataFrame, term_counts: DataFrame, set_counts: DataFrame) -> DataFrame:
    """(request_id, kind, matches) for requests already free of repeated deliveries."""
    r = F.array_sort(F.array_distinct(F.filter(F.coalesce(F.col("radicals"), F.array().cast("array<string>")), lambda x: x.isNotNull())))
    base = requests.select("request_id", "kind", "term", r.alias("R"))
    # One term or radical set can carry a large share of all requests: route frequent ones around the shuffle.
    by_term = skew_aware_join(base.filter(F.col("kind") != "radicals"), term_counts, ["kind", "term"], "left")
    by_set = skew_aware_join(base.filter(F.col("kind") == "radicals"), set_counts, ["R"], "left")
    return by_term.select("request_id", "kind", "matches").unionByName(
        by_set.select("request_id", "kind", "matches")
    ).select("request_id", "kind", F.coalesce(F.col("matches"), F.lit(0)).cast("long").alias("matches"))


def request_match_counts(wd: WordDictionary, cd: CharacterDictionary, requests: DataFrame) -> DataFrame:
    """One row per distinct request_id with the number of dictionary records it matches."""
    unique = requests.dropDuplicates(["request_id"])
    sets = radical_sets(unique)
    return enrich_requests(unique, match_count_tables(wd, cd), radical_set_counts(cd, sets))


def reading_lookup_misses(wd: WordDictionary, requests: DataFrame) -> DataFrame:
    """Requested readings with no exactly equal dictionary reading, with their number of requests."""
    asked = (
        requests.filter((F.col("kind") == "reading") & F.col("term").isNotNull())
        .select("request_id", "term")
        .dropDuplicates(["request_id"])
    )
    known = wd.parsed.select(F.explode("r.reb").alias("term")).filter(F.col("term").isNotNull()).distinct()
    # Count per term first (partial aggregation absorbs a very frequent term), then join distinct terms.
    per_term = asked.groupBy("term").agg(F.count(F.lit(1)).alias("requests"))
    return per_term.join(known, "term", "left_anti")
