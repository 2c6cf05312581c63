"""What each filter removes, in every order in which the filters can run.

One table of failing ids per filter is all that the audit needs: what a
sequence of filters keeps are the documents without a match in any of their
tables (anti joins), and what the next filter removes are the kept ones with a
match in its table (semi joins).  The order of the filters that ran before
doesn't matter, so the 2^n sets of filters serve all n! orders.

All joins are by document id, which is unique in each table, so they spread
evenly, and equal exchanges are made once.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations, permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .staging import staged

WORD_BREAK = r"[\x20\x09-\x0D]+"

# Stands for a missing id, which sorts before all others.
NO_ID = -(1 << 63)


def known_id() -> Column:
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id")


def text_filters(text: Column) -> dict[str, Column]:
    """When a text fails: few words (A), few different ones (B), many capitals (C), symbols (D)."""
    words = F.filter(F.split(text, WORD_BREAK, -1), lambda w: w != "")
    n = F.size(words)
    return {
        "A": n < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * n,
        "C": 100 * F.char_length(F.regexp_replace(text, "[^A-Z]+", "")) > 3 * F.char_length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def failing_ids(docs: DataFrame, copies: str = "E") -> dict[str, DataFrame]:
    """One table (doc_id) per filter with the ids of the documents that fail it.

    ``copies`` names the filter against texts that a smaller id has too.  Texts
    are read once, and only ids and digests are shuffled.
    """
    text = F.coalesce("text", F.lit(""))
    rules = text_filters(text)
    failed = F.filter(F.array(*(F.when(rule, F.lit(name)) for name, rule in rules.items())), lambda x: x.isNotNull())
    judged = staged(docs.select(known_id(), failed.alias("failed"), F.sha2(text.cast("binary"), 256).alias("content")), "judged")
    # The first document of each text is its own; all other pairs of id and text are copies.
    firsts = judged.groupBy("content").agg(F.min("doc_id").alias("doc_id"))
    later = judged.join(firsts, ["doc_id", "content"], "left_anti").select("doc_id", F.lit(copies).alias("filter"))
    found = judged.select("doc_id", F.explode("failed").alias("filter")).unionByName(later).distinct()
    stored = staged(found, "failing-ids", partition_by="filter")
    return {name: stored.filter(F.col("filter") == name).select("doc_id") for name in [*rules, copies]}


def audit_filters(docs: DataFrame, failing: dict[str, DataFrame]) -> DataFrame:
    """Each filter's effect within each part, for every order of the filters.

    ``docs`` has doc_id, part, good and toxic (both boolean); ``failing`` has one
    table of doc_id per filter.  Returns one row per part, filter_order (the
    names in a row) and step (from 1): kept, removed, redundant (failing, but
    removed earlier), unique_fails (failing no other filter), good_lost,
    toxic_lost, and shapley, the documents that the step's filter removes, summed
    over all orders.  Rows that share an id count each, and fail together.
    Ids must not be null (see ``known_id``).
    A part without documents doesn't exist; all other counts may be zero.
    """
    names = sorted(failing)
    sets = [frozenset(some) for size in range(len(names) + 1) for some in combinations(names, size)]
    key = {some: "".join(sorted(some)) for some in sets}

    def kept(some: frozenset) -> DataFrame:
        return reduce(lambda left, name: left.join(failing[name], "doc_id", "left_anti"), sorted(some), docs)

    groups = {key[some]: kept(some) for some in sets} | {f"fails {name}": docs.join(failing[name], "doc_id", "left_semi") for name in names}
    counted = reduce(DataFrame.unionByName, (rows.select("part", F.lit(label).alias("label"), "good", "toxic") for label, rows in groups.items()))
    sums = F.struct(F.count(F.lit(1)).alias("rows"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")).alias("n")
    tallies = counted.groupBy("part", "label").agg(sums).groupBy("part").agg(F.map_from_entries(F.collect_list(F.struct("label", "n"))).alias("tally"))

    steps = [(order, i) for order in permutations(names) for i in range(len(names))]
    plan = docs.sparkSession.createDataFrame(
        [("".join(order), i + 1, order[i], key[frozenset(order[:i])], key[frozenset(order[: i + 1])], key[frozenset(names) - {order[i]}]) for order, i in steps],
        "filter_order string, step int, name string, before string, after string, others string",
    )
    listed = plan.agg(F.collect_list(F.struct(*plan.columns)).alias("steps")).scalar()
    rows = tallies.withColumn("steps", listed).select("part", "tally", F.inline("steps"))

    def n(label: Column, what: str) -> Column:
        return F.coalesce(F.try_element_at("tally", label)[what], F.lit(0)).cast("long")

    def lost(what: str, before: str = "before", after: str = "after") -> Column:
        return n(F.col(before), what) - n(F.col(after), what)

    every = F.lit(key[frozenset(names)])
    rows = rows.select(
        "part",
        "filter_order",
        "step",
        "name",
        n(F.col("after"), "rows").alias("kept"),
        lost("rows").alias("removed"),
        (n(F.concat(F.lit("fails "), "name"), "rows") - lost("rows")).alias("redundant"),
        (n(F.col("others"), "rows") - n(every, "rows")).alias("unique_fails"),
        lost("good").alias("good_lost"),
        lost("toxic").alias("toxic_lost"),
    )
    total = rows.groupBy("part", "name").agg(F.sum("removed").alias("shapley"))
    return rows.join(total, ["part", "name"]).drop("name")


def labelled(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents' ids with their part (``lang``; null: empty) and whether a label calls them good or toxic."""
    marks = labels.groupBy(known_id()).agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    rows = docs.select(known_id(), F.coalesce("lang", F.lit("")).alias("part")).join(marks, "doc_id", "left")
    return rows.select("doc_id", "part", *(F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")))


def audited_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The audit of five filters over all documents, by language."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return audit_filters(staged(labelled(docs, labels), "labelled"), failing_ids(docs))
