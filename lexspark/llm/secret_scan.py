"""Secret scans with a ledger of what has been scanned.

Every version of every file is known by the SHA-256 of its content, its blob.
The ledger holds the blobs scanned so far by rule and rule version, and their
findings.  A scan reads only pairs of blob and rule version that the ledger
lacks, adds them, and joins the findings back to all paths with that content.

A ledger is a folder with the tables ``scans`` (blob, rule, version) and
``findings`` (blob, rule, version, spans: array of (start, stop) in code
points); each scan appends to both.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_path


@dataclass(frozen=True)
class Rule:
    """A pattern (Java syntax), and the least length of its ``group`` for a match to count."""

    name: str
    version: int
    pattern: str
    group: int = 0
    least: int = 1


RULES = (
    Rule("assign", 1, r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", 1, r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", 1, r"[0-9a-f]{24,}"),
)

SPANS = "array<struct<start:int,stop:int>>"


# Long lists are summed up in parts of this size, so that time grows with their length and not with its square.
PART = 256


def _parts(items: Column) -> Column:
    """An array cut into arrays of ``PART`` elements."""
    starts = F.filter(F.sequence(F.lit(0), F.size(items), F.lit(PART)), lambda i: i < F.size(items))
    return F.transform(starts, lambda i: F.slice(items, i + 1, F.lit(PART)))


def _running(lengths: Column) -> Column:
    """The sum of all earlier elements, for each element of a short array of whole numbers."""
    start = F.struct(F.lit(0).alias("sum"), F.array().cast("array<int>").alias("out"))
    step = lambda acc, n: F.struct((acc["sum"] + n).alias("sum"), F.concat(acc["out"], F.array(acc["sum"])).alias("out"))
    return F.aggregate(lengths, start, step, lambda acc: acc["out"])


def _total(lengths: Column) -> Column:
    return F.aggregate(lengths, F.lit(0), lambda a, n: a + n)


def match_spans(text: Column, rule: Rule) -> Column:
    """Spans of all matches from left to right: each match follows the text since the one before, so lengths give its place."""
    pattern = F.lit(rule.pattern)
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    counted = F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.char_length) if rule.group else F.transform(found, F.char_length)
    gaps = F.slice(F.split(text, rule.pattern, -1), F.lit(1), F.size(found))
    match = lambda gap, m: F.struct(F.char_length(gap).alias("gap"), F.char_length(m).alias("n"))
    steps = F.zip_with(F.zip_with(gaps, found, match), counted, lambda s, c: s.withField("counted", c))
    step_length = lambda s: s["gap"] + s["n"]

    def placed(part: Column, before: Column) -> Column:
        return F.zip_with(
            part,
            _running(F.transform(part, step_length)),
            lambda s, at: F.struct((before + at + s["gap"]).alias("start"), (before + at + step_length(s)).alias("stop"), s["counted"].alias("counted")),
        )

    # Bound to names, each of these lists is made once.
    def spans(parts: Column) -> Column:
        before = _running(F.transform(parts, lambda part: _total(F.transform(part, step_length))))
        kept = F.filter(F.flatten(F.zip_with(parts, before, placed)), lambda s: s["counted"] >= rule.least)
        return F.transform(kept, lambda s: F.struct(s["start"], s["stop"]))

    named = F.flatten(F.transform(F.array(steps), lambda all_steps: F.flatten(F.transform(F.array(_parts(all_steps)), spans))))
    return F.when(text.rlike(rule.pattern), named).otherwise(F.array().cast(SPANS))


def open_ledger(spark: SparkSession, path: str) -> str:
    """Create an empty ledger in the new folder ``path``."""
    spark.createDataFrame([], "blob string, rule string, version int").write.parquet(f"{path}/scans")
    spark.createDataFrame([], f"blob string, rule string, version int, spans {SPANS}").write.parquet(f"{path}/findings")
    return path


def blob_of(text: str = "text") -> Column:
    return F.sha2(F.coalesce(F.col(text), F.lit("")).cast("binary"), 256)


def scan_versions(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> None:
    """Scan the contents of ``versions`` (text; other columns are ignored) that the ledger lacks for some rule, and add them to it.

    Equal texts, however many, are scanned once; a null text counts as empty.
    """
    spark = versions.sparkSession
    pairs = [F.struct(F.lit(r.name).alias("rule"), F.lit(r.version).alias("version")) for r in rules]
    wanted = F.array(*pairs)
    done = spark.read.parquet(f"{ledger}/scans").filter(reduce(lambda a, b: a | b, ((F.col("rule") == r.name) & (F.col("version") == r.version) for r in rules)))
    done = done.groupBy("blob").agg(F.collect_set(F.struct("rule", "version")).alias("done"))
    blobs = versions.select(blob_of().alias("blob"), F.coalesce("text", F.lit("")).alias("text")).groupBy("blob").agg(F.any_value("text").alias("text"))
    if not done.isEmpty():
        blobs = blobs.join(done, "blob", "left").withColumn("todo", F.array_except(wanted, F.coalesce("done", F.array().cast("array<struct<rule:string,version:int>>"))))
    else:
        blobs = blobs.withColumn("todo", wanted)
    found = F.array(
        *(
            F.struct(F.lit(r.name).alias("rule"), F.lit(r.version).alias("version"), F.when(F.array_contains("todo", pair), match_spans(F.col("text"), r)).alias("spans"))
            for r, pair in zip(rules, pairs)
        )
    )
    path = scratch_path(spark, "secret-scan")
    blobs.select("blob", F.inline(found)).filter(F.col("spans").isNotNull()).write.parquet(path)
    new = spark.read.parquet(path)
    new.filter(F.size("spans") > 0).write.mode("append").parquet(f"{ledger}/findings")
    new.select("blob", "rule", "version").write.mode("append").parquet(f"{ledger}/scans")


def findings_by_blob(spark: SparkSession, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row for each blob with findings: ``spans``, an array of (start, kind number, stop, rule) in that order."""
    found = spark.read.parquet(f"{ledger}/findings")
    ranks = F.create_map(*(x for i, r in enumerate(rules) for x in (F.lit(f"{r.name}:{r.version}"), F.lit(i))))
    found = found.withColumn("rank", F.try_element_at(ranks, F.concat_ws(":", "rule", "version"))).filter(F.col("rank").isNotNull())
    spans = F.transform("spans", lambda s: F.struct(s["start"].alias("start"), F.col("rank").alias("rank"), s["stop"].alias("stop"), F.col("rule").alias("rule")))
    return found.groupBy("blob").agg(F.array_sort(F.flatten(F.collect_set(spans))).alias("spans"))


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with ``mark`` in place of its spans, which come by their start; spans that overlap share one mark.

    The spans of one part are cut from the stretch of text that they cover, so no
    search for a place starts at the beginning of a long text.
    """

    def cut(part: Column, reached: Column) -> Column:
        """The text from ``reached`` to the end of the part's last span."""
        end = F.greatest(reached, F.array_max(F.transform(part, lambda s: s["stop"])))
        start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

        def stretch(own: Column) -> Column:
            def step(acc: Column, s: Column) -> Column:
                kept = F.concat(acc["out"], F.substring(own, acc["at"] + 1, s["start"] - reached - acc["at"]), F.lit(mark))
                return F.struct(F.greatest(acc["at"], s["stop"] - reached).alias("at"), F.when(s["start"] - reached >= acc["at"], kept).otherwise(acc["out"]).alias("out"))

            return F.aggregate(part, start, step, lambda acc: acc["out"])

        return F.get(F.transform(F.array(F.substring(text, reached + 1, end - reached)), stretch), 0)

    def whole(parts: Column) -> Column:
        ends = F.transform(parts, lambda part: F.array_max(F.transform(part, lambda s: s["stop"])))
        reached = F.transform(ends, lambda _, i: F.coalesce(F.array_max(F.slice(ends, F.lit(1), i)), F.lit(0)))
        last = F.coalesce(F.array_max(ends), F.lit(0))
        return F.concat(F.array_join(F.zip_with(parts, reached, cut), ""), F.substring(text, last + 1, F.char_length(text)))

    return F.get(F.transform(F.array(_parts(spans)), whole), 0)


def redact_documents(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """All rows and columns of ``docs`` (text, others) with a mark in place of each secret in ``text``."""
    spark, columns = docs.sparkSession, docs.columns
    ledger = open_ledger(spark, scratch_path(spark, "secret-ledger"))
    scan_versions(docs, ledger, rules)
    found = findings_by_blob(spark, ledger, rules).toDF("_blob", "_spans")
    text = F.when(F.col("_spans").isNull(), F.col("text")).otherwise(redact(F.col("text"), F.col("_spans")))
    return docs.withColumn("_blob", blob_of()).join(found, "_blob", "left").withColumn("text", text).select(*columns)


def _count(spans: Column, rule: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["rule"] == rule))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the secrets in every document, by a new ledger."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    ledger = open_ledger(spark, scratch_path(spark, "secret-ledger"))
    scan_versions(docs, ledger)
    spans = F.coalesce("spans", F.array().cast("array<struct<start:int,rank:int,stop:int,rule:string>>"))
    listed = F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["rule"], s["start"], s["stop"])))
    return (
        docs.select("doc_id", blob_of().alias("blob"))
        .join(findings_by_blob(spark, ledger), "blob", "left")
        .select(
            "doc_id",
            *(_count(spans, r.name).cast("long").alias(f"n_{r.name}") for r in RULES),
            F.sha2(listed.cast("binary"), 256).alias("base_sha256"),
            listed.alias("spans"),
        )
    )
