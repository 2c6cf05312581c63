"""Chat logs that were saved after every turn: keep the longest snapshot of each conversation and render it.

A hash of every turn prefix comes from hashes of single turns, each salted
with its place, combined by exclusive or.  A conversation whose hash is a
proper prefix hash of another one is an earlier snapshot of it and goes, as do
all but one of equal conversations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

TURN = ("<|im_start|>", "\n", "<|im_end|>\n")


def turn_prefixes(turns: DataFrame) -> DataFrame:
    """One row for each turn: conv_id, n (turns so far), two hashes of them, and ``last``.

    Turns come by ``turn``, then by content.  Rows repeated within a
    conversation count once.
    """
    content = [F.xxhash64(F.lit(seed), F.coalesce("role", F.lit("\x00")), F.coalesce("text", F.lit("\x00"))).alias(name) for seed, name in ((1, "a"), (2, "b"))]
    rows = turns.select("conv_id", "turn", *content).distinct()
    order = Window.partitionBy("conv_id").orderBy("turn", "a", "b")
    rows = rows.withColumn("n", F.row_number().over(order)).withColumn("last", F.lead("a").over(order).isNull())
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    return rows.select("conv_id", "n", *(F.bit_xor(F.xxhash64("n", x)).over(so_far).alias(x) for x in ("a", "b")), "last")


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """The conversations that no other one continues: conv_id, n_turns, and n_copies (equal ones, of which the smallest conv_id stays)."""
    prefixes = turn_prefixes(turns)
    key = ["n", "a", "b"]
    whole = prefixes.filter("last").groupBy(*key).agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_copies"))
    continued = prefixes.filter(~F.col("last")).select(*key).distinct()
    return whole.join(continued, key, "left_anti").select("conv_id", F.col("n").cast("long").alias("n_turns"), "n_copies")


def render(turns: Column) -> Column:
    """Text in chat markup for an array of (role, text)."""
    start, between, end = TURN
    plain = lambda c: F.regexp_replace(F.coalesce(c, F.lit("")), r"<\|im_(start|end)\|>", "")
    return F.array_join(F.transform(turns, lambda t: F.concat(F.lit(start), plain(t["role"]), F.lit(between), plain(t["text"]), F.lit(end))), "")


def format_conversations(turns: DataFrame) -> DataFrame:
    """Render the maximal conversations of ``turns`` (conv_id, turn, role, text; other columns are ignored): conv_id, n_turns, n_copies, text.

    Rows without a conv_id belong to no conversation and are left out.  A null
    role or text is rendered as empty.  Markup inside a text is removed.
    """
    turns = turns.select("conv_id", "turn", "role", "text").filter(F.col("conv_id").isNotNull())
    kept = maximal_conversations(turns)
    content = F.struct("turn", F.xxhash64(F.lit(1), F.coalesce("role", F.lit("\x00")), F.coalesce("text", F.lit("\x00"))).alias("a"), "role", "text")
    texts = turns.join(kept, "conv_id", "left_semi").groupBy("conv_id").agg(F.array_sort(F.collect_set(content)).alias("turns"))
    return texts.join(kept, "conv_id").select("conv_id", "n_turns", "n_copies", render(F.col("turns")).alias("text"))


def chat_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The maximal conversations of the log as training texts."""
    return format_conversations(spark.read.parquet(f"{folder}/conversations.parquet"))
