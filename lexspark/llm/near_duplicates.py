"""Near duplicates by MinHash with tensored banding.

A text is the set of its distinct shingles, runs of a few words.  Two collections of ``KEYS``
keys are made from ``KEY_HASHES`` minima each, and every pair of keys, one
from each collection, addresses a table: ``KEYS ** 2`` tables cost only
``2 * KEYS * KEY_HASHES`` minima.  Texts that share a bucket are compared on
their full sets.

Equal sets are one node from the start.  In small buckets all pairs are
compared.  In larger ones every member is compared with the bucket's pivots,
and what then still lies in different components is compared in blocks, so no
link is lost and no bucket is expanded into all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .components import connected_components
from .staging import partitions, staged, text_or_empty
from .words import Words, mix, range_hashes, slices

KEYS = 12
KEY_HASHES = 3
SIMILARITY_PERCENT = 80
SMALL_BUCKET = 8
SHINGLE_WORDS = 5
BLOCK_SETS = 2000

_MULTIPLIERS = np.random.default_rng(7).integers(0, 1 << 31, 2 * KEYS * KEY_HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct runs of ``size`` words of each text as sorted hashes, and the offset of each text in them.

    A text of fewer words has one run, the whole text.
    """
    found = Words(data, offsets)
    words, n = found.hashes(lower=True), np.diff(found.first)
    text = np.repeat(np.arange(len(n)), n)
    at, stop = np.arange(len(words)), found.first[text + 1]
    starts = np.flatnonzero((at + size <= stop) | (at == found.first[text]))
    shingles, text = range_hashes(words, starts, np.minimum(starts + size, stop[starts])), text[starts]
    order = np.argsort(shingles)
    order = order[np.argsort(text[order], kind="stable")]
    shingles, text = shingles[order], text[order]
    new = np.ones(len(shingles), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (text[1:] != text[:-1])
    shingles, text = shingles[new], text[new]
    return shingles, np.searchsorted(text, np.arange(len(n) + 1))


def _set_ids(shingles: np.ndarray, at: np.ndarray) -> np.ndarray:
    """A hash of each set."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(shingles), dtype=np.uint64)])
    return mix(sums[at[1:]] - sums[at[:-1]] + np.diff(at).astype(np.uint64)).astype(np.int64)


def _lists(values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1) * values.shape[1], pa.int32()), pa.array(values.ravel()))


def _signatures(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in slices(batch):
                shingles, at = shingle_sets(data, offsets, size)
                n = np.diff(at)
                some = np.flatnonzero(n)
                short = mix(shingles).astype(np.uint32)
                keys = np.zeros((len(n), 2 * KEYS), np.uint64)
                if len(some):
                    for k in range(2 * KEYS):
                        for h in range(KEY_HASHES):
                            least = np.minimum.reduceat(short * _MULTIPLIERS[k * KEY_HASHES + h], at[some])
                            keys[some, k] = mix(keys[some, k] + least + np.uint64(k + 1))
                keys = keys.astype(np.int64)
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(n), pa.array(_set_ids(shingles, at)), _lists(keys[:, :KEYS]), _lists(keys[:, KEYS:])], names=["doc_id", "n_shingles", "set_id", "left_keys", "right_keys"])

    return run


def _sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in slices(batch):
                shingles, at = shingle_sets(data, offsets, size)
                yield pa.RecordBatch.from_arrays([pa.array(_set_ids(shingles, at)), pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(shingles.astype(np.int64)))], names=["set_id", "shingles"])

    return run


def _buckets(nodes: DataFrame) -> DataFrame:
    """(bucket, set_id, n) for all buckets of two sets or more; n is the bucket's size."""
    keys = nodes.select("set_id", F.posexplode("left_keys").alias("i", "x"), "right_keys").select("set_id", "i", "x", F.posexplode("right_keys").alias("j", "y"))
    keys = keys.select(F.xxhash64("i", "x", "j", "y").alias("bucket"), "set_id")
    shared = keys.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    return keys.join(shared, "bucket")


def _candidates(buckets: DataFrame) -> DataFrame:
    """Pairs (a, b) to compare: all of small buckets, and each member of a larger one with its pivots.

    The main pivot is the member with the largest buckets in all tables: the
    more a set agrees with others, the nearer it is to their centre.
    """
    small = buckets.filter(F.col("n") <= SMALL_BUCKET).groupBy("bucket").agg(F.sort_array(F.collect_list("set_id")).alias("s"))
    pairs = F.flatten(F.transform("s", lambda a, i: F.transform(F.slice("s", i + 2, SMALL_BUCKET), lambda b: F.struct(a.alias("a"), b.alias("b")))))
    small = small.select(pairs.alias("pairs")).distinct().select(F.inline("pairs"))
    weight = buckets.groupBy("set_id").agg(F.sum("n").alias("weight"))
    large = buckets.filter(F.col("n") > SMALL_BUCKET)
    members = large.join(weight, "set_id")
    pivots = members.groupBy("bucket").agg(F.max(F.struct("weight", "set_id"))["set_id"].alias("p"), F.min(F.struct(F.xxhash64("set_id"), "set_id"))["set_id"].alias("q"))
    large = large.join(pivots, "bucket").select("set_id", F.explode(F.array("p", "q")).alias("p")).filter("set_id != p")
    return small.unionByName(large.select(F.least("set_id", "p").alias("a"), F.greatest("set_id", "p").alias("b"))).distinct()


def _alike(a: str = "x", b: str = "y"):
    both = F.size(F.array_intersect(a, b))
    return 100 * both >= SIMILARITY_PERCENT * (F.size(a) + F.size(b) - both)


def _compare(members: pa.Table, others: pa.Table) -> pa.Table:
    """All links between two blocks of sets."""
    ids, lists = members.column("set_id").to_numpy(), members.column("shingles").combine_chunks()
    a, b = [], []
    if len(ids):
        values, at = lists.flatten().to_numpy(), np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
        for own, shingles in zip(others.column("set_id").to_pylist(), others.column("others")):
            mine = np.sort(shingles.values.to_numpy())
            place = np.minimum(np.searchsorted(mine, values), len(mine) - 1)
            both = np.add.reduceat((mine[place] == values).astype(np.int64), at[:-1])
            alike = ids[(100 * both >= SIMILARITY_PERCENT * (np.diff(at) + len(mine) - both)) & (ids != own)]
            a += np.minimum(alike, own).tolist()
            b += np.maximum(alike, own).tolist()
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _late_links(buckets: DataFrame, roots: DataFrame, sets: DataFrame) -> DataFrame | None:
    """Links of sets that are still apart from the main component of a larger bucket.

    Such a set meets all members of that component's buckets.  Both sides are
    cut into blocks, and each pair of blocks is one task's work.
    """
    large = buckets.filter(F.col("n") > SMALL_BUCKET).join(roots.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    main = large.groupBy("bucket", "root").agg(F.count(F.lit(1)).alias("k")).groupBy("bucket").agg(F.max(F.struct("k", "root"))["root"].alias("region"))
    apart = staged(large.join(main, "bucket").filter("root != region").select("set_id", "region").distinct(), "apart")
    if apart.isEmpty():
        return None
    sizes = apart.groupBy("region").agg(F.ceil(F.count(F.lit(1)) / BLOCK_SETS).alias("blocks"))
    members = large.select("set_id", F.col("root").alias("region")).join(sizes, "region", "left_semi").unionByName(apart).distinct()
    sizes = staged(sizes.join(members.groupBy("region").agg(F.ceil(F.count(F.lit(1)) / BLOCK_SETS).alias("chunks")), "region"), "regions")
    number = lambda n: F.pmod(F.xxhash64("set_id"), F.col(n))
    members = members.join(sizes, "region").select("region", "set_id", number("chunks").alias("chunk"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"))
    others = apart.join(sizes, "region").select("region", "set_id", number("blocks").alias("block"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)).alias("chunk"))
    keys, again = ["region", "chunk", "block"], sets.toDF("set_id", "others")
    return members.join(sets, "set_id").groupBy(*keys).cogroup(others.join(again, "set_id").groupBy(*keys)).applyInArrow(_compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): doc_id, n_shingles, component_id, kept, n_links.

    Texts are linked if their sets of lower-cased runs of ``shingle_words``
    words share 80 % or more of their union.  component_id is the smallest doc_id that links lead to,
    and that row is kept.  n_links counts the links of the row's set with other
    sets that were compared.  Null and blank texts are linked with nothing.
    A null doc_id sorts after all others.
    """
    last = (1 << 63) - 1
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(last)).alias("doc_id"), text_or_empty())
    rows = staged(docs.mapInArrow(_signatures(shingle_words), "doc_id long, n_shingles long, set_id long, left_keys array<long>, right_keys array<long>"), "signatures")
    some = rows.filter("n_shingles > 0")
    nodes = some.groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.any_value("left_keys").alias("left_keys"), F.any_value("right_keys").alias("right_keys"))
    # Each node makes KEYS ** 2 rows next: deal the nodes out evenly first.
    nodes = nodes.repartition(partitions(docs), "set_id")
    buckets = staged(_buckets(nodes), "buckets")
    pairs = staged(_candidates(buckets), "pairs")
    wanted = buckets.select("set_id").distinct()
    texts = docs.join(nodes.select("set_id", "doc_id").join(wanted, "set_id", "left_semi").select("doc_id").distinct(), "doc_id", "left_semi")
    sets = staged(texts.mapInArrow(_sets(shingle_words), "set_id long, shingles array<long>").join(wanted, "set_id", "left_semi").dropDuplicates(["set_id"]), "sets")
    x, y = sets.toDF("a", "x"), sets.toDF("b", "y")
    links = staged(pairs.join(x, "a").join(y, "b").filter(_alike()).select("a", "b"), "near-links")
    roots = connected_components(links)
    late = _late_links(buckets, roots, sets)
    if late is not None:
        links = staged(links.unionByName(late).distinct(), "near-links")
        roots = connected_components(links)
    return _resolve(rows, links, roots)


def _resolve(rows: DataFrame, links: DataFrame, roots: DataFrame) -> DataFrame:
    last = (1 << 63) - 1
    degree = links.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count(F.lit(1)).alias("n_links"))
    placed = rows.select("doc_id", "n_shingles", "set_id").join(roots.join(degree, "node").withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    least = placed.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    own = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    result = placed.join(least, "root").withColumn("component_id", own)
    return result.select(
        F.nullif("doc_id", F.lit(last)).alias("doc_id"), "n_shingles", F.nullif("component_id", F.lit(last)).alias("component_id"), (F.col("doc_id") == F.col("component_id")).alias("kept"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates, by word pairs, that every document belongs to."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), shingle_words=2)


def keep_one_of_each(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The rows of ``docs`` without those that are near duplicates of a kept row.

    Texts without words all stay, and so do rows that share a kept doc_id.
    """
    found = near_duplicates(docs, shingle_words).filter("kept").select("doc_id").distinct()
    return docs.join(found, docs["doc_id"].eqNullSafe(found["doc_id"]), "left_semi")
