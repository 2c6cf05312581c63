"""Dense, gap-free ids in document order without a single-partition sort.

Every normalized table numbers its rows 1, 2, 3 ... in document order:
by record order, then by position inside the record.  Because all items
of a table come from records, an item's id is

    (items of that table in all earlier records) + (its rank in its record)

so it is enough to know, for every record, the running count of each kind
of item before it (its *base*).  Bases are computed with one shuffle of
the records into contiguous order-key ranges (buckets):

1. per record, count its items of every kind (narrow);
2. deal the buckets out over the partitions;
3. per bucket, total the counts (no extra shuffle: the data is already
   clustered by bucket); a running sum over the bucket totals, a table
   whose size is fixed by the bucket plan, gives each bucket's offset;
4. a window partitioned by bucket and ordered by record adds the running
   count inside the bucket.

The result depends only on key values, never on how the input was split,
so reruns and recomputed partitions give the same ids.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import scratch_path

BUCKET = "_bucket"
# Bucket offsets are broadcast when the plan has at most this many buckets
# (one row of a few longs each); larger plans join by shuffle.
BROADCAST_BUCKETS = 200_000
# Upper bound on the number of shuffle partitions that hold the buckets.
MAX_PARTITIONS = 100_000


@dataclass(frozen=True)
class BucketPlan:
    """Split of an integer order key into ``buckets`` contiguous ranges of ``width`` keys."""

    low: int
    width: int
    buckets: int

    def bucket(self, key: str) -> Column:
        return F.expr(f"CAST((`{key}` - {self.low}) DIV {self.width} AS INT)")

    @property
    def partitions(self) -> int:
        """Shuffle partitions for the bucketed rows: one per bucket, capped.

        The number is fixed by the plan rather than left to adaptive
        coalescing, so expensive per-row work placed after the shuffle
        (XML parsing) is spread over as many tasks as there are buckets.
        """
        return max(1, min(self.buckets, MAX_PARTITIONS))


def cluster_by_bucket(df: DataFrame, key: str, plan: BucketPlan) -> DataFrame:
    """Add the bucket column of ``key`` and deal the buckets out over the partitions in turn (one shuffle).

    Hashing them instead would leave some partitions empty and put several buckets into others.
    """
    return df.withColumn(BUCKET, plan.bucket(key)).repartitionById(plan.partitions, F.col(BUCKET))


def plan_buckets(
    df: DataFrame,
    key: str,
    rows_per_bucket: int = 20_000,
    min_buckets: int | None = None,
    max_buckets: int = 1 << 20,
) -> BucketPlan:
    """Choose a bucket plan from the key's range and row count (one small aggregate job)."""
    stats = df.agg(F.min(key).alias("lo"), F.max(key).alias("hi"), F.count(key).alias("n")).first()
    lo, hi, n = stats["lo"], stats["hi"], stats["n"]
    if n == 0 or lo is None:
        return BucketPlan(0, 1, 1)
    if min_buckets is None:
        # A bucket for each core, or as many rounds of them as keep a bucket near ``rows_per_bucket`` rows.
        cores = df.sparkSession.sparkContext.defaultParallelism
        min_buckets = cores * math.ceil(n / rows_per_bucket / cores)
    span = hi - lo + 1
    buckets = max(min_buckets, math.ceil(n / rows_per_bucket))
    buckets = max(1, min(buckets, max_buckets, span))
    width = math.ceil(span / buckets)
    return BucketPlan(lo, width, math.ceil(span / width))


def add_bases(
    df: DataFrame, key: str, counts: dict[str, Column], plan: BucketPlan, clustered: bool = False
) -> DataFrame:
    """Add ``base_<name>`` = number of ``<name>`` items in all rows before this one by ``key``.

    ``counts`` maps a name to a per-row item count.  ``key`` must be unique.
    The output is partitioned by the bucket column ``_bucket``, which
    later per-record windows can reuse without another shuffle.  With
    ``clustered=True`` the input already went through ``cluster_by_bucket``
    (for example before an expensive parse) and is not shuffled again.
    """
    names = list(counts)
    rows = df.withColumns({f"_n_{k}": counts[k].cast("long") for k in names})
    if not clustered:
        rows = cluster_by_bucket(rows, key, plan)
    totals = rows.groupBy(BUCKET).agg(*[F.sum(f"_n_{k}").alias(f"_t_{k}") for k in names])
    before_bucket = Window.orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        BUCKET, *[F.coalesce(F.sum(f"_t_{k}").over(before_bucket), F.lit(0)).alias(f"_o_{k}") for k in names]
    )
    if plan.buckets <= BROADCAST_BUCKETS:
        offsets = F.broadcast(offsets)
    before_row = Window.partitionBy(BUCKET).orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    out = rows.join(offsets, BUCKET).withColumns(
        {f"base_{k}": F.col(f"_o_{k}") + F.coalesce(F.sum(f"_n_{k}").over(before_row), F.lit(0)) for k in names}
    )
    return out.drop(*[f"_n_{k}" for k in names], *[f"_o_{k}" for k in names])


def stage_bases(df: DataFrame, key: str, counts: dict[str, Column], plan: BucketPlan, path: str) -> DataFrame:
    """Like ``add_bases`` for rows clustered by ``cluster_by_bucket``, computing each row of ``df`` only once.

    The rows are written under ``path`` with their running counts inside the
    bucket.  Bucket offsets come from the written counts and are added when
    the rows are read, so an expensive ``df`` (a parse) isn't evaluated again.
    """
    before_row = Window.partitionBy(BUCKET).orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    rows = df.withColumns({f"_n_{k}": c.cast("long") for k, c in counts.items()})
    rows = rows.withColumns({f"base_{k}": F.coalesce(F.sum(f"_n_{k}").over(before_row), F.lit(0)) for k in counts})
    rows.write.parquet(f"{path}/rows")
    staged = df.sparkSession.read.parquet(f"{path}/rows")
    totals = staged.groupBy(BUCKET).agg(*[F.sum(f"_n_{k}").alias(f"_t_{k}") for k in counts])
    before_bucket = Window.orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    totals.select(
        BUCKET, *[F.coalesce(F.sum(f"_t_{k}").over(before_bucket), F.lit(0)).alias(f"_o_{k}") for k in counts]
    ).write.parquet(f"{path}/offsets")
    offsets = df.sparkSession.read.parquet(f"{path}/offsets")
    if plan.buckets <= BROADCAST_BUCKETS:
        offsets = F.broadcast(offsets)
    out = staged.join(offsets, BUCKET).withColumns({f"base_{k}": F.col(f"base_{k}") + F.col(f"_o_{k}") for k in counts})
    return out.drop(BUCKET, *[f"_n_{k}" for k in counts], *[f"_o_{k}" for k in counts])


def dense_ids(df: DataFrame, order: list[str], plan: BucketPlan, id_col: str = "id") -> DataFrame:
    """Number the rows of ``df`` 1, 2, 3 ... in ``order``; ``order[0]`` is the bucketed integer key.

    For tables whose rows are not produced per record: rows are ranked inside
    their bucket and offset by the running total of earlier buckets.
    """
    key = order[0]
    rows = cluster_by_bucket(df, key, plan)
    totals = rows.groupBy(BUCKET).agg(F.count(F.lit(1)).alias("_t"))
    offsets = totals.select(
        BUCKET, F.coalesce(F.sum("_t").over(Window.orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_o")
    )
    if plan.buckets <= BROADCAST_BUCKETS:
        offsets = F.broadcast(offsets)
    in_bucket = Window.partitionBy(BUCKET).orderBy(*order)
    return (
        rows.join(offsets, BUCKET)
        .withColumn(id_col, F.col("_o") + F.row_number().over(in_bucket))
        .drop("_o", BUCKET)
    )


def positions(df: DataFrame, group: str, order: list[Column], name: str = "position") -> DataFrame:
    """Number the rows of each group 1, 2, 3 ... in ``order``, which must leave no ties.

    The rows are dealt out by range over group and order, so a very large group
    is numbered by several tasks.  They are written down once, because the
    ranges come from a sample.
    """
    path = scratch_path(df.sparkSession, "positions")
    df.repartitionByRange(F.asc(group), *order).withColumn("_part", F.spark_partition_id()).write.parquet(path)
    rows = df.sparkSession.read.parquet(path)
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy(group, "_part").agg(F.count(F.lit(1)).alias("_n"))
    # Only groups that span tasks have anything before a part.
    before = sizes.withColumn("_before", F.sum("_n").over(earlier)).filter("_before IS NOT NULL").drop("_n")
    rank = F.row_number().over(Window.partitionBy(group, "_part").orderBy(*order))
    numbered = rows.withColumn(name, rank).join(before, [group, "_part"], "left")
    return numbered.withColumn(name, F.col(name) + F.coalesce("_before", F.lit(0))).drop("_part", "_before")
