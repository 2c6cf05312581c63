"""Joins that stay balanced when a few keys carry a large share of the rows.

A request feed can hold one search term in a tenth (or a third) of its
rows.  In a shuffle join every row of that key lands in one task.  Here
the frequent keys are found from a sample of the large side; their rows
are joined against a broadcast of the matching rows of the other side
(at most one row per key there, by contract of the callers), and only
the remaining keys go through the shuffle join.  The sample only chooses
the route; every row of both sides is joined exactly once, so results do
not depend on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import scratch_path

# A key is frequent when it holds at least this share of the sampled rows.
HOT_SHARE = 0.001
# Bound on the number of frequent keys routed around the shuffle; by the
# share above at most 1 / HOT_SHARE keys can qualify anyway.
MAX_HOT_KEYS = 1000


def frequent_keys(
    df: DataFrame, keys: list[str], sample_fraction: float = 0.01, share: float = HOT_SHARE, seed: int = 17
) -> DataFrame:
    """Distinct key values holding at least ``share`` of a sample of ``df`` (NULL keys excluded).

    Runs one job to size the sample (a single number comes back); the key
    list itself stays a DataFrame of at most ``MAX_HOT_KEYS`` rows.
    """
    sample = df.select(*keys).sample(fraction=sample_fraction, seed=seed).dropna()
    threshold = max(2, int(sample.count() * share))
    return (
        sample.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") >= threshold)
        .orderBy(F.col("_n").desc())
        .limit(MAX_HOT_KEYS)
        .select(*keys)
    )


def skew_aware_join(big: DataFrame, unique_side: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    """``big.join(unique_side, keys, how)`` with the frequent keys of ``big`` joined by broadcast.

    ``unique_side`` must hold at most one row per key value, so that its
    rows for the (bounded) frequent keys form a bounded broadcast.  ``how``
    is ``inner`` or ``left``.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"unsupported join type {how!r}")
    # All three joins must agree on the list, so it is written down rather than sampled again.
    path = scratch_path(big.sparkSession, "frequent-keys")
    frequent_keys(big, keys).write.parquet(path)
    hot = F.broadcast(big.sparkSession.read.parquet(path))
    hot_rows = big.join(hot, keys, "left_semi")
    cold_rows = big.join(hot, keys, "left_anti")
    hot_side = F.broadcast(unique_side.join(hot, keys, "left_semi"))
    return hot_rows.join(hot_side, keys, how).unionByName(cold_rows.join(unique_side, keys, how))
