"""Broadcast only behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension tables up to this many rows are shipped to every task.
MAX_BROADCAST_ROWS = 1_000_000


def small_dimension(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast if it has at most ``max_rows`` rows; otherwise leave the join to the planner.

    Counting runs a job over ``df``; use this for dimension tables whose
    size does not grow with the fact data (tag vocabularies, radical lists).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
