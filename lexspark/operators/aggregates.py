"""Concatenating aggregates: comma-joined value lists per group, in ascending binary order.

All three are ordinary Spark aggregates (``collect_set`` / ``collect_list``
with map-side partial aggregation), followed by a sort of each group's
values.  A group without any non-NULL value yields NULL, not "".
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEPARATOR = ","


def joined(values: Column, separator: str = SEPARATOR) -> Column:
    """An array column as one sorted string, NULL when it holds no non-NULL value."""
    present = F.array_sort(F.filter(values, lambda v: v.isNotNull()))
    return F.when(F.size(present) > 0, F.array_join(present, separator))


def distinct_joined(values: Column, separator: str = SEPARATOR) -> Column:
    """As ``joined`` over the distinct values of the array."""
    return joined(F.array_distinct(values), separator)


def concat_distinct_agg(c: Column, separator: str = SEPARATOR) -> Column:
    """Aggregate expression: distinct non-NULL values of ``c`` joined in ascending order."""
    return joined(F.collect_set(c), separator)


def concat_all_agg(c: Column, separator: str = SEPARATOR) -> Column:
    """Aggregate expression: all non-NULL values of ``c``, duplicates kept, joined in ascending order."""
    return joined(F.collect_list(c), separator)


def concat_filtered_agg(c: Column, predicate: Column, separator: str = SEPARATOR) -> Column:
    """Aggregate expression: distinct values of ``c`` on rows passing ``predicate``; groups stay, with NULL."""
    return concat_distinct_agg(F.when(predicate, c), separator)


def concat_distinct(df: DataFrame, keys: list[str], columns: list[str], separator: str = SEPARATOR) -> DataFrame:
    """One row per group of ``keys`` with one joined string of distinct values per column."""
    return df.groupBy(*keys).agg(*[concat_distinct_agg(F.col(c), separator).alias(c) for c in columns])


def concat_all(df: DataFrame, keys: list[str], column: str, separator: str = SEPARATOR) -> DataFrame:
    """One row per group of ``keys`` with all values of ``column`` joined, duplicates kept."""
    return df.groupBy(*keys).agg(concat_all_agg(F.col(column), separator).alias(column))
