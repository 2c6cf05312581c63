"""Small helpers shared by the tests."""

from __future__ import annotations

from collections import Counter


def rows(df, cols=None) -> list[tuple]:
    cols = cols or df.columns
    return sorted((tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.select(*cols).collect()), key=repr)


def bag(df, cols=None) -> Counter:
    return Counter(rows(df, cols))
