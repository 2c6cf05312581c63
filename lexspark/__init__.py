"""Spark-native normalization and lookup of dictionary data.

The package turns word and character dictionary records (XML), a tag
vocabulary (DTD lines) and a radical map (JSON values) into relational
tables with reproducible document-order keys, checks their integrity,
exports them, and answers bulk lookups over them.  Every job is a lazy
DataFrame plan; nothing passes whole through the driver.
"""

__all__ = ["session", "schemas"]
