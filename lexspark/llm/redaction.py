"""Redaction of assigned secrets by one pattern, for texts that people will read.

Unlike ``secret_scan`` it keeps no ledger and names no places: a text is read
once, and each value assigned to a secret's name is replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

NAME = r"(?i:password|passwd|secret|token|api[_-]?key)"
SPACE, QUOTE, VALUE = r"[ \t\n\r]*+", r"['\"]?+", r"[^ \t\n\r'\"]"

# A value is a secret from 8 characters, if one of them is a digit.
SECRET = rf"({NAME}{QUOTE}{SPACE}[=:]{SPACE}{QUOTE})(?=[^ \t\n\r'\"0-9]*+[0-9]){VALUE}{{8,}}+"


def redact_assigned(docs: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """(doc_id, text, secrets) for each row of ``docs``: the text with ``mark`` for each secret, and their number.

    A null text stays null and has none.
    """
    literal = mark.replace("\\", "\\\\").replace("$", "\\$")
    return docs.select(
        "doc_id",
        F.regexp_replace("text", SECRET, f"$1{literal}").alias("text"),
        F.coalesce(F.regexp_count("text", F.lit(SECRET)), F.lit(0)).alias("secrets"),
    )


def redacted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with a mark in place of each assigned secret."""
    return redact_assigned(spark.read.parquet(f"{folder}/documents.parquet"))
