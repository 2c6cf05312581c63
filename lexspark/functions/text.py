"""Scalar transforms over text columns, all evaluated inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# KATAKANA MIDDLE DOT, the separator inside cross references.
REFERENCE_SEPARATOR = "・"

# Leading or trailing white space in the Unicode sense (includes U+3000 and newlines).
_EDGE_SPACE = r"(?U)^\s+|\s+\z"
_ASCII_DIGITS = r"\A[0-9]+\z"
_WIDE_DIGITS = r"\A[０-９]+\z"


def trim_space(c: Column) -> Column:
    """Trim Unicode white space at both ends (``trim`` alone keeps U+3000 and newlines)."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def tag_name(c: Column) -> Column:
    """``' &abc; '`` -> ``'abc'``: trim, then drop the first and last character."""
    t = trim_space(c)
    return F.substring(t, F.lit(2), F.greatest(F.length(t) - 2, F.lit(0)))


def split_reference(c: Column) -> Column:
    """Split a reference ``keb[・reb][・n]`` into ``struct(keb, reb, sense_number)``.

    Part 1 is always the spelling.  With two parts the second is a sense
    number if it is ASCII digits, nothing if it is full-width digits, and
    otherwise a reading.  With three parts they are spelling, reading and
    number (if ASCII digits).  Four or more parts set only the spelling.
    """
    parts = F.split(trim_space(c), REFERENCE_SEPARATOR, -1)
    n = F.size(parts)
    p2 = F.get(parts, 1)
    p3 = F.get(parts, 2)
    p2_num = p2.rlike(_ASCII_DIGITS)
    p2_wide = p2.rlike(_WIDE_DIGITS)
    reb = (
        F.when((n == 2) & ~p2_num & ~p2_wide, p2)
        .when(n == 3, p2)
    )
    number = (
        F.when((n == 2) & p2_num, p2.try_cast("int"))
        .when((n == 3) & p3.rlike(_ASCII_DIGITS), p3.try_cast("int"))
    )
    return F.struct(F.get(parts, 0).alias("keb"), reb.alias("reb"), number.cast("int").alias("sense_number"))


def headword_label(keb: Column, reb: Column) -> Column:
    """``keb:reb``, or ``reb`` alone when there is no spelling."""
    return F.when(keb.isNull(), reb).otherwise(F.concat(keb, F.lit(":"), reb))


def reference_label(keb: Column, reb: Column) -> Column:
    """``keb:reb`` (missing keb as empty) when a reading is set, else ``keb``; the number is not shown."""
    return F.when(reb.isNotNull(), F.concat(F.coalesce(keb, F.lit("")), F.lit(":"), reb)).otherwise(keb)


def written_reference(c: Column) -> Column:
    """The label of a reference as it stands in a record."""
    ref = split_reference(c)
    return reference_label(ref["keb"], ref["reb"])


def code_points(c: Column) -> Column:
    """The code points of a string as an array of one-character strings."""
    return F.split(c, "", -1)


def sql_literal(c: Column, is_text: bool) -> Column:
    """Render a value as SQL: quoted text with apostrophes doubled, bare numbers, ``NULL``."""
    if is_text:
        rendered = F.concat(F.lit("'"), F.replace(c, F.lit("'"), F.lit("''")), F.lit("'"))
    else:
        rendered = c.cast("string")
    return F.coalesce(rendered, F.lit("NULL"))
