"""Tag vocabulary from the document type declaration of the word dictionary.

A comment line ``<!-- <X> ... entities -->`` opens section X; every later
``<!ENTITY name "description">`` line belongs to the open section and is
numbered from 1 within it, in line order.  The declaration is a fixed,
small document (a few hundred lines), so the line-order window below runs
over all of it at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_SECTION = r"^\s*<!--\s*<([^>]+)>.*\bentities\s*-->\s*$"
_ENTITY = r'^\s*<!ENTITY\s+(\S+)\s+"([^"]*)"\s*>\s*$'


def tag_catalog(tag_dtd: DataFrame) -> DataFrame:
    """``(line_no, line)`` rows -> ``(type, id, name, description)``, one row per declared entity."""
    lines = tag_dtd.select(
        "line_no",
        F.when(F.col("line").rlike(_SECTION), F.regexp_extract("line", _SECTION, 1)).alias("section"),
        F.when(F.col("line").rlike(_ENTITY), F.regexp_extract("line", _ENTITY, 1)).alias("name"),
        F.regexp_extract("line", _ENTITY, 2).alias("description"),
    )
    by_line = Window.orderBy("line_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    typed = lines.withColumns(
        {
            "type": F.last("section", ignorenulls=True).over(by_line),
            # Numbering restarts at every section comment, even if a kind is opened twice.
            "opened_at": F.last(F.when(F.col("section").isNotNull(), F.col("line_no")), ignorenulls=True).over(by_line),
        }
    )
    entities = typed.filter(F.col("name").isNotNull() & F.col("type").isNotNull())
    in_section = Window.partitionBy("opened_at").orderBy("line_no")
    return entities.select(
        "type",
        F.row_number().over(in_section).cast("int").alias("id"),
        "name",
        "description",
    )
