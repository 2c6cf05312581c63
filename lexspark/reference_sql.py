"""Reference SQL statements for queries whose result the raw tables state directly.

Each statement is a ``.sql`` file beside the code of its query and reads
the raw tables under their own names (``word_xml``, ``tag_dtd``,
``char_xml``, ``radical_map``).  They are written for DuckDB and serve as
independent checks of the Spark jobs on small data; they are not used by
the jobs.
"""

from __future__ import annotations

from importlib import resources

# Query name -> (package, file) of its reference statement.
REFERENCE_FILES = {
    "tag_catalog": ("lexspark.sources", "tag_catalog.sql"),
    "scan_word_entries": ("lexspark.plans", "scan_word_entries.sql"),
    "word_entries": ("lexspark.plans", "word_entries.sql"),
    "duplicate_entry_records": ("lexspark.plans", "duplicate_entry_records.sql"),
    "scan_characters": ("lexspark.plans", "scan_characters.sql"),
    "character_attributes": ("lexspark.plans", "character_attributes.sql"),
    "seed_characters": ("lexspark.plans", "seed_characters.sql"),
    "radical_dimension": ("lexspark.plans", "radical_dimension.sql"),
    "list_radicals": ("lexspark.plans", "list_radicals.sql"),
}


def reference_sql(name: str) -> str:
    package, file = REFERENCE_FILES[name]
    return resources.files(package).joinpath(file).read_text(encoding="utf-8")


def all_reference_sql() -> dict[str, str]:
    return {name: reference_sql(name) for name in REFERENCE_FILES}
