"""Declarative registry of the normalized tables.

One entry per table: its columns and types in schema order, its primary
key, its foreign keys and its column domains.  Loading, integrity checks,
cascading deletes, write order and exports are all driven from here, so a
table is described exactly once.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import StructType

WORDS = "expression"
CHARACTERS = "kanji"

# The six tag kinds of the word dictionary that become tag tables.
TAG_KINDS = ("pos", "misc", "dial", "field", "ke_inf", "re_inf")
# Tag kinds attached to senses (and inherited), and those attached to elements.
SENSE_TAG_KINDS = ("pos", "misc", "dial", "field")
ELEMENT_TAG_KINDS = ("ke_inf", "re_inf")


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str = "id"


@dataclass(frozen=True)
class Rule:
    """A column domain rule: ``not_null``, ``length`` (min, max code points) or ``range``."""

    column: str
    rule: str
    low: int | None = None
    high: int | None = None


@dataclass(frozen=True)
class Table:
    schema_name: str
    name: str
    ddl: str
    key: tuple[str, ...]
    foreign_keys: tuple[ForeignKey, ...] = ()
    rules: tuple[Rule, ...] = ()
    extra_unique: tuple[tuple[str, ...], ...] = field(default=())

    @property
    def struct(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.struct.fields]


SMALLINT = (-32768, 32767)


def _tag_table(kind: str) -> Table:
    return Table(
        WORDS,
        kind,
        "id INT, name STRING, description STRING",
        ("id",),
        rules=(Rule("name", "length", 0, 100),),
    )


def _bridge(kind: str) -> Table:
    return Table(
        WORDS,
        f"sense_{kind}",
        f"id_sense BIGINT, id_{kind} INT",
        ("id_sense", f"id_{kind}"),
        (ForeignKey("id_sense", "sense"), ForeignKey(f"id_{kind}", kind)),
    )


def _reference(name: str) -> Table:
    return Table(
        WORDS,
        name,
        "id BIGINT, id_sense BIGINT, keb STRING, reb STRING, sense_number INT",
        ("id",),
        (ForeignKey("id_sense", "sense"),),
    )


WORD_TABLES: dict[str, Table] = {
    t.name: t
    for t in [
        Table(
            WORDS,
            "lang",
            "id INT, code STRING",
            ("id",),
            rules=(Rule("code", "not_null"), Rule("code", "length", 3, 3)),
            extra_unique=(("code",),),
        ),
        Table(WORDS, "entry", "id BIGINT", ("id",)),
        Table(
            WORDS,
            "k_ele",
            "id BIGINT, id_entry BIGINT, id_pri BIGINT, keb STRING",
            ("id",),
            (ForeignKey("id_entry", "entry"), ForeignKey("id_pri", "pri")),
            (Rule("keb", "length", 0, 255),),
        ),
        Table(
            WORDS,
            "r_ele",
            "id BIGINT, id_entry BIGINT, id_pri BIGINT, reb STRING",
            ("id",),
            (ForeignKey("id_entry", "entry"), ForeignKey("id_pri", "pri")),
            (Rule("reb", "length", 0, 255),),
        ),
        Table(
            WORDS,
            "r_ele_k_ele",
            "id_r_ele BIGINT, id_k_ele BIGINT",
            ("id_r_ele", "id_k_ele"),
            (ForeignKey("id_r_ele", "r_ele"), ForeignKey("id_k_ele", "k_ele")),
        ),
        Table(
            WORDS,
            "pri",
            "id BIGINT, id_entry BIGINT, news INT, ichi INT, spec INT, gai INT, nf INT",
            ("id",),
            (ForeignKey("id_entry", "entry"),),
        ),
        Table(WORDS, "sense", "id BIGINT, id_entry BIGINT", ("id",), (ForeignKey("id_entry", "entry"),)),
        Table(
            WORDS,
            "gloss",
            "id BIGINT, id_sense BIGINT, id_lang INT, content STRING",
            ("id",),
            (ForeignKey("id_sense", "sense"), ForeignKey("id_lang", "lang")),
        ),
        *[_tag_table(k) for k in TAG_KINDS],
        *[_bridge(k) for k in SENSE_TAG_KINDS],
        Table(
            WORDS,
            "k_ele_ke_inf",
            "id_k_ele BIGINT, id_ke_inf INT",
            ("id_k_ele", "id_ke_inf"),
            (ForeignKey("id_k_ele", "k_ele"), ForeignKey("id_ke_inf", "ke_inf")),
        ),
        Table(
            WORDS,
            "r_ele_re_inf",
            "id_r_ele BIGINT, id_re_inf INT",
            ("id_r_ele", "id_re_inf"),
            (ForeignKey("id_r_ele", "r_ele"), ForeignKey("id_re_inf", "re_inf")),
        ),
        _reference("sense_xref"),
        _reference("sense_ant"),
    ]
}

# Output order of the word job: the order in which the tables are listed.
WORD_TABLE_ORDER = (
    "lang", "entry", "k_ele", "r_ele", "r_ele_k_ele", "pri", "sense", "gloss",
    "pos", "misc", "dial", "field", "ke_inf", "re_inf",
    "sense_pos", "sense_misc", "sense_dial", "sense_field",
    "k_ele_ke_inf", "r_ele_re_inf", "sense_xref", "sense_ant",
)

_ONE_CP = (1, 1)

CHARACTER_TABLES: dict[str, Table] = {
    t.name: t
    for t in [
        Table(
            CHARACTERS,
            "lang",
            "id INT, code STRING",
            ("id",),
            rules=(Rule("code", "not_null"), Rule("code", "length", 2, 2)),
            extra_unique=(("code",),),
        ),
        Table(
            CHARACTERS,
            "character",
            "id STRING, stroke_count INT, freq INT, jlpt INT",
            ("id",),
            rules=(
                Rule("id", "length", *_ONE_CP),
                Rule("stroke_count", "range", *SMALLINT),
                Rule("freq", "range", *SMALLINT),
                Rule("jlpt", "range", *SMALLINT),
                Rule("jlpt", "range", 1, 5),
            ),
        ),
        Table(
            CHARACTERS,
            "radical",
            "id STRING, stroke_count INT",
            ("id",),
            (ForeignKey("id", "character"),),
            (Rule("id", "length", *_ONE_CP), Rule("stroke_count", "range", *SMALLINT)),
        ),
        Table(
            CHARACTERS,
            "character_radical",
            "id_character STRING, id_radical STRING",
            ("id_character", "id_radical"),
            (ForeignKey("id_character", "character"), ForeignKey("id_radical", "radical")),
            (Rule("id_character", "length", *_ONE_CP), Rule("id_radical", "length", *_ONE_CP)),
        ),
        Table(
            CHARACTERS,
            "on_yomi",
            "id BIGINT, id_character STRING, reading STRING",
            ("id",),
            (ForeignKey("id_character", "character"),),
            (Rule("id_character", "length", *_ONE_CP), Rule("reading", "not_null"), Rule("reading", "length", 0, 50)),
        ),
        Table(
            CHARACTERS,
            "kun_yomi",
            "id BIGINT, id_character STRING, reading STRING",
            ("id",),
            (ForeignKey("id_character", "character"),),
            (Rule("id_character", "length", *_ONE_CP), Rule("reading", "not_null"), Rule("reading", "length", 0, 50)),
        ),
        Table(
            CHARACTERS,
            "meaning",
            "id BIGINT, id_character STRING, id_lang INT, content STRING",
            ("id",),
            (ForeignKey("id_character", "character"), ForeignKey("id_lang", "lang")),
            (Rule("id_character", "length", *_ONE_CP), Rule("content", "not_null"), Rule("id_lang", "not_null")),
        ),
    ]
}

CHARACTER_TABLE_ORDER = ("lang", "character", "radical", "character_radical", "on_yomi", "kun_yomi", "meaning")

# The column by which each large word table is joined most: the entry's tables by entry, the sense's by sense.
JOIN_KEYS = {
    **{"entry": "id", "k_ele": "id_entry", "r_ele": "id_entry", "pri": "id_entry", "sense": "id", "r_ele_k_ele": "id_r_ele"},
    **{name: "id_sense" for name in ("gloss", "sense_pos", "sense_misc", "sense_dial", "sense_field", "sense_xref", "sense_ant")},
}

# Tables whose ``id`` the normalize jobs generate as a gap-free sequence 1, 2, 3 ...
DENSE_ID_TABLES = {
    WORDS: ("k_ele", "r_ele", "pri", "sense", "gloss", "sense_xref", "sense_ant"),
    CHARACTERS: ("on_yomi", "kun_yomi", "meaning"),
}


def tables_of(schema_name: str) -> dict[str, Table]:
    return WORD_TABLES if schema_name == WORDS else CHARACTER_TABLES


def table_order(schema_name: str) -> tuple[str, ...]:
    return WORD_TABLE_ORDER if schema_name == WORDS else CHARACTER_TABLE_ORDER


def load_order(schema_name: str) -> list[str]:
    """Tables ordered so that every table comes after the tables it references."""
    tables = tables_of(schema_name)
    done: list[str] = []
    pending = list(table_order(schema_name))
    while pending:
        for name in pending:
            parents = {fk.parent for fk in tables[name].foreign_keys} - {name}
            if parents <= set(done):
                done.append(name)
                pending.remove(name)
                break
        else:
            raise ValueError(f"foreign-key cycle among {pending}")
    return done
