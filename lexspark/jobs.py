"""Ready-to-run jobs over a folder of raw input tables.

Each function takes a SparkSession and the folder that holds the raw
Parquet tables (``word_xml``, ``word_updates``, ``tag_dtd``, ``char_xml``, ``radical_map``,
``lookup_requests``) and returns a DataFrame.  Jobs that write files put
them in new folders under the session's shared checkpoint folder
(``spark.checkpoint.dir``) unless an output folder is given.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .operators import integrity
from .plans import deliveries, diagnostics, exports, guidance, lookup_index as stored_index, lookups, pipeline, refresh, release, search
from .plans.characters import CharacterDictionary, radical_map_rows as _radical_map_rows
from .plans.words import WordDictionary
from .schemas import (
    CHARACTER_TABLE_ORDER,
    CHARACTER_TABLES,
    CHARACTERS,
    DENSE_ID_TABLES,
    JOIN_KEYS,
    WORD_TABLE_ORDER,
    WORD_TABLES,
    WORDS,
    load_order,
)
from .session import scratch_path
from .sources.character_files import read_character_document, read_radical_object
from .sources.dtd import tag_catalog as _tag_catalog
from .sources.tables import read_raw
from .streaming import requests as stream_requests

DEFAULT_WORD_LANGS = "eng"
DEFAULT_CHARACTER_LANGS = "en"


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def words(spark: SparkSession, folder: str, langs: str = DEFAULT_WORD_LANGS, stage: bool = False) -> WordDictionary:
    wd = WordDictionary(read_raw(spark, folder, "word_xml"), read_raw(spark, folder, "tag_dtd"), langs)
    return wd.materialize() if stage else wd


def characters(spark: SparkSession, folder: str, langs: str = DEFAULT_CHARACTER_LANGS, stage: bool = False) -> CharacterDictionary:
    cd = CharacterDictionary(read_raw(spark, folder, "char_xml"), read_raw(spark, folder, "radical_map"), langs)
    return cd.materialize() if stage else cd


def _requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_raw(spark, folder, "lookup_requests")


# ---------------------------------------------------------------------- word tables
def scan_word_entries(spark: SparkSession, folder: str) -> DataFrame:
    return diagnostics.scan_word_entries(read_raw(spark, folder, "word_xml"))


def tag_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return _tag_catalog(read_raw(spark, folder, "tag_dtd"))


def word_entries(spark: SparkSession, folder: str) -> DataFrame:
    return words(spark, folder).table("entry")


def word_spellings(spark: SparkSession, folder: str) -> DataFrame:
    return words(spark, folder).table("k_ele")


def word_readings(spark: SparkSession, folder: str) -> DataFrame:
    return words(spark, folder).table("r_ele")


def priority_ranks(spark: SparkSession, folder: str) -> DataFrame:
    return words(spark, folder).table("pri")


def word_senses(spark: SparkSession, folder: str, langs: str = DEFAULT_WORD_LANGS) -> DataFrame:
    return words(spark, folder, langs).table("sense")


def word_glosses(spark: SparkSession, folder: str, langs: str = DEFAULT_WORD_LANGS) -> DataFrame:
    return words(spark, folder, langs).table("gloss")


def reading_restrictions(spark: SparkSession, folder: str) -> DataFrame:
    return words(spark, folder).reading_restrictions()


def reading_spelling_links(spark: SparkSession, folder: str) -> DataFrame:
    return words(spark, folder).table("r_ele_k_ele")


def sense_tag_bridges(spark: SparkSession, folder: str, langs: str = DEFAULT_WORD_LANGS) -> DataFrame:
    return words(spark, folder, langs).sense_tag_bridges()


def element_info_bridges(spark: SparkSession, folder: str) -> DataFrame:
    return words(spark, folder).element_info_bridges()


def sense_cross_references(spark: SparkSession, folder: str, langs: str = DEFAULT_WORD_LANGS) -> DataFrame:
    return words(spark, folder, langs).table("sense_xref")


def sense_antonyms(spark: SparkSession, folder: str, langs: str = DEFAULT_WORD_LANGS) -> DataFrame:
    return words(spark, folder, langs).table("sense_ant")


def normalize_words(spark: SparkSession, folder: str, langs: str = DEFAULT_WORD_LANGS, output: str | None = None) -> DataFrame:
    return pipeline.normalize_words(
        read_raw(spark, folder, "word_xml"), read_raw(spark, folder, "tag_dtd"), langs, output, database="expression_latest"
    )


def apply_word_updates(spark: SparkSession, folder: str, langs: str = DEFAULT_WORD_LANGS) -> DataFrame:
    """Publish the word tables, then bring all later deliveries (``word_updates``) into them with one upsert.

    Only the last record of each entry counts.  Returns the rows before,
    added, removed and after for every table.
    """
    published, latest = scratch_path(spark, "expression-published"), scratch_path(spark, "word-updates")
    refresh.publish_word_tables(words(spark, folder, langs, stage=True).tables(), published)
    refresh.latest_records(read_raw(spark, folder, "word_updates")).write.parquet(latest)
    return refresh.refresh_word_tables(published, spark.read.parquet(latest), read_raw(spark, folder, "tag_dtd"), langs)[1]


# ---------------------------------------------------------------------- word lookups
def entry_sense_gloss_rows(spark: SparkSession, folder: str, langs: str = DEFAULT_WORD_LANGS) -> DataFrame:
    return lookups.entry_sense_gloss_rows(words(spark, folder, langs))


def sense_tag_names(spark: SparkSession, folder: str, langs: str = DEFAULT_WORD_LANGS) -> DataFrame:
    return lookups.sense_tag_names(words(spark, folder, langs, stage=True))


def sense_gloss_lists(spark: SparkSession, folder: str, langs: str = DEFAULT_WORD_LANGS) -> DataFrame:
    return lookups.sense_gloss_lists(words(spark, folder, langs))


def entries_with_gloss(spark: SparkSession, folder: str, langs: str = DEFAULT_WORD_LANGS) -> DataFrame:
    return lookups.entries_with_gloss(words(spark, folder, langs), lookups.request_terms(_requests(spark, folder), "gloss"))


def entry_headwords(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.entry_headwords(words(spark, folder))


def lookup_by_reading(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.lookup_by_reading(words(spark, folder, stage=True), lookups.request_terms(_requests(spark, folder), "reading"))


def lookup_by_gloss(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.lookup_by_gloss(words(spark, folder, stage=True), lookups.request_terms(_requests(spark, folder), "gloss"))


def search_glosses(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 entries that match the words of each requested gloss best."""
    return search.search_glosses(words(spark, folder, stage=True), lookups.request_terms(_requests(spark, folder), "gloss"))


def entry_cross_reference_targets(spark: SparkSession, folder: str, langs: str = DEFAULT_WORD_LANGS) -> DataFrame:
    """The entries that each see-also and antonym reference names."""
    return search.reference_targets(words(spark, folder, langs, stage=True))


def entry_documents(spark: SparkSession, folder: str, langs: str = DEFAULT_WORD_LANGS, output: str | None = None) -> DataFrame:
    """One nested document per word record, also written as JSON lines."""
    documents = words(spark, folder, langs, stage=True).entry_documents()
    documents.write.option("ignoreNullFields", False).json(output or scratch_path(spark, "entry-documents"))
    return documents


def text_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """The dictionary words used in the text around each request."""
    texts = _requests(spark, folder).filter("context IS NOT NULL").select("request_id", "context").dropDuplicates(["request_id"])
    return search.text_vocabulary(words(spark, folder, stage=True), texts)


def lookup_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per searched text, how often users chose an entry that the lookup had offered."""
    choices = read_raw(spark, folder, "lookup_choices")
    return search.lookup_quality(words(spark, folder, stage=True), _requests(spark, folder), choices)


def lookup_index(spark: SparkSession, folder: str, langs: str = DEFAULT_WORD_LANGS, output: str | None = None) -> DataFrame:
    """Build the stored search index and bring all later deliveries into it; returns its rows."""
    root = output or scratch_path(spark, "lookup-index")
    stored_index.create_index(words(spark, folder, langs), root)
    latest = refresh.latest_records(read_raw(spark, folder, "word_updates"))
    stored_index.update_index(root, WordDictionary(latest, read_raw(spark, folder, "tag_dtd"), langs))
    return stored_index.read_index(spark, root)


def delivery_changes(spark: SparkSession, folder: str, langs: str = DEFAULT_WORD_LANGS) -> DataFrame:
    """Release notes of the dictionary: what each later delivery added, revised or withdrew."""
    return deliveries.delivery_changes(*(read_raw(spark, folder, n) for n in ("word_xml", "word_updates", "tag_dtd")), langs)


def reading_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """The closest readings for each requested one that the dictionary lacks."""
    return guidance.reading_suggestions(words(spark, folder, stage=True), _requests(spark, folder))


def homophone_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """The entries of each reading, those that users opened most often first."""
    return guidance.homophone_ranking(words(spark, folder), _requests(spark, folder), read_raw(spark, folder, "lookup_choices"))


def vocabulary_by_level(spark: SparkSession, folder: str) -> DataFrame:
    """The written words that a learner of each exam level can read."""
    return guidance.vocabulary_by_level(words(spark, folder), characters(spark, folder))


# ---------------------------------------------------------------------- word diagnostics
def duplicate_entry_records(spark: SparkSession, folder: str) -> DataFrame:
    return diagnostics.duplicate_entry_records(read_raw(spark, folder, "word_xml"))


def validate_word_records(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Problems per record; the failing records (with their text) are written to a quarantine table."""
    found = diagnostics.validate_word_records(read_raw(spark, folder, "word_xml"), tag_catalog(spark, folder))
    path = quarantine or scratch_path(spark, "word-quarantine")
    found.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path).select("rec_no", "problem", "ent_seq")


def tag_usage_counts(spark: SparkSession, folder: str) -> DataFrame:
    return diagnostics.tag_usage_counts(words(spark, folder, stage=True))


def reading_homophone_counts(spark: SparkSession, folder: str) -> DataFrame:
    return diagnostics.reading_homophone_counts(words(spark, folder))


def spelling_character_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return diagnostics.spelling_character_coverage(words(spark, folder), characters(spark, folder))


# ---------------------------------------------------------------------- character tables
def scan_characters(spark: SparkSession, folder: str) -> DataFrame:
    return characters(spark, folder).scan()


def radical_map_rows(spark: SparkSession, folder: str) -> DataFrame:
    return _radical_map_rows(read_raw(spark, folder, "radical_map"))


def character_attributes(spark: SparkSession, folder: str) -> DataFrame:
    return characters(spark, folder).character_attributes()


def seed_characters(spark: SparkSession, folder: str) -> DataFrame:
    return characters(spark, folder).table("character")


def on_readings(spark: SparkSession, folder: str) -> DataFrame:
    return characters(spark, folder).table("on_yomi")


def kun_readings(spark: SparkSession, folder: str) -> DataFrame:
    return characters(spark, folder).table("kun_yomi")


def character_meanings(spark: SparkSession, folder: str, langs: str = DEFAULT_CHARACTER_LANGS) -> DataFrame:
    return characters(spark, folder, langs).table("meaning")


def radical_dimension(spark: SparkSession, folder: str, radicals: list[str] | None = None) -> DataFrame:
    """The radicals with their stroke counts; ``radicals`` replaces the list taken from the radical map."""
    inputs = read_raw(spark, folder, "char_xml"), read_raw(spark, folder, "radical_map")
    return CharacterDictionary(*inputs, DEFAULT_CHARACTER_LANGS, radicals).table("radical")


def character_radical_links(spark: SparkSession, folder: str) -> DataFrame:
    return characters(spark, folder).table("character_radical")


def list_radicals(spark: SparkSession, folder: str) -> DataFrame:
    """Radicals by ascending stroke count, then id; the radical list is a fixed few-hundred-row table."""
    rad = characters(spark, folder).table("radical")
    order = Window.orderBy("stroke_count", "id")
    return rad.select(F.row_number().over(order).cast("long").alias("position"), "id", "stroke_count")


def normalize_characters(spark: SparkSession, folder: str, langs: str = DEFAULT_CHARACTER_LANGS, output: str | None = None) -> DataFrame:
    return pipeline.normalize_characters(
        read_raw(spark, folder, "char_xml"), read_raw(spark, folder, "radical_map"), langs, output, database="kanji_latest"
    )


def load_character_sources(spark: SparkSession, document: str, radical_object: str, langs: str = DEFAULT_CHARACTER_LANGS, output: str | None = None) -> DataFrame:
    """Write the seven character tables from the delivered files; returns each character with its radicals, in document order."""
    cd = CharacterDictionary(read_character_document(spark, document), read_radical_object(spark, radical_object), langs).materialize()
    pipeline.write_tables(spark, cd.tables(), output or scratch_path(spark, "kanji"))
    return cd.with_radicals()


# ---------------------------------------------------------------------- character lookups
def character_cards(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.character_cards(characters(spark, folder, stage=True), lookups.request_terms(_requests(spark, folder), "character"))


def characters_with_radicals(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.characters_with_radicals(characters(spark, folder, stage=True), _requests(spark, folder))


def radicals_of_character(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.radicals_of_character(
        characters(spark, folder, stage=True), lookups.request_terms(_requests(spark, folder), "character")
    )


def kun_reading_stems(spark: SparkSession, folder: str) -> DataFrame:
    return search.kun_reading_stems(characters(spark, folder))


def characters_by_reading(spark: SparkSession, folder: str) -> DataFrame:
    """The characters that are read like each requested reading."""
    return search.characters_by_reading(characters(spark, folder), lookups.request_terms(_requests(spark, folder), "reading"))


def character_words(spark: SparkSession, folder: str) -> DataFrame:
    """The words written with each character."""
    return search.character_words(words(spark, folder), characters(spark, folder))


def radical_member_check(spark: SparkSession, folder: str) -> DataFrame:
    return diagnostics.radical_member_check(characters(spark, folder))


# ---------------------------------------------------------------------- all tables, integrity
def all_tables(spark: SparkSession, folder: str) -> dict[str, dict[str, DataFrame]]:
    """Both schemas' tables with default languages, from staged records."""
    wd = words(spark, folder, stage=True)
    cd = characters(spark, folder, stage=True)
    return {WORDS: wd.tables(), CHARACTERS: cd.tables()}


def _table_sets(tables: dict[str, dict[str, DataFrame]]) -> list[integrity.TableSet]:
    specs = {WORDS: WORD_TABLES, CHARACTERS: CHARACTER_TABLES}
    return [{n: (specs[s][n], df) for n, df in t.items()} for s, t in tables.items()]


def check_keys(spark: SparkSession, folder: str) -> DataFrame:
    return _union([integrity.check_keys(ts) for ts in _table_sets(all_tables(spark, folder))])


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    return _union([integrity.check_foreign_keys(ts) for ts in _table_sets(all_tables(spark, folder))])


def check_domains(spark: SparkSession, folder: str) -> DataFrame:
    return _union([integrity.check_domains(ts) for ts in _table_sets(all_tables(spark, folder))])


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    tables = all_tables(spark, folder)
    return _union(
        [
            exports.counts_of(t).select(F.lit(schema).alias("schema_name"), "table_name", "row_count")
            for schema, t in tables.items()
        ]
    )


def cascade_delete_characters(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Delete the characters named by character requests whose request_id ends in the digit 1.

    The deletion list is an input of the job (here: a marked subset of the
    request feed); everything that depends on a listed character goes too.
    """
    req = _requests(spark, folder)
    gone = (
        req.filter(
            (F.col("kind") == "character") & F.col("term").isNotNull() & F.col("request_id").cast("string").endswith("1")
        )
        .select(F.col("term").alias("id"))
        .distinct()
    )
    cd = characters(spark, folder, stage=True)
    ts = {n: (CHARACTER_TABLES[n], df) for n, df in cd.tables().items()}
    snapshot = integrity.cascade_delete(ts, "character", gone)
    root = output or scratch_path(spark, "kanji-after-delete")
    written = pipeline.write_tables(spark, {n: snapshot[n] for n in CHARACTER_TABLE_ORDER}, root)
    return exports.counts_of(written)


# ---------------------------------------------------------------------- requests
def request_match_counts(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.request_match_counts(words(spark, folder, stage=True), characters(spark, folder, stage=True), _requests(spark, folder))


def reading_lookup_misses(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.reading_lookup_misses(words(spark, folder), _requests(spark, folder))


def stream_request_match_counts(
    spark: SparkSession, folder: str, source: str | None = None, output: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Run the streaming enrichment over the request files until all have arrived; return its result table."""
    wd = words(spark, folder, stage=True)
    cd = characters(spark, folder, stage=True)
    counts = stream_requests.stage_match_counts(wd, cd, scratch_path(spark, "match-counts"))
    requests = _requests(spark, folder)
    out = output or scratch_path(spark, "request-matches")
    ckpt = checkpoint or scratch_path(spark, "request-matches-checkpoint")
    # As a glob, the path may name one file as well as a folder of part files.
    src = source or f"{folder}/lookup_requests.parque[t]"
    query = stream_requests.start_enrichment(spark, src, requests.schema, cd, counts, out, ckpt)
    query.awaitTermination()
    return stream_requests.read_results(spark, out)


# ---------------------------------------------------------------------- exports
def _word_tables(spark: SparkSession, folder: str, langs: str) -> dict[str, DataFrame]:
    return words(spark, folder, langs, stage=True).tables()


def _character_tables(spark: SparkSession, folder: str, langs: str) -> dict[str, DataFrame]:
    return characters(spark, folder, langs, stage=True).tables()


def _inserts(tables: dict[str, DataFrame], specs, max_rows: int, root: str, dense: tuple[str, ...] = ()) -> DataFrame:
    """Render each table's statements once (staged as Parquet), then write its script folder from them.

    ``dense`` names the tables whose ids were just generated as 1 .. n, so
    their key order needs no renumbering.
    """
    spark = next(iter(tables.values())).sparkSession
    staged = scratch_path(spark, "statements")

    def render(n: str) -> DataFrame:
        exports.insert_statements(tables[n], specs[n], max_rows, ids_are_dense=n in dense).write.parquet(f"{staged}/{n}")
        back = spark.read.parquet(f"{staged}/{n}")
        exports.write_statements(back, f"{root}/{n}")
        return back

    return _union(exports.run_parallel([lambda n=n: render(n) for n in tables]))


def export_word_inserts(spark: SparkSession, folder: str, langs: str = DEFAULT_WORD_LANGS, max_rows: int = 1, output: str | None = None) -> DataFrame:
    return _inserts(
        _word_tables(spark, folder, langs), WORD_TABLES, max_rows, output or scratch_path(spark, "expression-sql"), DENSE_ID_TABLES[WORDS]
    )


def export_character_inserts(spark: SparkSession, folder: str, langs: str = DEFAULT_CHARACTER_LANGS, max_rows: int = 1, output: str | None = None) -> DataFrame:
    return _inserts(
        _character_tables(spark, folder, langs),
        CHARACTER_TABLES,
        max_rows,
        output or scratch_path(spark, "kanji-sql"),
        DENSE_ID_TABLES[CHARACTERS],
    )


def _csv_export(tables, specs, root, quoted: bool) -> dict[str, DataFrame]:
    def write(n, df):
        if quoted:
            exports.write_csv_quoted(df, specs[n], f"{root}/{n}")
        else:
            exports.write_csv_minimal(df, f"{root}/{n}")

    exports.run_parallel([lambda n=n, df=df: write(n, df) for n, df in tables.items()])
    return {n: exports.read_csv_table(tables[n].sparkSession, f"{root}/{n}", specs[n]) for n in tables}


def export_word_csv(spark: SparkSession, folder: str, langs: str = DEFAULT_WORD_LANGS, output: str | None = None) -> DataFrame:
    back = _csv_export(_word_tables(spark, folder, langs), WORD_TABLES, output or scratch_path(spark, "expression-csv"), False)
    return exports.counts_of(back)


def export_character_csv(spark: SparkSession, folder: str, langs: str = DEFAULT_CHARACTER_LANGS, output: str | None = None) -> DataFrame:
    back = _csv_export(_character_tables(spark, folder, langs), CHARACTER_TABLES, output or scratch_path(spark, "kanji-csv"), True)
    return exports.counts_of(back)


def reload_csv_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Export every table as CSV, load the folders back by position and count differing rows."""
    parts = []
    for tables, specs, quoted, label in (
        (_word_tables(spark, folder, DEFAULT_WORD_LANGS), WORD_TABLES, False, "expression-csv"),
        (_character_tables(spark, folder, DEFAULT_CHARACTER_LANGS), CHARACTER_TABLES, True, "kanji-csv"),
    ):
        back = _csv_export(tables, specs, scratch_path(spark, label), quoted)
        for n, df in back.items():
            parts.append(
                exports.round_trip_report(tables[n], df).select(F.lit(n).alias("table_name"), "row_count", "mismatches")
            )
    return _union(parts)


def publish_word_tables(spark: SparkSession, folder: str, database: str = "expression", langs: str = DEFAULT_WORD_LANGS, mode: str = "overwrite") -> DataFrame:
    tables = _word_tables(spark, folder, langs)
    return exports.publish_tables(spark, tables, database, load_order(WORDS), mode, JOIN_KEYS)


def publish_character_tables(spark: SparkSession, folder: str, database: str = "kanji", langs: str = DEFAULT_CHARACTER_LANGS, mode: str = "overwrite") -> DataFrame:
    tables = _character_tables(spark, folder, langs)
    return exports.publish_tables(spark, tables, database, load_order(CHARACTERS), mode)


def publish_release(spark: SparkSession, folder: str, database: str = "dictionary_release") -> DataFrame:
    """Publish the fit records of both dictionaries together; readers see the new release at once or not at all."""
    return release.publish_release(words(spark, folder), characters(spark, folder), database)


def write_jdbc_tables(spark: SparkSession, folder: str, url: str | None = None, batch_size: int = 1000) -> DataFrame:
    """Load both schemas over JDBC, parents first.

    The database at ``url`` must have the schemas ``expression`` and ``kanji``, which keep the
    tables apart.  Without ``url``, each goes to an in-process Derby database of its own.
    """
    parts = []
    for schema, tables in all_tables(spark, folder).items():
        target = url or f"jdbc:derby:memory:lexspark_{schema}_{uuid.uuid4().hex[:8]};create=true"
        driver = "org.apache.derby.jdbc.EmbeddedDriver" if target.startswith("jdbc:derby:") else None
        loaded = exports.write_jdbc(spark, tables, load_order(schema), target, batch_size, driver, schema if url else None)
        parts.append(loaded)
    # Load order continues across the two schemas.
    words_n = len(WORD_TABLE_ORDER)
    return parts[0].unionByName(parts[1].withColumn("load_order", (F.col("load_order") + words_n).cast("int")))


def write_compressed_copy(spark: SparkSession, folder: str, codec: str = "gzip", output: str | None = None) -> DataFrame:
    root = output or scratch_path(spark, f"copy-{codec}")
    specs = {WORDS: WORD_TABLES, CHARACTERS: CHARACTER_TABLES}
    parts = []
    for schema, tables in all_tables(spark, folder).items():
        backs = {}

        def write(n, df, schema=schema):
            backs[n] = exports.write_compressed(df, specs[schema][n], f"{root}/{schema}/{n}", codec)

        exports.run_parallel([lambda n=n, df=df: write(n, df) for n, df in tables.items()])
        parts.append(exports.counts_of({n: backs[n] for n in tables}))
    return _union(parts)


# Lookup-heavy tables and the keys they are clustered on.
LOOKUP_LAYOUT = (
    (WORDS, "r_ele", ("reb",)),
    (WORDS, "gloss", ("content",)),
    (WORDS, "k_ele", ("keb",)),
    (WORDS, "gloss", ("id_sense",)),
    (WORDS, "k_ele", ("id_entry",)),
    (WORDS, "r_ele", ("id_entry",)),
    (WORDS, "sense", ("id_entry",)),
    (WORDS, "pri", ("id_entry",)),
    (WORDS, "sense_pos", ("id_sense",)),
    (WORDS, "sense_misc", ("id_sense",)),
    (WORDS, "sense_dial", ("id_sense",)),
    (WORDS, "sense_field", ("id_sense",)),
    (WORDS, "sense_xref", ("id_sense",)),
    (WORDS, "sense_ant", ("id_sense",)),
    (WORDS, "r_ele_k_ele", ("id_r_ele",)),
    (WORDS, "k_ele_ke_inf", ("id_k_ele",)),
    (WORDS, "r_ele_re_inf", ("id_r_ele",)),
    (CHARACTERS, "character_radical", ("id_radical",)),
    (CHARACTERS, "character_radical", ("id_character",)),
    (CHARACTERS, "on_yomi", ("id_character",)),
    (CHARACTERS, "kun_yomi", ("id_character",)),
    (CHARACTERS, "meaning", ("id_character",)),
)


def write_lookup_layout(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    root = output or scratch_path(spark, "lookup-layout")
    tables = all_tables(spark, folder)
    backs = {}

    def write(schema, name, keys):
        path = f"{root}/{schema}/{name}__{'_'.join(keys)}"
        backs[(name, keys)] = exports.write_clustered(tables[schema][name], list(keys), path)

    exports.run_parallel([lambda s=s, n=n, k=k: write(s, n, k) for s, n, k in LOOKUP_LAYOUT])
    return _union(
        [
            df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), F.lit(",".join(keys)).alias("sort_key"), "row_count"
            )
            for (name, keys), df in backs.items()
        ]
    )
