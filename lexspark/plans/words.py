"""Word dictionary: records -> the 22 relational word tables.

Each word record is parsed once.  Everything that depends only on one
record (its spellings, readings, kept senses, tag inheritance between its
senses, reading-to-spelling restrictions, priority pivots) is computed
inside that record's row with Spark's array functions, so it needs no
shuffle and no per-row Python.  Dense document-order ids come from
per-record bases (see ``operators.sequence``): an item's id is its base
plus its rank inside the record.  The only shuffle of the record data is
the one that computes the bases.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.aggregates import distinct_joined
from ..operators.broadcast import small_dimension
from ..operators.sequence import BucketPlan, cluster_by_bucket, plan_buckets, stage_bases
from ..schemas import ELEMENT_TAG_KINDS, SENSE_TAG_KINDS, TAG_KINDS, WORD_TABLE_ORDER, WORD_TABLES
from ..session import scratch_path
from ..sources.dtd import tag_catalog
from ..sources.xml_records import parse_word_records, unmarked
from ..functions.text import split_reference, tag_name, written_reference
from .languages import language_dimension, parse_languages

# Priority prefixes that have a column in ``pri``, in column order.
PRIORITY_PREFIXES = ("news", "ichi", "spec", "gai", "nf")

# Counted item kinds; each gets a ``base_<kind>`` column per record.
ITEM_KINDS = ("k", "r", "pri", "sense", "gloss", "xref", "ant")


def _sql_array(values: list[str]) -> str:
    return "array(" + ", ".join("'" + v.replace("'", "''") + "'" for v in values) + ")"


def _priority_struct(codes: str) -> str:
    """SQL: pivot an array of codes like ``nf07`` into the five rank columns; last code of a prefix wins."""
    parsed = (
        f"transform({codes}, c -> named_struct("
        "'p', regexp_extract(c, '^([^0-9]*)([0-9]+)', 1), "
        "'v', try_cast(regexp_extract(c, '^([^0-9]*)([0-9]+)', 2) AS INT)))"
    )
    cols = ", ".join(
        f"'{p}', try_element_at(filter({parsed}, x -> x.p = '{p}'), -1).v" for p in PRIORITY_PREFIXES
    )
    return f"named_struct({cols})"


def _prepare_expressions(langs: list[str]) -> dict[str, Column]:
    """Per-record columns derived from the parsed entry ``e``."""
    lang_arr = _sql_array(langs)
    k = (
        "transform(coalesce(e.k_ele, array()), (x, i) -> named_struct("
        f"'pos', i, 'keb', {unmarked('get(x.keb, 0)')}, "
        "'ke_inf', coalesce(x.ke_inf, array()), "
        "'has_pri', size(coalesce(x.ke_pri, array())) > 0, "
        f"'pri', {_priority_struct('coalesce(x.ke_pri, array())')}))"
    )
    r = (
        "transform(coalesce(e.r_ele, array()), (x, i) -> named_struct("
        f"'pos', i, 'reb', {unmarked('get(x.reb, 0)')}, "
        "'re_inf', coalesce(x.re_inf, array()), "
        "'has_pri', size(coalesce(x.re_pri, array())) > 0, "
        f"'pri', {_priority_struct('coalesce(x.re_pri, array())')}, "
        "'scope', CASE WHEN size(coalesce(x.re_restr, array())) > 0 THEN 'restricted' "
        "WHEN x.re_nokanji IS NOT NULL THEN 'none' ELSE 'all' END, "
        "'kebs', coalesce(x.re_restr, array())))"
    )
    tag_fields = ", ".join(f"'{t}', coalesce(s.{t}, array())" for t in SENSE_TAG_KINDS)
    senses = (
        "filter(transform(coalesce(e.sense, array()), (s, i) -> named_struct("
        "'src_pos', i, "
        "'lang', coalesce(get(s.gloss, 0).`_xml:lang`, 'eng'), "
        f"{tag_fields}, "
        "'xref', coalesce(s.xref, array()), 'ant', coalesce(s.ant, array()), "
        f"'gloss', transform(coalesce(s.gloss, array()), g -> coalesce({unmarked('g._VALUE')}, '')))), "
        f"s -> size(s.gloss) > 0 AND array_contains({lang_arr}, s.lang))"
    )
    return {"k": F.expr(k), "r": F.expr(r), "ks": F.expr(senses)}


def _inherit_expression() -> Column:
    """Kept senses with their effective tag lists: own list, else the latest earlier kept non-empty list."""
    eff = ", ".join(
        f"'eff_{t}', coalesce(try_element_at(filter(ks, (y, j) -> j <= n AND size(y.{t}) > 0), -1).{t}, array())"
        for t in SENSE_TAG_KINDS
    )
    return F.expr(
        "transform(ks, (s, n) -> named_struct("
        "'rank', n, 'src_pos', s.src_pos, 'lang', s.lang, 'gloss', s.gloss, 'xref', s.xref, 'ant', s.ant, "
        f"{eff}))"
    )


def _links_expression() -> Column:
    """Per reading: positions of the spellings it links to (only on the first reading of each text)."""
    return F.expr(
        "transform(r, (x, i) -> CASE "
        "WHEN size(filter(r, (y, j) -> j < i AND y.reb <=> x.reb)) > 0 THEN array() ELSE "
        "(CASE try_element_at(filter(r, y -> y.reb <=> x.reb AND y.scope != 'none'), -1).scope "
        "WHEN 'all' THEN transform(k, z -> z.pos) "
        "WHEN 'restricted' THEN array_distinct(filter(transform("
        "try_element_at(filter(r, y -> y.reb <=> x.reb AND y.scope != 'none'), -1).kebs, "
        "nm -> CAST(array_position(transform(k, z -> z.keb), nm) AS INT) - 1), p -> p >= 0)) "
        "ELSE array() END) END)"
    )


def _distinct_tags(kind: Column, raws: Column) -> Column:
    """Raw tags as distinct ``struct(tag_type, name)``, in order of first appearance."""
    return F.array_distinct(F.transform(raws, lambda raw: F.struct(kind.alias("tag_type"), tag_name(raw).alias("name"))))


def _undeclared(kind: Column, name: Column) -> Column:
    """Fail the job, naming the tag and the record."""
    words = F.lit("undeclared tag "), F.coalesce(name, F.lit("NULL")), F.lit(" of kind "), kind
    return F.raise_error(F.concat(*words, F.lit(" in word record rec_no="), F.col("rec_no").cast("string")))


def _declared_names(kind: str, raws: Column) -> Column:
    """Distinct names of raw tags, each checked against the row's column ``declared``."""

    def checked(tag: Column) -> Column:
        known = F.array_contains("declared", F.concat_ws(":", tag["tag_type"], tag["name"]))
        return F.when(known, tag["name"]).otherwise(_undeclared(tag["tag_type"], tag["name"]))

    return F.transform(_distinct_tags(F.lit(kind), raws), checked)


class WordDictionary:
    """The word tables of one set of records, for one list of gloss languages.

    ``records`` are the numbered per-record rows; every table is a narrow
    projection of them, plus broadcast lookups in the (small) tag catalog.
    """

    def __init__(
        self,
        word_xml: DataFrame,
        tag_dtd: DataFrame,
        langs: str | list[str] = "eng",
        plan: BucketPlan | None = None,
    ):
        self.spark: SparkSession = word_xml.sparkSession
        self.langs = parse_languages(langs, 3) if isinstance(langs, str) else list(langs)
        self.word_xml = word_xml
        self.tag_dtd = tag_dtd
        self._plan = plan
        self._records: DataFrame | None = None
        self._catalog: DataFrame | None = None
        self._tag_ids_checked: DataFrame | None = None

    # ------------------------------------------------------------------ records
    @property
    def parsed(self) -> DataFrame:
        """The parsed records without ids, for tables that have none: no shuffle, and nothing is written."""
        return self._prepare(self.word_xml) if self._records is None else self._records

    @property
    def records(self) -> DataFrame:
        """The numbered records, parsed and written once when they are first needed."""
        return self.materialize()._records

    def _prepare(self, word_xml: DataFrame) -> DataFrame:
        others = [c for c in word_xml.columns if c != "xml"]
        prep = parse_word_records(word_xml).select(
            *others,
            F.get(F.col("e.ent_seq"), 0).alias("ent_seq"),
            F.get(F.col("e.ent_seq"), 0).try_cast("long").alias("id_entry"),
            *[c.alias(n) for n, c in _prepare_expressions(self.langs).items()],
        )
        prep = prep.withColumn("ks", _inherit_expression()).withColumn("links", _links_expression())
        # Rank of each element among the record's elements with priority codes: spellings first.
        return prep.withColumn(
            "k",
            F.transform(
                "k",
                lambda x, i: x.withField(
                    "pri_rank", F.size(F.filter("k", lambda y, j: (j < i) & y["has_pri"]))
                ),
            ),
        ).withColumn(
            "r",
            F.transform(
                "r",
                lambda x, i: x.withField(
                    "pri_rank",
                    F.size(F.filter("k", lambda y: y["has_pri"]))
                    + F.size(F.filter("r", lambda y, j: (j < i) & y["has_pri"])),
                ),
            ),
        )

    def materialize(self, path: str | None = None) -> "WordDictionary":
        """Number the records and write them once (Parquet, in the shared checkpoint folder); later calls do nothing.

        Cuts the lineage so that every table of a multi-table job reads the
        staged records instead of parsing the XML again.  The records are
        spread over the bucket partitions first, so that the parse runs in
        parallel and numbering needs no further shuffle.
        """
        if self._records is not None:
            return self
        plan = self._plan or plan_buckets(self.word_xml, "rec_no")
        raw = cluster_by_bucket(self.word_xml.select("rec_no", "file_name", "xml"), "rec_no", plan)
        counts = {
            "k": F.size("k"),
            "r": F.size("r"),
            "pri": F.expr("size(filter(k, x -> x.has_pri)) + size(filter(r, x -> x.has_pri))"),
            "sense": F.size("ks"),
            "gloss": F.expr("aggregate(ks, 0L, (a, s) -> a + size(s.gloss))"),
            "xref": F.expr("aggregate(ks, 0L, (a, s) -> a + size(s.xref))"),
            "ant": F.expr("aggregate(ks, 0L, (a, s) -> a + size(s.ant))"),
        }
        self._records = stage_bases(self._prepare(raw), "rec_no", counts, plan, path or scratch_path(self.spark, "word-records"))
        return self

    # ------------------------------------------------------------------ dimensions
    @property
    def catalog(self) -> DataFrame:
        """(type, id, name, description) of every declared tag."""
        if self._catalog is None:
            self._catalog = tag_catalog(self.tag_dtd)
        return self._catalog

    def lang(self) -> DataFrame:
        return language_dimension(self.spark, self.langs)

    def tag_table(self, kind: str) -> DataFrame:
        return self.catalog.filter(F.col("type") == kind).select("id", "name", "description")

    # ------------------------------------------------------------------ element tables
    def entry(self) -> DataFrame:
        return self.parsed.select(F.col("id_entry").alias("id"))

    def elements(self, kind: str) -> DataFrame:
        return self.records.select(
            "rec_no", "id_entry", f"base_{kind}", "base_pri", F.explode(kind).alias("x")
        ).select(
            "rec_no",
            "id_entry",
            (F.col(f"base_{kind}") + F.col("x.pos") + 1).alias("id"),
            F.when(F.col("x.has_pri"), F.col("base_pri") + F.col("x.pri_rank") + 1).alias("id_pri"),
            "x",
        )

    def k_ele(self) -> DataFrame:
        return self.elements("k").select("id", "id_entry", "id_pri", F.col("x.keb").alias("keb"))

    def r_ele(self) -> DataFrame:
        return self.elements("r").select("id", "id_entry", "id_pri", F.col("x.reb").alias("reb"))

    def pri(self) -> DataFrame:
        def ranked(kind: str) -> Column:
            return F.transform(F.filter(kind, lambda x: x["has_pri"]), lambda x: x["pri"])

        # Spellings first, then readings: the position is the element's rank among those with codes.
        return self.records.select("id_entry", "base_pri", F.posexplode(F.concat(ranked("k"), ranked("r"))).alias("i", "p")).select(
            (F.col("base_pri") + F.col("i") + 1).alias("id"), "id_entry", *[F.col(f"p.{x}").alias(x) for x in PRIORITY_PREFIXES]
        )

    def reading_restrictions(self) -> DataFrame:
        return self.elements("r").select(
            F.col("id").alias("id_r_ele"),
            "id_entry",
            F.col("x.reb").alias("reb"),
            F.col("x.scope").alias("scope"),
            F.when(F.col("x.scope") == "restricted", F.col("x.kebs"))
            .otherwise(F.array().cast("array<string>"))
            .alias("kebs"),
        )

    def r_ele_k_ele(self) -> DataFrame:
        links = self.records.select(
            "base_r", "base_k", F.posexplode("links").alias("i", "ks")
        ).select((F.col("base_r") + F.col("i") + 1).alias("id_r_ele"), "base_k", F.explode("ks").alias("p"))
        return links.select("id_r_ele", (F.col("base_k") + F.col("p") + 1).alias("id_k_ele"))

    # ------------------------------------------------------------------ senses
    def _senses(self) -> DataFrame:
        return self.records.select(
            "rec_no", "id_entry", "base_sense", F.explode("ks").alias("s")
        ).select("rec_no", "id_entry", (F.col("base_sense") + F.col("s.rank") + 1).alias("id_sense"), "s")

    def gloss_entries(self) -> DataFrame:
        """(rec_no, id_entry, content) for every gloss of every kept sense."""
        flat = F.expr("flatten(transform(ks, s -> s.gloss))")
        return self.parsed.select("rec_no", "id_entry", F.explode(flat).alias("content"))

    def sense(self) -> DataFrame:
        return self._senses().select(F.col("id_sense").alias("id"), "id_entry")

    def gloss(self) -> DataFrame:
        flat = F.expr(
            "flatten(transform(ks, s -> transform(s.gloss, g -> named_struct("
            "'rank', s.rank, 'lang', s.lang, 'content', g))))"
        )
        langs = F.array(*[F.lit(x) for x in self.langs])
        return self.records.select("base_sense", "base_gloss", F.posexplode(flat).alias("i", "g")).select(
            (F.col("base_gloss") + F.col("i") + 1).alias("id"),
            (F.col("base_sense") + F.col("g.rank") + 1).alias("id_sense"),
            F.array_position(langs, F.col("g.lang")).cast("int").alias("id_lang"),
            F.col("g.content").alias("content"),
        )

    def _references(self, kind: str) -> DataFrame:
        flat = F.expr(f"flatten(transform(ks, s -> transform(s.{kind}, x -> named_struct('rank', s.rank, 'text', x))))")
        rows = self.records.select("base_sense", f"base_{kind}", F.posexplode(flat).alias("i", "x"))
        return rows.select(
            (F.col(f"base_{kind}") + F.col("i") + 1).alias("id"),
            (F.col("base_sense") + F.col("x.rank") + 1).alias("id_sense"),
            split_reference(F.col("x.text")).alias("ref"),
        ).select("id", "id_sense", "ref.keb", "ref.reb", "ref.sense_number")

    def sense_xref(self) -> DataFrame:
        return self._references("xref")

    def sense_ant(self) -> DataFrame:
        return self._references("ant")

    # ------------------------------------------------------------------ tags
    def _tag_ids(self) -> DataFrame:
        """(tag_type, name, id_tag) of every declared tag: the first id of a name within its kind.

        The tag vocabulary is fixed by the DTD (a few hundred rows); it is
        size-checked once per dictionary and then broadcast to every join.
        """
        if self._tag_ids_checked is None:
            self._tag_ids_checked = small_dimension(
                self.catalog.filter(F.col("type").isin(*TAG_KINDS))
                .groupBy("type", "name")
                .agg(F.min("id").alias("id_tag"))
                .withColumnRenamed("type", "tag_type")
            )
        return self._tag_ids_checked

    def declared_tags(self) -> Column:
        """The declared tags as one array of ``kind:name``, read by a scalar subquery; its size is fixed by the DTD."""
        keys = F.collect_set(F.concat_ws(":", "type", "name"))
        return self.catalog.filter(F.col("type").isin(*TAG_KINDS)).agg(keys).scalar()

    def _resolve_tags(self, rows: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
        """Look ``(rec_no, tag_type, name)`` rows up in the catalog; an undeclared tag fails the job."""
        cat = self._tag_ids().filter(F.col("tag_type").isin(*kinds))
        joined = rows.join(cat, ["tag_type", "name"], "left")
        failure = _undeclared(F.col("tag_type"), F.col("name"))
        return joined.withColumn("id_tag", F.when(F.col("id_tag").isNull(), failure).otherwise(F.col("id_tag")))

    def sense_tag_rows(self, kinds: tuple[str, ...] = SENSE_TAG_KINDS) -> DataFrame:
        """(tag_type, id_sense, name, id_tag) for every effective sense tag of the given kinds, distinct."""
        tags = F.concat(*[_distinct_tags(F.lit(t), F.col(f"s.eff_{t}")) for t in kinds])
        rows = self._senses().select("rec_no", "id_sense", F.inline(tags))
        return self._resolve_tags(rows, kinds).select("tag_type", "id_sense", "name", "id_tag")

    def sense_tag_bridges(self) -> DataFrame:
        return self.sense_tag_rows().select("tag_type", "id_sense", "id_tag")

    def sense_bridge(self, kind: str) -> DataFrame:
        """Bridge table ``sense_<kind>``; only that kind's tags are exploded and resolved."""
        return self.sense_tag_rows((kind,)).select("id_sense", F.col("id_tag").cast("int").alias(f"id_{kind}"))

    def element_info_rows(self, kinds: tuple[str, ...] = ELEMENT_TAG_KINDS) -> DataFrame:
        """(tag_type, id_element, id_tag) for every information tag of a spelling or reading, distinct."""

        def tags_of(kind: str) -> Column:
            elements = "k" if kind == "ke_inf" else "r"
            return F.flatten(
                F.transform(
                    elements,
                    lambda x: F.transform(
                        _distinct_tags(F.lit(kind), x[kind]),
                        lambda t: t.withField("id_element", F.col(f"base_{elements}") + x["pos"] + 1),
                    ),
                )
            )

        rows = self.records.select("rec_no", F.inline(F.concat(*[tags_of(kind) for kind in kinds])))
        return self._resolve_tags(rows, kinds).select("tag_type", "id_element", "id_tag")

    def element_info_bridges(self) -> DataFrame:
        return self.element_info_rows()

    def element_bridge(self, kind: str) -> DataFrame:
        elem = "id_k_ele" if kind == "ke_inf" else "id_r_ele"
        return self.element_info_rows((kind,)).select(
            F.col("id_element").alias(elem), F.col("id_tag").cast("int").alias(f"id_{kind}")
        )

    # ------------------------------------------------------------------ derived views
    def entry_headwords_per_record(self) -> DataFrame:
        """(rec_no, id_entry, keb_reb_group): labels of all readings with their linked spellings."""
        labels = F.expr(
            "array_join(array_sort(flatten(transform(r, (x, i) -> CASE WHEN size(links[i]) = 0 THEN array(x.reb) "
            "ELSE transform(links[i], p -> concat(k[p].keb, ':', x.reb)) END))), ',')"
        )
        return self.parsed.select("rec_no", "id_entry", labels.alias("keb_reb_group"))

    def tagged_senses(self) -> DataFrame:
        """Kept senses with the names of their effective tags: one array ``<kind>_names`` per tag kind."""
        senses = self._senses().withColumn("declared", self.declared_tags())

        names = [_declared_names(t, F.col(f"s.eff_{t}")).alias(f"{t}_names") for t in SENSE_TAG_KINDS]
        return senses.select("rec_no", "id_sense", "id_entry", "s", *names)

    def sense_cards(self) -> DataFrame:
        """Per kept sense: id_sense, id_entry, and its gloss, tag, cross-reference and antonym groups."""

        def refs(kind: str) -> Column:
            return distinct_joined(F.transform(F.col(f"s.{kind}"), written_reference))

        return self.tagged_senses().select(
            "rec_no",
            "id_sense",
            "id_entry",
            distinct_joined(F.col("s.gloss")).alias("gloss_group"),
            *[distinct_joined(F.col(f"{t}_names")).alias(f"{t}_group") for t in SENSE_TAG_KINDS],
            refs("xref").alias("xref_group"),
            refs("ant").alias("ant_group"),
        )

    def entry_documents(self) -> DataFrame:
        """One nested document per record: its spellings, its readings with their spellings, and its kept senses."""
        declared = self.parsed.withColumn("declared", self.declared_tags())

        def spellings(reading: Column) -> Column:
            every = F.transform("k", lambda k: k["keb"])
            named = F.filter(every, lambda keb: F.array_contains(reading["kebs"], keb))
            return (
                F.when(reading["scope"] == "all", every)
                .when(reading["scope"] == "restricted", named)
                .otherwise(F.array().cast("array<string>"))
            )

        def document(sense: Column) -> Column:
            return F.struct(
                sense["gloss"].alias("glosses"),
                *[_declared_names(t, sense[f"eff_{t}"]).alias(t) for t in SENSE_TAG_KINDS],
                *[F.transform(sense[kind], written_reference).alias(kind) for kind in ("xref", "ant")],
            )

        return declared.select(
            "rec_no",
            "id_entry",
            F.transform("k", lambda k: k["keb"]).alias("spellings"),
            F.transform("r", lambda r: F.struct(r["reb"].alias("reb"), spellings(r).alias("kebs"))).alias("readings"),
            F.transform("ks", document).alias("senses"),
        )

    # ------------------------------------------------------------------ all tables
    def table(self, name: str) -> DataFrame:
        if name in TAG_KINDS:
            df = self.tag_table(name)
        elif name.startswith("sense_") and name[6:] in SENSE_TAG_KINDS:
            df = self.sense_bridge(name[6:])
        elif name == "k_ele_ke_inf":
            df = self.element_bridge("ke_inf")
        elif name == "r_ele_re_inf":
            df = self.element_bridge("re_inf")
        else:
            df = getattr(self, name)()
        spec = WORD_TABLES[name]
        return df.select(*[F.col(f.name).cast(f.dataType) for f in spec.struct.fields])

    def tables(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in WORD_TABLE_ORDER}
