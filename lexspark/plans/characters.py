"""Character dictionary: records and the radical map -> the seven character tables.

As for words, each record is parsed once and its readings and meanings are
filtered and flattened inside its own row; dense ids come from per-record
bases.  The radical map is a fixed-size dimension (a few hundred radicals)
whose member lists are exploded to one row per (radical, member), so the
containment test "the radical's member text contains the character"
becomes an equi-join on the member code point.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import code_points
from ..operators.broadcast import small_dimension
from ..operators.sequence import BucketPlan, cluster_by_bucket, plan_buckets, stage_bases
from ..schemas import CHARACTER_TABLE_ORDER, CHARACTER_TABLES
from ..session import scratch_path
from ..sources.xml_records import parse_character_records
from .languages import language_dimension, parse_languages

# Radical glyphs that are no characters of the source, with their stroke
# counts: FULLWIDTH VERTICAL LINE and the katakana NO, HA, MA, YU, YO.
SEED_CHARACTERS = (
    ("｜", 1),
    ("ノ", 1),
    ("ハ", 2),
    ("マ", 2),
    ("ユ", 2),
    ("ヨ", 3),
)


def radical_map_rows(radical_map: DataFrame) -> DataFrame:
    """(radical, radical_pos, member_pos, member): distinct member code points by first appearance.

    ``members`` is JSON text holding either one string or an array of
    strings; escapes (surrogate pairs included) are decoded by the JSON
    reader before the text is split into code points.
    """
    wrapped = F.concat(F.lit('{"v":'), F.col("members"), F.lit("}"))
    as_array = F.from_json(wrapped, "v ARRAY<STRING>")["v"]
    as_string = F.from_json(wrapped, "v STRING")["v"]
    strings = F.when(F.ltrim(F.col("members")).startswith("["), as_array).otherwise(F.array(as_string))
    members = F.array_distinct(
        F.flatten(F.transform(F.filter(strings, lambda s: s.isNotNull()), lambda s: F.filter(code_points(s), lambda c: c != "")))
    )
    return radical_map.select(
        "radical", F.col("key_order").cast("int").alias("radical_pos"), F.posexplode(members).alias("p", "member")
    ).select("radical", "radical_pos", (F.col("p") + 1).cast("int").alias("member_pos"), "member")


def _first_int(c: Column) -> Column:
    return F.get(c, 0).try_cast("int")


class CharacterDictionary:
    """The character tables of one set of records, radical map and meaning languages."""

    def __init__(
        self,
        char_xml: DataFrame,
        radical_map: DataFrame,
        langs: str | list[str] = "en",
        radicals: list[str] | None = None,
        plan: BucketPlan | None = None,
    ):
        self.spark: SparkSession = char_xml.sparkSession
        self.langs = parse_languages(langs, 2) if isinstance(langs, str) else list(langs)
        self.radical_map = radical_map
        self.radical_list = radicals
        self.char_xml = char_xml
        self._plan = plan
        self._records: DataFrame | None = None

    @property
    def parsed(self) -> DataFrame:
        """The parsed records without ids, for tables that have none: no shuffle, and nothing is written."""
        return self._prepare(self.char_xml) if self._records is None else self._records

    @property
    def records(self) -> DataFrame:
        """The numbered records, parsed and written once when they are first needed."""
        return self.materialize()._records

    def _prepare(self, char_xml: DataFrame) -> DataFrame:
        others = [c for c in char_xml.columns if c != "xml"]
        parsed = parse_character_records(char_xml)
        groups = F.flatten(
            F.transform(F.coalesce(F.col("c.reading_meaning"), F.array()), lambda rm: F.coalesce(rm["rmgroup"], F.array()))
        )
        readings = F.flatten(F.transform(groups, lambda g: F.coalesce(g["reading"], F.array())))
        meanings = F.flatten(F.transform(groups, lambda g: F.coalesce(g["meaning"], F.array())))
        langs = F.array(*[F.lit(x) for x in self.langs])
        misc = F.get(F.col("c.misc"), 0)
        return parsed.select(
            *others,
            F.get(F.col("c.literal"), 0).alias("literal"),
            _first_int(misc["stroke_count"]).alias("stroke_count"),
            _first_int(misc["freq"]).alias("freq"),
            _first_int(misc["jlpt"]).alias("jlpt"),
            F.size(readings).alias("n_reading"),
            F.size(meanings).alias("n_meaning"),
            F.transform(F.filter(readings, lambda x: x["_r_type"] == "ja_on"), lambda x: x["_VALUE"]).alias("on"),
            F.transform(F.filter(readings, lambda x: x["_r_type"] == "ja_kun"), lambda x: x["_VALUE"]).alias("kun"),
            F.filter(
                F.transform(
                    meanings,
                    lambda m: F.struct(
                        F.coalesce(m["_VALUE"], F.lit("")).alias("content"),
                        F.array_position(langs, F.coalesce(m["_m_lang"], F.lit("en"))).cast("int").alias("id_lang"),
                    ),
                ),
                lambda m: m["id_lang"] > 0,
            ).alias("meaning"),
        )

    def materialize(self, path: str | None = None) -> "CharacterDictionary":
        """Number the records and write them once to the shared checkpoint folder; later calls do nothing."""
        if self._records is not None:
            return self
        plan = self._plan or plan_buckets(self.char_xml, "rec_no")
        raw = cluster_by_bucket(self.char_xml.select("rec_no", "xml"), "rec_no", plan)
        counts = {"on": F.size("on"), "kun": F.size("kun"), "meaning": F.size("meaning")}
        self._records = stage_bases(self._prepare(raw), "rec_no", counts, plan, path or scratch_path(self.spark, "character-records"))
        return self

    # ------------------------------------------------------------------ tables
    def lang(self) -> DataFrame:
        return language_dimension(self.spark, self.langs)

    def scan(self) -> DataFrame:
        return self.parsed.select("rec_no", "literal", "n_reading", "n_meaning")

    def character_attributes(self) -> DataFrame:
        return self.parsed.select(F.col("literal").alias("id"), "stroke_count", "freq", "jlpt")

    def seeds(self) -> DataFrame:
        return self.spark.createDataFrame(
            [(c, n, None, None) for c, n in SEED_CHARACTERS], "id STRING, stroke_count INT, freq INT, jlpt INT"
        )

    def character(self) -> DataFrame:
        return self.character_attributes().unionByName(self.seeds())

    def radical_keys(self) -> DataFrame:
        if self.radical_list is not None:
            return self.spark.createDataFrame([(r,) for r in self.radical_list], "id STRING").distinct()
        return self.radical_map.select(F.col("radical").alias("id")).distinct()

    def radical(self) -> DataFrame:
        # The radical list is a fixed vocabulary (a few hundred code points), broadcast after a size check.
        return self.character().join(small_dimension(self.radical_keys()), "id", "left_semi").select("id", "stroke_count")

    def member_rows(self) -> DataFrame:
        return radical_map_rows(self.radical_map)

    def character_radical(self) -> DataFrame:
        chars = self.character_attributes().select(F.col("id").alias("member")).distinct()
        members = self.member_rows().select("member", F.col("radical").alias("id_radical"))
        return (
            chars.join(members, "member")
            .select(F.col("member").alias("id_character"), "id_radical")
            .distinct()
        )

    def with_radicals(self) -> DataFrame:
        """(position, literal, stroke_count, radicals) of every record; radicals come in the order of the radical map."""
        member = F.array_sort(F.collect_set(F.struct("radical_pos", "radical")))
        # As many rows as the radical map has members, which is a fixed vocabulary.
        radicals = self.member_rows().groupBy(F.col("member").alias("literal")).agg(F.transform(member, lambda r: r["radical"]).alias("radicals"))
        found = F.coalesce("radicals", F.array().cast("array<string>")).alias("radicals")
        return self.parsed.join(small_dimension(radicals), "literal", "left").select(F.col("rec_no").alias("position"), "literal", "stroke_count", found)

    def _readings(self, kind: str) -> DataFrame:
        return self.records.select("literal", f"base_{kind}", F.posexplode(kind).alias("i", "reading")).select(
            (F.col(f"base_{kind}") + F.col("i") + 1).alias("id"), F.col("literal").alias("id_character"), "reading"
        )

    def on_yomi(self) -> DataFrame:
        return self._readings("on")

    def kun_yomi(self) -> DataFrame:
        return self._readings("kun")

    def meaning(self) -> DataFrame:
        return self.records.select("literal", "base_meaning", F.posexplode("meaning").alias("i", "m")).select(
            (F.col("base_meaning") + F.col("i") + 1).alias("id"),
            F.col("literal").alias("id_character"),
            F.col("m.id_lang").alias("id_lang"),
            F.col("m.content").alias("content"),
        )

    def table(self, name: str) -> DataFrame:
        df = getattr(self, name)()
        spec = CHARACTER_TABLES[name]
        return df.select(*[F.col(f.name).cast(f.dataType) for f in spec.struct.fields])

    def tables(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in CHARACTER_TABLE_ORDER}
