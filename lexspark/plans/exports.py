"""Sinks of the normalized tables and the readers that load them back.

All writers are parallel Spark writes (one folder per table, one file per
task).  Row order inside a table's export follows its key, numbered with
the same bucketed dense-id operator as the tables themselves, so no step
funnels a whole table through one task (except an INSERT script asked to
hold all rows in one statement, which is meant for small tables).
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

from ..functions.text import sql_literal
from ..operators.sequence import dense_ids, plan_buckets
from ..schemas import Table
from ..session import scratch_path

# Marks an unquoted empty field when reading CSV, so that NULL and "" stay apart.
_NULL_MARK = "\u0001NULL\u0001"
_CSV_TEXT = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}

# Rows of the largest published table that go into one bucket.
BUCKET_ROWS = 2_000_000


def run_parallel(tasks, workers: int = 8) -> list:
    """Run independent Spark actions from a few driver threads (Spark schedules them concurrently)."""
    with ThreadPoolExecutor(max_workers=workers) as pool:
        return list(pool.map(lambda t: t(), tasks))


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def counts_of(named: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_count) for each named DataFrame, as one lazy plan."""
    return _union(
        [
            df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
            for name, df in named.items()
        ]
    )


# ---------------------------------------------------------------------- CSV
def write_csv_minimal(df: DataFrame, path: str, compression: str | None = None) -> None:
    """Header line, fields quoted only when they hold a comma, quote, CR or LF, quotes doubled, NULL empty."""
    w = df.write.mode("errorifexists").option("header", True).option("escape", '"').options(**_CSV_TEXT)
    if compression:
        w = w.option("compression", compression)
    w.csv(path)


def quoted_lines(df: DataFrame, spec: Table) -> DataFrame:
    """One text line per row: text always quoted (quotes doubled), numbers bare, NULL empty.

    The first row of every partition also carries the header line, so
    every written file starts with it.
    """
    fields = []
    for f in spec.struct.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, NumericType):
            fields.append(F.coalesce(c.cast("string"), F.lit("")))
        else:
            fields.append(
                F.coalesce(F.concat(F.lit('"'), F.replace(c.cast("string"), F.lit('"'), F.lit('""')), F.lit('"')), F.lit(""))
            )
    line = F.concat_ws(",", *fields)
    header = ",".join(spec.columns)
    first_in_partition = (F.monotonically_increasing_id() % F.lit(1 << 33)) == 0
    return df.select(F.when(first_in_partition, F.concat(F.lit(header + "\n"), line)).otherwise(line).alias("value"))


def write_csv_quoted(df: DataFrame, spec: Table, path: str, compression: str | None = None) -> None:
    lines = quoted_lines(df, spec)
    if df.isEmpty():
        # No row can carry the header: it is the file's only line.
        lines = df.sparkSession.createDataFrame([(",".join(spec.columns),)], "value string").coalesce(1)
    w = lines.write.mode("errorifexists")
    if compression:
        w = w.option("compression", compression)
    w.text(path)


def read_csv_table(spark: SparkSession, path: str, spec: Table) -> DataFrame:
    """Read a CSV folder by column position into the table's declared schema.

    The header line is skipped, not matched; an unquoted empty field is
    NULL and a quoted empty field the empty string; quoted fields may span
    lines.
    """
    return (
        spark.read.schema(spec.struct)
        .option("header", True)
        .option("enforceSchema", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("nullValue", _NULL_MARK)
        .options(**_CSV_TEXT)
        .option("mode", "FAILFAST")
        .csv(path)
    )


def read_csv_delivery(spark: SparkSession, path: str, spec: Table, numbered: bool = False) -> DataFrame:
    """Read a delivered CSV folder; a missing one is an empty table.

    With ``numbered``, the files lack the column ``id``: rows get 1, 2, 3 ... in
    the order of the delivery (files by name, then rows as they stand).  A file
    is read in order by one task, so its rows have consecutive running numbers;
    they are written down once, and each file then starts after those before it.
    """
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if not folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
        return spark.createDataFrame([], spec.struct)
    if not numbered:
        return read_csv_table(spark, path, spec)
    columns = StructType([f for f in spec.struct.fields if f.name != "id"])
    staged = scratch_path(spark, f"{spec.name}-rows")
    rows = read_csv_table(spark, path, replace(spec, ddl=columns.toDDL()))
    rows.select("*", F.col("_metadata.file_name").alias("_file"), F.monotonically_increasing_id().alias("_row")).write.parquet(staged)
    rows = spark.read.parquet(staged)
    files = rows.groupBy("_file").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    earlier = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("_file", (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    return rows.join(files, "_file").select((F.col("_row") + F.col("_shift")).alias("id"), *columns.names)


def round_trip_report(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row: ``row_count`` of ``after`` and ``mismatches``, the rows that differ as multisets.

    Both sides are tagged and grouped by all columns in one shuffle; a
    group whose tags do not cancel holds rows found on one side only.
    """
    cols = before.columns
    tagged = before.select(*cols, F.lit(1).alias("_d")).unionByName(after.select(*cols, F.lit(-1).alias("_d")))
    groups = tagged.groupBy(*cols).agg(
        F.sum("_d").alias("_diff"), F.sum(F.when(F.col("_d") < 0, 1).otherwise(0)).alias("_after")
    )
    return groups.agg(
        F.coalesce(F.sum("_after"), F.lit(0)).cast("long").alias("row_count"),
        F.coalesce(F.sum(F.abs("_diff")), F.lit(0)).cast("long").alias("mismatches"),
    )


# ---------------------------------------------------------------------- SQL scripts
def _order_key(df: DataFrame, col: str) -> Column:
    """A non-decreasing integer image of a key column (code point of the first character for text)."""
    dtype = df.schema[col].dataType
    if isinstance(dtype, NumericType):
        return F.coalesce(F.col(col).cast("long"), F.lit(-(1 << 62)))
    return F.coalesce(F.ascii(F.col(col)).cast("long"), F.lit(-1))


def number_by_key(df: DataFrame, spec: Table, id_col: str = "_row", ids_are_dense: bool = False) -> DataFrame:
    """Rows numbered 1, 2, 3 ... in ascending key order (ties broken by the other columns).

    With ``ids_are_dense`` the caller guarantees that the key is a single id
    column holding exactly 1 .. n (as the normalize jobs generate it), so
    the id already is the row number and no shuffle is needed.
    """
    if ids_are_dense:
        return df.withColumn(id_col, F.col(spec.key[0]).cast("long"))
    order = list(spec.key) + [c for c in spec.columns if c not in spec.key]
    keyed = df.withColumn("_ok", _order_key(df, spec.key[0]))
    plan = plan_buckets(keyed, "_ok", min_buckets=4 * df.sparkSession.sparkContext.defaultParallelism)
    return dense_ids(keyed, ["_ok", *order], plan, id_col).drop("_ok")


def insert_statements(df: DataFrame, spec: Table, max_rows: int = 1, ids_are_dense: bool = False) -> DataFrame:
    """(table_name, batch_no, statement): rows in key order cut into INSERTs of at most ``max_rows`` tuples.

    ``max_rows <= 0`` puts all rows into one statement, which is gathered
    in one task: use it for small tables only.  ``ids_are_dense`` is passed on
    to ``number_by_key``.
    """
    tuple_text = F.concat(
        F.lit("("),
        F.concat_ws(",", *[sql_literal(F.col(f.name), not isinstance(f.dataType, NumericType)) for f in spec.struct.fields]),
        F.lit(")"),
    )
    prefix = f"INSERT INTO {spec.name} ({','.join(spec.columns)}) VALUES "
    rows = number_by_key(df, spec, ids_are_dense=ids_are_dense).select("_row", tuple_text.alias("t"))
    if max_rows == 1:
        return rows.select(
            F.lit(spec.name).alias("table_name"),
            F.col("_row").alias("batch_no"),
            F.concat(F.lit(prefix), F.col("t"), F.lit(";")).alias("statement"),
        )
    batch = F.lit(1).cast("long") if max_rows <= 0 else F.expr(f"(_row - 1) DIV {max_rows} + 1")
    grouped = rows.groupBy(batch.alias("batch_no")).agg(F.array_sort(F.collect_list(F.struct("_row", "t"))).alias("ts"))
    return grouped.select(
        F.lit(spec.name).alias("table_name"),
        "batch_no",
        F.concat(F.lit(prefix), F.array_join(F.transform("ts", lambda x: x["t"]), ","), F.lit(";")).alias("statement"),
    )


def write_statements(statements: DataFrame, path: str) -> None:
    """One script folder: statements as text lines, ordered by batch number across files."""
    statements.repartitionByRange("batch_no").sortWithinPartitions("batch_no").select("statement").write.mode(
        "errorifexists"
    ).text(path)


# ---------------------------------------------------------------------- catalog, JDBC, files
@dataclass(frozen=True)
class Buckets:
    """Rows dealt out by the hash of a join key; tables with as many buckets join by these keys without a shuffle."""

    key: str
    number: int


def register_external(spark: SparkSession, database: str, name: str, path: str, mode: str = "overwrite", buckets: Buckets | None = None) -> None:
    """Point catalog table ``database.name`` at the Parquet folder ``path``, which was written in ``buckets`` if given.

    With ``overwrite`` an earlier registration is replaced; only the catalog
    entry is dropped, the earlier folder is left in place (readers switch to
    the new version at once).  A managed table of the same name is never
    dropped, since that would delete data this job did not write.
    """
    full = f"`{database}`.`{name}`"
    if spark.catalog.tableExists(f"{database}.{name}"):
        if mode != "overwrite":
            raise ValueError(f"table {database}.{name} already exists")
        kind = spark.catalog.getTable(f"{database}.{name}").tableType
        if kind == "MANAGED":
            raise ValueError(f"table {database}.{name} is a managed table; refusing to replace it")
        spark.sql(f"DROP TABLE {full}")
    if buckets is None:
        spark.catalog.createTable(f"{database}.{name}", path=path, source="parquet")
        return
    columns = ", ".join(f"`{c}` {t}" for c, t in spark.read.parquet(path).dtypes)
    clustered = f"CLUSTERED BY (`{buckets.key}`) SORTED BY (`{buckets.key}`) INTO {buckets.number} BUCKETS"
    spark.sql(f"CREATE TABLE {full} ({columns}) USING parquet {clustered} LOCATION '{path.replace(chr(39), chr(92) + chr(39))}'")


def write_buckets(df: DataFrame, database: str, path: str, buckets: Buckets) -> None:
    """Write ``df`` to the new folder ``path`` with one sorted file per bucket.

    Spark writes buckets only through the catalog, so the folder has a table of its own for that time.
    """
    passing = f"`{database}`.writing_{uuid.uuid4().hex[:12]}"
    dealt = df.repartition(buckets.number, buckets.key).write.bucketBy(buckets.number, buckets.key).sortBy(buckets.key)
    dealt.option("path", path).mode("errorifexists").saveAsTable(passing)
    df.sparkSession.sql(f"DROP TABLE {passing}")


def number_of_buckets(tables: dict[str, DataFrame], rows: int = BUCKET_ROWS) -> int:
    """So many buckets that the largest table has about ``rows`` rows in each."""
    largest = counts_of(tables).agg(F.max("row_count")).first()[0] or 0
    return -(-largest // rows) or 1


def database_location(spark: SparkSession, database: str) -> str:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    return spark.catalog.getDatabase(database).locationUri.rstrip("/")


def publish_tables(
    spark: SparkSession, tables: dict[str, DataFrame], database: str, order: list[str], mode: str = "overwrite", join_keys: dict[str, str] | None = None
) -> DataFrame:
    """Save tables into a catalog database (created if absent), parents first, then gather statistics.

    Every load writes a new version folder per table under the database
    location and then points the catalog table at it, so a rerun with
    ``overwrite`` replaces what readers see and never appends.  ``mode`` is
    ``overwrite`` or ``errorifexists``.  Tables named in ``join_keys`` are
    written in equally many buckets by that column.  Returns (table_name,
    row_count) read back from the catalog.
    """
    if mode not in ("overwrite", "errorifexists"):
        raise ValueError(f"unsupported mode {mode!r}")
    root = database_location(spark, database)
    if mode == "errorifexists":
        present = [n for n in order if spark.catalog.tableExists(f"{database}.{n}")]
        if present:
            raise ValueError(f"tables already present in {database}: {', '.join(present)}")
    version = uuid.uuid4().hex[:12]
    join_keys = join_keys or {}
    number = number_of_buckets({n: tables[n] for n in join_keys}) if join_keys else 0
    for name in order:
        path = f"{root}/{name}/v-{version}"
        buckets = Buckets(join_keys[name], number) if name in join_keys else None
        if buckets:
            write_buckets(tables[name], database, path, buckets)
        else:
            tables[name].write.mode("errorifexists").parquet(path)
        register_external(spark, database, name, path, mode, buckets)
        spark.sql(f"ANALYZE TABLE `{database}`.`{name}` COMPUTE STATISTICS")
    return counts_of({name: spark.table(f"`{database}`.`{name}`") for name in order})


def jdbc_names(order: list[str], schema: str | None = None) -> dict[str, str]:
    """The quoted database table of each table, in load order; within ``schema`` if one is given."""
    return {name: f'"{schema}"."{name}"' if schema else f'"{name}"' for name in order}


def write_jdbc(
    spark: SparkSession, tables: dict[str, DataFrame], order: list[str], url: str, batch_size: int = 1000, driver: str | None = None, schema: str | None = None
) -> DataFrame:
    """Bulk-load tables over JDBC in foreign-key order; returns (table_name, load_order, row_count) read back.

    ``schema`` names a schema that the database has already.
    """
    props = {"batchsize": str(batch_size)}
    if driver:
        props["driver"] = driver
    parts = []
    for i, (name, target) in enumerate(jdbc_names(order, schema).items(), start=1):
        tables[name].write.jdbc(url, target, mode="errorifexists", properties=props)
        back = spark.read.jdbc(url, target, properties=props)
        parts.append(
            back.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), F.lit(i).cast("int").alias("load_order"), "row_count"
            )
        )
    return _union(parts)


def write_compressed(df: DataFrame, spec: Table, path: str, codec: str) -> DataFrame:
    """Write one table compressed with ``codec`` (gzip or bzip2 CSV, zstd Parquet) and read it back."""
    spark = df.sparkSession
    if codec in ("gzip", "bzip2"):
        write_csv_minimal(df, path, codec)
        return read_csv_table(spark, path, spec)
    if codec == "zstd":
        df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
        return spark.read.parquet(path)
    raise ValueError(f"unsupported codec {codec!r}")


def write_clustered(df: DataFrame, keys: list[str], path: str) -> DataFrame:
    """Range-partition on the keys and sort each file by them, so point lookups skip most row groups.

    Text keys also get Bloom filters, with which a lookup skips files that lack its terms.
    """
    text = {f"parquet.bloom.filter.enabled#{c}": "true" for c, t in df.dtypes if c in keys and t == "string"}
    df.repartitionByRange(*keys).sortWithinPartitions(*keys).write.mode("errorifexists").options(**text).parquet(path)
    return df.sparkSession.read.parquet(path)
