"""Raw CSV exports: discovery, inventory, column profile and typed reads.

Files are listed through the Hadoop file-system API (names and sizes only), so
discovery works the same on a local disk and on a cluster file system.  Each
file is then parsed by Spark's CSV reader (header, quoted fields with line breaks
and doubled quotes); the driver only loops over file names.
"""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from shoplens.session import cut_lineage, store
from shoplens.sources.tables import RAW_SCHEMAS

# Field texts that count as missing when profiling, besides the empty field.
NULL_TOKENS = ("NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None")

# Date columns that the exploratory reader parses when present.
KNOWN_DATE_COLUMNS = ("signup_date", "order_date", "ship_date", "delivery_date", "review_date", "return_date",
                      "snapshot_date", "start_date", "end_date")

TABLE_NAME = re.compile(r"^[a-z_][a-z0-9_]*$")

CSV_OPTIONS = {"header": "true", "multiLine": "true", "escape": '"', "quote": '"', "mode": "FAILFAST"}

# A line that ends within a quoted field, given that it begins a record.
OPEN_FIELD = r'^(?:(?:"(?:[^"]++|"")*+"[^,]*+|[^",][^,]*+|),)*+"(?:[^"]++|"")*+\z'


def list_csv_files(spark: SparkSession, folder: str) -> list[tuple[str, str, int]]:
    """(file name, full path, size in bytes) of every ``*.csv`` directly in ``folder``,
    sorted by name.  A missing folder or one without CSV files is an error."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        raise FileNotFoundError(f"folder {folder} does not exist")
    files = sorted((s.getPath().getName(), s.getPath().toString(), int(s.getLen()))
                   for s in fs.listStatus(path)
                   if s.isFile() and s.getPath().getName().endswith(".csv"))
    if not files:
        raise FileNotFoundError(f"no CSV files in {folder}")
    return files


def read_csv_strings(spark: SparkSession, path: str) -> DataFrame:
    """A CSV file with header, every column as text (empty fields are NULL).

    Many tasks can share a file only if each of its lines is a record, which one pass over the lines
    finds out.  A file with line breaks within fields is read by one task.
    """
    whole = spark.read.options(**CSV_OPTIONS).csv(path)
    line = F.col("value")
    other = ((F.contains(line, F.lit('"')) & line.rlike(OPEN_FIELD)) | line.rlike(r"^\s*[ \t]\s*\z")
             | (F.contains(line, F.lit("\r")) & line.rlike(r"\r[\s\S]")))
    if not whole.columns or spark.read.text(path, lineSep="\n").agg(F.max(other)).first()[0]:
        return whole
    return spark.read.schema(whole.schema).options(**{**CSV_OPTIONS, "multiLine": "false"}).csv(path)


def read_csv_texts(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Every CSV file of a folder as text, by file name; small files don't wait for each other."""
    files = list_csv_files(spark, folder)
    with ThreadPoolExecutor(8) as pool:
        return dict(zip([name for name, _, _ in files], pool.map(lambda f: read_csv_strings(spark, f[1]), files)))


def _round_half_up(c: Column, digits: int) -> Column:
    return F.round(c, digits)


def csv_file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, columns and size of every CSV file in a folder."""
    rows = []
    for name, path, size in list_csv_files(spark, folder):
        df = read_csv_strings(spark, path)
        rows.append((name, df.count(), len(df.columns), size))
    out = spark.createDataFrame(rows, "file_name string, row_count bigint, column_count int, file_size_bytes bigint")
    return out.select("*", _round_half_up(F.col("file_size_bytes") / F.lit(1048576.0), 2).alias("file_size_mb"))


# Candidate types for inference, narrowest first, each with the text that equal values share.
_TYPES = {"int": "string(try_cast(value as int))", "bigint": "string(try_cast(value as bigint))",
          "double": "string(try_cast(value as double) + 0.0D)", "date": "string(try_cast(value as date))",
          "timestamp": "string(unix_micros(try_cast(value as timestamp)))", "boolean": "string(try_cast(value as boolean))"}


def _missing(c: str) -> Column:
    v = F.col(f"`{c}`")
    return v.isNull() | (v == "") | v.isin(*NULL_TOKENS)


def _fields(spark: SparkSession, texts: dict[str, DataFrame]) -> DataFrame:
    """Every field of the given text tables: table_name, position (from 1) and value, NULL where it is missing."""
    return reduce(DataFrame.unionAll, [
        df.select(F.inline(F.array(*[F.struct(F.lit(table).alias("table_name"), F.lit(i).alias("position"),
                                              F.when(~_missing(column), F.col(f"`{column}`")).alias("value"))
                                     for i, column in enumerate(df.columns, start=1)])))
        for table, df in texts.items() if df.columns], spark.createDataFrame([], "table_name string, position int, value string"))


def _columns(spark: SparkSession, texts: dict[str, DataFrame]) -> DataFrame:
    return spark.createDataFrame([(table, column, i) for table, df in texts.items() for i, column in enumerate(df.columns, start=1)],
                                 "table_name string, column_name string, position int")


def profile_tables(spark: SparkSession, texts: dict[str, DataFrame]) -> DataFrame:
    """Per column of the given text tables: inferred type, row, missing and distinct counts.

    All tables are read once, together.  Types are tried on the distinct values, which are counted again
    as values of the type found.
    """
    column = ["table_name", "position"]
    values = store(_fields(spark, texts).groupBy(*column, "value").agg(F.count(F.lit(1)).alias("n")), "csv-values")
    found = cut_lineage(values.groupBy(*column).agg(
        F.sum("n").alias("row_count"), F.sum(F.when(F.col("value").isNotNull(), F.col("n"))).alias("filled"),
        *[F.min(F.when(F.col("value").isNotNull(), F.expr(text).isNotNull())).alias(t) for t, text in _TYPES.items()])
        .select(*column, "row_count", "filled", F.coalesce(*[F.when(F.col(t), F.lit(t)) for t in _TYPES], F.lit("string")).alias("data_type")))
    typed = F.coalesce(*[F.when(F.col("data_type") == t, F.expr(text)) for t, text in _TYPES.items()], F.col("value"))
    distinct = (values.where("value is not null").join(F.broadcast(found.select(*column, "data_type")), column)
                .select(*column, typed.alias("value")).distinct().groupBy(*column).agg(F.count(F.lit(1)).alias("distinct")))
    rows, filled, unique = (F.coalesce(c, F.lit(0)) for c in ("row_count", "filled", "distinct"))
    pct = F.when(rows == 0, F.lit(0.0)).otherwise(_round_half_up(100.0 * (rows - filled) / rows, 2))
    return cut_lineage(_columns(spark, texts).join(found, column, "left").join(distinct, column, "left").orderBy(*column).select(
        F.col("table_name").alias("file_name"), "column_name", F.coalesce("data_type", F.lit("string")).alias("data_type"),
        rows.alias("row_count"), filled.alias("non_null_count"), (rows - filled).alias("null_count"),
        pct.alias("null_percentage"), unique.alias("unique_count"), (filled - unique).alias("duplicate_value_count")))


def csv_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profile_tables(spark, read_csv_texts(spark, folder))


DATE_FORMAT = "yyyy-MM-dd"


def is_date_column(name: str) -> bool:
    n = name.lower()
    return n == "date" or n.endswith("_date")


def typed_table(df: DataFrame, table: str, strict_dates: bool = True) -> DataFrame:
    """Select the raw table's columns by name from a text frame and cast them.

    Strict: a non-empty date or number that cannot be read fails the load.
    """
    schema = [f.strip().split(" ", 1) for f in RAW_SCHEMAS[table].split(",")]
    present = {c.lower(): c for c in df.columns}
    cols = []
    for name, typ in schema:
        src = present.get(name.lower())
        value = F.col(src) if src else F.lit(None).cast("string")
        cols.append((name, typ, value))
    def typed(kind: str, value: Column) -> Column:
        if kind.upper() == "STRING":
            return value
        return F.try_to_date(F.trim(value), DATE_FORMAT) if kind.upper() == "DATE" else value.try_cast(kind.lower())

    checked = [(n, t, v) for n, t, v in cols if t.upper() != "STRING"]
    if strict_dates and checked:
        bad = df.agg(*[F.count_if(v.isNotNull() & (F.trim(v) != "") & typed(t, v).isNull()).alias(n)
                       for n, t, v in checked]).first()
        failing = {n: bad[n] for n, _, _ in checked if bad[n]}
        if failing:
            raise ValueError(f"unreadable values in {table}: {failing}")
    return df.select(*[typed(t, v).alias(n) for n, t, v in cols])


def read_dates_lenient(spark: SparkSession, path: str, table: str | None = None) -> DataFrame:
    """Read a CSV export for exploration: the known date columns become dates and an
    unreadable or empty date becomes NULL; never fails on a bad date."""
    raw = read_csv_strings(spark, path)
    if table:
        return typed_table(raw, table, strict_dates=False)
    return raw.select(*[F.try_to_date(F.col(c), DATE_FORMAT).alias(c) if c in KNOWN_DATE_COLUMNS else F.col(c)
                        for c in raw.columns])


def check_table_name(stem: str) -> str:
    if not TABLE_NAME.match(stem):
        raise ValueError(f"bad table name {stem!r}: must match [a-z_][a-z0-9_]*")
    return stem


def load_raw(spark: SparkSession, csv_folder: str, target_root: str) -> DataFrame:
    """Full refresh of the typed raw tables from a folder of CSV exports.

    Every file is checked (table name, dates) before anything is written; the
    tables are then written as one new version that is published only after the
    last table succeeded.  Returns (table_name, row_count).
    """
    from shoplens.sources.sinks import write_tables

    tables = {}
    for name, path, _ in list_csv_files(spark, csv_folder):
        stem = check_table_name(name[: -len(".csv")])
        raw = read_csv_strings(spark, path)
        tables[stem] = typed_table(raw, stem) if stem in RAW_SCHEMAS else raw
    _, counts = write_tables(tables, target_root)
    return counts


# What a column may be, each with the least and the greatest kind of its values.
COLUMN_TYPES = {"bigint": (0, 0), "double": (0, 1), "boolean": (2, 2), "date": (3, 3)}

# The kind of a text ``value``: 0 whole number, 1 other number, 2 boolean, 3 date, 4 anything else.  A cast that fails
# is far slower than a pattern, so values are cast only once they look right.
VALUE_KIND = r"""CASE
    WHEN ascii(value) BETWEEN 43 AND 57 THEN CASE
        WHEN value RLIKE r'^[+-]?[0-9]+\z' THEN if(length(value) <= 18 OR try_cast(value AS bigint) IS NOT NULL, 0, 1)
        WHEN value RLIKE r'^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\z' THEN 1
        WHEN length(value) = 10 AND value RLIKE r'^[0-9]{4}-[0-9]{2}-[0-9]{2}\z' AND try_cast(value AS date) IS NOT NULL THEN 3
        ELSE 4 END
    WHEN length(value) IN (4, 5) AND lower(value) IN ('true', 'false') THEN 2
    ELSE 4 END"""


def infer_columns(texts: dict[str, DataFrame]) -> DataFrame:
    """The type of every column of the given text tables, from all values in one aggregation.

    What a task finds about a column is a handful of bounds and sums, which are merged across tasks, so
    neither the order of the rows nor how files are cut matters.  Returns table_name, column_name,
    position (from 1), data_type, value_count (fields that aren't missing) and value_sum (of numbers).
    """
    spark = next(iter(texts.values())).sparkSession
    values = _fields(spark, texts).where("value is not null").withColumn("kind", F.expr(VALUE_KIND))
    found = values.groupBy("table_name", "position").agg(
        F.count(F.lit(1)).alias("value_count"), F.sum(F.expr("if(kind <= 1, try_cast(value as double), null)")).alias("total"),
        F.min("kind").alias("least"), F.max("kind").alias("greatest"))
    data_type = F.coalesce(*[F.when((F.col("least") >= least) & (F.col("greatest") <= greatest), F.lit(name))
                             for name, (least, greatest) in COLUMN_TYPES.items()], F.lit("string"))
    return _columns(spark, texts).join(found, ["table_name", "position"], "left").select(
        "table_name", "column_name", "position", data_type.alias("data_type"), F.coalesce("value_count", F.lit(0)).alias("value_count"),
        F.when(data_type.isin("bigint", "double"), F.col("total")).alias("value_sum"))


def read_csv_tables(spark: SparkSession, folder: str) -> tuple[dict[str, DataFrame], DataFrame]:
    """Every CSV file directly in ``folder`` as a typed table under its name, and the report of all columns.

    Missing fields are NULL.  A missing folder or one without CSV files is an error.  The report is one
    row per column of all files; it is computed once and decides the types.
    """
    texts = {name.removesuffix(".csv"): df for name, df in read_csv_texts(spark, folder).items()}
    report = store(infer_columns(texts), "csv-columns")
    types = {(row["table_name"], row["position"]): row["data_type"] for row in report.collect()}
    tables = {name: df.select(*[F.when(~_missing(column), F.col(f"`{column}`")).cast(types[name, i]).alias(column)
                                for i, column in enumerate(df.columns, start=1)]) for name, df in texts.items()}
    return tables, report
