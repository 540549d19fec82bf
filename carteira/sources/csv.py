"""Headed UTF-8 CSV input and output of the portfolio tables.

Writing: one header line of column names, comma separated, no index column, ISO dates,
timestamps with microseconds, NULL as an empty field, and fields holding commas or quotes
quoted. Reading: the declared schema of the table is applied, and an empty field reads back as
NULL while a quoted empty string stays an empty string.

Columns are found by each file's own header, so the files of one folder may order them
differently. Reading starts with a look at the lines: a file of which no record spans lines is
then read by many tasks, however large it is; a file with line breaks in its text is read whole
by one task. Writing splits a table into files of at most ``ROWS_PER_FILE`` rows for that reason.

The source system writes its files with Portuguese column names; ``read_source_csv`` maps
them by name to this engine's column names and ``write_source_portfolio`` writes them.
"""

from __future__ import annotations

from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carteira import schemas

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# The reader takes every text equal to nullValue as NULL; a character that text never holds
# keeps a quoted empty string apart from an empty field.
READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\0", "emptyValue": "", "mode": "FAILFAST"}

# The source system's files: NULL and empty text are both an empty field.
SOURCE_OPTIONS = {**CSV_OPTIONS, "emptyValue": ""}
SOURCE_READ_OPTIONS = {**READ_OPTIONS, "nullValue": ""}

ROWS_PER_FILE = 1_000_000


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a folder of headed CSV files at ``path``, replacing earlier output."""
    df.write.mode("overwrite").option("maxRecordsPerFile", ROWS_PER_FILE).options(**CSV_OPTIONS).csv(path)


def _files_by_header(spark: SparkSession, path: str | list[str]) -> list[tuple[bool, list[str]]]:
    """The CSV files at ``path`` in groups of equal header lines: (whether records span lines, files).

    A record spans lines where a line has an odd number of quotes. One row for each group comes
    to the driver, with the names of its files, which Spark's own listing holds too.
    """
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"), (F.col("_metadata.file_block_start") == 0).alias("starts"),
        F.monotonically_increasing_id().alias("place"), "value",
    )
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    files = lines.groupBy("file").agg(
        F.min_by("value", F.when(F.col("starts"), F.col("place"))).alias("header"), F.bool_or(quotes % 2 == 1).alias("spans")
    )
    groups = files.groupBy("header", "spans").agg(F.array_sort(F.collect_list("file")).alias("files"))
    # Spark names files as URIs here, but takes plain paths
    return sorted((g.spans, [unquote(f) for f in g.files]) for g in groups.collect())


def _read_by_header(spark: SparkSession, path: str | list[str], options: dict[str, str], schema: T.StructType | None = None) -> list[DataFrame]:
    """One DataFrame for each group of CSV files with the same header; columns of text without a ``schema``."""
    groups = []
    for spans, files in _files_by_header(spark, path):
        reader = spark.read.options(**options).option("multiLine", spans)
        text = reader.csv(files, inferSchema=False)
        if schema is not None:
            _check_columns(text, schema.names, path)
            kinds = {f.name: f for f in schema.fields}
            text = reader.schema(T.StructType([kinds.get(c, T.StructField(c, T.StringType())) for c in text.columns])).csv(files)
        groups.append(text)
    if not groups:
        raise ValueError(f"{path} has no header line")
    return groups


def _check_columns(df: DataFrame, names: list[str], path: str | list[str]) -> None:
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise ValueError(f"{path} has no column {', '.join(missing)}")


def read_csv(spark: SparkSession, path: str | list[str], schema: T.StructType) -> DataFrame:
    """Read headed CSV with a declared schema, its columns by name; other columns are ignored."""
    parts = _read_by_header(spark, path, READ_OPTIONS, schema)
    return reduce(DataFrame.unionByName, [part.select(*[F.col(f"`{c}`") for c in schema.names]) for part in parts])


def read_source_csv(spark: SparkSession, path: str | list[str], table: str) -> DataFrame:
    """Read source-system CSV of ``table`` into the engine's column names and types.

    Each Portuguese header maps by name to the column in the same position of the table's
    schema; other columns are ignored, and the engine columns the source does not carry
    (arrival timestamps) are absent. A missing column is an error.
    """
    headers = schemas.SOURCE_HEADERS[table]
    parts = []
    for raw in _read_by_header(spark, path, SOURCE_READ_OPTIONS):
        _check_columns(raw, headers, path)
        columns = zip(headers, schemas.SCHEMAS[table].fields)
        parts.append(raw.select(*[F.col(f"`{h}`").cast(f.dataType).alias(f.name) for h, f in columns]))
    return reduce(DataFrame.unionByName, parts)


def read_source_portfolio(spark: SparkSession, folder: str, register: bool = True) -> dict[str, DataFrame]:
    """Load the four tables of a source-system export: ``clientes``, ``apolices``,
    ``sinistros`` and ``pagamentos`` under ``folder``, each a ``.csv`` file or a folder of them.

    Returns the tables under this engine's names and column names, with declared types;
    with ``register`` they are also made queryable by name in Spark SQL. A missing file or
    column is an error.
    """
    tables = {}
    for table in schemas.PORTFOLIO_TABLES:
        # matches the name itself and the name with .csv, nothing else
        path = f"{folder.rstrip('/')}/{schemas.SOURCE_FILE_NAMES[table]}{{,.csv}}"
        tables[table] = read_source_csv(spark, path, table)
        if register:
            tables[table].createOrReplaceTempView(table)
    return tables


def read_inferred(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read headed CSV of which nothing is declared: names come from the header, types from
    every record.

    A column is bigint, double, date or string: the first that all its non-empty fields fit.
    Returns the typed table and one row per column: ``position`` (from 1), ``column_name``,
    ``column_type``, ``row_count`` and ``null_count``.
    """
    text = reduce(DataFrame.unionByName, _read_by_header(spark, path, SOURCE_READ_OPTIONS))
    columns = [F.col(f"`{c}`") for c in text.columns]

    def fits(c: Column, pattern: str, kind: str) -> Column:
        fitting = F.when(c.isNotNull(), c.rlike(pattern) & c.try_cast(kind).isNotNull())
        return F.coalesce(F.bool_and(fitting), F.lit(False))

    def inferred(c: Column) -> Column:
        return (
            F.when(fits(c, r"^-?[0-9]+\z", "bigint"), "bigint")
            .when(fits(c, r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z", "double"), "double")
            .when(fits(c, r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z", "date"), "date")
            .otherwise("string")
        )

    profile = text.agg(
        F.array(
            *[
                F.struct(
                    F.lit(i).cast("bigint").alias("position"),
                    F.lit(name).alias("column_name"),
                    inferred(c).alias("column_type"),
                    F.count(F.lit(1)).alias("row_count"),
                    F.count_if(c.isNull()).alias("null_count"),
                )
                for i, (name, c) in enumerate(zip(text.columns, columns), start=1)
            ]
        ).alias("columns")
    ).select(F.inline("columns"))
    found = profile.collect()  # one row per column of the file
    typed = text.select(*[c.cast(row.column_type).alias(row.column_name) for c, row in zip(columns, found)])
    return typed, spark.createDataFrame(found, profile.schema)


def read_inferred_portfolio(spark: SparkSession, folder: str) -> DataFrame:
    """Load the source system's four files without declared columns and make them queryable
    under their own names (``clientes``, ...); one row per column of each file."""
    profiles = []
    for name in schemas.SOURCE_FILE_NAMES.values():
        typed, profile = read_inferred(spark, f"{folder.rstrip('/')}/{name}{{,.csv}}")
        typed.createOrReplaceTempView(name)
        profiles.append(profile.select(F.lit(name).alias("file"), "*"))
    return reduce(DataFrame.unionByName, profiles)


def _plain_decimal(c: Column) -> Column:
    """The shortest plain decimal text of a double, with at least one decimal."""
    cents = c.cast("decimal(38,2)")
    digits = F.when(c.cast("string").contains("E"), c.cast("decimal(38,18)").cast("string")).otherwise(c.cast("string"))
    shortest = F.regexp_replace(F.rtrim(digits, F.lit("0")), r"\.\z", ".0")
    return F.when(cents.cast("double") == c, F.regexp_replace(cents.cast("string"), r"0\z", "")).otherwise(shortest)


def source_fields(df: DataFrame, table: str) -> DataFrame:
    """``df`` as the source system writes it: its column names and the text of every field."""
    fields = zip(schemas.SCHEMAS[table].fields, schemas.SOURCE_HEADERS[table])
    return df.select(
        *[
            (_plain_decimal(F.col(f.name)) if isinstance(f.dataType, T.DoubleType) else F.col(f.name).cast("string")).alias(h)
            for f, h in fields
        ]
    )


def write_source_portfolio(tables: dict[str, DataFrame], folder: str) -> DataFrame:
    """Write the four tables as the source system's CSV files, replacing earlier output.

    Returns one row per record: ``file`` (``clientes``, ...) and the record's text.
    """
    records = []
    for table in schemas.PORTFOLIO_TABLES:
        name = schemas.SOURCE_FILE_NAMES[table]
        text = source_fields(tables[table], table)
        writer = text.write.mode("overwrite").option("maxRecordsPerFile", ROWS_PER_FILE)
        writer.options(**SOURCE_OPTIONS).csv(f"{folder.rstrip('/')}/{name}")
        records.append(text.select(F.lit(name).alias("file"), F.to_csv(F.struct("*"), SOURCE_OPTIONS).alias("record")))
    return reduce(DataFrame.unionByName, records)
