"""Delivered statement CSV files, one row per text line, to typed raw rows.

Each line is one record; a line feed inside a double-quoted field is part of
that field and already inside the line's text.  Fields are split and unquoted
with regular expressions, so parsing runs on the JVM, one line at a time, with
no stitching across rows.  Line 1 of every file is its header and is skipped;
fields are read by position.  Malformed records (a quote that is not closed or
not at a field boundary, or another number of fields than columns) go to a
quarantine with the reason.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanflow.functions.codec import number_text
from loanflow.functions.dates import US_DATE_FORMAT, parse_decimal, parse_us_date
from loanflow.schema import RAW_COLUMNS, RAW_SCHEMA, ddl
from loanflow.session import DEFAULT_PARTITION, list_dir, path_exists

# One field: a double-quoted run with doubled inner quotes, or a run without
# commas and quotes.  Possessive quantifiers keep matching linear on long fields.
QUOTED_FIELD = r'"(?:[^"]++|"")*+"'
PLAIN_FIELD = r'[^,"]*+'
FIELD = f"(?:{QUOTED_FIELD}|{PLAIN_FIELD})"
RECORD_PATTERN = rf"^{FIELD}(?:,{FIELD})*+\z"
# Every field follows a comma once one is put before the record, so no match
# is empty (an empty match would make the search skip the next comma).
FIELD_PATTERN = rf",({FIELD})"

BAD_QUOTING = "bad_quoting"
FIELD_COUNT = "field_count"

INGESTED_SCHEMA = T.StructType([*RAW_SCHEMA.fields, T.StructField("file_name", T.StringType())])

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_number", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)

# The files of one load, with their lines.
LOADED_SCHEMA = T.StructType([T.StructField("file_name", T.StringType()), T.StructField("lines", T.LongType())])


def _unquote(field):
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def split_fields(text):
    """The unquoted fields of one CSV record."""
    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(FIELD_PATTERN), 1), _unquote)


def _typed(raw, field: T.StructField):
    if isinstance(field.dataType, T.DateType):
        return parse_us_date(raw).alias(field.name)
    if isinstance(field.dataType, T.FloatType):
        return parse_decimal(raw, "float").alias(field.name)
    if isinstance(field.dataType, T.DoubleType):
        return parse_decimal(raw, "double").alias(field.name)
    return raw.alias(field.name)


def parse_statement_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(rows, quarantine)`` from statement lines
    ``(file_name, line_number, line, ...)``.

    ``rows`` has the 33 raw columns plus ``file_name``; repeated lines stay
    repeated.  The first line of a file is its header and is skipped; fields
    are read by position.  Text is kept exactly; blank or unparsable dates and numbers
    become NULL.
    """
    text = F.regexp_replace(F.col("line"), r"\r\z", "")
    cleaned = lines.select("file_name", "line_number", "line", text.alias("_text"))
    records = cleaned.where((F.col("line_number") > 1) & (F.col("_text") != ""))
    records = records.withColumn("_fields", split_fields(F.col("_text")))
    reason = (
        F.when(~F.col("_text").rlike(RECORD_PATTERN), F.lit(BAD_QUOTING))
        .when(F.size("_fields") != len(RAW_COLUMNS), F.lit(FIELD_COUNT))
    )
    checked = records.withColumn("_reason", reason)
    quarantine = checked.where(F.col("_reason").isNotNull()).select(
        "file_name", "line_number", "line", F.col("_reason").alias("reason")
    )
    good = checked.where(F.col("_reason").isNull())
    rows = good.select(*[_typed(F.get("_fields", F.lit(i)), f) for i, f in enumerate(RAW_SCHEMA.fields)], "file_name")
    return rows, quarantine


def finished_loads(spark: SparkSession, target: str) -> list[str]:
    """Names of the loads at ``target`` that were finished, as their folders are named."""
    return [name for name in list_dir(spark, f"{target}/files") if path_exists(spark, f"{target}/files/{name}/_SUCCESS")]


def _read_loads(spark: SparkSession, target: str, kind: str, schema: T.StructType) -> DataFrame:
    folders = [f"{target}/{kind}/{name}" for name in finished_loads(spark, target)]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", f"{target}/{kind}").parquet(*folders).select(*schema.fieldNames())


def _write_load(target: str, names: DataFrame, rows: DataFrame, bad: DataFrame) -> None:
    load = f"load={uuid.uuid4().hex}"
    bad.write.parquet(f"{target}/quarantine/{load}")
    rows.write.partitionBy("end_of_period").parquet(f"{target}/rows/{load}")
    names.write.parquet(f"{target}/files/{load}")


def ingest_statement_lines(spark: SparkSession, lines: DataFrame, target: str, table: str | None = None) -> DataFrame:
    """Load the statement files in ``lines`` that ``target`` lacks into its typed
    raw table, partitioned by ``end_of_period``, and set malformed records aside in
    its quarantine.  Returns the 33 raw columns of the whole table.

    Every load writes rows and quarantine into folders of its own and the names of
    its files last.  It counts once these are written, so a file is loaded whole or
    not at all, and what a stopped load left behind is never read.  With ``table``,
    the finished loads are registered as partitions of a catalog table, which is
    made if absent.
    """
    loaded = _read_loads(spark, target, "files", LOADED_SCHEMA).select("file_name")
    new = lines.join(loaded, "file_name", "left_anti")
    names = new.groupBy("file_name").agg(F.count(F.lit(1)).alias("lines"))
    if not names.isEmpty():
        _write_load(target, names, *parse_statement_lines(new))
    if table is not None:
        register_loads(spark, target, table)
    return read_statement_table(spark, target)


def register_loads(spark: SparkSession, target: str, table: str) -> None:
    """Make the finished loads at ``target`` readable as a catalog table."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({ddl(INGESTED_SCHEMA)}, load string) "
        f"USING parquet PARTITIONED BY (load, end_of_period) LOCATION '{target}/rows'"
    )
    known = {r[0].split("/")[0] for r in spark.sql(f"SHOW PARTITIONS {table}").collect()}
    for load in finished_loads(spark, target):
        periods = [name.split("=")[1] for name in list_dir(spark, f"{target}/rows/{load}") if "=" in name]
        if load in known or not periods:
            continue
        values = ["null" if period == DEFAULT_PARTITION else f"DATE '{period}'" for period in periods]
        added = [f"PARTITION (load = '{load.split('=')[1]}', end_of_period = {value})" for value in values]
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {' '.join(added)}")


def read_quarantine(spark: SparkSession, target: str) -> DataFrame:
    """The malformed records of all finished loads."""
    return _read_loads(spark, target, "quarantine", QUARANTINE_SCHEMA)


def read_statement_table(spark: SparkSession, target: str) -> DataFrame:
    """The rows of all finished loads with the raw column order."""
    return _read_loads(spark, target, "rows", INGESTED_SCHEMA).select(*RAW_COLUMNS)


def quarantine_report(lines: DataFrame) -> DataFrame:
    """Malformed records per delivered file and reason, with the file's
    record count, for monitoring deliveries."""
    text = F.regexp_replace(F.col("line"), r"\r\z", "")
    records = (
        lines.where((F.col("line_number") > 1) & (text != ""))
        .groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("records"))
    )
    _, bad = parse_statement_lines(lines)
    counted = bad.groupBy("file_name", "reason").agg(F.count(F.lit(1)).alias("quarantined"))
    return counted.join(records, "file_name").select("file_name", "reason", "quarantined", "records")


def bulk_load(spark: SparkSession, folder: str, target: str, table: str) -> None:
    """Load the statement CSV files in ``folder`` that ``target`` lacks into a typed catalog table, which is made
    if absent.  As with :func:`ingest_statement_lines`, a load counts as a whole once it is finished."""
    loaded = {r["file_name"] for r in _read_loads(spark, target, "files", LOADED_SCHEMA).collect()}
    names = [name for name in list_dir(spark, folder) if not name.startswith(("_", ".")) and name not in loaded]
    if names:
        rows = load_statement_csv(spark, [f"{folder}/{name}" for name in names])
        listed = spark.createDataFrame([(name, None) for name in names], LOADED_SCHEMA)
        _write_load(target, listed, rows, spark.createDataFrame([], QUARANTINE_SCHEMA))
    register_loads(spark, target, table)


def write_statement_csv(rows: DataFrame, path: str) -> None:
    """Write raw statements as statement CSV files, in the layout that :func:`load_statement_csv` reads.  The layout
    has no text for a missing value, so NULL text can't be told from ''; numbers that aren't finite count as missing."""

    def text(field: T.StructField):
        col = F.col(field.name)
        if isinstance(field.dataType, T.DateType):
            col = F.date_format(col, US_DATE_FORMAT)
        elif isinstance(field.dataType, (T.FloatType, T.DoubleType)):
            col = F.when(F.abs(col) < float("inf"), number_text(col))
        return F.coalesce(col, F.lit("")).alias(field.name)

    options = {"emptyValue": "", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    rows.select(*map(text, RAW_SCHEMA.fields)).write.csv(path, header=True, quote='"', escape='"', **options)


def load_statement_csv(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Bulk load of delivered statement CSV files from a folder, a glob or several paths.

    Fields are comma-separated, double-quoted when they hold a comma, quote or
    line feed (quotes doubled), and read by position into the 33 raw columns
    after a header line.  Quoted line feeds are kept, so files are read whole
    per task (``multiLine``); text is kept exactly and blank text stays ''.
    Dates read as month/day/four-digit year with anything after a space
    ignored; blank or invalid dates and numbers become NULL.

    For field-count checks and quarantine of malformed records, load the
    files' lines with :func:`ingest_statement_lines` instead.
    """
    text_schema = T.StructType([T.StructField(c, T.StringType()) for c in RAW_COLUMNS])
    rows = (
        spark.read.schema(text_schema)
        .options(
            header="true",
            multiLine="true",
            quote='"',
            escape='"',
            ignoreLeadingWhiteSpace="false",
            ignoreTrailingWhiteSpace="false",
            mode="PERMISSIVE",
        )
        .csv(path)
    )
    # The files have no NULL marker: a blank field is read as NULL and is ''.
    return rows.select(*[_typed(F.coalesce(F.col(f.name), F.lit("")), f) for f in RAW_SCHEMA.fields])
