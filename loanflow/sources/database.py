"""Copies of a source database table into tab-delimited text files.

The source is read through any Spark connector.  With JDBC, the read is split
into parallel slices on a numeric or date column (``partitionColumn`` with
bounds taken from the table), and filters on the check column are pushed into
the database query.  The text files are partitioned by the check column
(``end_of_period``), so the high-water mark of an incremental import comes from
the folder listing instead of a scan, and readers that filter on a period read
only its folder.  They are registered as an external catalog table that reads
them back exactly: NULL is ``\\N``, text that starts with a backslash gets another
one, and fields holding tabs, quotes or line feeds are quoted.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanflow.schema import RAW_SCHEMA, ddl
from loanflow.session import DEFAULT_PARTITION, list_dir
from loanflow.sinks.files import escape_text, unescape_text

PARTITION_COLUMN = "end_of_period"

TSV_OPTIONS = {
    "sep": "\t",
    "header": "false",
    "nullValue": "\\N",
    "emptyValue": '""',
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
}
TSV_READ_OPTIONS = {k: v for k, v in TSV_OPTIONS.items() if k != "emptyValue"} | {
    "lineSep": "\n",  # else a carriage return inside a text ends the row
    "multiLine": "true",
    "mode": "FAILFAST",
}


def read_source(
    spark: SparkSession,
    fmt: str,
    options: Mapping[str, str],
    table: str,
    split_column: str | None = None,
    num_partitions: int | None = None,
    schema: T.StructType | None = None,
) -> DataFrame:
    """A source table through a connector.  For ``jdbc``, ``split_column`` and
    ``num_partitions`` read the table in parallel slices between the column's
    smallest and largest values; other connectors split their input
    themselves."""
    reader = spark.read.format(fmt).options(**options)
    if fmt != "jdbc":
        if schema is not None:
            reader = reader.schema(schema)
        return reader.load()
    reader = reader.option("dbtable", table)
    if split_column is not None and num_partitions:
        bounds = (
            spark.read.format("jdbc")
            .options(**options)
            .option("query", f"SELECT MIN({split_column}) AS lo, MAX({split_column}) AS hi FROM {table}")
            .load()
            .first()
        )
        if bounds is not None and bounds["lo"] is not None:
            reader = reader.options(
                partitionColumn=split_column,
                lowerBound=str(bounds["lo"]),
                upperBound=str(bounds["hi"]),
                numPartitions=str(num_partitions),
            )
    return reader.load()


def write_tsv(df: DataFrame, target: str, mode: str, partition_by: str = PARTITION_COLUMN) -> None:
    escape_text(df, keep=[partition_by]).write.options(**TSV_OPTIONS).mode(mode).partitionBy(partition_by).csv(target)


def register_tsv_table(
    spark: SparkSession, name: str, location: str, schema: T.StructType = RAW_SCHEMA, partition_by: str = PARTITION_COLUMN
) -> None:
    """Register tab-delimited files as an external partitioned table and, under ``name``, a view of it with the
    texts as they were, both if absent."""
    files = f"{name}_files"
    opts = ", ".join(f"'{k}' '{_escape(v)}'" for k, v in TSV_READ_OPTIONS.items())
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {files} ({ddl(schema)}) USING csv OPTIONS ({opts}) "
        f"PARTITIONED BY ({partition_by}) LOCATION '{location}'"
    )
    spark.catalog.recoverPartitions(files)
    text = [f.name for f in schema.fields if isinstance(f.dataType, T.StringType) and f.name != partition_by]
    plain = lambda c: f"CASE WHEN startswith({c}, r'\\') THEN substr({c}, 2) ELSE {c} END AS {c}" if c in text else c
    spark.sql(f"CREATE VIEW IF NOT EXISTS {name} AS SELECT {', '.join(map(plain, schema.fieldNames()))} FROM {files}")


def _escape(value: str) -> str:
    return value.replace("\\", "\\\\").replace("'", "\\'").replace("\t", "\\t")


def read_tsv(spark: SparkSession, location: str, schema: T.StructType = RAW_SCHEMA) -> DataFrame:
    """Tab-delimited files read back with ``schema``, in its column order."""
    df = spark.read.schema(schema).options(**TSV_READ_OPTIONS).option("basePath", location).csv(location)
    return unescape_text(df.select(*schema.fieldNames()), keep=[PARTITION_COLUMN])


def import_full(source: DataFrame, target: str, table: str | None = None) -> DataFrame:
    """Copy every source row to tab-delimited files in ``target`` (replacing
    what is there) and return the rows read back."""
    spark = source.sparkSession
    write_tsv(source, target, "overwrite")
    if table is not None:
        register_tsv_table(spark, table, target, source.schema)
        spark.catalog.refreshTable(f"{table}_files")
        return spark.table(table).select(*source.schema.fieldNames())
    return read_tsv(spark, target, source.schema)


def _parse_partition(text: str, dtype: T.DataType):
    if isinstance(dtype, T.DateType):
        return _dt.date.fromisoformat(text)
    if isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType)):
        return int(text)
    return text


def high_water_mark(spark: SparkSession, target: str, check_column: str, schema: T.StructType = RAW_SCHEMA):
    """The largest non-NULL value of the check column already in the target,
    read from its partition folders."""
    prefix = f"{check_column}="
    dtype = schema[check_column].dataType
    values = [
        _parse_partition(name[len(prefix) :], dtype)
        for name in list_dir(spark, target)
        if name.startswith(prefix) and name[len(prefix) :] != DEFAULT_PARTITION
    ]
    return max(values) if values else None


def import_incremental(
    source: DataFrame,
    target: str,
    check_column: str = "end_of_period",
    last_value=None,
    marks: str | None = None,
) -> tuple[DataFrame, object]:
    """Append the source rows whose check column is strictly greater than
    ``last_value`` (by default the target's current largest value) and return
    ``(appended rows read back, new mark)``.

    The append is one write job, committed or not as a whole; because the
    default mark is read from the target itself, a rerun after a stopped run
    appends the same rows once and a rerun after success appends nothing.
    With ``marks``, the new mark is also recorded there.
    """
    spark = source.sparkSession
    if last_value is None:
        last_value = high_water_mark(spark, target, check_column, source.schema)
    rows = source if last_value is None else source.where(F.col(check_column) > F.lit(last_value))
    rows = rows.where(F.col(check_column).isNotNull())
    write_tsv(rows, target, "append", check_column)
    appended = read_tsv(spark, target, source.schema)
    if last_value is not None:
        appended = appended.where(F.col(check_column) > F.lit(last_value))
    new_mark = high_water_mark(spark, target, check_column, source.schema) or last_value
    if marks is not None and new_mark is not None:
        spark.createDataFrame([(check_column, str(new_mark))], "check_column string, mark string").withColumn(
            "recorded_at", F.current_timestamp()
        ).write.mode("append").parquet(marks)
    return appended, new_mark
