"""Readers for catalog tables and files.

Every reader is lazy and declares its schema where one is known, so Spark
prunes columns and pushes filters into Parquet and ORC scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from loanflow.schema import LOOKUP_SCHEMA, RAW_SCHEMA, TRANSLATION_SCHEMA


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """A whole catalog table."""
    return spark.table(name)


def scan_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def scan_orc(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.orc(path)


def scan_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Comma-separated files with a header and inferred column types (one extra
    pass over the files; prefer an explicit schema for large inputs)."""
    return spark.read.csv(path, header=True, inferSchema=True)


def scan_csv_like_table(
    spark: SparkSession, path: str, table: str, header: bool = False, date_format: str | None = None
) -> DataFrame:
    """Positional CSV read with a catalog table's schema; fields that do not
    parse to their column type become NULL."""
    reader = spark.read.schema(spark.table(table).schema).option("header", header).option("mode", "PERMISSIVE")
    if date_format is not None:
        reader = reader.option("dateFormat", date_format)
    return reader.csv(path)


def scan_lookup_csv(spark: SparkSession, path: str, key: str, value: str) -> DataFrame:
    """A two-column lookup file with a header; fields may be quoted, with quotes in them doubled."""
    schema = T.StructType([T.StructField(key, T.StringType()), T.StructField(value, T.StringType())])
    return spark.read.schema(schema).option("header", True).option("escape", '"').csv(path)


def table_path(root: str, name: str) -> str:
    """Location of a named Parquet table under a data folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def statements(spark: SparkSession, root: str, name: str = "loan_history") -> DataFrame:
    """Raw statements of one table under ``root`` with the raw schema."""
    return spark.read.schema(RAW_SCHEMA).parquet(table_path(root, name))


def country_lookup(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(LOOKUP_SCHEMA).parquet(table_path(root, "country_lookup"))


def borrower_translations(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(TRANSLATION_SCHEMA).parquet(table_path(root, "borrower_translations"))
