"""Ingest jobs: delivered statement files and database copies into the typed
raw statement table."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from loanflow.schema import LINES_SCHEMA, RAW_SCHEMA
from loanflow.session import run_dir
from loanflow.sources import database, statement_csv, tables

# Catalog names the jobs register their folders under.
RAW_TABLE = "loanstatement"


def _suffix(path: str) -> str:
    """What tells the catalog tables of two folders apart."""
    return hashlib.md5(path.encode()).hexdigest()[:12]


def ingest_statement_csv(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Load the delivered statement lines into the typed table, partitioned by
    period, with malformed records quarantined and the loads registered as a
    catalog table.  A lasting ``target`` takes only files it lacks."""
    work = target or run_dir(spark, "ingest-statement-csv")
    lines = spark.read.schema(LINES_SCHEMA).parquet(tables.table_path(root, "statement_lines"))
    return statement_csv.ingest_statement_lines(spark, lines, work, table=f"{RAW_TABLE}_{_suffix(work)}")


def _source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A statement table read through a connector; here Parquet files stand in
    for the source database."""
    return database.read_source(
        spark, "parquet", {"path": tables.table_path(root, name)}, name, "end_of_period", 8, RAW_SCHEMA
    )


def import_statements_full(spark: SparkSession, root: str) -> DataFrame:
    """Copy the whole source table to tab-delimited files, registered as an
    external table, and read it back."""
    work = run_dir(spark, "import-full")
    return database.import_full(
        _source(spark, root, "loan_history"), f"{work}/loanstatement", table=f"{RAW_TABLE}_{_suffix(work)}"
    )


def import_statements_incremental(spark: SparkSession, root: str) -> DataFrame:
    """A full import of history, then an incremental import of the newer
    source rows; returns the appended rows."""
    work = run_dir(spark, "import-incremental")
    target = f"{work}/loanstatement"
    database.import_full(_source(spark, root, "loan_history"), target)
    appended, _ = database.import_incremental(
        _source(spark, root, "loan_latest"), target, "end_of_period", marks=f"{work}/marks"
    )
    return appended


def ingest_quarantine_report(spark: SparkSession, root: str) -> DataFrame:
    """Malformed records per delivered statement file and reason."""
    lines = spark.read.schema(LINES_SCHEMA).parquet(tables.table_path(root, "statement_lines"))
    return statement_csv.quarantine_report(lines)
