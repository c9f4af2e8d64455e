"""Streaming jobs over the statement topic.

Each job subscribes to the topic from the earliest offset, runs until the
available messages are consumed, with a checkpoint, and returns its output
table read back.  Here the topic is the ``loan_messages`` Parquet table of a
data folder, read as a file stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanflow.session import run_dir
from loanflow.sinks import keyed
from loanflow.sources import tables
from loanflow.streaming import messages, runner


def topic_source(root: str) -> tuple[str, dict[str, str]]:
    """The message table of a data folder as a file-stream source (a glob, so
    the source watches the folder for that one file name)."""
    path = tables.table_path(root, "loan_messages")
    return "parquet", {"path": path[:-1] + "[" + path[-1] + "]"}


def _records(spark: SparkSession, root: str) -> DataFrame:
    fmt, options = topic_source(root)
    return messages.statement_records(messages.subscribe(spark, fmt, options))


def consume_statement_messages(spark: SparkSession, root: str) -> DataFrame:
    """Decoded statement rows, one per record, with undecodable records set
    aside in a quarantine folder by the same query."""
    work = run_dir(spark, "consume")
    outputs = {f"{work}/rows": messages.decoded_rows, f"{work}/quarantine": messages.quarantined_records}
    runner.run(runner.split_each_batch(_records(spark, root), outputs, f"{work}/ck"))
    return runner.read_batches(spark, f"{work}/rows", messages.DECODED_SCHEMA)


def stream_quarantine_bad_messages(spark: SparkSession, root: str) -> DataFrame:
    work = run_dir(spark, "quarantine")
    runner.run(
        runner.append_to_folder(messages.quarantined_records(_records(spark, root)), f"{work}/out", f"{work}/ck")
    )
    return spark.read.parquet(f"{work}/out")


def stream_log_lines(spark: SparkSession, root: str) -> DataFrame:
    work = run_dir(spark, "log-lines")
    fmt, options = topic_source(root)
    lines = messages.log_lines(messages.subscribe(spark, fmt, options))
    runner.run(runner.append_to_folder(lines, f"{work}/out", f"{work}/ck"))
    return spark.read.parquet(f"{work}/out")


def stream_hourly_counts(spark: SparkSession, root: str) -> DataFrame:
    work = run_dir(spark, "hourly")
    runner.run(runner.replace_each_batch(messages.hourly_counts(_records(spark, root)), f"{work}/out", f"{work}/ck"))
    return spark.read.parquet(f"{work}/out")


def stream_region_totals(spark: SparkSession, root: str) -> DataFrame:
    work = run_dir(spark, "region-totals")
    rows = messages.decoded_rows(_records(spark, root))
    runner.run(runner.replace_each_batch(messages.region_totals(rows), f"{work}/out", f"{work}/ck"))
    return spark.read.parquet(f"{work}/out")


def stream_latest_per_loan(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The latest row of every loan, kept in a stored table as messages come in.  A lasting ``target`` goes on
    from where the last run ended."""
    work = target or run_dir(spark, "latest-per-loan")
    fmt, options = topic_source(root)
    rows = messages.decoded_rows(messages.decoded_records(messages.subscribe(spark, fmt, options)))
    latest, table = messages.latest_per_loan(rows), f"{work}/latest"
    runner.run(runner.put_each_batch(latest, table, "loan_number", messages.LATEST_ORDER, f"{work}/ck"))
    return keyed.read(spark, table, messages.LATEST_SCHEMA).drop("timestamp")
