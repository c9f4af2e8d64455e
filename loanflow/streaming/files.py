"""Continuous load of delivered statement files.

New line files arriving in a landing folder are read as a stream in arrival
order, many delivered files per micro-batch when a backlog waits, since each
batch costs several jobs whatever it holds.  Each batch is parsed like
the batch load (header per file, quarantine of malformed records) and
appended to the typed statement table partitioned by ``end_of_period``.

A batch's output goes to folders named after its batch id, replaced when the
batch runs again after a failure, so every file is ingested exactly once
across stops and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from loanflow.schema import LINES_SCHEMA, RAW_COLUMNS
from loanflow.sources.statement_csv import INGESTED_SCHEMA, QUARANTINE_SCHEMA, parse_statement_lines
from loanflow.streaming.runner import run

# Delivered files that one micro-batch takes at most.
FILES_PER_BATCH = 1000


def statement_file_stream(spark: SparkSession, landing: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Lines of the files arriving in ``landing`` (oldest first)."""
    return (
        spark.readStream.schema(LINES_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", "false")
        .parquet(landing)
    )


def ingest_statement_stream(
    spark: SparkSession,
    landing: str,
    target: str,
    quarantine: str,
    checkpoint: str,
    available_now: bool = True,
    files_per_batch: int = FILES_PER_BATCH,
):
    """Start (and, for an available-now run, finish) the continuous load."""

    def load_batch(lines: DataFrame, batch_id: int) -> None:
        lines = lines.persist()
        rows, bad = parse_statement_lines(lines)
        bad.write.mode("overwrite").parquet(f"{quarantine.rstrip('/')}/batch={batch_id}")
        rows.write.mode("overwrite").partitionBy("end_of_period").parquet(f"{target.rstrip('/')}/batch={batch_id}")
        lines.unpersist()

    writer = (
        statement_file_stream(spark, landing, files_per_batch)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(load_batch)
    )
    query = writer.trigger(availableNow=True).start() if available_now else writer.start()
    if available_now:
        run(query)
    return query


def read_streamed_statements(spark: SparkSession, target: str) -> DataFrame:
    """The typed statement table written by the continuous load."""
    schema = T.StructType([*INGESTED_SCHEMA.fields, T.StructField("batch", T.LongType())])
    return spark.read.schema(schema).option("basePath", target).parquet(target).select(*RAW_COLUMNS)


def read_streamed_quarantine(spark: SparkSession, quarantine: str) -> DataFrame:
    schema = T.StructType([*QUARANTINE_SCHEMA.fields, T.StructField("batch", T.LongType())])
    return spark.read.schema(schema).parquet(quarantine).drop("batch")

