"""Running streaming queries to a table folder with a checkpoint.

Row streams go to a Parquet file sink, which commits each micro-batch in its
own log, so a restarted query neither loses nor repeats rows.  A stream with
several outputs writes each batch to folders named by its batch id, which a
batch run again after a failure replaces.  Small aggregates run in complete mode
and replace their table with each batch's result, so the table always equals the
aggregate over everything read so far; a batch that is run again after a
failure writes the same result again.  Aggregates that grow with the data run in
update mode and put only changed rows into a stored table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from loanflow.session import path_exists
from loanflow.sinks import keyed


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval or "1 minute")


def append_to_folder(
    stream: DataFrame,
    target: str,
    checkpoint: str,
    fmt: str = "parquet",
    available_now: bool = True,
    interval: str | None = None,
    partition_by: list[str] | None = None,
) -> StreamingQuery:
    """Append a row stream to files at ``target``, exactly once."""
    writer = stream.writeStream.format(fmt).outputMode("append").option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return _trigger(writer, available_now, interval).start(target)


def replace_each_batch(
    stream: DataFrame,
    target: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    """Keep an aggregate's full result at ``target``, rewritten per batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target)

    writer = stream.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(write)
    return _trigger(writer, available_now, interval).start()


def put_each_batch(
    stream: DataFrame,
    table: str,
    key: str,
    order: Sequence[str],
    checkpoint: str,
    available_now: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    """Keep an aggregate with one row per ``key`` in the stored table at ``table``.

    A batch hands on only the keys it touched, and only their buckets are rewritten
    (see :func:`loanflow.sinks.keyed.put`).  A batch run again changes nothing, and
    readers always find a whole table.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        keyed.put(batch, table, key, order)
        batch.unpersist()

    writer = stream.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    return _trigger(writer, available_now, interval).start()


def split_each_batch(
    stream: DataFrame,
    outputs: dict[str, Callable[[DataFrame], DataFrame]],
    checkpoint: str,
    available_now: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    """Write several outputs of one stream, each ``path -> transform`` of the
    batch, from a single query, so the source is read and de-duplicated once.

    Each batch writes to ``<path>/batch=<id>``, replaced when the batch runs
    again after a failure, so every output is exactly once.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        for path, transform in outputs.items():
            transform(batch).write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch={batch_id}")
        batch.unpersist()

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return _trigger(writer, available_now, interval).start()


def read_batches(spark, path: str, schema: T.StructType) -> DataFrame:
    """The rows written by :func:`split_each_batch` to one output (none yet
    gives an empty table)."""
    with_batch = T.StructType([*schema.fields, T.StructField("batch", T.LongType())])
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(with_batch).parquet(path).select(*schema.fieldNames())


def run(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish, raising its error if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
