"""Statement rows on a message topic: publishing, subscribing and decoding.

A message carries one cleaned statement row as a UTF-8 JSON array of its 32
fields as text, with no key.  Consumers accept a payload encoded once or
encoded a second time as a JSON string, and set aside values that do not
decode, with the reason.

Sources and sinks are given as a Spark format plus options: ``kafka`` on a
cluster, or a folder of Parquet or JSON files of the same
``(topic, partition, offset, timestamp, key, value)`` shape.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanflow.functions.codec import decode_row_array, row_json_array, typed_fields
from loanflow.functions.money import money_sum
from loanflow.schema import CLEAN_COLUMNS, CLEAN_SCHEMA, MESSAGE_SCHEMA

STATEMENT_TOPIC = "loans"
RECORD_KEY = ["topic", "partition", "offset"]

# Decoded statement rows and quarantined records as consumers write them.
DECODED_SCHEMA = T.StructType(
    [MESSAGE_SCHEMA["partition"], MESSAGE_SCHEMA["offset"], MESSAGE_SCHEMA["timestamp"], *CLEAN_SCHEMA.fields]
)
# The latest row of a loan, and what decides which one that is.
LATEST_SCHEMA = T.StructType(
    [*CLEAN_SCHEMA.fields, MESSAGE_SCHEMA["partition"], MESSAGE_SCHEMA["offset"], MESSAGE_SCHEMA["timestamp"]]
)
LATEST_ORDER = ["end_of_period", "timestamp", "partition", "offset"]
QUARANTINE_SCHEMA = T.StructType(
    [
        MESSAGE_SCHEMA["partition"],
        MESSAGE_SCHEMA["offset"],
        MESSAGE_SCHEMA["timestamp"],
        MESSAGE_SCHEMA["value"],
        T.StructField("reason", T.StringType()),
    ]
)


def publish_messages(clean: DataFrame, topic: str = STATEMENT_TOPIC) -> DataFrame:
    """One unkeyed message per cleaned row: ``(topic, key, value)``."""
    return clean.select(
        F.lit(topic).alias("topic"),
        F.lit(None).cast("binary").alias("key"),
        F.encode(row_json_array(CLEAN_SCHEMA), "UTF-8").alias("value"),
    )


def deliver(messages: DataFrame, fmt: str, options: Mapping[str, str], mode: str = "append") -> None:
    """Deliver messages in one batch: to a broker with ``kafka``, else to files."""
    writer = messages.write.format(fmt).options(**options)
    if fmt == "kafka":
        writer.save()
    else:
        writer.mode(mode).save()


def publish_stream(
    clean: DataFrame,
    fmt: str,
    options: Mapping[str, str],
    checkpoint: str,
    topic: str = STATEMENT_TOPIC,
    available_now: bool = True,
):
    """Publish a stream of cleaned rows continuously, one message per row; the
    checkpoint keeps which input was published.  A broker sink delivers at
    least once, so consumers drop repeats by partition and offset."""
    writer = (
        publish_messages(clean, topic)
        .writeStream.format(fmt)
        .options(**options)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return writer.trigger(availableNow=True).start() if available_now else writer.start()


def subscribe(spark: SparkSession, fmt: str, options: Mapping[str, str]) -> DataFrame:
    """A streaming DataFrame of messages from the earliest available offset.

    Progress is kept by the query's checkpoint, so a restarted query resumes
    after the last committed batch.
    """
    reader = spark.readStream.format(fmt)
    if fmt == "kafka":
        reader = reader.option("startingOffsets", "earliest")
    else:
        reader = reader.schema(MESSAGE_SCHEMA)
    return reader.options(**options).load().select(*[f.name for f in MESSAGE_SCHEMA.fields])


def distinct_records(messages: DataFrame) -> DataFrame:
    """One message per ``(topic, partition, offset)``: a record delivered twice
    counts once.  On a stream this keeps the keys seen in the state store."""
    return messages.dropDuplicates(RECORD_KEY)


def decoded_records(messages: DataFrame, topic: str = STATEMENT_TOPIC) -> DataFrame:
    """Records of the statement topic, as often as delivered, with their decoded payload."""
    return messages.where(F.col("topic") == F.lit(topic)).withColumn("_decoded", decode_row_array(F.col("value")))


def statement_records(messages: DataFrame, topic: str = STATEMENT_TOPIC) -> DataFrame:
    """Distinct records of the statement topic with their decoded payload."""
    return decoded_records(distinct_records(messages.where(F.col("topic") == F.lit(topic))), topic)


def decoded_rows(records: DataFrame) -> DataFrame:
    """Records that decode, as ``partition, offset, timestamp`` and the 32
    typed cleaned columns."""
    return records.where(F.col("_decoded.reason").isNull()).select(
        "partition", "offset", "timestamp", *typed_fields(F.col("_decoded.fields"), CLEAN_SCHEMA)
    )


def quarantined_records(records: DataFrame) -> DataFrame:
    """Records that do not decode, with the value as delivered and the reason."""
    return records.where(F.col("_decoded.reason").isNotNull()).select(
        "partition", "offset", "timestamp", "value", F.col("_decoded.reason").alias("reason")
    )


def log_line(topic: Column, partition: Column, offset: Column, key: Column, value: Column) -> Column:
    """``topic:partition:offset: key=<key> value=<value>``; a NULL key prints as
    ``None`` and invalid UTF-8 bytes become U+FFFD."""

    def text(b: Column) -> Column:
        return F.make_valid_utf8(b.cast("string"))

    return F.concat(
        topic,
        F.lit(":"),
        partition.cast("string"),
        F.lit(":"),
        offset.cast("string"),
        F.lit(": key="),
        F.coalesce(text(key), F.lit("None")),
        F.lit(" value="),
        F.coalesce(text(value), F.lit("None")),
    )


def log_lines(messages: DataFrame) -> DataFrame:
    """One log line per distinct record of every topic."""
    return distinct_records(messages).select(
        log_line(F.col("topic"), F.col("partition"), F.col("offset"), F.col("key"), F.col("value")).alias("line")
    )


def hourly_counts(records: DataFrame) -> DataFrame:
    """Records and undecodable records per whole hour of publish time.  There
    is no watermark: a record published out of order still counts in its own
    hour, and the state holds one row per hour."""
    return (
        records.groupBy(F.window("timestamp", "1 hour"))
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_if(F.col("_decoded.reason").isNotNull()).alias("undecodable"),
        )
        .select(F.col("window.start").alias("window_start"), "records", "undecodable")
    )


def region_totals(rows: DataFrame) -> DataFrame:
    """Decoded rows and summed principal (NULL as 0) per region; the state
    holds one row per region."""
    return rows.groupBy("region").agg(
        F.count(F.lit(1)).alias("messages"),
        F.coalesce(money_sum("orig_prin_amount"), F.lit(0.0)).alias("principal"),
    )


def latest_per_loan(rows: DataFrame) -> DataFrame:
    """The decoded row with the latest period per loan; ties go to the latest
    timestamp, then the greatest partition, then the greatest offset.  One
    ``max_by`` per loan, so the result depends neither on batch boundaries nor on
    records delivered twice."""
    order = F.struct(*LATEST_ORDER)
    payload = F.struct(*LATEST_SCHEMA.fieldNames())
    return (
        rows.where(F.col("loan_number").isNotNull())
        .groupBy("loan_number")
        .agg(F.max_by(payload, order).alias("_latest"))
        .select("_latest.*")
    )
