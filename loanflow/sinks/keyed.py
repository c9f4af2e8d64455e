"""Stored tables with one row per key, changed by putting rows.

Rows lie in buckets by a hash of their key.  A put rewrites only the buckets in which
a row changes, so its cost follows the rows put, not the size of the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanflow.session import shared_dir
from loanflow.sinks import parts

BUCKETS = 64


def _bucket(key: str, buckets: int) -> Column:
    return F.format_string("%05d-of-%05d", F.pmod(F.hash(key), F.lit(buckets)), F.lit(buckets))


def put(rows: DataFrame, path: str, key: str, order: Sequence[str], buckets: int = BUCKETS) -> list[str]:
    """Put ``rows``, at most one per key, into the table at ``path`` and return the buckets that changed.

    A row replaces the stored one of its key unless that one is greater in the columns
    ``order``, so of equals the later put wins.  Putting the same rows again changes
    nothing, and rows with a NULL key are left out.  The first put makes the table, in
    ``buckets`` buckets; aim at some hundred megabytes in each.
    """
    spark = rows.sparkSession
    shared_dir(spark)
    columns, rows = rows.columns, rows.where(F.col(key).isNotNull())
    if not parts.versions(spark, path):
        return sorted(part for part, _ in parts.change(rows.withColumn("bucket", _bucket(key, buckets)), path, "bucket", "put"))
    found = parts.contents(spark, path)
    if found:
        buckets = int(next(iter(found))[0].rsplit("-", 1)[1])
    rows = rows.withColumn("bucket", _bucket(key, buckets))

    text = F.to_json(F.struct(*columns))
    stored = parts.read(spark, path, rows.drop("bucket").schema, found)
    stored = stored.select(F.col(key).alias("_key"), F.struct(*order).alias("_order"), text.alias("_text"))
    newer = F.col("_key").isNull() | ((F.struct(*order) >= F.col("_order")) & (text != F.col("_text")))
    changed = rows.join(stored, F.col(key) == F.col("_key"), "left").where(newer).select(*columns, "bucket").checkpoint()
    touched = {f"bucket={r['bucket']}" for r in changed.select("bucket").distinct().collect()}
    if touched:
        kept = parts.read(spark, path, rows.drop("bucket").schema, {(part, made_by) for part, made_by in found if part in touched})
        kept = kept.withColumn("bucket", _bucket(key, buckets)).join(changed.select(key), key, "left_anti")
        parts.change(kept.select(*changed.columns).unionByName(changed), path, "bucket", "put", touched)
    return sorted(touched)


def read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All rows of the table."""
    return parts.read(spark, path, schema)
