"""Stored tables that change part by part.

A table's rows lie in parts by the value of one column, such as a statement period or
a bucket of keys.  Every change writes the parts it touches into a folder of its own,
and then a new version lists the folders that make up the table.  A version counts
once its success marker is there, so a change stopped at any point leaves the table as
it was and is simply run again.  Files are neither rewritten nor removed: parts that a
change doesn't touch keep theirs, and whoever reads an older version can finish.

A table has one writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from loanflow.session import list_dir, path_exists

VERSION_SCHEMA = "part string, change string"


def versions(spark: SparkSession, path: str) -> list[str]:
    """Names of the table's finished versions, oldest first; none if it doesn't exist."""
    return [name for name in list_dir(spark, f"{path}/versions") if path_exists(spark, f"{path}/versions/{name}/_SUCCESS")]


def contents(spark: SparkSession, path: str) -> set[tuple[str, str]]:
    """The ``(part, change)`` folders of the newest version.  A part is named as its folder, ``column=value``."""
    newest = versions(spark, path)[-1:]
    rows = spark.read.schema(VERSION_SCHEMA).parquet(f"{path}/versions/{newest[0]}").collect() if newest else []
    return {(r["part"], r["change"]) for r in rows}


def all_changes(spark: SparkSession, path: str) -> list[str]:
    """Every change that was finished, also those whose parts were replaced since."""
    finished = [f"{path}/versions/{name}" for name in versions(spark, path)]
    if not finished:
        return []
    return sorted(r["change"] for r in spark.read.schema(VERSION_SCHEMA).parquet(*finished).select("change").distinct().collect())


def read(spark: SparkSession, path: str, schema: T.StructType, folders: Collection[tuple[str, str]] | None = None) -> DataFrame:
    """The table's rows, or those of some of its folders.  Filters on the column of the parts skip whole folders."""
    found = sorted(contents(spark, path) if folders is None else folders)
    if not found:
        return spark.createDataFrame([], schema)
    paths = [f"{path}/data/change={change}/{part}" for part, change in found]
    return spark.read.schema(schema).option("basePath", f"{path}/data").parquet(*paths).select(*schema.fieldNames())


def change(rows: DataFrame, path: str, by: str, kind: str, replaced: Collection[str] = ()) -> set[tuple[str, str]]:
    """Add rows to the table, in place of the parts in ``replaced``, and return the folders they are in.

    Without rows and parts to replace the table keeps its version.  A part that holds
    much of the rows is written by several tasks.
    """
    spark = rows.sparkSession
    name = f"{kind}-{uuid.uuid4().hex}"
    folder = f"{path}/data/change={name}"
    rows.hint("rebalance", by).write.partitionBy(by).parquet(folder)
    written = {(part, name) for part in list_dir(spark, folder) if part.startswith(f"{by}=")}
    before, finished = contents(spark, path), versions(spark, path)
    after = {(part, made_by) for part, made_by in before if part not in replaced} | written
    if after != before or not finished:
        number = int(finished[-1].split("-")[0]) + 1 if finished else 1
        listed = spark.createDataFrame(sorted(after), VERSION_SCHEMA)
        listed.coalesce(1).write.parquet(f"{path}/versions/{number:08d}-{uuid.uuid4().hex[:8]}")
    return written
