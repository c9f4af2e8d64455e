"""The stored statement history: cleaned statements in parts by statement period.

New snapshots are merged into it, either by adding what it lacks or by replacing
statements that were restated.  Both read and write only the periods of the snapshot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanflow.operators import merge
from loanflow.schema import CLEAN_SCHEMA, MISSING_DATE
from loanflow.session import shared_dir
from loanflow.sinks import parts

PERIOD = "end_of_period"
CREATED, INSERTED, RESTATED = "created", "inserted", "restated"


def create(clean: DataFrame, path: str) -> None:
    """Start the history with cleaned statements, unless it exists."""
    if not parts.versions(clean.sparkSession, path):
        parts.change(clean, path, PERIOD, CREATED)


def read(spark: SparkSession, path: str) -> DataFrame:
    """All statements of the history."""
    return parts.read(spark, path, CLEAN_SCHEMA)


def periods(spark: SparkSession, path: str) -> list[str]:
    """The statement periods of the history, as dates written ``YYYY-MM-DD``, without reading it."""
    return sorted({part.split("=")[1] for part, _ in parts.contents(spark, path)})


def _in_periods(folders: set[tuple[str, str]], rows: DataFrame) -> set[tuple[str, str]]:
    """The folders that hold periods of ``rows``."""
    periods = {f"{PERIOD}={r[PERIOD]}" for r in rows.select(PERIOD).distinct().collect()}
    return {(part, made_by) for part, made_by in folders if part in periods}


def insert(updates: DataFrame, path: str, on: Sequence[str] = merge.PERIOD_KEY) -> DataFrame:
    """Add the rows of ``updates`` whose key the history lacks and return them (see
    :func:`loanflow.operators.merge.inserted_rows`).

    Which periods there are is known without reading the history.  With further key
    columns only these are read, and only of the periods that ``updates`` has.
    """
    spark = updates.sparkSession
    if tuple(on) == merge.PERIOD_KEY:
        known = F.col(PERIOD).cast("string").isin(periods(spark, path))
        new = updates.where(~F.coalesce(known, F.lit(False)))
    else:
        found = _in_periods(parts.contents(spark, path), updates)
        new = merge.inserted_rows(parts.read(spark, path, CLEAN_SCHEMA, found), updates, on)
    return parts.read(spark, path, CLEAN_SCHEMA, parts.change(new, path, PERIOD, INSERTED))


def inserted_changes(spark: SparkSession, path: str) -> list[str]:
    """Names of all finished insertions."""
    return [name for name in parts.all_changes(spark, path) if name.startswith(f"{INSERTED}-")]


def read_change(spark: SparkSession, path: str, names: Sequence[str]) -> DataFrame:
    """The rows that some changes wrote."""
    if not names:
        return spark.createDataFrame([], CLEAN_SCHEMA)
    folders = [f"{path}/data/change={name}" for name in names]
    return spark.read.schema(CLEAN_SCHEMA).option("basePath", f"{path}/data").parquet(*folders).select(*CLEAN_SCHEMA.fieldNames())


def restate(updates: DataFrame, path: str, quarantine: str) -> list[str]:
    """Replace statements by their rows in ``updates``, add new ones, and return the periods that changed.

    A statement is a loan in a period; its stored rows give way to all its new ones.
    Rows without a loan number or period identify no statement: those not yet in the
    table at ``quarantine`` are added there.  Only periods whose rows change are
    rewritten, so restating the same again leaves the history as it is.
    """
    spark = updates.sparkSession
    shared_dir(spark)
    updates, key = updates.select(*CLEAN_SCHEMA.fieldNames()).checkpoint(), list(merge.LOAN_PERIOD_KEY)
    identified = F.col("loan_number").isNotNull() & (F.col(PERIOD) != F.lit(MISSING_DATE))
    aside = updates.where(~identified | F.col(PERIOD).isNull())
    parts.change(aside.exceptAll(parts.read(spark, quarantine, CLEAN_SCHEMA)), quarantine, PERIOD, INSERTED)

    updates = updates.where(identified)
    found = parts.contents(spark, path)
    stored = parts.read(spark, path, CLEAN_SCHEMA, _in_periods(found, updates))
    statements = updates.select(*key).distinct()
    # Rows that the stored and the new statements don't hold equally often.
    both = stored.join(statements, key, "left_semi").select(*updates.columns, F.lit(1).alias("_times"))
    both = both.unionByName(updates.withColumn("_times", F.lit(-1)))
    uneven = both.groupBy(*updates.columns).agg(F.sum("_times").alias("_times")).where("_times != 0")
    changed = [r[PERIOD] for r in uneven.select(PERIOD).distinct().collect()]
    if changed:
        here = F.col(PERIOD).isin(*changed)
        kept = stored.where(here).join(statements, key, "left_anti").select(*updates.columns)
        replaced = [f"{PERIOD}={period}" for period in changed]
        parts.change(kept.unionByName(updates.where(here)), path, PERIOD, RESTATED, replaced)
    return sorted(str(period) for period in changed)
