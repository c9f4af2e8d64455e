"""Reports across statement periods: loan entry, status changes and the
difference between two snapshots of one period.

Per-loan work is expressed as grouped aggregates and windows partitioned by
``loan_number``; a loan has one row per period, so no window partition grows
with the table.  Rows are first reduced by a grouped aggregate with map-side
partial aggregation, so repeated copies of a row collapse before any shuffle,
however many there are; only the reduced rows move for the per-loan step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanflow.schema import CLEAN_COLUMNS, MISSING_DATE


def _dated_loans(df: DataFrame) -> DataFrame:
    return df.where(F.col("loan_number").isNotNull() & (F.col("end_of_period") != F.lit(MISSING_DATE)))


def new_loans_per_period(df: DataFrame) -> DataFrame:
    """Number of loans whose earliest statement period is each period."""
    first = _dated_loans(df).groupBy("loan_number").agg(F.min("end_of_period").alias("end_of_period"))
    return first.groupBy("end_of_period").agg(F.count(F.lit(1)).alias("new_loans"))


def status_transitions(df: DataFrame) -> DataFrame:
    """Loans whose status changed from their previous period, per period and
    pair of statuses.  A loan's status in a period is its smallest status
    there."""
    per_period = (
        _dated_loans(df).groupBy("loan_number", "end_of_period").agg(F.min("loan_status").alias("to_status"))
    )
    previous = Window.partitionBy("loan_number").orderBy("end_of_period")
    moves = per_period.withColumn("from_status", F.lag("to_status").over(previous)).where(
        F.col("from_status").isNotNull() & (F.col("from_status") != F.col("to_status"))
    )
    return moves.groupBy("end_of_period", "from_status", "to_status").agg(F.count(F.lit(1)).alias("loans"))


def snapshot_diff(history: DataFrame, latest: DataFrame, period) -> DataFrame:
    """Loans whose set of distinct rows for ``period`` differs between history
    and the new snapshot: ``added``, ``removed`` or ``changed``.

    Rows of both sides are grouped on all columns (NULL-safe), which marks each
    distinct row as present in history, the snapshot or both; a loan differs
    when any of its rows is present on one side only.
    """
    cols = list(CLEAN_COLUMNS)

    def side(df: DataFrame, in_history: int) -> DataFrame:
        return (
            df.where((F.col("end_of_period") == F.lit(period)) & F.col("loan_number").isNotNull())
            .select(*cols)
            .withColumns({"_in_h": F.lit(in_history), "_in_l": F.lit(1 - in_history)})
        )

    rows = (
        side(history, 1)
        .unionByName(side(latest, 0))
        .groupBy(*cols)
        .agg(F.max("_in_h").alias("_in_h"), F.max("_in_l").alias("_in_l"))
    )
    per_loan = rows.groupBy("loan_number").agg(
        F.max("_in_h").alias("_has_h"),
        F.max("_in_l").alias("_has_l"),
        F.min(F.col("_in_h") * F.col("_in_l")).alias("_all_shared"),
    )
    return per_loan.where(F.col("_all_shared") == 0).select(
        "loan_number",
        F.when(F.col("_has_h") == 0, F.lit("added"))
        .when(F.col("_has_l") == 0, F.lit("removed"))
        .otherwise(F.lit("changed"))
        .alias("change"),
    )


def match_statements(stated: DataFrame, sent: DataFrame) -> DataFrame:
    """``(loan_number, end_of_period, stated, sent)``: every distinct statement of
    two tables and which of them it occurs in.  Rows without a loan number or
    period are no statements.  Repeats collapse before the one shuffle."""

    def marked(df: DataFrame, name: str) -> DataFrame:
        return df.select("loan_number", "end_of_period", F.lit(name == "stated").alias("stated"), F.lit(name == "sent").alias("sent"))

    both = marked(stated, "stated").unionByName(marked(sent, "sent"))
    identified = (F.col("loan_number") != "") & F.col("end_of_period").isNotNull()
    return both.where(identified).groupBy("loan_number", "end_of_period").agg(F.bool_or("stated").alias("stated"), F.bool_or("sent").alias("sent"))


def publication_counts(matched: DataFrame) -> DataFrame:
    """Statements per period by whether they were stated and sent (see :func:`match_statements`)."""
    return matched.groupBy("end_of_period").agg(
        F.count_if("stated").alias("stated"),
        F.count_if(F.col("stated") & F.col("sent")).alias("published"),
        F.count_if(F.col("stated") & ~F.col("sent")).alias("missing"),
        F.count_if(~F.col("stated")).alias("unexpected"),
    )
