"""Data-quality reports over raw statements."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanflow.functions.text import blank_or_null, label_blank, normalize_borrower
from loanflow.operators import lookups
from loanflow.schema import BLANK_LABEL


def null_profile(df: DataFrame) -> DataFrame:
    """Number of NULLs per column (NaN and ``''`` are values), one pass over the
    data and one row per column."""
    counts = df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in df.columns])
    return counts.unpivot([], df.columns, "column_name", "null_count")


def duplicate_statement_rows(raw: DataFrame, keys: tuple[str, ...] = ("loan_number", "end_of_period")) -> DataFrame:
    """Keys held by more than one row, with the number of rows and of distinct
    row versions (NULL equal to NULL, NaN equal to NaN).

    Two aggregations, both with map-side partial aggregation: versions are
    counted per distinct row first, then per key, so no group is ever
    materialised in one task.
    """
    versions = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        versions.groupBy(*keys)
        .agg(F.sum("_copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        .where(F.col("rows") > 1)
    )


def unresolved_guarantor_codes(raw: DataFrame, countries: DataFrame) -> DataFrame:
    """Non-blank guarantor codes that no usable lookup pair resolves (exact
    comparison), with the number of raw rows carrying each."""
    codes = lookups.name_by_code(countries).select(F.col("country_code").alias("gaurantor_countrycode"))
    counted = (
        raw.where(~blank_or_null(F.col("gaurantor_countrycode")))
        .groupBy("gaurantor_countrycode")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return counted.join(codes, "gaurantor_countrycode", "left_anti")


def borrower_normalization_map(raw: DataFrame, translations: DataFrame | None) -> DataFrame:
    """Each distinct raw borrower spelling and the name cleaning gives it:
    blank labelled, translated by exact match, then normalised."""
    names = lookups.distinct_borrowers(raw)
    out = names.withColumn("normalized", label_blank(F.col("borrower"), BLANK_LABEL))
    if translations is not None:
        out = lookups.translate_borrower(out, translations, col="normalized")
    return out.withColumn("normalized", normalize_borrower(F.col("normalized")))
