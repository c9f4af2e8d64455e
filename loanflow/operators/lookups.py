"""Country and borrower lookups.

Lookups are left equi-joins against dimension tables.  Each dimension is
reduced to one row per join key first (``min`` over duplicates), so a join can
never multiply statement rows.  The join strategy is left to the planner: it
broadcasts a dimension only when its estimated size, or with adaptive execution
its measured size, is under ``spark.sql.autoBroadcastJoinThreshold``, and
otherwise shuffles both sides on the key (splitting skewed partitions of the
statements, such as one borrower holding a quarter of all rows).  Joins whose
result columns a query does not use are removed by the optimizer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanflow.functions.text import blank_or_null
from loanflow.schema import MISALIGNED_COUNTRIES


def country_pairs(raw: DataFrame) -> DataFrame:
    """Distinct ``(country_code, country)`` pairs of raw statements, before any
    filter; NULL is a value, and case and trailing spaces distinguish names."""
    return raw.select("country_code", "country").distinct()


def usable_pairs(countries: DataFrame) -> DataFrame:
    """Pairs fit to resolve codes and names: neither side NULL or ``''`` and the
    name not one of the values of slid rows."""
    return countries.where(
        ~blank_or_null(F.col("country_code"))
        & ~blank_or_null(F.col("country"))
        & ~F.col("country").isin(*MISALIGNED_COUNTRIES)
    )


def name_by_code(countries: DataFrame) -> DataFrame:
    """One name per code: the smallest, so repeated codes never multiply rows."""
    return usable_pairs(countries).groupBy("country_code").agg(F.min("country").alias("country"))


def code_by_name(countries: DataFrame) -> DataFrame:
    """One code per name: the smallest."""
    return usable_pairs(countries).groupBy("country").agg(F.min("country_code").alias("country_code"))


def repair_guarantors(df: DataFrame, countries: DataFrame) -> DataFrame:
    """Fill a NULL or ``''`` guarantor name from the row's original guarantor
    code, and a NULL or ``''`` guarantor code from its original name.

    Both lookups read the values as they arrived, so one repair never feeds the
    other.  Unresolved values are kept as they are.
    """
    names = name_by_code(countries).select(
        F.col("country_code").alias("_g_code_key"), F.col("country").alias("_g_name_found")
    )
    codes = code_by_name(countries).select(
        F.col("country").alias("_g_name_key"), F.col("country_code").alias("_g_code_found")
    )
    joined = df.join(names, df["gaurantor_countrycode"] == names["_g_code_key"], "left").join(
        codes, df["gaurantor_country"] == codes["_g_name_key"], "left"
    )
    name, code = F.col("gaurantor_country"), F.col("gaurantor_countrycode")
    return joined.withColumns(
        {
            "gaurantor_country": F.when(
                blank_or_null(name) & F.col("_g_name_found").isNotNull(), F.col("_g_name_found")
            ).otherwise(name),
            "gaurantor_countrycode": F.when(
                blank_or_null(code) & F.col("_g_code_found").isNotNull(), F.col("_g_code_found")
            ).otherwise(code),
        }
    ).drop("_g_code_key", "_g_name_found", "_g_name_key", "_g_code_found")


def guarantor_name_from_code(df: DataFrame, countries: DataFrame) -> DataFrame:
    """Repair only the guarantor name from its code."""
    names = name_by_code(countries).select(F.col("country_code").alias("_key"), F.col("country").alias("_found"))
    name = F.col("gaurantor_country")
    return (
        df.join(names, df["gaurantor_countrycode"] == names["_key"], "left")
        .withColumn(
            "gaurantor_country",
            F.when(blank_or_null(name) & F.col("_found").isNotNull(), F.col("_found")).otherwise(name),
        )
        .drop("_key", "_found")
    )


def guarantor_code_from_name(df: DataFrame, countries: DataFrame) -> DataFrame:
    """Repair only the guarantor code from its name."""
    codes = code_by_name(countries).select(F.col("country").alias("_key"), F.col("country_code").alias("_found"))
    code = F.col("gaurantor_countrycode")
    return (
        df.join(codes, df["gaurantor_country"] == codes["_key"], "left")
        .withColumn(
            "gaurantor_countrycode",
            F.when(blank_or_null(code) & F.col("_found").isNotNull(), F.col("_found")).otherwise(code),
        )
        .drop("_key", "_found")
    )


def translation_dictionary(translations: DataFrame) -> DataFrame:
    """One English name per exact source name: the smallest non-NULL one."""
    return (
        translations.where(F.col("borrower").isNotNull() & F.col("translated").isNotNull())
        .groupBy("borrower")
        .agg(F.min("translated").alias("translated"))
    )


def translate_borrower(df: DataFrame, translations: DataFrame, col: str = "borrower") -> DataFrame:
    """Replace a borrower by its exact, case-sensitive dictionary entry; names
    without an entry are kept."""
    dictionary = translation_dictionary(translations).select(
        F.col("borrower").alias("_t_key"), F.col("translated").alias("_t_value")
    )
    return (
        df.join(dictionary, df[col] == dictionary["_t_key"], "left")
        .withColumn(col, F.coalesce(F.col("_t_value"), F.col(col)))
        .drop("_t_key", "_t_value")
    )


def distinct_borrowers(df: DataFrame) -> DataFrame:
    """Distinct borrower values, exact text; NULL gives one row."""
    return df.select("borrower").distinct()
