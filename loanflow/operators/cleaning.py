"""Cleaning: raw 33-column statements to the 32-column cleaned statement.

Every step is a ``DataFrame -> DataFrame`` function, so callers can run the
whole chain with :func:`preprocess` or compose single steps with
``DataFrame.transform``.  The chain is one lazy plan of a filter, lookup joins
and projections: no step collects data to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanflow.functions.dates import days_or_infinity
from loanflow.functions.text import label_blank, normalize_borrower
from loanflow.operators import lookups
from loanflow.schema import (
    AMOUNT_COLUMNS,
    BLANK_LABEL,
    BLANK_LABEL_COLUMNS,
    CLEAN_COLUMNS,
    CLEAN_SCHEMA,
    FILLED_DATE_COLUMNS,
    MISALIGNED_COUNTRIES,
    MISSING_DATE,
)

REQUIRED_COLUMNS = ["loan_status", "loan_type"]


def drop_columns(df: DataFrame, cols: Sequence[str] = ("curr_of_commitment",)) -> DataFrame:
    return df.drop(*cols)


def fill_numeric(df: DataFrame, value: float = 0.0, subset: Sequence[str] | None = None) -> DataFrame:
    """NULL and NaN become ``value`` in float and double columns (by default
    every such column); integer columns are untouched."""
    if subset is None:
        subset = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.FloatType, T.DoubleType))]
    return df.na.fill(value, subset=list(subset)) if subset else df


def fill_dates(df: DataFrame, cols: Sequence[str] = FILLED_DATE_COLUMNS, sentinel=MISSING_DATE) -> DataFrame:
    """NULL becomes the sentinel date in the named columns."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(sentinel)) for c in cols})


def days_to_sign(df: DataFrame) -> DataFrame:
    """``days_to_sign_the_loan``: signing minus approval date in days, as a
    double; +Infinity when either date is missing; may be negative."""
    return df.withColumn(
        "days_to_sign_the_loan", days_or_infinity(F.col("agreement_signing_date"), F.col("board_approval_date"))
    )


def repayment_days(df: DataFrame) -> DataFrame:
    """``time_taken_for_repayment``: last minus first repayment date in days,
    for every status; +Infinity when either date is missing."""
    return df.withColumn(
        "time_taken_for_repayment", days_or_infinity(F.col("last_repayment_date"), F.col("first_repayment_date"))
    )


def label_blanks(df: DataFrame, cols: Sequence[str] = BLANK_LABEL_COLUMNS, label: str = BLANK_LABEL) -> DataFrame:
    """Exactly ``''`` becomes ``label``; NULL and whitespace stay."""
    return df.withColumns({c: label_blank(F.col(c), label) for c in cols})


def drop_incomplete(df: DataFrame, cols: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Drop rows with a NULL in any of ``cols``; ``''`` survives.  Written as
    ``IS NOT NULL`` conditions so Parquet scans can skip such rows."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def drop_misaligned(df: DataFrame, col: str = "country", values: Sequence[str] = MISALIGNED_COUNTRIES) -> DataFrame:
    """Drop rows whose country shows slid fields; a NULL country is dropped too."""
    return df.where(F.col(col).isNotNull() & ~F.col(col).isin(*values))


def normalize_region(df: DataFrame) -> DataFrame:
    """Upper-case the region, merging its case variants."""
    return df.withColumn("region", F.upper(F.col("region")))


def normalize_borrowers(df: DataFrame) -> DataFrame:
    return df.withColumn("borrower", normalize_borrower(F.col("borrower")))


def add_row_id(df: DataFrame, name: str = "row_id") -> DataFrame:
    """A unique, non-consecutive long id per row, computed without a shuffle."""
    return df.withColumn(name, F.monotonically_increasing_id())


def zero_if_missing(col: F.Column) -> F.Column:
    """NULL or NaN becomes 0."""
    return F.when(col.isNull() | F.isnan(col), F.lit(0)).otherwise(col)


def preprocess(raw: DataFrame, countries: DataFrame | None = None, translations: DataFrame | None = None) -> DataFrame:
    """The whole cleaning chain, raw statements to the 32 cleaned columns.

    Rows without a status or type, or whose country is NULL or a slid value,
    are dropped first, on the raw columns, so the filters reach the scan.
    Guarantors are repaired from the country lookup (derived from ``raw`` when
    none is given), blanks are labelled, numbers and four dates are filled,
    two durations are derived, borrowers are translated and normalised, and
    regions are upper-cased.  Repeated rows are kept.

    The plan is one filter, the lookup joins and a single projection, which
    is the same result as chaining the single-step functions of this module
    but analysed once.
    """
    if countries is None:
        countries = lookups.country_pairs(raw)
    df = drop_misaligned(drop_incomplete(raw))
    df = lookups.repair_guarantors(df, countries)
    labelled_borrower = label_blank(F.col("borrower"), BLANK_LABEL)
    if translations is not None:
        dictionary = lookups.translation_dictionary(translations).select(
            F.col("borrower").alias("_t_key"), F.col("translated").alias("_t_value")
        )
        df = df.join(dictionary, labelled_borrower == dictionary["_t_key"], "left")
        borrower = F.coalesce(F.col("_t_value"), labelled_borrower)
    else:
        borrower = labelled_borrower
    labelled = set(BLANK_LABEL_COLUMNS)
    filled = {"interest_rate", *AMOUNT_COLUMNS}
    derived = {
        "days_to_sign_the_loan": days_or_infinity(F.col("agreement_signing_date"), F.col("board_approval_date")),
        "time_taken_for_repayment": days_or_infinity(F.col("last_repayment_date"), F.col("first_repayment_date")),
        "borrower": normalize_borrower(borrower),
        "region": F.upper(label_blank(F.col("region"), BLANK_LABEL)),
    }
    out = []
    for field in CLEAN_SCHEMA.fields:
        c = field.name
        if c in derived:
            expr = derived[c]
        elif c in filled:
            expr = zero_if_missing(F.col(c))
        elif c in FILLED_DATE_COLUMNS:
            expr = F.coalesce(F.col(c), F.lit(MISSING_DATE))
        elif c in labelled:
            expr = label_blank(F.col(c), BLANK_LABEL)
        else:
            expr = F.col(c)
        out.append(expr.cast(field.dataType).alias(c))
    return df.select(*out)


def dropped_rows(raw: DataFrame) -> DataFrame:
    """Raw rows that :func:`preprocess` drops, with the reason, repeats kept."""
    missing = F.col("loan_status").isNull() | F.col("loan_type").isNull()
    bad_country = F.col("country").isNull() | F.col("country").isin(*MISALIGNED_COUNTRIES)
    return raw.where(missing | bad_country).select(
        "loan_number",
        "end_of_period",
        F.when(missing, F.lit("missing_status_or_type")).otherwise(F.lit("bad_country")).alias("reason"),
    )
