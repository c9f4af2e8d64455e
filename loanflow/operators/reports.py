"""Portfolio reports over statements.

Each report is one lazy plan over a statement DataFrame: grouped aggregates
with map-side partial aggregation, so only one row per group and task crosses
the shuffle, whatever the skew of the grouping key.  Ordered reports break
ties on the group key so their order is deterministic.  Totals that every row
needs (a portfolio total, the latest period) are scalar subqueries, which
Spark evaluates once and inlines, instead of joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanflow.functions.dates import INFINITY, days_between
from loanflow.functions.money import join_parts, money_parts, money_sum, money_total, round_half_up
from loanflow.schema import CANCELLED_STATUSES, FULLY_REPAID, MISSING_DATE


def loan_durations(raw: DataFrame) -> DataFrame:
    """Raw rows plus ``days_to_sign_the_loan`` and, for exactly ``Fully Repaid``
    loans only, ``time_taken_for_repayment`` (both whole days, NULL when a
    needed date is missing)."""
    return raw.withColumns(
        {
            "days_to_sign_the_loan": days_between(F.col("agreement_signing_date"), F.col("board_approval_date")),
            "time_taken_for_repayment": F.when(
                F.col("loan_status") == FULLY_REPAID,
                days_between(F.col("last_repayment_date"), F.col("first_repayment_date")),
            ),
        }
    )


def top_countries(df: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` countries with the largest summed principal, ties by name."""
    return (
        df.groupBy("country")
        .agg(money_sum("orig_prin_amount").alias("total_amount"))
        .orderBy(F.col("total_amount").desc_nulls_last(), F.col("country").asc_nulls_last())
        .limit(n)
    )


def top_countries_latest_period(df: DataFrame, n: int = 3) -> DataFrame:
    """As :func:`top_countries`, within the most recent statement period only
    (the fill date for a missing period never counts as recent)."""
    latest = df.where(F.col("end_of_period") != F.lit(MISSING_DATE)).select(F.max("end_of_period")).scalar()
    return top_countries(df.where(F.col("end_of_period") == latest), n)


def countries_with_cancellations(
    df: DataFrame, statuses: Sequence[str] = CANCELLED_STATUSES, min_requests: int = 0
) -> DataFrame:
    """Countries with at least one row in a cancelled status, with the number of
    all their rows, in one pass; optionally only those with ``min_requests``."""
    out = (
        df.where(F.col("country").isNotNull())
        .groupBy("country")
        .agg(
            F.count(F.lit(1)).alias("total_requests"),
            F.bool_or(F.col("loan_status").isin(*statuses)).alias("_cancelled"),
        )
        .where(F.col("_cancelled") & (F.col("total_requests") >= min_requests))
        .drop("_cancelled")
    )
    return out.orderBy(F.col("total_requests").desc(), F.col("country").asc())


def avg_repayment(clean: DataFrame, finite_only: bool = False) -> DataFrame:
    """Mean repayment days per country, rounded half away from zero.

    By default one missing repayment date (an infinite duration) makes the
    country's mean infinite; with ``finite_only`` those rows are skipped and a
    country without any finite value gets NULL.
    """
    days = F.col("time_taken_for_repayment")
    if finite_only:
        days = F.when(days != F.lit(INFINITY), days)
    return (
        clean.groupBy("country")
        .agg(round_half_up(F.avg(days)).alias("average_repayment_days"))
        .orderBy(F.col("average_repayment_days").asc_nulls_last(), F.col("country").asc())
    )


def avg_repayment_repaid(raw: DataFrame) -> DataFrame:
    """Mean repayment days of fully repaid loans per raw country value."""
    return (
        loan_durations(raw)
        .groupBy("country")
        .agg(round_half_up(F.avg(F.col("time_taken_for_repayment").cast("double"))).alias("average_repayment_days"))
        .orderBy(F.col("country").asc())
    )


def loan_type_counts(df: DataFrame, n: int | None = None) -> DataFrame:
    """Rows per loan type, most frequent first; the top ``n`` when given."""
    out = (
        df.groupBy("loan_type")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .orderBy(F.col("occurrences").desc(), F.col("loan_type").asc_nulls_last())
    )
    return out.limit(n) if n is not None else out


def projects_in_country(df: DataFrame, country: str) -> DataFrame:
    """Rows per project name within one country (exact, case-sensitive)."""
    return (
        df.where(F.col("country") == F.lit(country))
        .groupBy("project_name")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .select("project_name", F.lit(country).alias("country"), "occurrences")
        .orderBy(F.col("occurrences").desc(), F.col("project_name").asc_nulls_last())
    )


def total_principal(df: DataFrame) -> DataFrame:
    """Summed principal truncated toward zero to a long."""
    return df.agg(money_total("orig_prin_amount").alias("total_principal"))


def region_share(df: DataFrame, region: str | None = None, year: int | None = None) -> DataFrame:
    """Summed principal per region and its percentage of the whole portfolio.

    The total is the portfolio's principal truncated to an integer; shares are
    rounded half away from zero and need not add up to 100; a zero total gives
    NULL.  ``year`` restricts the rows before the total; ``region`` keeps one
    region after it.
    """
    if year is not None:
        df = df.where(F.year("end_of_period") == F.lit(year))
    total = df.select(money_total("orig_prin_amount")).scalar()
    out = (
        df.groupBy("region")
        .agg(money_sum("orig_prin_amount").alias("principal_amount"))
        .withColumn(
            "percentage_of_loan",
            round_half_up(F.try_divide(F.col("principal_amount") * 100, total.cast("double")), 0),
        )
    )
    if region is not None:
        out = out.where(F.col("region") == F.lit(region))
    return out.orderBy(F.col("percentage_of_loan").desc_nulls_last(), F.col("region").asc_nulls_last())


def region_period_share(df: DataFrame) -> DataFrame:
    """Each region's share of principal within each statement period, so a
    loan counts once per period rather than once per snapshot it appears in."""
    exact, other = money_parts("orig_prin_amount")
    by_region = df.groupBy("end_of_period", "region").agg(exact.alias("exact"), other.alias("other"))
    period = Window.partitionBy("end_of_period")
    principal = join_parts(F.col("exact"), F.col("other"))
    total = join_parts(F.sum("exact").over(period), F.sum("other").over(period))
    share = F.try_divide(principal * 100, F.nullif(total, F.lit(0.0)))
    return by_region.select(
        "end_of_period", "region", principal.alias("principal_amount"), round_half_up(share, 2).alias("percentage_of_loan")
    )


def repayment_forecast(df: DataFrame) -> DataFrame:
    """Expected repayments per country and calendar year of what is due at the
    latest statement period.

    An amount is repaid in equal daily parts on the days after that period from
    the first to the last repayment date.  Without such a day, or if a date is
    missing, it counts under year NULL, so a country's years add up to its debt.
    Amounts with the same country and days are added first; what falls into a year
    follows from the days that both share, so there is a row per year, never per day.
    """
    latest = df.select(F.max("end_of_period")).scalar()
    first, last = F.greatest("first_repayment_date", F.date_add(latest, 1)), F.col("last_repayment_date")
    repaid = F.col("first_repayment_date").isNotNull() & (last >= first)
    due = (
        df.where((F.col("end_of_period") == latest) & (F.col("due_to_ibrd") != 0))
        .groupBy("country", F.when(repaid, first).alias("first"), F.when(repaid, last).alias("last"))
        .agg(money_sum("due_to_ibrd").alias("due"))
    )
    by_year = due.withColumn("year", F.explode_outer(F.sequence(F.year("first"), F.year("last"))))
    begin, end = F.make_date("year", F.lit(1), F.lit(1)), F.make_date("year", F.lit(12), F.lit(31))
    days = days_between(F.least("last", end), F.greatest("first", begin)) + 1
    amount = F.when(F.col("year").isNull(), F.col("due")).otherwise(F.col("due") * days / (days_between(F.col("last"), F.col("first")) + 1))
    return by_year.groupBy("country", "year").agg(F.sum(amount).alias("expected_repayment"))


def principal_by_region_year(df: DataFrame) -> DataFrame:
    """Principal per region and year of the statement period."""
    return df.groupBy("region", F.year("end_of_period").alias("year")).agg(
        money_sum("orig_prin_amount").alias("sum_principal_amount")
    )


def cancelled_by_region_type(df: DataFrame, top_only: bool = False) -> DataFrame:
    """Cancelled amount per region and loan type; with ``top_only`` just the
    region with the highest amount per loan type."""
    out = df.groupBy("region", "loan_type").agg(money_sum("cancelled_amount").alias("cancelled_amount"))
    if not top_only:
        return out
    rank = Window.partitionBy("loan_type").orderBy(
        F.col("cancelled_amount").desc_nulls_last(), F.col("region").asc_nulls_last()
    )
    return (
        out.withColumn("_rank", F.row_number().over(rank))
        .where(F.col("_rank") == 1)
        .select("loan_type", "region", "cancelled_amount")
    )


def top_cancel_region_per_type(df: DataFrame) -> DataFrame:
    """For each loan type, the region with the highest cancelled amount; ties go
    to the smaller region name and a NULL region loses every tie."""
    return cancelled_by_region_type(df, top_only=True)


def country_period_summary(df: DataFrame) -> DataFrame:
    """Rows, distinct loans and summed amounts per country and period."""
    return df.groupBy("country", "end_of_period").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("loan_number").alias("loans"),
        money_sum("orig_prin_amount").alias("principal"),
        money_sum("disbursed_amount").alias("disbursed"),
        money_sum("repaid_to_ibrd").alias("repaid"),
        money_sum("cancelled_amount").alias("cancelled"),
    )


def loan_status_by_period(df: DataFrame) -> DataFrame:
    """Distinct loans, rows and principal per period and exact status."""
    return df.groupBy("end_of_period", "loan_status").agg(
        F.count_distinct("loan_number").alias("loans"),
        F.count(F.lit(1)).alias("rows"),
        money_sum("orig_prin_amount").alias("principal"),
    )


def approx_distinct_loans_by_country(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct loans per country (HyperLogLog++, relative error
    ``rsd``), mergeable across partitions without shuffling loan numbers."""
    return df.groupBy("country").agg(F.approx_count_distinct("loan_number", rsd).cast("double").alias("loans"))


def approx_repayment_quantiles(df: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of finite repayment days per
    country, from mergeable quantile sketches (rank error about 1/accuracy)."""
    days = F.col("time_taken_for_repayment")
    q = F.percentile_approx(days, [0.5, 0.9], accuracy)
    return (
        df.where(days.isNotNull() & (days != F.lit(INFINITY)) & ~F.isnan(days))
        .groupBy("country")
        .agg(q.alias("_q"))
        .select("country", F.col("_q")[0].alias("median_days"), F.col("_q")[1].alias("p90_days"))
    )


def missing_repayment_share(df: DataFrame) -> DataFrame:
    """Per country, how many rows lack a repayment date (an infinite repayment
    duration) and their share of the country's rows, rounded to 4 decimals."""
    missing = F.col("time_taken_for_repayment") == F.lit(INFINITY)
    return (
        df.groupBy("country")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(missing).alias("missing_repayment_dates"))
        .withColumn("missing_share", round_half_up(F.col("missing_repayment_dates") / F.col("rows"), 4))
    )


def principal_change_by_period(df: DataFrame) -> DataFrame:
    """Summed principal per country and statement period, with the change from
    the country's previous period (NULL for its first).  Periods filled with
    the missing-date sentinel are left out."""
    exact, other = money_parts("orig_prin_amount")
    by_period = (
        df.where(F.col("end_of_period") != F.lit(MISSING_DATE))
        .groupBy("country", "end_of_period")
        .agg(exact.alias("_exact"), other.alias("_other"))
    )
    order = Window.partitionBy("country").orderBy("end_of_period")
    # Without amounts that need doubles, principal and change stay exact.
    part = lambda name: F.coalesce(F.col(name).cast("double"), F.lit(0.0))
    whole = F.when(F.col("_other").isNull(), F.col("_exact").cast("double")).otherwise(part("_exact") + part("_other"))
    by_period = by_period.withColumn("_p", whole).withColumns({f"{c}_before": F.lag(c).over(order) for c in ("_exact", "_other", "_p")})
    exact_change = (F.col("_exact") - F.col("_exact_before")).cast("double")
    change = F.when(F.coalesce("_other", "_other_before").isNull(), exact_change).otherwise(F.col("_p") - F.col("_p_before"))
    return by_period.select(
        "country",
        "end_of_period",
        F.col("_p").alias("principal"),
        change.alias("change"),
    )


def signing_before_approval(df: DataFrame) -> DataFrame:
    """Per country, the rows whose agreement was signed before the board
    approved it (negative days to sign), their share of the country's rows
    rounded to 4 decimals, and the earliest signing in days before approval."""
    early = F.col("days_to_sign_the_loan") < 0
    return (
        df.groupBy("country")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(early).alias("signed_before_approval"),
            (-F.min(F.when(early, F.col("days_to_sign_the_loan")))).alias("max_days_early"),
        )
        .withColumn("share", round_half_up(F.col("signed_before_approval") / F.col("rows"), 4))
    )
