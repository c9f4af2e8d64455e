"""Portfolio jobs: each reads the statement tables under a data folder, cleans
them and returns one report as a lazy DataFrame.

A data folder holds one Parquet table per name: ``loan_history``,
``loan_latest``, ``country_lookup`` and ``borrower_translations``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanflow.operators import cleaning, graph, history, lookups, quality, reports
from loanflow.schema import CLEAN_SCHEMA
from loanflow.session import path_exists, run_dir
from loanflow.sinks import files
from loanflow.sources import tables

# The country whose projects the project report lists by default.
PROJECT_REPORT_COUNTRY = "Norvaland"
# The smallest number of statement rows a country needs in the filtered
# cancellations report.
MIN_REQUESTS = 100
# The statement year of the yearly region-share report.
SHARE_YEAR = 2020
# Number of rows of the top loan types report.
TOP_LOAN_TYPES = 10


def cleaned(spark: SparkSession, root: str, name: str = "loan_history") -> DataFrame:
    """Cleaned statements of one raw table.  The country lookup beside it is
    used, whatever it holds; when there is none, the distinct pairs of the history
    take its place.  The data folder is never written to."""
    if path_exists(spark, tables.table_path(root, "country_lookup")):
        countries = tables.country_lookup(spark, root)
    else:
        countries = lookups.country_pairs(tables.statements(spark, root))
    return cleaning.preprocess(tables.statements(spark, root, name), countries, tables.borrower_translations(spark, root))


def clean_statements(spark: SparkSession, root: str) -> DataFrame:
    return cleaned(spark, root)


def loan_durations(spark: SparkSession, root: str) -> DataFrame:
    return reports.loan_durations(tables.statements(spark, root))


def top_countries(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_countries(cleaned(spark, root))


def top_countries_latest_period(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_countries_latest_period(cleaned(spark, root))


def countries_with_cancellations(spark: SparkSession, root: str) -> DataFrame:
    return reports.countries_with_cancellations(cleaned(spark, root))


def countries_with_cancellations_min(spark: SparkSession, root: str) -> DataFrame:
    return reports.countries_with_cancellations(cleaned(spark, root), min_requests=MIN_REQUESTS)


def avg_repayment(spark: SparkSession, root: str) -> DataFrame:
    return reports.avg_repayment(cleaned(spark, root))


def avg_repayment_finite(spark: SparkSession, root: str) -> DataFrame:
    return reports.avg_repayment(cleaned(spark, root), finite_only=True)


def avg_repayment_repaid(spark: SparkSession, root: str) -> DataFrame:
    return reports.avg_repayment_repaid(tables.statements(spark, root))


def loan_type_counts(spark: SparkSession, root: str) -> DataFrame:
    return reports.loan_type_counts(cleaned(spark, root))


def top_loan_types(spark: SparkSession, root: str) -> DataFrame:
    return reports.loan_type_counts(cleaned(spark, root), n=TOP_LOAN_TYPES)


def projects_in_country(spark: SparkSession, root: str) -> DataFrame:
    return reports.projects_in_country(cleaned(spark, root), PROJECT_REPORT_COUNTRY)


def region_share(spark: SparkSession, root: str) -> DataFrame:
    return reports.region_share(cleaned(spark, root))


def region_share_in_year(spark: SparkSession, root: str) -> DataFrame:
    return reports.region_share(cleaned(spark, root), year=SHARE_YEAR)


def region_period_share(spark: SparkSession, root: str) -> DataFrame:
    return reports.region_period_share(cleaned(spark, root))


def principal_by_region_year(spark: SparkSession, root: str) -> DataFrame:
    return reports.principal_by_region_year(cleaned(spark, root))


def cancelled_by_region_type(spark: SparkSession, root: str) -> DataFrame:
    return reports.cancelled_by_region_type(cleaned(spark, root))


def top_cancel_region_per_type(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_cancel_region_per_type(cleaned(spark, root))


def total_principal(spark: SparkSession, root: str) -> DataFrame:
    return reports.total_principal(cleaned(spark, root))


def country_period_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.country_period_summary(cleaned(spark, root))


def loan_status_by_period(spark: SparkSession, root: str) -> DataFrame:
    return reports.loan_status_by_period(cleaned(spark, root))


def approx_distinct_loans_by_country(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_distinct_loans_by_country(cleaned(spark, root))


def approx_repayment_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_repayment_quantiles(cleaned(spark, root))


def missing_repayment_share(spark: SparkSession, root: str) -> DataFrame:
    return reports.missing_repayment_share(cleaned(spark, root))


def signing_before_approval(spark: SparkSession, root: str) -> DataFrame:
    return reports.signing_before_approval(cleaned(spark, root))


def principal_change_by_period(spark: SparkSession, root: str) -> DataFrame:
    return reports.principal_change_by_period(cleaned(spark, root))


def new_loans_per_period(spark: SparkSession, root: str) -> DataFrame:
    return history.new_loans_per_period(cleaned(spark, root))


def status_transitions(spark: SparkSession, root: str) -> DataFrame:
    return history.status_transitions(cleaned(spark, root))


def country_pairs(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The country pairs of the history, saved as a country lookup under ``target`` unless it has one."""
    pairs = lookups.country_pairs(tables.statements(spark, root))
    files.write_once(spark, f"{target or run_dir(spark, 'country-pairs')}/country_lookup", pairs.write.parquet)
    return pairs


def repayment_forecast(spark: SparkSession, root: str) -> DataFrame:
    return reports.repayment_forecast(cleaned(spark, root))


def distinct_borrowers(spark: SparkSession, root: str) -> DataFrame:
    return lookups.distinct_borrowers(tables.statements(spark, root))


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    return quality.null_profile(tables.statements(spark, root))


def duplicate_statement_rows(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_statement_rows(tables.statements(spark, root))


def unresolved_guarantor_codes(spark: SparkSession, root: str) -> DataFrame:
    return quality.unresolved_guarantor_codes(tables.statements(spark, root), tables.country_lookup(spark, root))


def borrower_normalization_map(spark: SparkSession, root: str) -> DataFrame:
    return quality.borrower_normalization_map(
        tables.statements(spark, root), tables.borrower_translations(spark, root)
    )


def country_alias_groups(spark: SparkSession, root: str) -> DataFrame:
    return graph.country_alias_groups(
        tables.country_lookup(spark, root), lookups.country_pairs(tables.statements(spark, root))
    )


def portfolio_reports(spark: SparkSession, root: str) -> DataFrame:
    """Entry point of the report flow: clean the statement table once (written
    to the shared folder, so the nine reports read it instead of re-cleaning),
    export it as CSV, and return every report row as ``(report, row)`` with
    the row as JSON."""
    work = run_dir(spark, "portfolio-reports")
    cleaned(spark, root).write.parquet(f"{work}/clean")
    clean = spark.read.schema(CLEAN_SCHEMA).parquet(f"{work}/clean")
    files.export_csv(clean, f"{work}/export")
    results = {
        "loan_durations": reports.loan_durations(tables.statements(spark, root)),
        "top_countries": reports.top_countries(clean),
        "countries_with_cancellations": reports.countries_with_cancellations(clean),
        "avg_repayment": reports.avg_repayment(clean),
        "loan_type_counts": reports.loan_type_counts(clean),
        "projects_in_country": reports.projects_in_country(clean, PROJECT_REPORT_COUNTRY),
        "region_share": reports.region_share(clean),
        "principal_by_region_year": reports.principal_by_region_year(clean),
        "cancelled_by_region_type": reports.cancelled_by_region_type(clean),
    }
    out = None
    for name, df in results.items():
        part = df.select(F.lit(name).alias("report"), F.to_json(F.struct(*df.columns)).alias("row"))
        out = part if out is None else out.unionByName(part)
    return out
