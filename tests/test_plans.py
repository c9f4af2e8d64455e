"""Physical plans: the shapes that keep the jobs distributed at scale."""

from __future__ import annotations

import pytest

from loanflow.plans import portfolio

REPORTS = [
    "clean_statements",
    "top_countries",
    "top_countries_latest_period",
    "countries_with_cancellations",
    "avg_repayment",
    "avg_repayment_repaid",
    "loan_type_counts",
    "projects_in_country",
    "region_share",
    "region_share_in_year",
    "region_period_share",
    "principal_by_region_year",
    "cancelled_by_region_type",
    "top_cancel_region_per_type",
    "total_principal",
    "country_period_summary",
    "loan_status_by_period",
    "approx_distinct_loans_by_country",
    "approx_repayment_quantiles",
    "new_loans_per_period",
    "status_transitions",
    "null_profile",
    "repayment_forecast",
    "duplicate_statement_rows",
    "unresolved_guarantor_codes",
    "borrower_normalization_map",
    "missing_repayment_share",
    "signing_before_approval",
    "principal_change_by_period",
]


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_no_cartesian_nested_loop_or_python(spark, small, name):
    plan = physical_plan(getattr(portfolio, name)(spark, small))
    for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert node not in plan, node


def test_portfolio_total_is_a_scalar_subquery(spark, small):
    plan = physical_plan(portfolio.region_share(spark, small))
    assert "Subquery" in plan
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_top_k_is_taken_without_a_global_sort(spark, small):
    plan = physical_plan(portfolio.top_countries(spark, small))
    assert "TakeOrderedAndProject" in plan


@pytest.mark.parametrize("name", ["top_countries", "country_period_summary", "status_transitions", "duplicate_statement_rows"])
def test_aggregates_combine_map_side_before_shuffling(spark, small, name):
    plan = physical_plan(getattr(portfolio, name)(spark, small))
    assert "partial_" in plan


def test_lookups_are_broadcast_when_small(spark, small):
    plan = physical_plan(portfolio.clean_statements(spark, small))
    assert plan.count("BroadcastHashJoin") == 3
    assert "SortMergeJoin" not in plan


def test_scans_read_only_needed_columns(spark, small):
    plan = physical_plan(portfolio.top_countries(spark, small))
    read = plan[plan.index("ReadSchema: ") :].split("\n", 1)[0]
    assert "orig_prin_amount" in read and "borrower" not in read and "project_name" not in read
