"""Report edge cases on small rows, and approximate reports against exact ones."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from loanflow.operators import cleaning, history, reports
from loanflow.plans import portfolio
from tests.rows import D, lookup_frame, raw_frame, raw_row

COUNTRIES = [("NV", "Norvaland"), ("KA", "Kasia")]


def clean(spark, rows):
    return cleaning.preprocess(raw_frame(spark, rows), lookup_frame(spark, COUNTRIES))


def test_cancellation_counts_all_rows_of_the_country(spark):
    rows = [
        raw_row(country="Norvaland", loan_status="Cancelled"),
        raw_row(country="Norvaland", loan_status="Fully Repaid"),
        raw_row(country="Norvaland", loan_status="Fully Repaid"),
        raw_row(country="Kasia", loan_status="fully cancelled"),
    ]
    out = reports.countries_with_cancellations(clean(spark, rows)).collect()
    assert [(r["country"], r["total_requests"]) for r in out] == [("Norvaland", 3)]
    assert reports.countries_with_cancellations(clean(spark, rows), min_requests=4).count() == 0


def test_average_repayment_is_infinite_with_one_missing_date(spark):
    rows = [
        raw_row(country="Norvaland", first_repayment_date=D(2020, 1, 1), last_repayment_date=D(2020, 1, 3)),
        raw_row(country="Norvaland", first_repayment_date=D(2020, 1, 1), last_repayment_date=D(2020, 1, 4)),
        raw_row(country="Kasia", first_repayment_date=D(2020, 1, 1), last_repayment_date=D(2020, 1, 3)),
        raw_row(country="Kasia", first_repayment_date=None),
    ]
    got = {r["country"]: r["average_repayment_days"] for r in reports.avg_repayment(clean(spark, rows)).collect()}
    assert got == {"Norvaland": 3.0, "Kasia": math.inf}
    finite = reports.avg_repayment(clean(spark, rows), finite_only=True).collect()
    assert [(r["country"], r["average_repayment_days"]) for r in finite] == [("Kasia", 2.0), ("Norvaland", 3.0)]


def test_repaid_durations_only_for_fully_repaid(spark):
    rows = [
        raw_row(loan_status="Repaying", first_repayment_date=D(2020, 1, 1), last_repayment_date=D(2020, 4, 10)),
        raw_row(loan_status="Fully Repaid", first_repayment_date=D(2020, 1, 1), last_repayment_date=D(2020, 4, 10)),
    ]
    got = sorted(
        (r["time_taken_for_repayment"] is None, r["time_taken_for_repayment"])
        for r in reports.loan_durations(raw_frame(spark, rows)).collect()
    )
    assert got == [(False, 100), (True, None)]


def test_region_share_with_zero_total_is_null(spark):
    rows = [raw_row(region="A", orig_prin_amount=0.0), raw_row(region="B", orig_prin_amount=0.0)]
    out = reports.region_share(clean(spark, rows)).collect()
    assert all(r["percentage_of_loan"] is None for r in out)


def test_region_share_rounds_on_the_truncated_total(spark):
    rows = [raw_row(region="A", orig_prin_amount=1.5), raw_row(region="B", orig_prin_amount=1.5)]
    got = {r["region"]: r["percentage_of_loan"] for r in reports.region_share(clean(spark, rows)).collect()}
    assert got == {"A": 50.0, "B": 50.0}
    rows = [raw_row(region="A", orig_prin_amount=0.75), raw_row(region="B", orig_prin_amount=0.75)]
    got = {r["region"]: r["percentage_of_loan"] for r in reports.region_share(clean(spark, rows)).collect()}
    assert got == {"A": 75.0, "B": 75.0}


def test_top_countries_ties_by_name(spark):
    rows = [raw_row(country=c, orig_prin_amount=10.0) for c in ["Delta", "Alpha", "Charlie", "Bravo"]]
    out = [r["country"] for r in reports.top_countries(clean(spark, rows)).collect()]
    assert out == ["Alpha", "Bravo", "Charlie"]


def test_top_cancel_region_null_region_loses_ties(spark):
    rows = [
        raw_row(region=None, loan_type="FXL", cancelled_amount=5.0),
        raw_row(region="West", loan_type="FXL", cancelled_amount=5.0),
        raw_row(region="East", loan_type="FXL", cancelled_amount=1.0),
    ]
    out = reports.top_cancel_region_per_type(clean(spark, rows)).collect()
    assert [(r["loan_type"], r["region"], r["cancelled_amount"]) for r in out] == [("FXL", "WEST", 5.0)]


def test_status_transitions_and_new_loans(spark):
    rows = [
        raw_row(loan_number="a", end_of_period=D(2020, 3, 31), loan_status="Signed"),
        raw_row(loan_number="a", end_of_period=D(2020, 6, 30), loan_status="Disbursing"),
        raw_row(loan_number="a", end_of_period=D(2020, 12, 31), loan_status="Disbursing"),
        raw_row(loan_number="b", end_of_period=D(2020, 6, 30), loan_status="Signed"),
        raw_row(loan_number="b", end_of_period=D(2020, 12, 31), loan_status="Disbursing"),
        raw_row(loan_number="b", end_of_period=D(2020, 12, 31), loan_status="Approved"),
        raw_row(loan_number="c", end_of_period=None, loan_status="Signed"),
    ]
    df = clean(spark, rows)
    moves = {(r["end_of_period"], r["from_status"], r["to_status"]): r["loans"] for r in history.status_transitions(df).collect()}
    assert moves == {(D(2020, 6, 30), "Signed", "Disbursing"): 1, (D(2020, 12, 31), "Signed", "Approved"): 1}
    new = {r["end_of_period"]: r["new_loans"] for r in history.new_loans_per_period(df).collect()}
    assert new == {D(2020, 3, 31): 1, D(2020, 6, 30): 1}


def test_snapshot_diff_classifies_loans(spark):
    period = D(2020, 12, 31)
    hist = clean(spark, [raw_row(loan_number="same"), raw_row(loan_number="gone"), raw_row(loan_number="moved")])
    latest = clean(
        spark,
        [
            raw_row(loan_number="same"),
            raw_row(loan_number="same"),
            raw_row(loan_number="new"),
            raw_row(loan_number="moved", orig_prin_amount=7.0),
        ],
    )
    got = {r["loan_number"]: r["change"] for r in history.snapshot_diff(hist, latest, period).collect()}
    assert got == {"gone": "removed", "new": "added", "moved": "changed"}


def test_approximate_distinct_loans_within_five_percent(spark, medium):
    approx = portfolio.approx_distinct_loans_by_country(spark, medium)
    exact = portfolio.cleaned(spark, medium).groupBy("country").agg(F.count_distinct("loan_number").alias("exact"))
    rows = approx.join(exact, "country").collect()
    assert rows and len(rows) == exact.count()
    for r in rows:
        assert abs(r["loans"] - r["exact"]) <= 0.05 * r["exact"]


def test_approximate_quantiles_within_rank_tolerance(spark, medium):
    clean_df = portfolio.cleaned(spark, medium).where(
        F.col("time_taken_for_repayment") != float("inf")
    )
    values = {}
    for r in clean_df.select("country", "time_taken_for_repayment").collect():
        values.setdefault(r[0], []).append(r[1])
    got = {r["country"]: (r["median_days"], r["p90_days"]) for r in portfolio.approx_repayment_quantiles(spark, medium).collect()}
    assert set(got) == set(values)
    for country, xs in values.items():
        xs.sort()
        n = len(xs)
        for q, v in zip((0.5, 0.9), got[country]):
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks, (country, v)
            assert min(abs(rank - q * n) for rank in ranks) <= max(1, 0.01 * n) + 1


def test_alias_groups_match_brute_force(spark):
    from loanflow.operators.graph import country_alias_groups

    pairs = [("A", "x"), ("B", "x"), ("B", "y"), ("C", "y"), ("D", "z"), ("E", "Repaid"), ("F", ""), ("G", "w"), ("G", "w")]
    out = {r["country_code"]: (r["group_code"], r["group_size"]) for r in country_alias_groups(lookup_frame(spark, pairs)).collect()}
    assert out == {"A": ("A", 3), "B": ("A", 3), "C": ("A", 3), "D": ("D", 1), "G": ("G", 1)}


def test_null_profile_counts_nulls_only(spark):
    rows = [raw_row(country=None, orig_prin_amount=float("nan"), borrower=""), raw_row()]
    from loanflow.operators.quality import null_profile

    got = {r["column_name"]: r["null_count"] for r in null_profile(raw_frame(spark, rows)).collect()}
    assert len(got) == 33 and got["country"] == 1 and got["orig_prin_amount"] == 0 and got["borrower"] == 0


def test_duplicate_rows_count_versions(spark):
    from loanflow.operators.quality import duplicate_statement_rows

    rows = [
        raw_row(loan_number="a", orig_prin_amount=float("nan")),
        raw_row(loan_number="a", orig_prin_amount=float("nan")),
        raw_row(loan_number="b"),
        raw_row(loan_number="b", orig_prin_amount=1.0),
        raw_row(loan_number=None, region=None),
        raw_row(loan_number=None, region=None),
        raw_row(loan_number="c"),
    ]
    got = {r["loan_number"]: (r["rows"], r["distinct_rows"]) for r in duplicate_statement_rows(raw_frame(spark, rows)).collect()}
    assert got == {"a": (2, 1), "b": (2, 2), None: (2, 1)}


def test_reports_do_not_depend_on_partitioning(spark, small):
    base = portfolio.cleaned(spark, small)
    one = reports.country_period_summary(base.coalesce(1)).collect()
    many = reports.country_period_summary(base.repartition(13)).collect()
    assert sorted(map(tuple, one)) == sorted(map(tuple, many)) and len(one) > 1


def rows_of(df) -> set:
    return set(map(tuple, df.collect()))


def test_shares_within_a_period_are_exact(spark):
    rows = [raw_row(region=r, orig_prin_amount=x) for r, x in [("a", 0.002), ("A", 0.001), ("b", 0.001)]]
    rows += [raw_row(region=r, orig_prin_amount=x, end_of_period=D(2020, 9, 30)) for r, x in [("a", 3e30), ("b", 1e30)]]
    rows += [raw_row(region="a", orig_prin_amount=0.0, end_of_period=D(2020, 6, 30))]
    got = {(r["end_of_period"], r["region"]): r["percentage_of_loan"] for r in reports.region_period_share(clean(spark, rows)).collect()}
    new, old = D(2020, 12, 31), D(2020, 9, 30)
    assert got == {(new, "A"): 75.0, (new, "B"): 25.0, (old, "A"): 75.0, (old, "B"): 25.0, (D(2020, 6, 30), "A"): None}


def test_counts_and_sums_by_group(spark):
    rows = [
        raw_row(loan_number="1", region="a", loan_type="FXL", orig_prin_amount=10.0, project_name="Roads"),
        raw_row(loan_number="1", region="A", loan_type="FXL", orig_prin_amount=5.5, project_name="Roads"),
        raw_row(loan_number="2", region="b", loan_type="VSL", orig_prin_amount=1.0, project_name="Dams", loan_status="Signed"),
        raw_row(loan_number="3", region="b", loan_type="VSL", orig_prin_amount=2.0, country="Kasia", end_of_period=D(2019, 3, 31)),
        raw_row(loan_number="4", region=None, loan_type="fxl", orig_prin_amount=None, end_of_period=D(2019, 3, 31)),
    ]
    df = clean(spark, rows)
    assert [tuple(r) for r in reports.loan_type_counts(df).collect()] == [("FXL", 2), ("VSL", 2), ("fxl", 1)]
    assert reports.loan_type_counts(df, n=1).count() == 1
    assert rows_of(reports.projects_in_country(df, "Norvaland")) == {("Roads", "Norvaland", 3), ("Dams", "Norvaland", 1)}
    assert rows_of(reports.principal_by_region_year(df)) == {("A", 2020, 15.5), ("B", 2020, 1.0), ("B", 2019, 2.0), (None, 2019, 0.0)}
    assert rows_of(reports.region_share(df, year=2020)) == {("A", 15.5, 97.0), ("B", 1.0, 6.0)}
    assert rows_of(reports.loan_status_by_period(df)) == {
        (D(2020, 12, 31), "Repaying", 1, 2, 15.5), (D(2020, 12, 31), "Signed", 1, 1, 1.0), (D(2019, 3, 31), "Repaying", 2, 2, 2.0)
    }
    assert rows_of(reports.top_countries_latest_period(df)) == {("Norvaland", 16.5)}


def plain_forecast(rows, latest) -> dict:
    """Expected repayments day by day."""
    out: dict = {}
    for country, first, last, due in rows:
        days = []
        if first and last:
            days = [d for d in map(dt.date.fromordinal, range(first.toordinal(), last.toordinal() + 1)) if d > latest]
        for year, share in [(d.year, due / len(days)) for d in days] or [(None, due)]:
            out[country, year] = out.get((country, year), 0.0) + share
    return out


def test_repayments_fall_into_the_years_of_their_days(spark):
    latest, draw = D(2020, 12, 31), random.Random(6)
    day = lambda: draw.choice([None, *[latest + dt.timedelta(draw.randrange(-500, 1500)) for _ in range(6)]])
    loans = [(draw.choice(["Norvaland", "Kasia"]), day(), day(), draw.choice([100.0, 0.0, -40.0, 33.33])) for _ in range(150)]
    loans += [("Solo", latest, latest, 5.0), ("Solo", latest, latest + dt.timedelta(1), 7.0), ("Solo", D(2023, 12, 31), D(2024, 1, 1), 2.0)]
    columns = ["country", "first_repayment_date", "last_repayment_date", "due_to_ibrd"]
    rows = [raw_row(**dict(zip(columns, loan))) for loan in loans] + [raw_row(end_of_period=D(2020, 9, 30), country="Old")]
    found = {(r["country"], r["year"]): r["expected_repayment"] for r in reports.repayment_forecast(clean(spark, rows)).collect()}
    assert found == pytest.approx(plain_forecast([x for x in loans if x[3]], latest))
    assert {y: x for (c, y), x in found.items() if c == "Solo"} == pytest.approx({None: 5.0, 2021: 7.0, 2023: 1.0, 2024: 1.0})


def test_repayment_forecast_matches_its_sql(spark, medium):
    from loanflow.plans import reference_sql
    from tests.conftest import duck_rows

    found = {(r[0], r[1]): r[2] for r in portfolio.repayment_forecast(spark, medium).collect()}
    assert found == pytest.approx({(c, y): x for c, y, x in duck_rows(medium, reference_sql.sql_text("repayment_forecast"))})


def test_statements_are_matched_with_messages_by_loan_and_period(spark):
    new, old = D(2020, 12, 31), D(2020, 9, 30)
    pairs = lambda *rows: spark.createDataFrame(rows, "loan_number string, end_of_period date")
    stated = pairs(("a", new), ("a", new), ("b", new), ("", new), (None, old), ("c", None), ("c", old))
    sent = pairs(("a", new), ("a", new), ("x", new), ("x", D(2021, 3, 31)), ("", old))
    counts = history.publication_counts(history.match_statements(stated, sent))
    assert rows_of(counts) == {(new, 2, 1, 1, 1), (old, 1, 0, 1, 0), (D(2021, 3, 31), 0, 0, 0, 1)}
