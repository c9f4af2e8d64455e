"""Edge cases of cleaning, built from small rows."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from loanflow.operators import cleaning, lookups
from loanflow.schema import CLEAN_COLUMNS, CLEAN_SCHEMA
from tests.rows import D, lookup_frame, raw_frame, raw_row, translation_frame

COUNTRIES = [("NV", "Norvaland"), ("C3", "Third"), ("C3", "Another"), ("C7", "Seventh"), ("MULTI CCY", "Repaid"), ("", "Blank")]


def clean(spark, rows, countries=COUNTRIES, translations=None):
    raw = raw_frame(spark, rows)
    trans = translation_frame(spark, translations) if translations is not None else None
    return cleaning.preprocess(raw, lookup_frame(spark, countries), trans)


def test_schema_and_order(spark):
    out = clean(spark, [raw_row()])
    assert out.columns == CLEAN_COLUMNS
    assert [(f.name, f.dataType) for f in out.schema.fields] == [(f.name, f.dataType) for f in CLEAN_SCHEMA.fields]


def test_numbers_nan_and_null_become_zero(spark):
    out = clean(spark, [raw_row(orig_prin_amount=None, cancelled_amount=float("nan"), interest_rate=None)]).first()
    assert out["orig_prin_amount"] == 0.0
    assert out["cancelled_amount"] == 0.0
    assert out["interest_rate"] == 0.0


def test_fill_numeric_leaves_integers(spark):
    df = spark.createDataFrame([(None, float("nan"), None)], "a double, b double, c int")
    row = cleaning.fill_numeric(df).first()
    assert (row["a"], row["b"], row["c"]) == (0.0, 0.0, None)


def test_dates_filled_but_repayment_dates_kept(spark):
    out = clean(spark, [raw_row(closed_date=None, first_repayment_date=None, end_of_period=None)]).first()
    assert out["closed_date"] == D(1850, 1, 1)
    assert out["end_of_period"] == D(1850, 1, 1)
    assert out["first_repayment_date"] is None
    assert out["time_taken_for_repayment"] == math.inf


def test_days_to_sign_may_be_negative_or_infinite(spark):
    rows = [
        raw_row(loan_number="a", agreement_signing_date=D(2020, 1, 1), board_approval_date=D(2020, 1, 6)),
        raw_row(loan_number="b", agreement_signing_date=None),
    ]
    got = {r["loan_number"]: r["days_to_sign_the_loan"] for r in clean(spark, rows).collect()}
    assert got == {"a": -5.0, "b": math.inf}


def test_repayment_days_for_every_status(spark):
    row = raw_row(loan_status="Repaying", first_repayment_date=D(2020, 1, 1), last_repayment_date=D(2020, 4, 10))
    assert clean(spark, [row]).first()["time_taken_for_repayment"] == 100.0


def test_blank_labels_keep_null_and_spaces(spark):
    rows = [
        raw_row(loan_number="a", project_name=""),
        raw_row(loan_number="b", project_name=" "),
        raw_row(loan_number="c", project_name=None),
    ]
    got = {r["loan_number"]: r["project_name"] for r in clean(spark, rows).collect()}
    assert got == {"a": "Others", "b": " ", "c": None}


def test_rows_dropped_for_status_type_and_country(spark):
    rows = [
        raw_row(loan_number="blank status", loan_status=""),
        raw_row(loan_number="null status", loan_status=None),
        raw_row(loan_number="null type", loan_type=None),
        raw_row(loan_number="repaid", country="Repaid"),
        raw_row(loan_number="null country", country=None),
        raw_row(loan_number="blank country", country=""),
    ]
    got = {r["loan_number"]: r["country"] for r in clean(spark, rows).collect()}
    assert got == {"blank status": "Norvaland", "blank country": "Others"}


def test_dropped_rows_complement_the_cleaned_rows(spark):
    rows = [raw_row(loan_status=None), raw_row(country="Disbursed"), raw_row(), raw_row(loan_type=None, country=None)]
    raw = raw_frame(spark, rows)
    dropped = cleaning.dropped_rows(raw)
    assert dropped.count() + cleaning.preprocess(raw, lookup_frame(spark, COUNTRIES)).count() == raw.count()
    reasons = sorted(r["reason"] for r in dropped.collect())
    assert reasons == ["bad_country", "missing_status_or_type", "missing_status_or_type"]


def test_borrower_normalisation(spark):
    rows = [
        raw_row(loan_number="blank", borrower=""),
        raw_row(loan_number="symbols", borrower="123-#"),
        raw_row(loan_number="null", borrower=None),
        raw_row(loan_number="accent", borrower="Banco de Crédito"),
        raw_row(loan_number="digits", borrower="12 34"),
        raw_row(loan_number="tab", borrower="Ministry\tof Finance"),
        raw_row(loan_number="translated", borrower="Ministère des Finances"),
    ]
    translations = [("Ministère des Finances", "Ministry of Finance"), ("Ministère des Finances", None)]
    got = {r["loan_number"]: r["borrower"] for r in clean(spark, rows, translations=translations).collect()}
    assert got == {
        "blank": "OTHERS",
        "symbols": "OTHER",
        "null": None,
        "accent": "BANCO DE CRDITO",
        "digits": " ",
        "tab": "MINISTRYOF FINANCE",
        "translated": "MINISTRY OF FINANCE",
    }


def test_translation_takes_smallest_and_keeps_row_count(spark):
    rows = [raw_row(borrower="Ente"), raw_row(borrower="Ente"), raw_row(borrower="Other")]
    translations = [("Ente", "Zeta Board"), ("Ente", "Alpha Board"), ("Ente", "Alpha Board")]
    out = clean(spark, rows, translations=translations)
    assert out.count() == 3
    assert sorted(r["borrower"] for r in out.collect()) == ["ALPHA BOARD", "ALPHA BOARD", "OTHER"]


def test_region_upper_case_and_blank(spark):
    rows = [raw_row(loan_number="a", region="northern reach"), raw_row(loan_number="b", region="")]
    got = {r["loan_number"]: r["region"] for r in clean(spark, rows).collect()}
    assert got == {"a": "NORTHERN REACH", "b": "OTHERS"}


def test_guarantor_repairs_use_original_values(spark):
    rows = [
        raw_row(loan_number="name from code", gaurantor_countrycode="C3", gaurantor_country=""),
        raw_row(loan_number="name kept", gaurantor_countrycode="C3", gaurantor_country="Elsewhere"),
        raw_row(loan_number="code from name", gaurantor_countrycode=None, gaurantor_country="Seventh"),
        raw_row(loan_number="unresolved", gaurantor_countrycode="zz", gaurantor_country=""),
        raw_row(loan_number="both blank", gaurantor_countrycode="", gaurantor_country=None),
        raw_row(loan_number="lower case code", gaurantor_countrycode="nv", gaurantor_country=None),
    ]
    got = {
        r["loan_number"]: (r["gaurantor_countrycode"], r["gaurantor_country"]) for r in clean(spark, rows).collect()
    }
    assert got == {
        "name from code": ("C3", "Another"),
        "name kept": ("C3", "Elsewhere"),
        "code from name": ("C7", "Seventh"),
        "unresolved": ("zz", "Others"),
        "both blank": ("Others", None),
        "lower case code": ("nv", None),
    }


def test_lookup_ignores_unusable_pairs(spark):
    pairs = lookup_frame(spark, COUNTRIES + [("NA", "Noruhold"), ("X1", None), (None, "Nameless")])
    codes = {r["country_code"]: r["country"] for r in lookups.name_by_code(pairs).collect()}
    assert codes["C3"] == "Another"
    assert codes["NA"] == "Noruhold"
    assert "MULTI CCY" not in codes and "" not in codes and "X1" not in codes


def test_guarantor_step_functions(spark):
    df = raw_frame(spark, [raw_row(gaurantor_countrycode="C3", gaurantor_country=None)])
    countries = lookup_frame(spark, COUNTRIES)
    assert lookups.guarantor_name_from_code(df, countries).first()["gaurantor_country"] == "Another"
    df = raw_frame(spark, [raw_row(gaurantor_countrycode="", gaurantor_country="Seventh")])
    assert lookups.guarantor_code_from_name(df, countries).first()["gaurantor_countrycode"] == "C7"


def test_row_ids_are_unique(spark):
    df = spark.range(1000).repartition(7)
    ids = cleaning.add_row_id(df).select("row_id")
    assert ids.distinct().count() == 1000 and ids.where(F.col("row_id").isNull()).count() == 0


def test_cleaning_without_lookup_derives_pairs(spark):
    rows = [
        raw_row(loan_number="a", country_code="C3", country="Third", gaurantor_countrycode="", gaurantor_country=""),
        raw_row(loan_number="b", gaurantor_countrycode="C3", gaurantor_country=None),
    ]
    out = cleaning.preprocess(raw_frame(spark, rows))
    got = {r["loan_number"]: r["gaurantor_country"] for r in out.collect()}
    assert got == {"a": "Others", "b": "Third"}


def test_plan_has_no_python_or_cartesian_product(spark):
    out = clean(spark, [raw_row()], translations=[("a", "b")])
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_filters_reach_the_parquet_scan(spark, scratch):
    path = f"{scratch}/raw"
    raw_frame(spark, [raw_row()]).write.parquet(path)
    out = cleaning.preprocess(spark.read.parquet(path), lookup_frame(spark, COUNTRIES))
    plan = out._jdf.queryExecution().executedPlan().toString()
    pushed = plan[plan.index("PushedFilters: [") :].split("]", 1)[0]
    for f in ["IsNotNull(loan_status)", "IsNotNull(loan_type)", "IsNotNull(country)", "Not(In(country"]:
        assert f in pushed


def test_date_sentinel_is_a_date(spark):
    assert clean(spark, [raw_row(effective_date=None)]).first()["effective_date"] == dt.date(1850, 1, 1)
