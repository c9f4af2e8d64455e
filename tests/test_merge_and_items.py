"""Insert-only merges and key-value put semantics."""

from __future__ import annotations

import json
import os

from loanflow.operators import cleaning, kv, merge
from tests.rows import D, lookup_frame, raw_frame, raw_row

COUNTRIES = [("NV", "Norvaland")]


def clean(spark, rows):
    return cleaning.preprocess(raw_frame(spark, rows), lookup_frame(spark, COUNTRIES))


def test_new_loan_in_known_period_is_not_inserted(spark):
    hist = clean(spark, [raw_row(loan_number="a", end_of_period=D(2020, 12, 31))])
    latest = clean(spark, [raw_row(loan_number="b", end_of_period=D(2020, 12, 31))])
    assert merge.merge_new_periods(hist, latest).count() == 1
    by_loan = merge.merge_new_periods(hist, latest, on=merge.LOAN_PERIOD_KEY)
    assert sorted(r["loan_number"] for r in by_loan.collect()) == ["a", "b"]


def test_repeated_rows_of_a_new_period_are_all_inserted(spark):
    hist = clean(spark, [raw_row(end_of_period=D(2020, 12, 31))])
    latest = clean(spark, [raw_row(end_of_period=D(2021, 3, 31)), raw_row(end_of_period=D(2021, 3, 31))])
    assert merge.merge_new_periods(hist, latest).count() == 3


def test_merging_twice_equals_merging_once(spark):
    hist = clean(spark, [raw_row(loan_number="a"), raw_row(loan_number="a", end_of_period=None)])
    latest = clean(
        spark, [raw_row(loan_number="b", end_of_period=D(2021, 3, 31)), raw_row(loan_number="c", end_of_period=None)]
    )
    once = merge.merge_new_periods(hist, latest)
    twice = merge.merge_new_periods(once, latest)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert once.count() == 3


def test_null_loan_numbers_never_match(spark):
    hist = clean(spark, [raw_row(loan_number=None)])
    latest = clean(spark, [raw_row(loan_number=None)])
    assert merge.merge_new_periods(hist, latest, on=merge.LOAN_PERIOD_KEY).count() == 2


def items(spark, rows):
    return kv.kv_items(clean(spark, rows))


def test_item_tags_and_omitted_attributes(spark):
    row = items(spark, [raw_row(first_repayment_date=None, orig_prin_amount=35716000.0)]).first()["item"]
    assert row["orig_prin_amount"] == {"N": "35716000.0"}
    assert row["interest_rate"] == {"N": "3.25"}
    assert row["end_of_period"] == {"S": "2020-12-31"}
    assert row["country_code"] == {"S": "NV"} and row["country"] == {"S": "Norvaland"}
    assert "first_repayment_date" not in row
    assert "time_taken_for_repayment" not in row
    assert len(row) == 30


def test_later_period_wins_and_incoming_wins_ties(spark):
    current = items(spark, [raw_row(loan_number="a", end_of_period=D(2021, 3, 31)), raw_row(loan_number="b")])
    incoming = items(
        spark,
        [raw_row(loan_number="a", end_of_period=D(2020, 12, 31)), raw_row(loan_number="b", project_name="New")],
    )
    got = {r["loan_number"]: (r["end_of_period"], r["source"], r["item"]["project_name"]["S"]) for r in kv.kv_upsert(current, incoming).collect()}
    assert got == {"a": (D(2021, 3, 31), "current", "Roads"), "b": (D(2020, 12, 31), "incoming", "New")}


def test_put_twice_leaves_the_table_unchanged(spark):
    current = items(spark, [raw_row(loan_number="a"), raw_row(loan_number="b", end_of_period=D(2021, 3, 31))])
    incoming = items(spark, [raw_row(loan_number="a", project_name="X"), raw_row(loan_number="a", project_name="Y")])
    once = kv.kv_upsert(current, incoming)

    def rows(df):
        return sorted((r["loan_number"], r["end_of_period"], json.dumps(r["item"], sort_keys=True)) for r in df.collect())

    assert rows(kv.kv_upsert(once, incoming)) == rows(once)


def test_rerun_after_committed_merge_publishes_nothing(spark, small, scratch):
    from loanflow.plans.snapshot import publish_inserted_rows

    first = publish_inserted_rows(spark, small, scratch, f"{scratch}/topic").count()
    second = publish_inserted_rows(spark, small, scratch, f"{scratch}/topic").count()
    assert first > 0 and second == 0
    assert spark.read.parquet(f"{scratch}/topic").count() == first


def leave_unfinished(spark, rows, path):
    """A folder as a stopped write leaves it: some rows, but no success marker."""
    rows.limit(3).write.parquet(path)
    os.remove(f"{path}/_SUCCESS")


def test_stopped_merge_gives_the_result_of_a_clean_run(spark, small, scratch):
    from loanflow.plans.portfolio import cleaned
    from loanflow.plans.snapshot import merge_snapshot_into_history

    clean_run, inserted = merge_snapshot_into_history(spark, small, f"{scratch}/clean")
    history = cleaned(spark, small, "loan_history")
    leave_unfinished(spark, history, f"{scratch}/stopped/history/data/change=created-half")
    listed = spark.createDataFrame([("end_of_period=2020-12-31", "created-half")] * 4, "part string, change string")
    leave_unfinished(spark, listed, f"{scratch}/stopped/history/versions/00000001-half")
    merged, again = merge_snapshot_into_history(spark, small, f"{scratch}/stopped")
    assert inserted.count() == again.count() > 0
    assert merged.exceptAll(clean_run).count() == 0 and clean_run.exceptAll(merged).count() == 0


def test_messages_of_a_merge_stopped_before_delivery_are_delivered_once(spark, small, scratch):
    from loanflow.plans.snapshot import merge_snapshot_into_history, publish_inserted_rows

    _, inserted = merge_snapshot_into_history(spark, small, scratch)
    for _ in range(2):
        publish_inserted_rows(spark, small, scratch, f"{scratch}/topic")
    assert spark.read.parquet(f"{scratch}/topic").count() == inserted.count() > 0
