"""Message encoding and decoding, and statement line parsing."""

from __future__ import annotations

import datetime as dt
import json
import math

import pytest

from pyspark.sql import functions as F

from loanflow.functions.codec import decode_row_array, number_text, typed_fields
from loanflow.functions.money import money_sum, money_total
from loanflow.operators import cleaning
from loanflow.schema import CLEAN_COLUMNS, RAW_COLUMNS
from loanflow.sources.statement_csv import parse_statement_lines
from loanflow.streaming.messages import decoded_rows, log_line, publish_messages, statement_records
from tests.rows import D, lookup_frame, raw_frame, raw_row


def test_number_text_has_no_exponent(spark):
    df = spark.createDataFrame(
        [(35716000.0,), (0.1,), (-0.0,), (123456789012.34,), (float("inf"),), (None,), (-5.0,)], "x double"
    )
    got = [r[0] for r in df.select(number_text(F.col("x"))).collect()]
    assert got == ["35716000.0", "0.1", "0.0", "123456789012.34", "Infinity", None, "-5.0"]


def test_decode_single_and_double_encoded(spark):
    fields = [f"v{i}" for i in range(32)]
    once = json.dumps(fields)
    twice = json.dumps(once)
    # made-up broken payloads for the test
    with_null = json.dumps(fields[:31] + [None]).encode()
    values = [once.encode(), twice.encode(), b"\xff\xfe", b'["a", "b', json.dumps(fields[:31]).encode(), b"[1, 2]", with_null]
    df = spark.createDataFrame([(v,) for v in values], "value binary")
    out = df.select(decode_row_array(F.col("value")).alias("d")).collect()
    assert out[0]["d"]["fields"] == fields and out[1]["d"]["fields"] == fields
    assert [r["d"]["reason"] for r in out] == [None, None, "not_utf8", "not_json", "not_row", "not_row", "not_row"]


def test_published_rows_decode_back(spark):
    rows = [
        raw_row(loan_number="a", borrower="Power & Light, Co.", project_name='Say "hi"\nnow', first_repayment_date=None),
        raw_row(loan_number="b", project_id=None, orig_prin_amount=35716000.0, interest_rate=None),
    ]
    clean_df = cleaning.preprocess(raw_frame(spark, rows), lookup_frame(spark, [("NV", "Norvaland")]))
    messages = publish_messages(clean_df).withColumns(
        {"partition": F.lit(0), "offset": F.monotonically_increasing_id(), "timestamp": F.current_timestamp()}
    )
    back = decoded_rows(statement_records(messages)).select(*CLEAN_COLUMNS)
    expected = clean_df.withColumns({c: F.when(F.col(c) != "", F.col(c)) for c in ["project_id"]})
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, expected.collect()))
    value = messages.where(F.col("value").isNotNull()).first()["value"]
    assert json.loads(bytes(value).decode())[0] in ("a", "b")


def test_typed_fields_parse_or_null(spark):
    fields = [""] * 32
    fields[0], fields[5], fields[8], fields[25], fields[27] = "LN1", "2.5", "n/a", "2021-03-31", "Infinity"
    df = spark.createDataFrame([(fields,)], "f array<string>")
    row = df.select(*typed_fields(F.col("f"))).first()
    assert row["loan_number"] == "LN1" and row["interest_rate"] == 2.5 and row["orig_prin_amount"] is None
    assert row["end_of_period"] == dt.date(2021, 3, 31) and math.isinf(row["time_taken_for_repayment"])
    assert row["country"] is None


def test_log_line_format(spark):
    df = spark.createDataFrame([("loans", 3, 17, None, b"ok\xff")], "t string, p int, o long, k binary, v binary")
    line = df.select(log_line(F.col("t"), F.col("p"), F.col("o"), F.col("k"), F.col("v"))).first()[0]
    assert line == "loans:3:17: key=None value=ok�"


def lines_frame(spark, texts, file_name="f.csv"):
    header = ",".join(RAW_COLUMNS)
    rows = [(file_name, i + 1, t, dt.datetime(2021, 7, 1)) for i, t in enumerate([header, *texts])]
    return spark.createDataFrame(rows, "file_name string, line_number long, line string, received_at timestamp")


def record(**overrides):
    values = {c: "" for c in RAW_COLUMNS}
    values.update({"end_of_period": "3/31/2021", "loan_number": "LN1", "orig_prin_amount": "10.50"})
    values.update(overrides)
    return ",".join(values[c] for c in RAW_COLUMNS)


def test_statement_lines_parse_quotes_dates_and_numbers(spark):
    texts = [
        record(borrower='"Power & Light, Co."', project_name='"Say ""hi""\nnow"', country=" spaced "),
        record(end_of_period="04/30/2011 12:00:00 AM", orig_prin_amount="n/a", closed_date="02/30/2019") + "\r",
        record(effective_date="TBD", interest_rate="5"),
        "",
    ]
    rows, bad = parse_statement_lines(lines_frame(spark, texts))
    got = rows.orderBy("end_of_period").collect()
    assert bad.count() == 0 and len(got) == 3
    first = [r for r in got if r["borrower"] == "Power & Light, Co."][0]
    assert first["project_name"] == 'Say "hi"\nnow' and first["country"] == " spaced "
    assert first["orig_prin_amount"] == 10.5 and first["region"] == ""
    second = [r for r in got if r["end_of_period"] == D(2011, 4, 30)][0]
    assert second["orig_prin_amount"] is None and second["closed_date"] is None
    third = [r for r in got if r["interest_rate"] is not None][0]
    assert third["interest_rate"] == 5.0 and third["effective_date"] is None


def test_malformed_records_are_quarantined(spark):
    texts = [record(), record() + ",extra", ",".join(RAW_COLUMNS[:10]), record(borrower='"open quote'), 'a"b' + record()[3:]]
    rows, bad = parse_statement_lines(lines_frame(spark, texts))
    assert rows.count() == 1
    reasons = sorted(r["reason"] for r in bad.collect())
    assert reasons == ["bad_quoting", "bad_quoting", "field_count", "field_count"]


def test_fields_are_read_by_position_whatever_the_header_says(spark):
    line = ",".join({"loan_number": "LN9", "region": "North"}.get(c, "") for c in RAW_COLUMNS)
    for header in (",".join(RAW_COLUMNS), "End Of Period,Loan Number", "a,a,a", ""):
        lines = [("g.csv", 1, header, dt.datetime(2021, 7, 1)), ("g.csv", 2, line, dt.datetime(2021, 7, 1))]
        rows, bad = parse_statement_lines(
            spark.createDataFrame(lines, "file_name string, line_number long, line string, received_at timestamp")
        )
        assert [(r["loan_number"], r["region"]) for r in rows.collect()] == [("LN9", "North")]
        assert bad.isEmpty()


def test_only_whole_json_values_decode(spark):
    # Made-up values: text after the array, two arrays, and an object that repeats a key.
    values = {'["a","b"]': None, '"[\\"a\\",\\"b\\"]"': None, '["a","b"] xyz': "not_json", '["a","b"]["c","d"]': "not_json"}
    values |= {"{'a':1}": "not_json", "{'a':1,'a':2}": "not_json", "['a','b']": "not_json", '{"a":NaN,"a":2}': "not_json"}
    values |= {'["a","b"],["c"]': "not_json", '{"a":1,"a":2}': "not_row", '"[\\"a\\",\\"b\\"] x"': "not_row", "": "not_json", "1": "not_row"}
    df = spark.createDataFrame([(v,) for v in values], "v string")
    found = df.select("v", decode_row_array(F.encode("v", "utf-8"), 2).alias("d")).collect()
    assert {r["v"]: r["d"]["reason"] for r in found} == values


def test_money_sums_keep_large_and_fine_amounts(spark):
    sums = lambda *amounts: spark.createDataFrame([(x,) for x in amounts], "x double").agg(money_sum("x"), money_total("x")).first()
    assert tuple(sums(2e16, 1.0, 0.25)) == (2e16 + 1.25, int(2e16 + 1))
    assert sums(1.0, 0.005, 0.004, 0.004)[0] == pytest.approx(1.013)
    assert tuple(sums(0.1, 0.2, None, float("nan"))) == (0.3, 0)
    assert tuple(sums(None)) == (None, None)

