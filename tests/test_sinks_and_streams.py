"""Round trips through sinks and sources, and stream restarts."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from loanflow.plans import portfolio
from loanflow.schema import CLEAN_SCHEMA, LINES_SCHEMA, MESSAGE_SCHEMA, RAW_SCHEMA
from loanflow.sinks import keyed, parts
from loanflow.sources import database, statement_csv, tables
from loanflow.streaming import messages, runner


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def part_files(path, suffix=""):
    return sorted(f for f in os.listdir(path) if f.startswith("part-") and f.endswith(suffix))


def test_cleaning_reads_a_delivered_lookup_and_writes_nothing_beside_it(spark, scratch):
    from tests.rows import lookup_frame, raw_frame, raw_row, translation_frame

    # made-up tables for the test: only history can tell the name of the guarantor's code
    root = f"{scratch}/in"
    raw_frame(spark, [raw_row(country_code="QQ", country="Quarra")]).write.parquet(tables.table_path(root, "loan_history"))
    raw_frame(spark, [raw_row(gaurantor_countrycode="QQ", gaurantor_country="")]).write.parquet(tables.table_path(root, "loan_latest"))
    translation_frame(spark, []).write.parquet(tables.table_path(root, "borrower_translations"))
    guarantor = lambda: portfolio.cleaned(spark, root, "loan_latest").first()["gaurantor_country"]
    before = sorted(os.listdir(root))
    assert guarantor() == "Quarra"
    assert portfolio.country_pairs(spark, root, f"{scratch}/out").count() == 1
    assert spark.read.parquet(f"{scratch}/out/country_lookup").first()["country"] == "Quarra"
    assert sorted(os.listdir(root)) == before
    lookup_frame(spark, [("QQ", "Delivered")]).write.parquet(tables.table_path(root, "country_lookup"))
    assert guarantor() == "Delivered"


def test_full_and_incremental_imports(spark, small, scratch):
    history = tables.statements(spark, small, "loan_history")
    latest = tables.statements(spark, small, "loan_latest")
    target = f"{scratch}/tsv"
    back = database.import_full(history, target, table="imported_statements")
    assert same_rows(back, history)
    appended, mark = database.import_incremental(latest, target, marks=f"{scratch}/marks")
    expected = latest.where(F.col("end_of_period") > history.agg(F.max("end_of_period")).first()[0])
    assert same_rows(appended, expected) and mark == expected.agg(F.max("end_of_period")).first()[0]
    again, mark_again = database.import_incremental(latest, target)
    assert again.count() == 0 and mark_again == mark
    assert database.read_tsv(spark, target).count() == history.count() + expected.count()


def split_topic(spark, small, folder):
    msgs = spark.read.schema(MESSAGE_SCHEMA).parquet(tables.table_path(small, "loan_messages"))
    early = msgs.where(F.col("offset") % 2 == 0)
    late = msgs.where(F.col("offset") % 2 == 1)
    early.write.parquet(f"{folder}/a")
    late.write.parquet(f"{folder}/b")
    return msgs


def test_stream_restart_adds_nothing_twice(spark, small, scratch):
    msgs = split_topic(spark, small, f"{scratch}/parts")
    topic = f"{scratch}/topic"
    os.makedirs(topic)

    def run_once():
        records = messages.statement_records(messages.subscribe(spark, "parquet", {"path": topic}))
        runner.run(runner.append_to_folder(messages.decoded_rows(records), f"{scratch}/rows", f"{scratch}/ck"))

    for part in ["a", "b"]:
        for f in os.listdir(f"{scratch}/parts/{part}"):
            if f.endswith(".parquet"):
                os.link(f"{scratch}/parts/{part}/{f}", f"{topic}/{part}-{f}")
        run_once()
    run_once()
    streamed = spark.read.parquet(f"{scratch}/rows")
    batch = messages.decoded_rows(messages.statement_records(msgs))
    assert streamed.count() == streamed.select("partition", "offset").distinct().count()
    assert sorted(map(tuple, streamed.collect()), key=repr) == sorted(map(tuple, batch.select(*streamed.columns).collect()), key=repr)


def test_stream_aggregates_do_not_depend_on_batches(spark, small, scratch):
    msgs = split_topic(spark, small, f"{scratch}/parts")
    topic = f"{scratch}/topic"
    os.makedirs(topic)
    for part in ["a", "b"]:
        for f in os.listdir(f"{scratch}/parts/{part}"):
            if f.endswith(".parquet"):
                os.link(f"{scratch}/parts/{part}/{f}", f"{topic}/{part}-{f}")
        rows = messages.decoded_rows(messages.statement_records(messages.subscribe(spark, "parquet", {"path": topic})))
        latest = messages.latest_per_loan(rows)
        runner.run(runner.put_each_batch(latest, f"{scratch}/latest", "loan_number", messages.LATEST_ORDER, f"{scratch}/ck1"))
        rows = messages.decoded_rows(messages.statement_records(messages.subscribe(spark, "parquet", {"path": topic})))
        runner.run(runner.replace_each_batch(messages.region_totals(rows), f"{scratch}/totals", f"{scratch}/ck2"))
    batch_rows = messages.decoded_rows(messages.statement_records(msgs))
    assert same_rows(keyed.read(spark, f"{scratch}/latest", messages.LATEST_SCHEMA), messages.latest_per_loan(batch_rows))
    assert same_rows(spark.read.parquet(f"{scratch}/totals"), messages.region_totals(batch_rows))


def test_a_batch_with_one_loan_rewrites_one_bucket(spark, scratch):
    # made-up messages for the test, one batch after the other
    def send(name, *rows):
        values = [[loan, *[""] * 24, period, *[""] * 6] for loan, period in rows]
        sent = [("loans", 0, int(name) * 100 + i, dt.datetime(2021, 4, 1), None, json.dumps(v).encode()) for i, v in enumerate(values)]
        spark.createDataFrame(sent, MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{scratch}/sent/{name}")
        os.makedirs(f"{scratch}/topic", exist_ok=True)
        os.link(f"{scratch}/sent/{name}/{part_files(f'{scratch}/sent/{name}', '.parquet')[0]}", f"{scratch}/topic/{name}.parquet")
        rows = messages.decoded_rows(messages.decoded_records(messages.subscribe(spark, "parquet", {"path": f"{scratch}/topic"})))
        latest = messages.latest_per_loan(rows)
        runner.run(runner.put_each_batch(latest, f"{scratch}/t", "loan_number", messages.LATEST_ORDER, f"{scratch}/ck"))
        return parts.contents(spark, f"{scratch}/t")

    first = send("1", *[(f"LN{i}", "2020-12-31") for i in range(40)])
    second = send("2", ("LN7", "2021-03-31"), ("LN8", "2020-09-30"))
    assert len(second - first) == 1 and len(second) == len(first)
    found = {r["loan_number"]: str(r["end_of_period"]) for r in keyed.read(spark, f"{scratch}/t", messages.LATEST_SCHEMA).collect()}
    assert len(found) == 40 and found["LN7"] == "2021-03-31" and found["LN8"] == "2020-12-31"


def test_raw_schema_reads_back_from_tsv(spark, scratch):
    # made-up row for the test: tabs, a line feed, NaN and an empty string
    row = [None] * len(RAW_SCHEMA.fields)
    row[1], row[2], row[14] = "LN\t1", "two\nlines", float("nan")
    row[5], row[6], row[7] = "", "\\N", "\\\\server"
    df = spark.createDataFrame([tuple(row)], RAW_SCHEMA)
    for back in (database.import_full(df, f"{scratch}/tsv"), database.import_full(df, f"{scratch}/table", table="texts_with_backslashes")):
        got = back.first()
        assert got["loan_number"] == "LN\t1" and got["region"] == "two\nlines" and got["borrower"] == ""
        assert got["gaurantor_countrycode"] == "\\N" and got["gaurantor_country"] == "\\\\server" and got["loan_type"] is None
        assert got["orig_prin_amount"] != got["orig_prin_amount"]


def test_load_statement_csv_from_files(spark, scratch):
    from loanflow.schema import RAW_COLUMNS

    # made-up delivered file for the test: a quoted line feed, blank text, a bad date, n/a
    values = {c: "" for c in RAW_COLUMNS}
    values.update({"end_of_period": "3/31/2021", "loan_number": "LN1", "project_name": '"two\nlines, ok"',
                   "orig_prin_amount": "10.50", "closed_date": "02/30/2019", "cancelled_amount": "n/a",
                   "effective_date": "04/30/2011 12:00:00 AM"})
    os.makedirs(f"{scratch}/in")
    with open(f"{scratch}/in/part.csv", "w", newline="") as out:
        out.write(",".join(RAW_COLUMNS) + "\n" + ",".join(values[c] for c in RAW_COLUMNS) + "\n")
    row = statement_csv.load_statement_csv(spark, f"{scratch}/in").first()
    assert row["project_name"] == "two\nlines, ok" and row["region"] == ""
    assert row["orig_prin_amount"] == 10.5 and row["cancelled_amount"] is None
    assert row["closed_date"] is None and str(row["effective_date"]) == "2011-04-30"


def test_publish_stream_round_trip(spark, small, scratch):
    clean = portfolio.cleaned(spark, small, "loan_latest")
    clean.write.parquet(f"{scratch}/clean")
    stream = spark.readStream.schema(CLEAN_SCHEMA).parquet(f"{scratch}/clean")
    runner.run(messages.publish_stream(stream, "parquet", {"path": f"{scratch}/topic"}, f"{scratch}/ck"))
    published = spark.read.parquet(f"{scratch}/topic").withColumns(
        {"partition": F.lit(0), "offset": F.monotonically_increasing_id(), "timestamp": F.current_timestamp()}
    )
    back = messages.decoded_rows(messages.statement_records(published)).select(*clean.columns)
    blank_as_null = clean.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) if t == "string" else F.col(c) for c, t in clean.dtypes])
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, blank_as_null.collect()), key=repr)


def test_split_stream_restart_writes_each_output_once(spark, small, scratch):
    msgs = split_topic(spark, small, f"{scratch}/parts")
    topic = f"{scratch}/topic"
    os.makedirs(topic)
    outputs = {f"{scratch}/rows": messages.decoded_rows, f"{scratch}/bad": messages.quarantined_records}
    for part in ["a", "b"]:
        for f in os.listdir(f"{scratch}/parts/{part}"):
            if f.endswith(".parquet"):
                os.link(f"{scratch}/parts/{part}/{f}", f"{topic}/{part}-{f}")
        records = messages.statement_records(messages.subscribe(spark, "parquet", {"path": topic}))
        runner.run(runner.split_each_batch(records, outputs, f"{scratch}/ck"))
    rows = runner.read_batches(spark, f"{scratch}/rows", messages.DECODED_SCHEMA)
    bad = runner.read_batches(spark, f"{scratch}/bad", messages.QUARANTINE_SCHEMA)
    batch = messages.statement_records(msgs)
    assert sorted(map(tuple, rows.collect()), key=repr) == sorted(map(tuple, messages.decoded_rows(batch).collect()), key=repr)
    assert bad.count() == messages.quarantined_records(batch).count()
    assert rows.count() == rows.select("partition", "offset").distinct().count()


def test_csv_read_with_a_catalog_tables_schema(spark, scratch):
    spark.sql(f"CREATE TABLE IF NOT EXISTS shaped (a STRING, b INT, d DATE) USING parquet LOCATION '{scratch}/shaped'")
    with open(f"{scratch}/in.csv", "w") as out:
        out.write("x,1,2021-03-31\ny,not a number,2021-02-30\n")
    rows = sorted(tables.scan_csv_like_table(spark, f"{scratch}/in.csv", "shaped").collect(), key=repr)
    assert rows[0]["a"] == "x" and rows[0]["b"] == 1 and str(rows[0]["d"]) == "2021-03-31"
    assert rows[1]["b"] is None and rows[1]["d"] is None


def test_lookup_csv_with_quoted_commas(spark, scratch):
    # made-up lookup file for the test, with CRLF line ends and a quoted comma
    with open(f"{scratch}/lookup.csv", "w", newline="") as out:
        out.write('country_code,country\r\nKR,"Korrin, Republic of"\r\nNA,Noruhold\r\n')
    got = {r["country_code"]: r["country"] for r in tables.scan_lookup_csv(spark, f"{scratch}/lookup.csv", "country_code", "country").collect()}
    assert got == {"KR": "Korrin, Republic of", "NA": "Noruhold"}
