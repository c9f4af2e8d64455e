"""Lasting tables: loads, puts, merges and restatements, also where they are stopped half-way."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from loanflow.operators import cleaning, kv, merge
from loanflow.plans import snapshot
from loanflow.schema import CLEAN_SCHEMA, LINES_SCHEMA, RAW_COLUMNS
from loanflow.sinks import history, keyed, parts
from loanflow.sources import statement_csv
from tests.conftest import multiset
from tests.rows import D, lookup_frame, raw_frame, raw_row

OLD, NEW, NEXT = D(2020, 9, 30), D(2020, 12, 31), D(2021, 3, 31)
ROWS = "loan string, period long, note string"


def clean(spark, *rows):
    return cleaning.preprocess(raw_frame(spark, [raw_row(**row) for row in rows]), lookup_frame(spark, [("NV", "Norvaland")]))


def stored_files(path: str) -> set[str]:
    return {os.path.join(folder, name) for folder, _, names in os.walk(path) for name in names if name.endswith(".parquet")}


def stop_writes(monkeypatch, path_part: str):
    """Fail every write whose path holds ``path_part``."""
    from pyspark.sql import DataFrameWriter

    write = DataFrameWriter.parquet

    def stopped(self, path, *args, **kwargs):
        if path_part in path:
            raise InterruptedError(path)
        return write(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", stopped)


def test_put_rewrites_only_buckets_that_change(spark, scratch):
    rows = spark.createDataFrame([(f"l{i}", 1, "first") for i in range(200)] + [(None, 1, "no key")], ROWS)
    assert len(keyed.put(rows, scratch, "loan", ["period"], buckets=8)) == 8
    before, version = parts.contents(spark, scratch), parts.versions(spark, scratch)
    later = spark.createDataFrame([("l1", 1, "second"), ("l2", 0, "too old"), ("l3", 1, "first")], ROWS)
    changed = keyed.put(later, scratch, "loan", ["period"])
    assert len(changed) == 1
    after = parts.contents(spark, scratch)
    assert len(before & after) == 7 and {part for part, _ in after - before} == set(changed)
    found = {r["loan"]: r["note"] for r in keyed.read(spark, scratch, rows.schema).collect()}
    assert len(found) == 200 and found["l1"] == "second" and found["l2"] == found["l3"] == "first"
    # Nobody who reads the version before is disturbed.
    assert parts.read(spark, scratch, rows.schema, before).where("note = 'second'").isEmpty()
    assert keyed.put(later, scratch, "loan", ["period"]) == [] and len(parts.versions(spark, scratch)) == len(version) + 1


@pytest.mark.parametrize("at", ["/data/", "/versions/"])
def test_a_stopped_put_leaves_the_table_as_it_was(spark, scratch, monkeypatch, at):
    schema = spark.createDataFrame([], ROWS).schema
    keyed.put(spark.createDataFrame([("a", 1, "x"), ("b", 1, "x")], schema), scratch, "loan", ["period"])
    later = spark.createDataFrame([("a", 2, "y"), ("c", 1, "y")], schema)
    with monkeypatch.context() as patch:
        stop_writes(patch, at)
        with pytest.raises(InterruptedError):
            keyed.put(later, scratch, "loan", ["period"])
        assert {r["note"] for r in keyed.read(spark, scratch, schema).collect()} == {"x"}
    keyed.put(later, scratch, "loan", ["period"])
    assert sorted(map(tuple, keyed.read(spark, scratch, schema).collect())) == [("a", 2, "y"), ("b", 1, "x"), ("c", 1, "y")]


def test_latest_items_of_a_lasting_table(spark, scratch):
    first = clean(spark, {"loan_number": "a", "end_of_period": NEW}, {"loan_number": "b", "end_of_period": NEXT}, {"loan_number": None})
    second = clean(spark, {"loan_number": "a", "end_of_period": OLD}, {"loan_number": "a", "end_of_period": NEW, "project_name": "Dams"},
                   {"loan_number": "b", "end_of_period": NEW})
    for rows, source in [(first, kv.CURRENT), (second, kv.INCOMING), (second, kv.INCOMING)]:
        keyed.put(kv.latest_items(rows, source), scratch, "loan_number", ["end_of_period"])
    table = keyed.read(spark, scratch, kv.LATEST_SCHEMA)
    assert {(r["loan_number"], r["end_of_period"], r["source"], r["item"]["project_name"]["S"]) for r in table.collect()} == {
        ("a", NEW, "incoming", "Dams"),
        ("b", NEXT, "current", "Roads"),
    }
    assert len(parts.versions(spark, scratch)) == 2


def test_latest_items_agree_with_the_item_upsert(spark, small, scratch):
    from loanflow.plans.portfolio import cleaned
    from loanflow.plans.snapshot import kv_latest_items

    table = kv_latest_items(spark, small, scratch)
    expected = kv.kv_upsert(kv.kv_items(cleaned(spark, small)), kv.kv_items(cleaned(spark, small, "loan_latest")))
    columns = ["loan_number", "end_of_period", "source"]
    assert multiset(table.select(*columns).collect()) == multiset(expected.select(*columns).collect())
    kv_latest_items(spark, small, scratch)
    assert len(parts.versions(spark, f"{scratch}/items")) == 2


def test_restated_statements_replace_all_their_rows(spark, scratch):
    path, aside = f"{scratch}/history", f"{scratch}/aside"
    a, b = {"loan_number": "a", "end_of_period": NEW}, {"loan_number": "b", "end_of_period": NEW}
    unknown = {"loan_number": None, "end_of_period": NEW}
    history.create(clean(spark, a, a, b, {**a, "end_of_period": OLD}, unknown), path)
    files_before = stored_files(f"{path}/data")
    new = {**a, "project_name": "Dams"}
    updates = clean(spark, new, {**a, "project_name": "Mines"}, {**b, "end_of_period": NEXT}, unknown, {"loan_number": "z", "end_of_period": None})
    assert history.restate(updates, path, aside) == [str(NEW), str(NEXT)]
    rows = [(r["loan_number"], r["end_of_period"], r["project_name"]) for r in history.read(spark, path).collect()]
    assert sorted(rows, key=repr) == sorted(
        [("a", OLD, "Roads"), ("a", NEW, "Dams"), ("a", NEW, "Mines"), ("b", NEW, "Roads"), ("b", NEXT, "Roads"), (None, NEW, "Roads")], key=repr
    )
    # The old period keeps its file.
    assert [part for part, made_by in parts.contents(spark, path) if made_by.startswith("created")] == [f"end_of_period={OLD}"]
    assert files_before <= stored_files(f"{path}/data")
    versions = parts.versions(spark, path)
    assert history.restate(updates, path, aside) == [] and parts.versions(spark, path) == versions
    assert {r["loan_number"] for r in history.read(spark, aside).collect()} == {None, "z"} and history.read(spark, aside).count() == 2
    # One repeat more is a change, too.
    assert history.restate(clean(spark, new, new), path, aside) == [str(NEW)]


def test_inserts_read_no_history_and_keep_it(spark, scratch):
    history.create(clean(spark, {"loan_number": "a", "end_of_period": NEW}), scratch)
    updates = clean(spark, {"loan_number": "b", "end_of_period": NEW}, *[{"loan_number": "b", "end_of_period": NEXT}] * 2)
    assert history.insert(updates, scratch).count() == 2 and history.insert(updates, scratch).count() == 0
    assert history.insert(updates, scratch, merge.LOAN_PERIOD_KEY).count() == 1
    assert history.read(spark, scratch).count() == 4


def delivered(spark, names: dict[str, list[str]]):
    """Made-up statement files: for each name the loan numbers in it; '"' stands for a broken record."""
    at = D(2021, 7, 1)
    rows = []
    for name, loans in names.items():
        records = [",".join(RAW_COLUMNS), *(f"6/30/2021,{loan}" + "," * (len(RAW_COLUMNS) - 2) if loan != '"' else '"open' for loan in loans)]
        rows += [(name, i, record, at) for i, record in enumerate(records, 1)]
    return spark.createDataFrame(rows, "file_name string, line_number long, line string, received_at date").select(
        *[F.col(f.name).cast(f.dataType) for f in LINES_SCHEMA.fields]
    )


@pytest.mark.parametrize("at", ["/quarantine/", "/rows/", "/files/"])
def test_files_are_loaded_whole_or_not_at_all(spark, scratch, monkeypatch, at):
    first, both = {"a.csv": ["1", "1", '"']}, {"a.csv": ["1", "1", '"'], "b.csv": ["2", '"'], "header only.csv": []}
    table = f"loads_{at.strip('/')}"
    loans = lambda df: sorted(r["loan_number"] for r in df.select("loan_number").collect())
    assert loans(statement_csv.ingest_statement_lines(spark, delivered(spark, first), scratch, table)) == ["1", "1"]
    with monkeypatch.context() as patch:
        stop_writes(patch, at)
        with pytest.raises(InterruptedError):
            statement_csv.ingest_statement_lines(spark, delivered(spark, both), scratch, table)
    assert loans(statement_csv.read_statement_table(spark, scratch)) == ["1", "1"]
    for _ in range(2):
        assert loans(statement_csv.ingest_statement_lines(spark, delivered(spark, both), scratch, table)) == ["1", "1", "2"]
    assert loans(spark.table(table)) == ["1", "1", "2"]
    aside = statement_csv.read_quarantine(spark, scratch).collect()
    assert {(r["file_name"], r["line_number"], r["reason"]) for r in aside} == {("a.csv", 4, "bad_quoting"), ("b.csv", 3, "bad_quoting")}
    assert len(aside) == 2 and len(statement_csv.finished_loads(spark, scratch)) == 2


@pytest.mark.parametrize("at", ["/statements/files/", "/history/versions/", "none"])
def test_deliveries_are_merged_once_wherever_a_run_stopped(spark, scratch, monkeypatch, at):
    # made-up lookups for the test, the way they are delivered
    for name, text in {"countries": 'country_code,country\nNV,"Norvaland, North"\n', "names": "borrower,translated\nx,y\n"}.items():
        with open(f"{scratch}/{name}.csv", "w") as out:
            out.write(text)
    known = clean(spark, {"loan_number": "old", "end_of_period": D(2021, 3, 31)})
    # Records of the helper lack a status and type only if these are NULL, so blank ones survive cleaning.
    lines = delivered(spark, {"b.csv": ["2", '"'], "a.csv": ["1", "1"]})
    merge_all = lambda: snapshot.merge_deliveries(spark, lines, f"{scratch}/countries.csv", f"{scratch}/names.csv", f"{scratch}/t")
    history.create(known, f"{scratch}/t/history")
    with monkeypatch.context() as patch:
        if at != "none":
            stop_writes(patch, at)
            with pytest.raises(InterruptedError):
                merge_all()
    for _ in range(2):
        assert sorted(r["loan_number"] for r in merge_all().collect()) == ["1", "1", "2", "old"]
    assert len(parts.versions(spark, f"{scratch}/t/history")) == 2
    assert statement_csv.read_quarantine(spark, f"{scratch}/t/statements").count() == 1


def test_bulk_load_keeps_texts_and_loads_files_once(spark, scratch):
    # made-up texts for the test
    texts = ["", " padded ", 'say "hi"', "a,b", "two\nlines", "tab\t", "back\\slash\\", "\\N", "Überfluß", '"', "NULL"]
    rows = [raw_row(loan_number=str(i), project_name=t, orig_prin_amount=x) for i, t in enumerate(texts) for x in (1.5e-7, 12345678901.25)]
    rows += [raw_row(region=None, orig_prin_amount=float("inf"), due_to_ibrd=float("nan"), end_of_period=None)] * 2
    statement_csv.write_statement_csv(raw_frame(spark, rows), f"{scratch}/in")
    for _ in range(2):
        statement_csv.bulk_load(spark, f"{scratch}/in", f"{scratch}/t", "bulk_loaded")
        found = multiset(map(tuple, spark.table("bulk_loaded").select(*RAW_COLUMNS).collect()))
        changed = dict(region="", orig_prin_amount=None, due_to_ibrd=None, end_of_period=None)
        assert found == multiset([*rows[:-2], *[raw_row(**changed)] * 2])


def test_empty_table_is_read(spark, scratch):
    assert history.read(spark, scratch).collect() == [] and history.read(spark, scratch).schema == CLEAN_SCHEMA
