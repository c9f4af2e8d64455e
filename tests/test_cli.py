"""The command line runs any job over a data folder."""

from __future__ import annotations

import pyarrow.parquet as pq

from loanflow.__main__ import jobs, main


def test_jobs_are_discovered():
    names = jobs()
    for expected in ["top_countries", "clean_statements", "merge_new_snapshot", "consume_statement_messages"]:
        assert expected in names
    assert "cleaned" not in names and "stage_snapshot" not in names


def test_run_a_job_to_an_output_folder(spark, small, scratch):
    assert main(["top_countries", small, "--output", f"{scratch}/top"]) == 0
    rows = pq.read_table(f"{scratch}/top").to_pylist()
    assert len(rows) == 3 and set(rows[0]) == {"country", "total_amount"}
