"""Run one job over a data folder from the command line.

    python -m loanflow top_countries /data/loans
    python -m loanflow merge_new_snapshot /data/loans --output /data/out/merged --format parquet
    python -m loanflow merge_new_snapshot /data/loans --target /data/warehouse/loans
    python -m loanflow --list

Without ``--output`` the result is shown; with it the result is written there.
With ``--target`` a job merges into the tables that earlier runs left there.
The Spark session comes from the environment (``spark-submit`` settings or a
local session).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from loanflow.plans import ingest, portfolio, publishing, snapshot, streams

JOB_MODULES = [portfolio, snapshot, publishing, ingest, streams]

# What jobs may take besides the session and the data folder.
JOB_OPTIONS = {"target", "translate"}


def jobs() -> dict:
    """Every job of the plans modules: public functions of ``(spark, root)`` and options."""
    found = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            names = list(inspect.signature(fn).parameters)
            if names[:2] == ["spark", "root"] and set(names[2:]) <= JOB_OPTIONS:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="loanflow", description="Run a loan-statement job over a data folder.")
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("root", nargs="?", help="folder holding the statement tables")
    parser.add_argument("--target", help="folder whose tables the job goes on with, for jobs that keep some")
    parser.add_argument("--output", help="write the result here instead of showing it")
    parser.add_argument("--format", default="parquet", help="output format (default parquet)")
    parser.add_argument("--mode", default="errorifexists", help="save mode (default errorifexists)")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list:
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.root:
        parser.error(f"give a job ({', '.join(sorted(available))}) and a data folder")
    options = {"target": args.target} if args.target else {}
    if not set(options) <= set(inspect.signature(available[args.job]).parameters):
        parser.error(f"{args.job} keeps no tables")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"loanflow-{args.job}").getOrCreate()
    result = available[args.job](spark, args.root, **options)
    if args.output:
        result.write.format(args.format).mode(args.mode).save(args.output)
    else:
        result.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
