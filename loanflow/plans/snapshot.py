"""Snapshot jobs: stage a new statement snapshot, merge it into the stored
history, export and publish the result, and compare two versions of one period.

Jobs that write keep their tables under ``target``, a lasting folder that later
runs go on with, and return what the tables hold then.  Without one they use a new
folder of the session's shared checkpoint folder.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanflow.operators import history as history_ops
from loanflow.operators import cleaning, kv, merge
from loanflow.plans.portfolio import cleaned
from loanflow.schema import CLEAN_SCHEMA
from loanflow.session import run_dir
from loanflow.sinks import files, history, keyed, parts
from loanflow.sources import statement_csv, tables
from loanflow.streaming import messages

# The statement period that history and the new snapshot share.
SHARED_PERIOD = _dt.date(2020, 12, 31)


def stage_snapshot(spark: SparkSession, root: str, staged: str) -> DataFrame:
    """Stage the cleaned new snapshot as headed CSV, rows of one region in one
    file, unless already staged; returns the staged rows read back."""
    files.sink_csv_by_region(cleaned(spark, root, "loan_latest"), staged)
    return files.read_csv(spark, files.finished_write(spark, staged), CLEAN_SCHEMA)


def merge_snapshot_into_history(
    spark: SparkSession, root: str, work: str, on=merge.PERIOD_KEY
) -> tuple[DataFrame, DataFrame]:
    """Merge the cleaned snapshot insert-only into the history under ``work``
    and return ``(merged rows, rows this run inserted)``.

    The first run starts the history with the cleaned statement table.  A stopped
    merge is simply run again, and a rerun after a finished one inserts nothing.
    """
    path = f"{work}/history"
    history.create(cleaned(spark, root, "loan_history"), path)
    inserted = history.insert(cleaned(spark, root, "loan_latest"), path, on)
    return history.read(spark, path), inserted


def export_history(spark: SparkSession, work: str) -> str:
    """Export the history under ``work`` as headed CSV, once for each of its versions; returns the folder.

    The files are compressed, since every version is exported whole.  Quoted line feeds make readers take
    such files as a whole anyway, so nothing is lost by that.
    """
    merged, version = history.read(spark, f"{work}/history"), parts.versions(spark, f"{work}/history")[-1]
    return files.write_once(spark, f"{work}/export/{version}", lambda target: files.export_csv(merged, target, compression="gzip"))


def publish_inserted_rows(spark: SparkSession, root: str, work: str, topic_path: str) -> DataFrame:
    """Merge the snapshot into the history under ``work`` and deliver one
    message per inserted row to the file sink at ``topic_path``; returns the
    messages of this run.

    Rows of earlier merges whose delivery was not finished are delivered too, so
    a run stopped after its merge loses no message.
    """
    merge_snapshot_into_history(spark, root, work)
    marker = lambda change: f"{work}/delivered/{change}"
    inserted = history.inserted_changes(spark, f"{work}/history")
    waiting = [change for change in inserted if files.finished_write(spark, marker(change)) is None]
    published = messages.publish_messages(history.read_change(spark, f"{work}/history", waiting))
    messages.deliver(published, "parquet", {"path": topic_path})
    for change in waiting:
        files.write_once(spark, marker(change), spark.range(0).write.parquet)
    return published


def merge_new_snapshot(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Entry point of the snapshot flow: stage the cleaned snapshot as CSV, insert its new
    periods into the history and export that as CSV.  A lasting target keeps one staged
    copy for each newest period of a snapshot."""
    work = target or run_dir(spark, "merge-new-snapshot")
    newest = tables.statements(spark, root, "loan_latest").agg(F.max("end_of_period")).first()[0]
    stage_snapshot(spark, root, f"{work}/staged/df_csv_{newest}")
    merged, _ = merge_snapshot_into_history(spark, root, work)
    export_history(spark, work)
    return merged


def merge_late_rows(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Merge matching on loan and period, so late rows of known periods are kept."""
    work = target or run_dir(spark, "merge-late-rows")
    merged, _ = merge_snapshot_into_history(spark, root, work, on=merge.LOAN_PERIOD_KEY)
    return merged


def apply_restated_rows(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Correct the history by a snapshot: the statements it restates replace the stored ones and new ones are added.
    Rows that identify no statement go to a quarantine table beside the history."""
    work = target or run_dir(spark, "apply-restated-rows")
    history.create(cleaned(spark, root, "loan_history"), f"{work}/history")
    history.restate(cleaned(spark, root, "loan_latest"), f"{work}/history", f"{work}/quarantine")
    return history.read(spark, f"{work}/history")


def merge_deliveries(spark: SparkSession, lines: DataFrame, countries: str, translations: str, target: str) -> DataFrame:
    """Merge newly delivered statement files into the history under ``target`` and export it.

    ``lines`` are the files' lines and ``countries`` and ``translations`` the paths of
    both lookups as CSV files.  Files loaded before are skipped, malformed records go to
    the quarantine of ``{target}/statements``, and the cleaned rows of periods that the
    history lacks are inserted.  A run stopped at any point is completed by the next.
    """
    path = f"{target}/history"
    raw = statement_csv.ingest_statement_lines(spark, lines, f"{target}/statements")
    # Only folders of new periods are read; a missing period is named when it is cleaned.
    known = [_dt.date.fromisoformat(period) for period in history.periods(spark, path)]
    new = raw.where(F.col("end_of_period").isNull() | ~F.col("end_of_period").isin(known))
    lookup = tables.scan_lookup_csv(spark, countries, "country_code", "country")
    dictionary = tables.scan_lookup_csv(spark, translations, "borrower", "translated")
    history.insert(cleaning.preprocess(new, lookup, dictionary), path)
    export_history(spark, target)
    return history.read(spark, path)


def export_statement_csv(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The merged history exported as headed CSV and read back."""
    work = target or run_dir(spark, "export-statement-csv")
    merge_snapshot_into_history(spark, root, work)
    return files.read_csv(spark, export_history(spark, work), CLEAN_SCHEMA)


def stage_csv_by_region(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned new snapshot staged as CSV by region and read back."""
    return stage_snapshot(spark, root, f"{run_dir(spark, 'stage-csv-by-region')}/df_csv")


def publish_new_rows(spark: SparkSession, root: str) -> DataFrame:
    """Messages for just the rows the merge inserts, delivered to a file sink."""
    work = run_dir(spark, "publish-new-rows")
    target = f"{work}/topic"
    publish_inserted_rows(spark, root, work, target)
    return spark.read.parquet(target).select("topic", "key", "value")


def snapshot_diff(spark: SparkSession, root: str) -> DataFrame:
    """Loans added, removed or changed in the shared period."""
    return history_ops.snapshot_diff(
        cleaned(spark, root, "loan_history"), cleaned(spark, root, "loan_latest"), SHARED_PERIOD
    )


def kv_latest_items(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Put the latest item of every loan in the snapshot into the key-value table, which
    starts with those of the history."""
    table = f"{target or run_dir(spark, 'kv-latest-items')}/items"
    if not parts.versions(spark, table):
        keyed.put(kv.latest_items(cleaned(spark, root, "loan_history"), kv.CURRENT), table, "loan_number", ["end_of_period"])
    keyed.put(kv.latest_items(cleaned(spark, root, "loan_latest"), kv.INCOMING), table, "loan_number", ["end_of_period"])
    return keyed.read(spark, table, kv.LATEST_SCHEMA)
