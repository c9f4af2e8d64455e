"""Insert-only merges of a new statement snapshot into history.

A merge keeps every history row and adds the snapshot rows whose key is not in
history.  It is a left-anti join of the snapshot against the distinct history
keys, then a union: history rows are never rewritten, so the result can be
appended to the history table (only the inserted rows are new files).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

PERIOD_KEY = ("end_of_period",)
LOAN_PERIOD_KEY = ("loan_number", "end_of_period")



def inserted_rows(history: DataFrame, updates: DataFrame, on: Sequence[str] = PERIOD_KEY) -> DataFrame:
    """Snapshot rows whose key does not occur in history; repeats are kept and
    a NULL key never matches, so such rows are always inserted.

    History is reduced to its distinct keys with a partial aggregation first.
    A handful of periods is then broadcast by adaptive execution, which
    measures the key set at run time; loan-and-period keys are joined by
    shuffling both sides on the key.
    """
    keys = history.select(*[history[c].alias(f"_key_{c}") for c in on]).distinct()
    cond = [updates[c] == keys[f"_key_{c}"] for c in on]
    return updates.join(keys, cond, "left_anti")


def merge_new_periods(history: DataFrame, updates: DataFrame, on: Sequence[str] = PERIOD_KEY) -> DataFrame:
    """History plus the snapshot rows of keys absent from history.  By default
    the key is the statement period, so rows for a period already in history
    are ignored; pass ``on=LOAN_PERIOD_KEY`` to keep late rows of known
    periods."""
    return history.unionByName(inserted_rows(history, updates, on))
