"""Column expressions for text cleaning.  All are built-in Spark functions, so
they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanflow.schema import EMPTY_BORROWER

# Characters a normalised borrower name keeps: upper-case Latin letters, space,
# comma, ampersand and full stop.  Everything else is deleted.
BORROWER_DELETE_PATTERN = r"[^A-Z ,&.]"


def normalize_borrower(col: Column) -> Column:
    """Upper-case, delete every character outside ``A-Z ,&.`` and label an
    emptied name ``OTHER``.  NULL stays NULL; nothing is trimmed."""
    kept = F.regexp_replace(F.upper(col), BORROWER_DELETE_PATTERN, "")
    return F.when(col.isNull(), F.lit(None).cast("string")).when(kept == "", F.lit(EMPTY_BORROWER)).otherwise(kept)


def label_blank(col: Column, label: str) -> Column:
    """Exactly ``''`` becomes ``label``; NULL and whitespace are kept."""
    return F.when(col == "", F.lit(label)).otherwise(col)


def blank_or_null(col: Column) -> Column:
    return col.isNull() | (col == "")
