"""Key-value items of cleaned statements and put (upsert) semantics.

An item maps each attribute name to a one-entry map from a type tag to the
value as text: ``N`` for numbers, ``S`` for strings and dates.  Attributes
whose value is NULL, NaN or infinite are left out, since a key-value store
cannot hold them as numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanflow.functions.codec import field_text
from loanflow.schema import CLEAN_SCHEMA, NUMERIC_CLEAN_COLUMNS

ITEM_TYPE = T.MapType(T.StringType(), T.MapType(T.StringType(), T.StringType()))
#: A loan's latest item and whether it came with the first or a later put.
LATEST_SCHEMA = T.StructType(
    [CLEAN_SCHEMA["loan_number"], CLEAN_SCHEMA["end_of_period"], T.StructField("source", T.StringType()), T.StructField("item", ITEM_TYPE)]
)
CURRENT = "current"
INCOMING = "incoming"


def _attribute(field: T.StructField) -> F.Column:
    col = F.col(field.name)
    present = col.isNotNull()
    if isinstance(field.dataType, (T.FloatType, T.DoubleType)):
        present = present & ~F.isnan(col) & (F.abs(col) != F.lit(float("inf")))
    tag = "N" if field.name in NUMERIC_CLEAN_COLUMNS else "S"
    value = F.create_map(F.lit(tag), field_text(field.name, field.dataType))
    return F.when(present, F.struct(F.lit(field.name).alias("key"), value.alias("value")))


def kv_items(clean: DataFrame) -> DataFrame:
    """One item per cleaned row, with its loan number and period."""
    return clean.select("loan_number", "end_of_period", _item_column().alias("item"))


def kv_upsert(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Put semantics per loan: the item of the latest period wins, and on equal
    periods an incoming item beats a current one.

    One grouped ``max_by`` with map-side partial aggregation, so a loan's items
    are never gathered in one place.  Among items of one source and period the
    one with the greatest JSON text wins, which makes a repeated put a no-op.
    """

    def tagged(df: DataFrame, source: str, rank: int) -> DataFrame:
        return df.select("loan_number", "end_of_period", "item").withColumns(
            {"source": F.lit(source), "_rank": F.lit(rank)}
        )

    both = tagged(current, CURRENT, 0).unionByName(tagged(incoming, INCOMING, 1))
    order = F.struct(F.col("end_of_period"), F.col("_rank"), F.to_json(F.col("item")))
    winner = F.max_by(F.struct("end_of_period", "source", "item"), order)
    return (
        both.where(F.col("loan_number").isNotNull())
        .groupBy("loan_number")
        .agg(winner.alias("_w"))
        .select("loan_number", "_w.end_of_period", "_w.source", "_w.item")
    )


def latest_items(clean: DataFrame, source: str) -> DataFrame:
    """The item of the latest period of every non-NULL loan, labelled with its source:
    ``(loan_number, end_of_period, source, item)``.

    Rows are compared before they become items, so items are built once per loan.
    Among rows of one period the greatest, column by column, is taken, so the choice
    is always the same.
    """
    cols = CLEAN_SCHEMA.fieldNames()
    latest = F.max_by(F.struct(*cols), F.struct("end_of_period", *cols))
    rows = clean.where(F.col("loan_number").isNotNull()).groupBy("loan_number").agg(latest.alias("_w")).select("_w.*")
    return rows.select("loan_number", "end_of_period", F.lit(source).alias("source"), _item_column().alias("item"))


def _item_column() -> F.Column:
    entries = F.array(*[_attribute(f) for f in CLEAN_SCHEMA.fields])
    return F.map_from_entries(F.filter(entries, lambda e: e.isNotNull()))
