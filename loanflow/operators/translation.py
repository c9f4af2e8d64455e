"""Borrower name translation into the borrower dictionary.

Names are looked up in a dictionary by a join, or given to a caller-supplied
translator, the one step that runs Python on the executors.  It sees each distinct non-empty name once,
in Arrow batches through ``mapInPandas``, and the result is meant to be saved
so the translator is never asked twice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanflow.operators.lookups import translation_dictionary

Translator = Callable[[pd.Series], pd.Series]


def distinct_names(df: DataFrame, col: str) -> DataFrame:
    names = df.select(F.col(col).alias("borrower"))
    return names.where(F.col("borrower").isNotNull() & (F.col("borrower") != "")).distinct()


def build_translations(df: DataFrame, translate: Translator, col: str = "borrower") -> DataFrame:
    """``(borrower, translated)`` for every distinct non-empty value of ``col``."""

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"borrower": batch["borrower"], "translated": translate(batch["borrower"])})

    return distinct_names(df, col).mapInPandas(apply, "borrower string, translated string")


def translate_from_dictionary(df: DataFrame, translations: DataFrame, col: str = "borrower") -> DataFrame:
    """``(borrower, translated)`` for every distinct non-empty value of ``col``, from a known dictionary
    (the smallest translation per exact name); names without an entry are kept."""
    names = distinct_names(df, col)
    named = names.join(translation_dictionary(translations), "borrower", "left")
    return named.select("borrower", F.coalesce("translated", "borrower").alias("translated"))
