"""Vectors of a table as exact whole numbers, for the operators on embeddings."""

from __future__ import annotations

from fractions import Fraction
from math import floor

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def finite_vectors(rows: DataFrame, vector: str) -> DataFrame:
    """The rows whose vector is not null and holds only finite numbers, with the vector in double precision."""
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.withColumn(vector, F.col(vector).cast("array<double>")).where(F.col(vector).isNotNull() & whole)


def matrix(column: pa.ListArray, length: int = 0) -> np.ndarray:
    """Vectors as the rows of a matrix; shorter ones are filled up with zeros to the longest or to ``length``."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    values = column.flatten().to_numpy(zero_copy_only=False)
    width = max(length, int(sizes.max(initial=0)))
    if (sizes == width).all():
        return values.reshape(len(sizes), width)
    out = np.zeros((len(sizes), width))
    out[np.arange(width) < sizes[:, None]] = values
    return out


def whole_numbers(values: np.ndarray, scale: int) -> np.ndarray:
    """``floor(scale * value)`` for a scale that is a power of two, without rounding or overflow: machine integers where all of
    them are below 2^62, else Python's own."""
    with np.errstate(over="ignore"):
        scaled = np.floor(values * scale)
    if np.abs(scaled).max(initial=0.0) < 2.0**62:
        return scaled.astype(np.int64)
    return np.array([floor(scale * Fraction(x)) for x in values.ravel().tolist()] + [None], object)[:-1].reshape(values.shape)


def largest(values: np.ndarray) -> int:
    """The largest absolute value of whole numbers."""
    return int(np.abs(values).max(initial=0))
