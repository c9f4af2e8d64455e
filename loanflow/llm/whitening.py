"""Whitening of embeddings by exact principal components.

Components are read wrong where sums of squares are rounded, so nothing is rounded
before the very end.  Vectors become whole numbers; one pass sums their products
exactly, which gives the integer scatter matrix of the centred vectors.  Its
characteristic polynomial is taken modulo many primes, by reduction to Hessenberg
form, and put together by the Chinese remainder theorem.  All its roots are real, so
the changes of sign in the coefficients of the shifted polynomial count the roots
above a value exactly, and bisection finds each root to any precision.  Inverse
iteration in long decimals then gives the null space of the matrix less that root.

The primes are dealt to tasks as rows; the driver holds only matrices of the vectors'
length squared.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal, localcontext
from fractions import Fraction
from math import prod

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanflow.llm.vectors import finite_vectors, largest, matrix, whole_numbers

#: Entries are whole multiples of one part in this many.
SCALE = 1024
#: Bits of a root and decimal digits of a component that are worked out.
ROOT_BITS, DIGITS = 80, 60
#: Whole numbers up to this one are exact as doubles, so fast matrix products of them are, too.
EXACT = 2**53


def product_sums(rows: np.ndarray) -> np.ndarray:
    """``rows.T @ rows`` of whole numbers, exactly, as Python integers."""
    top = largest(rows)
    block = EXACT // max(top * top, 1)
    if not block:
        return rows.T.astype(object) @ rows.astype(object)
    total = np.zeros((rows.shape[1],) * 2, object)
    for start in range(0, len(rows), block):
        part = rows[start : start + block].astype(np.float64)
        total += (part.T @ part).astype(np.int64).astype(object)
    return total


def scatter(vectors: DataFrame, vector: str) -> tuple[int, list[int], list[list[int]]]:
    """How many vectors there are, their sum, and n squared times their covariance, all exact.

    Each task adds up the products of its vectors with a 1 put before them, so the
    count, the sums and the products come from the same matrix.
    """

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((1, 1), object)
        for batch in batches:
            rows = whole_numbers(matrix(batch.column(0)), SCALE)
            part = product_sums(np.column_stack([np.ones(len(rows), rows.dtype), rows]))
            if len(part) > len(total):
                total, part = part, total
            total[: len(part), : len(part)] += part
        i, j = np.triu_indices(len(total))
        values = pa.array([Decimal(int(x)) for x in total[i, j]], pa.decimal128(38, 0))
        yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), values], ["i", "j", "total"])

    parts = vectors.select(vector).mapInArrow(sums, "i int, j int, total decimal(38,0)")
    found = {(r.i, r.j): int(r.total) for r in parts.groupBy("i", "j").agg(F.sum("total").alias("total")).collect()}
    size = max((j for _, j in found), default=0) + 1
    total = lambda i, j: found.get((min(i, j), max(i, j)), 0)
    n, sums_of = total(0, 0), [total(0, j) for j in range(1, size)]
    return n, sums_of, [[n * total(i, j) - total(0, i) * total(0, j) for j in range(1, size)] for i in range(1, size)]


def primes_below(top: int) -> Iterator[int]:
    """Odd primes under ``top``, largest first, for a ``top`` of up to 2^31."""

    def passes(n: int, base: int) -> bool:
        odd, twos = n - 1, 0
        while odd % 2 == 0:
            odd, twos = odd // 2, twos + 1
        x = pow(base, odd, n)
        return x in (1, n - 1) or any((x := x * x % n) == n - 1 for _ in range(twos - 1))

    # These four bases tell all numbers of up to 31 bits apart.
    return (n for n in range(top - 1 - top % 2, 7, -2) if all(passes(n, base) for base in (2, 3, 5, 7)))


def polynomial_modulo(rows: np.ndarray, p: int) -> np.ndarray:
    """Coefficients, lowest first, of a matrix's characteristic polynomial modulo a prime under 2^31."""
    h, size = rows.copy(), len(rows)
    for k in range(1, size - 1):
        below = np.flatnonzero(h[k:, k - 1])
        if not len(below):
            continue
        swap, back = [k, k + below[0]], [k + below[0], k]
        h[swap] = h[back]
        h[:, swap] = h[:, back]
        times = h[k + 1 :, k - 1] * pow(int(h[k, k - 1]), -1, p) % p
        h[k + 1 :] = (h[k + 1 :] - times[:, None] * h[k] % p) % p
        h[:, k] = (h[:, k] + (h[:, k + 1 :] * times % p).sum(axis=1)) % p
    # Row k is the polynomial of the first k rows and columns.
    out, below = np.zeros((size + 1, size + 1), np.int64), np.ones(0, np.int64)
    out[0, 0] = 1
    for k in range(size):
        below = np.append(below * h[k, k - 1] % p, 1)
        less = (below * h[: k + 1, k] % p)[:, None] * out[: k + 1] % p
        out[k + 1] = (np.append(0, out[k, :-1]) - less.sum(axis=0)) % p
    return out[size]


def characteristic_polynomial(spark: SparkSession, rows: list[list[int]]) -> list[int]:
    """The exact coefficients, lowest first, for a matrix of whole numbers without negative eigenvalues."""
    size = len(rows)
    # No coefficient exceeds the product of all (1 + root), which is largest for equal roots.
    bound, moduli, found = (sum(rows[i][i] for i in range(size)) // size + 2) ** size, [], primes_below(2**31)
    while (product := prod(moduli)) <= 2 * bound:
        moduli += [next(found) for _ in range(max((2 * bound).bit_length() - product.bit_length(), 30) // 30)]

    def residues(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            primes = batch.column(0).to_pylist()
            out = [polynomial_modulo(np.array([[x % p for x in row] for row in rows], np.int64), p).tolist() for p in primes]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, pa.list_(pa.int64()))], ["p", "residues"])

    dealt = spark.createDataFrame([(p,) for p in moduli], "p long")
    total = [0] * (size + 1)
    for p, part in dealt.mapInArrow(residues, "p long, residues array<long>").collect():
        others = product // p
        weight = others * pow(others, -1, p)
        total = [(a + weight * b) % product for a, b in zip(total, part)]
    return [a - product if 2 * a > product else a for a in total]


def roots_above(polynomial: list[int], at: int, halvings: int) -> int:
    """How many roots of a polynomial with only real roots exceed ``at / 2**halvings``, for an ``at`` of 1 or more."""
    size = len(polynomial) - 1
    shifted = [(c << halvings * (size - k)) * at**k for k, c in enumerate(polynomial)]
    for low in range(size):
        for k in range(size - 1, low - 1, -1):
            shifted[k] += shifted[k + 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], most: int) -> list[Fraction]:
    """The largest roots above 0 of a polynomial with real roots from 0 on, each as often as it occurs, falling."""
    zeros = next(k for k, c in enumerate(polynomial) if c)
    # The roots add up to the second coefficient, so none is above it.
    out, high = [], max(-polynomial[-2], 1).bit_length()
    for place in range(1, min(most, len(polynomial) - 1 - zeros) + 1):
        at = lambda power: (1 << max(power, 0), max(-power, 0))
        while roots_above(polynomial, *at(high - 1)) < place:
            high -= 1
        halvings = max(ROOT_BITS - high, 0)
        low, up = (1 << high - 1 + halvings), (1 << high + halvings)
        while (up - low) >> max(high + halvings - ROOT_BITS, 0) > 1:
            middle = (low + up) // 2
            low, up = (middle, up) if roots_above(polynomial, middle, halvings) >= place else (low, middle)
        out.append(Fraction(low + up, 2 << halvings))
    return out


def null_vectors(rows: list[list[int]], roots: list[Fraction]) -> np.ndarray:
    """One unit vector for each root, as columns, at right angles to all before it."""
    size, found = len(rows), []
    with localcontext() as context:
        context.prec = DIGITS
        dot = lambda a, b: sum((x * y for x, y in zip(a, b)), Decimal(0))
        for place, root in enumerate(roots):
            shift = Decimal(root.numerator) / root.denominator
            left = [[Decimal(x) - shift if i == j else Decimal(x) for j, x in enumerate(row)] for i, row in enumerate(rows)]
            steps = []
            for k in range(size):
                pivot = max(range(k, size), key=lambda i: abs(left[i][k]))
                left[k], left[pivot] = left[pivot], left[k]
                left[k][k] = left[k][k] or shift.scaleb(-DIGITS)
                times = [left[i][k] / left[k][k] for i in range(k + 1, size)]
                for i, t in enumerate(times, k + 1):
                    left[i][k + 1 :] = [x - t * y for x, y in zip(left[i][k + 1 :], left[k][k + 1 :])]
                steps.append((pivot, times))
            start = np.random.default_rng(place).integers(1, 1000, size)
            vector = [Decimal(int(x)) for x in start]
            for _ in range(4):
                for k, (pivot, times) in enumerate(steps):
                    vector[k], vector[pivot] = vector[pivot], vector[k]
                    vector[k + 1 :] = [x - t * vector[k] for x, t in zip(vector[k + 1 :], times)]
                for k in range(size - 1, -1, -1):
                    vector[k] = (vector[k] - dot(left[k][k + 1 :], vector[k + 1 :])) / left[k][k]
                for _ in range(2):
                    for other in found:
                        along = dot(vector, other)
                        vector = [x - along * y for x, y in zip(vector, other)]
                    length = dot(vector, vector).sqrt()
                    vector = [x / length for x in vector]
            found.append(vector)
    return np.array([[float(x) for x in vector] for vector in found], np.float64).reshape(len(found), size).T


def whiten(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = 8) -> DataFrame:
    """``(key, component, n, deviation, whitened, explained, identity_error)``, one row per vector and component.

    Each entry counts as the whole number of 1024ths below it.  ``component`` is
    numbered from 1 by falling variance, ``n`` is the number of vectors, and
    ``whitened`` the centred vector's place along the component, in units of its
    standard deviation.  ``deviation`` is the squared distance of n times the vector
    from the sum of all, NULL where a long can't hold it; ``explained`` is the
    component's share of the variance and ``identity_error`` how far the covariance of
    all ``whitened`` is from the identity at most.

    Vectors that are null or hold null or non-finite entries are left out; shorter ones
    are filled up with zeros.  Components without variance are left out, so equal
    vectors or a single one give no rows.  Components of equal variance are any vectors
    at right angles.  Repeated vectors and keys count as often as they occur; other
    columns are dropped.
    """
    spark = vectors.sparkSession
    rows = finite_vectors(vectors.select(F.col(key).alias("key"), F.col(vector).alias("vector")), "vector")
    n, sums, spread = scatter(rows, "vector")
    roots = largest_roots(characteristic_polynomial(spark, spread), components) if any(map(any, spread)) else []
    trace, total = sum(spread[i][i] for i in range(len(spread))), np.array(sums, object)
    explained = [float(root / trace) for root in roots]
    # The roots are n squared times the variances.
    along = null_vectors(spread, roots) / np.array([float(root) ** 0.5 for root in roots])

    def centred(column: pa.ListArray) -> np.ndarray:
        """n times each vector less the sum of all, exactly."""
        numbers = whole_numbers(matrix(column, len(sums)), SCALE)
        small = n * largest(numbers) + largest(total) < 2**62
        return n * numbers.astype(np.int64 if small else object) - total.astype(np.int64 if small else object)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = np.zeros((len(roots) + 1,) * 2)
        for batch in batches:
            places = centred(batch.column(1)).astype(np.float64) @ along
            places = np.column_stack([np.ones(len(places)), places])
            out += places.T @ places
        yield pa.RecordBatch.from_arrays([pa.array([out.ravel().tolist()], pa.list_(pa.float64()))], ["sums"])

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            away = centred(batch.column(1))
            fits = largest(away) ** 2 * len(sums) < 2**63
            squares = ((away if fits else away.astype(object)) ** 2).sum(axis=1)
            squares = pa.array([int(x) if x < 2**63 else None for x in squares] if not fits else squares, pa.int64())
            places = pa.array((away.astype(np.float64) @ along).tolist(), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), squares, places], ["key", "deviation", "places"])

    error = 0.0
    if roots:
        entries = rows.mapInArrow(products, "sums array<double>").select(F.posexplode("sums"))
        added = np.array([r.total for r in entries.groupBy("pos").agg(F.sum("col").alias("total")).orderBy("pos").collect()])
        added = added.reshape(len(roots) + 1, -1) / n
        error = float(np.abs(added[1:, 1:] - np.outer(added[0, 1:], added[0, 1:]) - np.eye(len(roots))).max())
    kind = rows.schema["key"].dataType.simpleString()
    found = rows.mapInArrow(placed, f"key {kind}, deviation long, places array<double>")
    return found.select("key", "deviation", F.posexplode("places").alias("place", "whitened")).select(
        F.col("key").alias(key),
        (F.col("place") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(F.lit(explained).cast("array<double>"), "place").alias("explained"),
        F.lit(error).alias("identity_error"),
    )
