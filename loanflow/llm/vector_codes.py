"""Short codes for vectors: each consecutive part is replaced by the nearest entry of its codebook.

Nearest entries are found along a trie.  The distinct parts of a batch of vectors,
in lexicographic order, form a trie whose levels are the dimensions.  It is walked
depth first with the squared distances to all entries added up so far, so parts that
begin alike share that work, and a leaf only has to take the smallest.  Parts that
occur often are looked up once and count with their number.

Codebooks are fitted in a few rounds over all vectors.  Each round is one pass in
which tasks hand on sums for each entry, never parts or vectors.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanflow.llm.vectors import finite_vectors, largest, matrix, whole_numbers

#: Components are whole multiples of one part in this many.
SCALE = 256
#: Nodes of a level that are walked at a time.
SIBLINGS = 4096


def nearest_entries(parts: np.ndarray, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each of some distinct parts in lexicographic order, its nearest codebook entry, the first one on ties, and their
    squared distance."""
    width, entries, errors = parts.shape[1], np.zeros(len(parts), np.int64), np.zeros(len(parts), parts.dtype)
    changed = np.ones(parts.shape, bool)
    changed[1:] = np.logical_or.accumulate(parts[1:] != parts[:-1], axis=1)

    def walk(level: int, firsts: np.ndarray, end: int, distances: np.ndarray) -> None:
        """Go on from nodes given by their first parts, with their distances so far; ``end`` is where the last one's parts end."""
        if level == width:
            entries[firsts] = distances.argmin(axis=1)
            errors[firsts] = distances[np.arange(len(firsts)), entries[firsts]]
            return
        children = firsts[0] + np.flatnonzero(changed[firsts[0] : end, level])
        # The first child of a node starts where the node does, even if only an earlier dimension changed.
        parents = np.searchsorted(firsts, children, "right") - 1
        for start in range(0, len(children), SIBLINGS):
            some = slice(start, start + SIBLINGS)
            step = parts[children[some], level, None] - codebook[:, level]
            stop = children[start + SIBLINGS] if start + SIBLINGS < len(children) else end
            walk(level + 1, children[some], stop, distances[parents[some]] + step * step)

    if len(parts):
        walk(0, np.zeros(1, np.int64), len(parts), np.zeros((1, len(codebook)), parts.dtype))
    return entries, errors


def distinct_parts(parts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct rows in lexicographic order, the place of each given row among them, and how often each occurs."""
    # Python's own integers can't be sorted by NumPy.
    order = np.array(sorted(range(len(parts)), key=parts.tolist().__getitem__)) if parts.dtype == object else np.lexsort(parts.T[::-1])
    ordered = parts[order]
    new = np.append(True, (ordered[1:] != ordered[:-1]).any(axis=1))[: len(parts)]
    places = np.empty(len(parts), np.int64)
    places[order] = np.cumsum(new) - 1
    return ordered[new], places, np.bincount(places, minlength=int(new.sum()))


def cut(column: pa.ListArray, parts: int, width: int) -> np.ndarray:
    """Vectors as whole numbers, by vector, part and place within the part."""
    numbers = whole_numbers(matrix(column, parts * width), SCALE)
    return numbers.reshape(len(numbers), parts, width)


def comparable(numbers: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both as machine integers where all squared distances fit into them, else as Python's own."""
    reach = largest(numbers) + largest(codebooks)
    kind = np.int64 if reach * reach * max(numbers.shape[-1], 1) < 2**63 else object
    return numbers.astype(kind), codebooks.astype(kind)


def _refit(rows: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Codebooks whose entries are the means, rounded down, of the parts nearest to them; unused entries stay."""
    parts, size, width = codebooks.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts, size, width + 1), object)
        for batch in batches:
            numbers, books = comparable(cut(batch.column(0), parts, width), codebooks)
            for part in range(parts):
                distinct, _, times = distinct_parts(numbers[:, part])
                entries, _ = nearest_entries(distinct, books[part])
                weighted = np.column_stack([times, distinct * times[:, None]])
                order = np.argsort(entries, kind="stable")
                used, firsts = np.unique(entries[order], return_index=True)
                if len(used):
                    total[part, used] += np.add.reduceat(weighted[order], firsts).astype(object)
        places = np.argwhere(total[:, :, 0] > 0)
        values = [[Decimal(int(x)) for x in total[part, entry]] for part, entry in places]
        columns = [pa.array(places[:, 0], pa.int32()), pa.array(places[:, 1], pa.int32()), pa.array(values, pa.list_(pa.decimal128(38, 0)))]
        yield pa.RecordBatch.from_arrays(columns, ["part", "entry", "sums"])

    found = rows.select("vector").mapInArrow(sums, "part int, entry int, sums array<decimal(38,0)>")
    added = found.groupBy("part", "entry").agg(*[F.sum(F.get("sums", F.lit(i))).alias(f"s{i}") for i in range(width + 1)])
    out = codebooks.astype(object)
    for part, entry, n, *total in added.collect():
        out[part, entry] = [int(x) // int(n) for x in total]
    return out


def encode(
    vectors: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    parts: int = 16,
    size: int = 64,
    rounds: int = 2,
    keep: Sequence[str] = (),
) -> tuple[DataFrame, list[list[list[int]]]]:
    """``(key, *keep, code, error)``, one row per vector, and the codebooks by part, entry and place within the part.

    Components count as the whole number of 256ths below them.  ``code`` has a byte for
    each part, the number of the nearest of up to 256 entries of its codebook, and
    ``error`` is the squared distance between the vector and its entries, NULL where a
    long can't hold it.  Codebooks start as the parts of the ``size`` vectors with the
    smallest keys and are fitted in ``rounds`` rounds.

    Vectors that are null or hold null or non-finite components are left out; those
    shorter than the longest, or not a multiple of ``parts`` long, are filled up with
    zeros.  Fewer vectors than ``size`` give as many entries, and none give no codebook
    entries.  Repeated vectors and keys are coded each; columns not in ``keep`` are
    dropped.
    """
    kept = F.struct(*[F.col(c).alias(f"c{i}") for i, c in enumerate([key, *keep])])
    rows = finite_vectors(vectors.select(kept.alias("kept"), F.col(vector).alias("vector")), "vector")
    width = -(-(rows.agg(F.max(F.size("vector"))).first()[0] or 1) // parts)
    firsts = rows.orderBy("kept.c0", "vector").limit(size).select("vector").toArrow().column(0).combine_chunks()
    codebooks = cut(firsts, parts, width).transpose(1, 0, 2)
    for _ in range(rounds):
        codebooks = _refit(rows, codebooks)

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers, books = comparable(cut(batch.column(1), parts, width), codebooks)
            codes, total = np.zeros((len(numbers), parts), np.uint8), np.zeros(len(numbers), object)
            for part in range(parts):
                distinct, places, _ = distinct_parts(numbers[:, part])
                entries, errors = nearest_entries(distinct, books[part])
                codes[:, part] = entries[places]
                total += errors[places]
            errors = pa.array([int(x) if x < 2**63 else None for x in total], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([x.tobytes() for x in codes], pa.binary()), errors], ["kept", "code", "error"])

    kind = rows.schema["kept"].dataType.simpleString()
    found = rows.select("kept", "vector").mapInArrow(coded, f"kept {kind}, code binary, error long")
    names = [F.col(f"kept.c{i}").alias(c) for i, c in enumerate([key, *keep])]
    return found.select(*names, "code", "error"), [[[int(x) for x in entry] for entry in book] for book in codebooks]
