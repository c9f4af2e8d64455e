"""Exact similarity join of documents by the Jaccard similarity of their word shingles.

Candidates come from a partition of the universe.  All shingles are dealt into
segments by their hash, with a number of segments that depends on the size of the
set (its band).  Two sets above the threshold differ in at most so many shingles,
so with more segments than that, some segments must be equal in both (pigeonhole).
Each set is indexed under a hash of its part of each segment; sets that meet under
one are compared exactly.

For each band the cheaper of two allocations is taken.  Either equal segments are
looked for; or there are half as many, larger ones, indexed also with each one of
their shingles left out, since then some segment differs in one shingle at most.
An empty segment says nothing, so spare segments make up for a usual number of
them, and only sets with more are indexed under their empty ones as well.

Large groups of near copies would make a pair of any two.  So the sets of an index
entry are a group around one of them, their centre.  All are first compared with it,
and what links is one component from then on; only sets of one group that are still
in different components are compared further, so no link between components is lost.

Most sets of a group are not similar enough to link.  A short outline of each set
tells that for most pairs while they are joined, so few pairs and only the shingles
of sets that may link are ever shuffled.

Very large groups have an index of their own for the last comparison.  It has several
times the segments needed, so linked sets agree in many more than one.  Each set then
leaves out its most frequent entries, as many as linked sets are sure to share beyond
one.  All sets follow one order of frequency, so the rarest entry that two linked sets
share stays in both.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, reduce
from operator import add

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanflow.llm.components import connected_components
from loanflow.llm.words import mix, shingle_set
from loanflow.session import shared_dir

SHINGLE_WORDS = 5
#: Sets link from this similarity on, in percent.
THRESHOLD = 80
#: Spare segments as a share of those needed.
SPARE = 0.1
#: What it costs, in index entries, that a segment has one shingle at most and unrelated sets share it.
THIN_COST = 20
#: Pairs left for each index entry at which comparing them all is cheaper than another round.
PAIRS_PER_ENTRY = 16
#: Segments of the second index for each one that is needed.
SPREAD = 4
#: Links for each set still to compare below which another round isn't worth it.
LEAST_PROGRESS = 0.01
#: Numbers of 64 bits in the outline of a set.
OUTLINE = 16
#: Sets of one group up to which any two outlines are compared.
LARGE_GROUP = 5000
#: Classes of ids by which texts are left out before they are shuffled.
ID_CLASSES = 1 << 22


@dataclass(frozen=True)
class Band:
    """The allocation for sets of ``low`` to ``high`` shingles."""

    low: int
    high: int
    segments: int
    neighbours: bool


class Allocation:
    """Index entries of shingle sets for one threshold in percent."""

    def __init__(self, threshold: int):
        self.threshold = threshold

    def differences(self, a, b):
        """The most shingles that are in only one of two linked sets of these sizes."""
        return (a + b) * (100 - self.threshold) // (100 + self.threshold)

    def needed(self, differences, neighbours: bool):
        """Segments to index so that a pair with so many differences meets."""
        if neighbours:
            return differences // 2 + 1
        return differences + 1 + np.ceil(SPARE * (differences + 1)).astype(int)

    @lru_cache(maxsize=None)
    def band(self, number: int) -> Band:
        """Bands grow by the ratio of sizes that can still link, so a set meets its own and the next one."""
        low = 1 if number == 0 else self.band(number - 1).high + 1
        high = max(low, low * 100 // self.threshold)
        most = self.differences(high, high)

        def cost(neighbours: bool) -> float:
            segments = int(self.needed(most, neighbours))
            mean = high / segments
            return (segments + neighbours * high) * (1 + THIN_COST * np.exp(-mean) * (1 + mean))

        neighbours = bool(cost(True) < cost(False))
        return Band(low, high, int(self.needed(most, neighbours)), neighbours)

    def bands(self, size: int) -> list[tuple[Band, int]]:
        """The bands in which a set of this size meets others, each with the largest size there that can link."""
        number, largest = 0, size * 100 // self.threshold
        while size and self.band(number).high < size:
            number += 1
        bands = [self.band(number + i) for i in range(2) if size]
        return [(band, min(largest, band.high)) for band in bands if largest >= band.low]

    def entries(self, shingles: np.ndarray) -> np.ndarray:
        """The index entries of one set."""
        parts = [self._in_band(shingles, band, largest) for band, largest in self.bands(len(shingles))]
        return np.concatenate(parts) if parts else np.empty(0, np.uint64)

    def spread_entries(self, shingles: np.ndarray) -> list[tuple[np.ndarray, int, int]]:
        """For each band the set's entries in the second index, how many of them it may leave out, the most frequent
        first, and the band's least size.

        Empty segments count as the most frequent, in the order of their numbers, so most of them aren't even made.
        """
        out = []
        for band, largest in self.bands(len(shingles)):
            most = self.differences(len(shingles), largest)
            if not most:
                continue  # only equal sets link
            segments = SPREAD * (self.differences(band.high, band.high) + 1)
            values = mix(shingles + np.uint64(band.low))
            segment = (values >> np.uint64(32)).astype(np.int64) % segments
            content = np.zeros(segments, np.uint64)
            np.add.at(content, segment, values)
            empty = np.bincount(segment, minlength=segments) == 0
            spare = segments - most - 1
            made = ~empty | (np.cumsum(empty) > spare)
            names = mix((np.arange(segments) + (band.low << 32)).astype(np.uint64))
            out.append((mix(content + names)[made], max(spare - int(empty.sum()), 0), band.low))
        return out

    def _in_band(self, shingles: np.ndarray, band: Band, largest: int) -> np.ndarray:
        size = len(shingles)
        most = self.differences(size, largest)
        if not most:
            return shingles[:0]  # only equal sets link
        values = mix(shingles + np.uint64(band.low))
        segment = (values >> np.uint64(32)).astype(np.int64) % band.segments
        order = np.argsort(segment, kind="stable")
        values, segment = values[order], segment[order]
        edges = np.searchsorted(segment, np.arange(band.segments + 1))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
        content = sums[edges[1:]] - sums[edges[:-1]]
        used = int(self.needed(most, band.neighbours))
        names = mix((np.arange(band.segments) + (band.low << 32)).astype(np.uint64))
        if band.neighbours:
            inner = segment < used
            without = content[segment[inner]] - values[inner] + names[segment[inner]]
            return mix(np.concatenate([content[:used] + names[:used], without]))
        empty = np.diff(edges)[:used] == 0
        # For any partner: do the spare segments make up for the empty ones among those the pair shares?
        smallest = max(-(-size * self.threshold // 100), 1) if size >= band.low else band.low
        differences = np.arange(self.differences(size, smallest), most + 1)
        shared = self.needed(differences, False)
        if (np.cumsum(empty)[shared - 1] <= shared - differences - 1).all():
            return mix((content + names)[:used][~empty])
        return mix((content + names)[:used])


def shingle_sizes(docs: DataFrame, key: str, text: str, words: int) -> DataFrame:
    """``(id, set_id, n_shingles, outline)`` for each document; ``set_id`` is a hash of the shingle set, null if that
    is empty."""

    def sized(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_set(x, words) for x in batch.pop("text")]
            ids = [str(int(mix(x).sum(dtype=np.uint64).astype(np.int64))) if len(x) else None for x in sets]
            yield batch.assign(set_id=ids, n_shingles=[len(x) for x in sets], outline=[outline(x) for x in sets])

    rows = docs.select(F.col(key).cast("string").alias("id"), F.col(text).cast("binary").alias("text"))
    made = rows.mapInPandas(sized, "id string, set_id string, n_shingles long, outline array<long>")
    return made.select(F.col("id").cast("long"), F.col("set_id").cast("long"), "n_shingles", "outline")


def _index(docs: DataFrame, key: str, text: str, words: int, threshold: int) -> DataFrame:
    """``(entry, id)``: the index entries of all documents; a task indexes copies of one set once."""

    def indexed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        allocation, seen = Allocation(threshold), set()
        for batch in batches:
            ids, entries = [], []
            for key, text in zip(batch["id"], batch["text"]):
                shingles = shingle_set(text, words)
                content = shingles.tobytes().__hash__()
                if content not in seen:
                    seen.add(content)
                    ids.append(key)
                    entries.append(allocation.entries(shingles))
            if ids:
                yield pd.DataFrame({"entry": np.concatenate(entries).astype(np.int64), "id": np.repeat(ids, [len(x) for x in entries])})

    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).cast("binary").alias("text")).where("id IS NOT NULL AND text IS NOT NULL")
    return rows.mapInPandas(indexed, "entry long, id long")


def outline(shingles: np.ndarray) -> np.ndarray:
    """Whether the number of shingles in each of ``64 * OUTLINE`` classes is odd, as bits.  No more bits differ between
    two outlines than shingles are in only one of the sets."""
    odd = np.bincount((shingles % np.uint64(64 * OUTLINE)).astype(np.int64), minlength=64 * OUTLINE) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _side(table: DataFrame, side: str) -> DataFrame:
    """The table for one side of a pair: ``id`` is called like the side, other columns end in it."""
    return table.select(*(F.col(c).alias(side if c == "id" else f"{c}_{side}") for c in table.columns))


def _may_link(threshold: int) -> Column:
    """Whether the sizes ``n_a`` and ``n_b`` and the outlines of two sets allow a link."""
    allowed = F.floor((F.col("n_a") + F.col("n_b")) * (100 - threshold) / (100 + threshold))
    bits = [F.bit_count(F.get("outline_a", F.lit(i)).bitwiseXOR(F.get("outline_b", F.lit(i)))) for i in range(OUTLINE)]
    return (F.abs(F.col("n_a") - F.col("n_b")) <= allowed) & (reduce(add, bits) <= allowed)


def _linked(pairs: DataFrame, sets: DataFrame, threshold: int) -> DataFrame:
    """The pairs ``(a, b)`` whose sets have the similarity."""
    whole = sets.select("id", "shingles")
    common = F.size(F.array_intersect("shingles_a", "shingles_b"))
    compared = pairs.join(_side(whole, "a"), "a").join(_side(whole, "b"), "b").withColumn("common", common)
    both = F.size("shingles_a") + F.size("shingles_b") - F.col("common")
    return compared.where(100 * F.col("common") >= threshold * both).select("a", "b")


def _rare_entries(sets: DataFrame, threshold: int) -> DataFrame:
    """``(entry, id)``: the second index without each set's most frequent entries and without those of one set."""

    def indexed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        allocation = Allocation(threshold)
        for batch in batches:
            found = [(key, *x) for key, s in zip(batch["id"], batch["shingles"]) for x in allocation.spread_entries(np.asarray(s).astype(np.uint64))]
            if found:
                ids, entries, spare, band = zip(*found)
                sizes = [len(x) for x in entries]
                columns = {name: np.repeat(x, sizes) for name, x in (("id", ids), ("spare", spare), ("band", band))}
                yield pd.DataFrame({"entry": np.concatenate(entries).astype(np.int64), **columns})

    entries = sets.select("id", "shingles").mapInPandas(indexed, "entry long, id long, spare int, band int").checkpoint()
    shared = entries.groupBy("entry").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    # Entries of one set are the rarest, so without them the others keep their places.
    place = F.row_number().over(Window.partitionBy("id", "band").orderBy(F.desc("n"), "entry"))
    return entries.join(shared, "entry").withColumn("place", place).where("place > spare").select("entry", "id").distinct()


def _links_in_groups(members: DataFrame, sets: DataFrame, links: DataFrame, threshold: int) -> DataFrame:
    """Links between sets of one group that ``links`` leaves in different components."""
    labels = connected_components(links).select(F.col("node").alias("id"), F.col("component").alias("label"))
    labelled = members.join(labels, "id", "left").withColumn("label", F.coalesce("label", "id")).checkpoint()
    mixed = labelled.groupBy("centre").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
    labelled = labelled.join(mixed.select("centre"), "centre")
    met = (F.col("centre_a") == F.col("centre_b")) & (F.col("label_a") < F.col("label_b"))
    pairs = _side(labelled, "a").join(_side(labelled, "b"), met & _may_link(threshold))
    return _linked(pairs.select("a", "b").distinct(), sets, threshold)


def _links_by_rare_entries(sets: DataFrame, outlines: DataFrame, links: DataFrame, threshold: int) -> DataFrame:
    """Links between any of the sets that ``links`` leaves in different components, added to those."""

    entries = _rare_entries(sets, threshold).checkpoint()
    turn, progress = 0, True
    while True:
        labels = connected_components(links).select(F.col("node").alias("id"), F.col("component").alias("label"))
        open_entries = entries.join(labels, "id", "left").withColumn("label", F.coalesce("label", "id"))
        mixed = open_entries.groupBy("entry").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
        open_entries = open_entries.join(mixed.select("entry"), "entry").join(outlines, "id").checkpoint()
        sizes = open_entries.groupBy("entry", "label").agg(F.count(F.lit(1)).alias("n")).groupBy("entry")
        sizes = sizes.agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("n")).alias("inner"))
        n, pairs = sizes.agg(F.sum("n"), F.sum((F.col("n") * F.col("n") - F.col("inner")) / 2)).first()
        if not n:
            return links
        last = pairs <= PAIRS_PER_ENTRY * n or not progress
        other = _side(open_entries.withColumnRenamed("entry", "met"), "b")
        if not last:
            centre = F.min_by(F.struct(*(c for c in other.columns if c != "met_b")), F.xxhash64("b", F.lit(turn)))
            other = other.groupBy("met_b").agg(centre.alias("centre")).select("met_b", "centre.*")
        apart = F.col("label_a") < F.col("label_b") if last else F.col("label_a") != F.col("label_b")
        pairs = _side(open_entries, "a").join(other, (F.col("entry_a") == F.col("met_b")) & apart & _may_link(threshold))
        found = _linked(pairs.select("a", "b").distinct(), sets, threshold).checkpoint()
        if last:
            return links.union(found)
        entries = open_entries.select("entry", "id")  # the others stay closed
        progress = found.count() >= LEAST_PROGRESS * open_entries.select("id").distinct().count()
        links, turn = links.union(found).checkpoint(), turn + 1


def _sets(docs: DataFrame, key: str, text: str, words: int, chosen: DataFrame) -> DataFrame:
    """``(id, shingles)`` of the documents whose id is in ``chosen``."""

    def sets_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "shingles": [shingle_set(x, words).astype(np.int64) for x in batch["text"]]})

    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).cast("binary").alias("text"))
    # Few texts are needed, and the classes of their ids are few enough for every task.
    id_class = F.pmod(F.hash("id"), F.lit(ID_CLASSES)).alias("id_class")
    rows = rows.join(F.broadcast(chosen.select(id_class).distinct()), id_class == F.col("id_class"), "left_semi")
    return rows.join(chosen, "id").mapInPandas(sets_of, "id long, shingles array<long>")


def similar_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS, threshold: int = THRESHOLD) -> DataFrame:
    """``(key, n_shingles, component_id)``, one row per document.

    ``component_id`` is the smallest key that links lead to, the document's own
    included.  Documents link if ``threshold`` percent or more of the distinct
    shingles of both are in both.  Texts with fewer words than a shingle count as
    one shingle.  Documents without words or key, and null texts, link with
    nothing.  Rows that share a key count as one document when links are followed.
    Other columns are dropped.
    """
    shared_dir(docs.sparkSession)
    sizes = shingle_sizes(docs, key, text, words).checkpoint()
    usable = sizes.where("id IS NOT NULL AND set_id IS NOT NULL")
    first = usable.groupBy("set_id").agg(F.min("id").alias("first"))
    copies = usable.join(first, "set_id").select("id", "first").distinct().checkpoint()

    # Groups around the first set of each entry.
    entries = _index(docs, key, text, words, threshold).withColumn("centre", F.min("id").over(Window.partitionBy("entry")))
    met = entries.where("id > centre").select("id", "centre").distinct().checkpoint()
    of = lambda column, name: copies.select(F.col("id").alias(column), F.col("first").alias(name))
    met = met.join(of("id", "a"), "id").join(of("centre", "b"), "centre").where("a != b").select("a", "b").distinct().checkpoint()
    outlines = usable.join(first, "set_id").where("id = first").select("id", F.col("n_shingles").alias("n"), "outline")
    members = met.select(F.col("a").alias("id"), F.col("b").alias("centre")).union(met.select("b", "b").distinct())
    sizes_of = members.groupBy("centre").agg((F.count(F.lit(1)) > LARGE_GROUP).alias("large"))
    members = members.join(sizes_of, "centre").join(outlines, "id").checkpoint()
    large, members = members.where("large").select("id").distinct(), members.where("NOT large").drop("large")

    # Only sets that may link with another one of their group are compared.
    pair = (F.col("centre_a") == F.col("centre_b")) & (F.col("a") != F.col("b")) & _may_link(threshold)
    chosen = _side(members, "a").join(_side(members, "b"), pair, "left_semi").select(F.col("a").alias("id"))
    chosen = chosen.union(large).distinct().checkpoint()
    sets = _sets(docs, key, text, words, chosen).checkpoint()
    central = members.where("id = centre").drop("centre")
    near = _side(members, "a").join(_side(central, "b"), (F.col("centre_a") == F.col("b")) & (F.col("a") != F.col("b")) & _may_link(threshold))
    links = _linked(near.select("a", "b").distinct(), sets, threshold).checkpoint()
    links = links.union(_links_in_groups(members, sets, links, threshold)).checkpoint()
    if not large.isEmpty():
        links = _links_by_rare_entries(sets.join(large, "id", "left_semi"), outlines, links, threshold)
    links = links.union(copies.where("id != first"))
    found = connected_components(links).select(F.col("node").alias("id"), "component")
    return sizes.join(found, "id", "left").select(F.col("id").alias(key), "n_shingles", F.coalesce("component", "id").alias("component_id"))
