"""Near-duplicate embeddings by a forest of random-projection trees.

Each tree splits the vectors along random directions, at the median of their
projections, until leaves are small.  Vectors near a split go to both sides, and
every tree draws its own directions, so similar vectors meet in some leaf of some
tree.  Leaves are compared by exact cosines, what links is joined to components,
and within a component every pair is compared in blocks, so that links are counted
whole.

Medians come from a bounded sample of each node's vectors.  Nodes that are still
large after a round are split further in the next, so leaves stay small however
many vectors there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanflow.llm.components import connected_components
from loanflow.session import shared_dir

TREES = 12
#: Vectors up to which a leaf is not split; expected sample of a node; vectors of a block of a component.
LEAF, SAMPLE, BLOCK = 400, 8_192, 1_024
#: Share of a node's vectors, on each side of the median, that go to both children.
SPILL = 0.05
#: Levels that one round adds at most; their medians travel with each vector.
LEVELS = 4


def unit(vectors: pd.Series) -> np.ndarray:
    """The vectors as rows of length 1, in double precision."""
    rows = np.array(vectors.tolist(), np.float64).reshape(len(vectors), -1)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def directions(nodes: int, length: int, seed: list[int]) -> np.ndarray:
    """The random directions of a tree's nodes."""
    return np.random.default_rng(seed).standard_normal((nodes, length))


def fit_splits(sample: np.ndarray, levels: int, seed: list[int]) -> np.ndarray:
    """For each node of a complete binary tree in level order, the projection from which vectors go right and
    the one up to which they go left.  A node without vectors to split sends all to the left."""
    nodes = 2**levels - 1
    along, splits, members = directions(nodes, sample.shape[1], seed), np.full((nodes, 2), np.inf), {0: np.arange(len(sample))}
    for node in range(nodes):
        rows = members.pop(node, ())
        if len(rows) > 8:
            place = sample[rows] @ along[node]
            splits[node] = right_from, left_to = np.quantile(place, [0.5 - SPILL, 0.5 + SPILL])
            members[2 * node + 1], members[2 * node + 2] = rows[place <= left_to], rows[place >= right_from]
    return splits


def route(vectors: np.ndarray, splits: np.ndarray, seed: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Row and leaf (from 0) of each vector in each leaf it falls into."""
    rows, nodes = np.arange(len(vectors)), np.zeros(len(vectors), np.int64)
    along = directions(len(splits), vectors.shape[1], seed)
    while len(nodes) and nodes[0] < len(splits):
        place = np.einsum("ij,ij->i", vectors[rows], along[nodes])
        left, right = place <= splits[nodes, 1], place >= splits[nodes, 0]
        rows, nodes = np.concatenate([rows[left], rows[right]]), np.concatenate([2 * nodes[left] + 1, 2 * nodes[right] + 2])
    return rows, nodes - len(splits)


def _grow(rows: DataFrame, large: DataFrame, turn: int) -> DataFrame:
    """Split the large nodes of ``rows(tree, node, id, vector)`` by some levels."""

    def fitted(sample: pd.DataFrame) -> pd.DataFrame:
        tree, node, n = int(sample["tree"].iloc[0]), int(sample["node"].iloc[0]), int(sample["n"].iloc[0])
        levels = min(LEVELS, int(np.ceil(np.log(n / LEAF) / -np.log(0.5 + SPILL))))
        splits = fit_splits(unit(sample["vector"]), max(levels, 1), [tree, node, turn])
        return pd.DataFrame({"tree": [tree], "node": [node], "splits": [splits.ravel()]})

    def routed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for (tree, node), part in batch.groupby(["tree", "node"]):
                if (splits := part["splits"].iloc[0]) is None:
                    yield part[["tree", "node", "id", "vector"]]
                    continue
                table = np.asarray(splits).reshape(-1, 2)
                at, leaf = route(unit(part["vector"]), table, [int(tree), int(node), turn])
                yield part[["tree", "node", "id", "vector"]].iloc[at].assign(node=node * 2**LEVELS + leaf + 1)

    drawn = rows.join(large, ["tree", "node"]).where(F.pmod(F.xxhash64("id", "tree", F.lit(turn)), F.lit(1_000_000)) * F.col("n") < SAMPLE * 1_000_000)
    splits = drawn.groupBy("tree", "node").applyInPandas(fitted, "tree long, node long, splits array<double>")
    return rows.join(splits, ["tree", "node"], "left").mapInPandas(routed, "tree long, node long, id long, vector array<float>")


def _leaf_links(leaf: pd.DataFrame, least: float) -> pd.DataFrame:
    """Each vector of a leaf with the first one that links lead to within the leaf."""
    vectors, ids = unit(leaf["vector"]), leaf["id"].to_numpy()
    near = vectors @ vectors.T >= least
    rows = np.flatnonzero(near.sum(axis=1) > 1)
    near, labels = near[np.ix_(rows, rows)], np.arange(len(rows))
    while len(rows):
        lower = np.where(near, labels, len(rows)).min(axis=1)
        if (lower == labels).all():
            break
        labels = lower
    return pd.DataFrame({"a": ids[rows], "b": ids[rows[labels]]}).query("a != b")


def _count_links(members: DataFrame, least: float) -> DataFrame:
    """``(id, n)``: for each of ``members(component, id, vector, copies)``, the vectors of its component it links with,
    itself included.  Blocks of a component are compared two at a time."""

    def counted(pair: pd.DataFrame) -> pd.DataFrame:
        left, right = (pair[pair["block"] == pair[side].iloc[0]] for side in ("low", "high"))
        near = unit(left["vector"]) @ unit(right["vector"]).T >= least
        out = [pd.DataFrame({"id": left["id"], "n": near @ right["copies"].to_numpy()})]
        if pair["low"].iloc[0] != pair["high"].iloc[0]:
            out.append(pd.DataFrame({"id": right["id"], "n": left["copies"].to_numpy() @ near}))
        return pd.concat(out)

    blocks = members.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    placed = members.join(blocks, "component").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))
    paired = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    paired = paired.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    found = paired.groupBy("component", "low", "high").applyInPandas(counted, "id long, n long")
    return found.groupBy("id").agg(F.sum("n").alias("n"))


def near_duplicates(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", least: float = 0.9) -> DataFrame:
    """``(key, n_links, component_id, kept)``, one row per vector.

    Vectors link from a cosine of ``least`` on.  ``n_links`` is how many other
    vectors one links with, ``component_id`` the smallest key that links lead to,
    and ``kept`` is true for the vector with that key.  Vectors that are null, empty
    or zero or hold null or non-finite components link with nothing, and so do
    vectors of different length.  Other columns are dropped.
    """
    shared_dir(vectors.sparkSession)
    rows = vectors.select(F.col(key).cast("long").alias("key"), F.col(vector).cast("array<float>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where("key IS NOT NULL AND size(vector) > 0").where(finite & F.exists("vector", lambda x: x != 0))
    # Equal vectors are compared once.
    distinct = usable.groupBy("vector").agg(F.min("key").alias("id"), F.count(F.lit(1)).alias("copies")).checkpoint()

    tree = F.explode(F.transform(F.sequence(F.lit(0), F.lit(TREES - 1)), lambda t: F.size("vector").cast("long") * TREES + t))
    leaves, turn = distinct.select(tree.alias("tree"), F.lit(0).cast("long").alias("node"), "id", "vector"), 0
    while True:
        large = leaves.groupBy("tree", "node").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 2 * LEAF).checkpoint()
        if large.isEmpty():
            break
        leaves, turn = _grow(leaves, large, turn).checkpoint(), turn + 1
    links = leaves.groupBy("tree", "node").applyInPandas(lambda leaf: _leaf_links(leaf, least), "a long, b long").distinct()
    components = connected_components(links).withColumnRenamed("node", "id").checkpoint()

    counted = _count_links(distinct.join(components, "id"), least)
    groups = distinct.join(components, "id", "left").join(counted, "id", "left")
    groups = groups.select(F.col("vector").alias("_vector"), F.coalesce("component", "id").alias("component"), F.coalesce("n", "copies").alias("n"))
    found = rows.join(groups, rows["vector"] == groups["_vector"], "left")
    component = F.when(F.col("key").isNotNull(), F.coalesce("component", "key"))
    return found.select(
        F.col("key").alias(key),
        F.when(F.col("key").isNotNull(), F.coalesce(F.col("n") - 1, F.lit(0))).otherwise(0).alias("n_links"),
        component.alias("component_id"),
        F.coalesce(component == F.col("key"), F.lit(True)).alias("kept"),
    )
