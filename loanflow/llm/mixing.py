"""Mixing document sources to target weights under a token budget.

Sources form a tree, such as domain, language, source.  The budget flows from the
root: each node gives its children shares in proportion to their weights.  A child
that can't use its share, even when its documents are repeated for the allowed
number of epochs, leaves the rest to its siblings; only what all of them can't use
goes back to the siblings of their parent.

A leaf's tokens then come from epochs, each a shuffle of its documents under its
own seed: whole epochs first, then the part of the next one that fits.  Since the
order is that of a hash, such a part is a range of hashes, and one number per leaf
decides about each document where it lies.  No leaf is gathered or sorted as a
whole, however many of the documents it holds.

Everything is built from Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanflow.session import shared_dir

#: Hash ranges that a leaf is divided into to find where its last epoch is cut.
RANGE_BITS = 12


def estimated_tokens(text: Column) -> Column:
    """About four bytes a token; 0 for a null or empty text."""
    return F.ceil(F.coalesce(F.octet_length(text), F.lit(0)) / 4)


def _share(nodes: DataFrame, parent: list[str]) -> DataFrame:
    """Add ``budget`` to nodes with ``weight``, ``capacity`` and their parent's ``parent_budget``.

    Siblings get their weight times one common level, but no more than they can
    use.  With the least capacity for their weight first, the level is the
    greatest that any of them finds after those before it are full.
    """
    order = Window.partitionBy(*parent).orderBy(F.col("capacity") / F.col("weight"), "name")
    siblings = Window.partitionBy(*parent)
    full_before = F.coalesce(F.sum("capacity").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    nodes = nodes.where("weight > 0").withColumn("_level", (F.col("parent_budget") - full_before) / open_weight)
    return nodes.withColumn("budget", F.least("capacity", F.col("weight") * F.max("_level").over(siblings))).drop("_level", "parent_budget")


def leaf_budgets(supply: DataFrame, levels: list[str], weights: Mapping[str, Mapping[str, float]], budget: float, max_epochs: int) -> DataFrame:
    """Add ``budget`` to ``supply(*levels, tokens)``, one row per leaf; leaves of weight 0 are dropped.

    ``weights`` has, for a level, the weights of its names; others weigh 1.
    """
    for level in levels:
        # Left in, they would count as tokens that their parents can use.
        unused = [name for name, weight in weights.get(level, {}).items() if weight <= 0]
        if unused:
            supply = supply.where(~F.col(level).isin(unused))
    leaves = supply.withColumn("capacity", F.col("tokens").cast("double") * max_epochs)
    parents = None
    for depth, level in enumerate(levels):
        path, above = levels[: depth + 1], levels[:depth]
        nodes = leaves.groupBy(*path).agg(F.sum("capacity").alias("capacity"), F.sum("tokens").alias("tokens"))
        known = F.create_map(*(F.lit(x) for pair in weights.get(level, {}).items() for x in pair)) if weights.get(level) else None
        weight = F.lit(1.0) if known is None else F.coalesce(F.try_element_at(known, F.col(level)).cast("double"), F.lit(1.0))
        nodes = nodes.withColumn("weight", weight).withColumn("name", F.col(level))
        if parents is None:
            nodes = nodes.withColumn("parent_budget", F.lit(float(budget)))
        else:
            nodes = nodes.join(parents, above)
        nodes = _share(nodes, above)
        parents = nodes.select(*path, F.col("budget").alias("parent_budget"))
    return nodes.select(*levels, "tokens", "budget")


def mix(
    docs: DataFrame,
    levels: Mapping[str, Column],
    weights: Mapping[str, Mapping[str, float]],
    budget_share: float,
    max_epochs: int = 4,
    seed: int = 0,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """The selected documents, with ``epoch`` (from 1) in place of any such column.

    ``levels`` names the tree's levels from the top and how documents fall into
    them; null names are one group called "".  The budget is ``budget_share`` of all
    tokens.  A document may come once in each of ``max_epochs`` epochs; no leaf gets
    more tokens than its budget.  Documents without text have no tokens and follow
    their place in the shuffle.  Rows that repeat ``key`` with texts of one length
    stay together.
    """
    shared_dir(docs.sparkSession)
    names = [f"_level_{name}" for name in levels]
    weights = {f"_level_{name}": named for name, named in weights.items()}
    placed = docs.withColumns({n: F.coalesce(c.cast("string"), F.lit("")) for n, c in zip(names, levels.values())})
    placed = placed.withColumns({"_tokens": estimated_tokens(F.col(text)), "_id": F.xxhash64(F.col(key), F.octet_length(text))})
    slim = placed.select(*names, "_tokens", "_id")

    supply = slim.groupBy(*names).agg(F.sum("_tokens").alias("tokens")).checkpoint()
    total = supply.agg(F.sum("tokens")).first()[0] or 0
    leaves = leaf_budgets(supply, names, weights, budget_share * total, max_epochs)
    whole = F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens") + 1e-9)).otherwise(0).cast("int")
    leaves = leaves.withColumn("_epochs", whole).withColumn("_part", F.floor(F.col("budget") - F.col("_epochs") * F.col("tokens") + 1e-6))
    leaves = leaves.select(*names, "_epochs", "_part").checkpoint()

    # Where the last epoch of each leaf ends: first the range of hashes, then the hash.
    place = F.xxhash64("_id", F.col("_epochs"), F.lit(seed))
    shuffled = slim.join(leaves.where("_part > 0"), names).withColumn("_place", place).withColumn("_range", F.shiftright("_place", 64 - RANGE_BITS))
    ranges = shuffled.groupBy(*names, "_range", "_part").agg(F.sum("_tokens").alias("_sum"))
    ranges = ranges.withColumn("_until", F.sum("_sum").over(Window.partitionBy(*names).orderBy("_range")))
    last = ranges.where("_until > _part").groupBy(*names).agg(F.min_by(F.struct("_range", (F.col("_until") - F.col("_sum")).alias("_before")), "_range").alias("_last"))
    last = last.select(*names, "_last._range", "_last._before").checkpoint()
    within = shuffled.join(last, [*names, "_range"]).withColumn(
        "_until", F.col("_before") + F.sum("_tokens").over(Window.partitionBy(*names).orderBy("_place").rangeBetween(Window.unboundedPreceding, 0))
    )
    cuts = within.where("_until > _part").groupBy(*names).agg(F.min("_place").alias("_cut"))
    leaves = leaves.join(cuts, names, "left").checkpoint()

    # In the part of an epoch: nothing without a part, all before the cut.
    in_part = (F.col("_part") > 0) & (F.col("_cut").isNull() | (place < F.col("_cut")))
    times = F.col("_epochs") + in_part.cast("int")
    chosen = placed.join(leaves, names).withColumn("_times", times).where("_times > 0")
    chosen = chosen.withColumn("epoch", F.explode(F.sequence(F.lit(1), F.col("_times"))))
    return chosen.select(*(c for c in docs.columns if c != "epoch"), "epoch")
