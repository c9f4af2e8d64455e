"""Country alias groups: connected components of the code-name graph.

Nodes are country codes and country names; an edge links a code and a name
that appear as a pair.  Codes connected through shared names form one alias
group, labelled by its smallest code.

The components are found by min-label propagation on the bipartite graph:
every name takes the smallest label of its codes, every code the smallest label
of its names, until no label changes.  Each round is a few joins and grouped
minimums, so the work is distributed however large the graph.  Each round also
lets a code take the label of its label (pointer jumping), so the reach doubles
and the number of rounds grows with the logarithm of the longest chain of
links.  Labels are checkpointed to the session's checkpoint folder each round so
the plan does not grow with the number of rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanflow.operators.lookups import usable_pairs
from loanflow.session import shared_dir


def alias_edges(*pair_sets: DataFrame) -> DataFrame:
    """Distinct usable ``(country_code, country)`` edges of several pair sets."""
    edges = None
    for pairs in pair_sets:
        part = usable_pairs(pairs.select("country_code", "country"))
        edges = part if edges is None else edges.unionByName(part)
    return edges.distinct()


def connected_codes(edges: DataFrame) -> DataFrame:
    """``(country_code, group_code)``: the smallest code linked to each code."""
    spark = edges.sparkSession
    shared_dir(spark)
    edges = edges.checkpoint()
    labels = edges.select("country_code", F.col("country_code").alias("label")).distinct().checkpoint()
    while True:
        name_labels = (
            edges.join(labels, "country_code").groupBy("country").agg(F.min("label").alias("label"))
        )
        hop = (
            edges.join(name_labels, "country")
            .groupBy("country_code")
            .agg(F.min("label").alias("label"))
            .join(labels.withColumnRenamed("label", "_old"), "country_code")
            .select("country_code", F.least("label", "_old").alias("label"), "_old")
        )
        # Pointer jumping: a code also takes the label of its label, which is a
        # code of the same group, so the reach doubles every round.
        jumped = hop.join(
            hop.select(F.col("country_code").alias("_via"), F.col("label").alias("_via_label")),
            F.col("label") == F.col("_via"),
            "left",
        )
        code_labels = jumped.select(
            "country_code", F.least("label", F.coalesce("_via_label", "label")).alias("label"), "_old"
        ).checkpoint()
        changed = code_labels.where(F.col("label") != F.col("_old")).limit(1).count()
        labels = code_labels.drop("_old")
        if changed == 0:
            return labels.withColumnRenamed("label", "group_code")


def country_alias_groups(*pair_sets: DataFrame) -> DataFrame:
    """Each code of the graph with its group's smallest code and the number of
    codes in the group."""
    groups = connected_codes(alias_edges(*pair_sets))
    sizes = groups.groupBy("group_code").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "group_code").select("country_code", "group_code", "group_size")
