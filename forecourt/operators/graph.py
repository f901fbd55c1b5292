"""Connected components by iterative graph contraction.

Follows Łącki, Mirrokni and Włodarczyk, "Connected Components at Scale via Local
Contractions" (2018). Every node merges into the node with the minimum hash within two hops. Each
iteration shrinks the graph by a constant factor, so even a long path takes O(log n) iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.operators.joins import lookup_join
from forecourt.sources.scratch import materialize, materialize_summary


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Find the components of the undirected graph given by the two id columns of ``edge_list``.

    Returns one row per node that has an edge to another node: ``node``, ``component`` (the minimum
    id in the component) and ``size`` (its node count).
    """
    edges = _symmetrise_edges(edge_list.toDF("node", "other"))
    label_maps = [_assign_merge_labels(edges, seed=0)]
    while not (edges := _contract_edges(edges, label_maps[-1])).isEmpty():
        label_maps.append(_assign_merge_labels(edges, seed=len(label_maps)))

    labels = label_maps.pop()
    for label_map in reversed(label_maps):
        joined = lookup_join(label_map, labels.toDF("label", "later_label"), ["label"])
        labels = joined.select(
            "node", F.coalesce("later_label", "label").alias("label")
        )
    if label_maps:
        labels = materialize(labels)

    components = labels.groupBy("label").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return lookup_join(labels, components, ["label"]).drop("label")


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    src, dst = F.col("node"), F.col("other")
    directions = F.array(
        F.struct(src, dst), F.struct(dst.alias("node"), src.alias("other"))
    )
    return materialize_summary(
        edges.filter(src != dst).select(F.inline(directions)).distinct()
    )


def _assign_merge_labels(edges: DataFrame, seed: int) -> DataFrame:
    """Assign each node the ``label`` it merges into: the minimum-hash node within two hops."""

    def select_min_hash_label(candidates: DataFrame) -> DataFrame:
        label_hash = F.xxhash64(F.lit(seed), "label")
        return candidates.groupBy("node").agg(
            F.min_by("label", label_hash).alias("label")
        )

    one_hop_labels = select_min_hash_label(
        edges.select("node", F.explode(F.array("node", "other")).alias("label"))
    )
    propagated = lookup_join(edges, one_hop_labels, ["node"], "inner")
    return materialize_summary(
        select_min_hash_label(
            propagated.select(
                F.explode(F.array("node", "other")).alias("node"), "label"
            )
        )
    )


def _contract_edges(edges: DataFrame, label_map: DataFrame) -> DataFrame:
    """Replace each endpoint with its label and return the edges between different labels."""
    canonical_edges = edges.filter(F.col("node") < F.col("other"))
    labelled = lookup_join(canonical_edges, label_map, ["node"], "inner")
    labelled = lookup_join(
        labelled,
        label_map.toDF("other", "other_label"),
        ["other"],
        "inner",
        skew_from=canonical_edges,
    )
    return _symmetrise_edges(
        labelled.select("label", "other_label").toDF("node", "other")
    )
