"""Iterative graph algorithms built from joins and aggregations, with checkpoints to truncate lineage.

Edges are DataFrames with the columns ``src`` and ``dst``, plus ``weight`` for weighted algorithms. The edges of
a high-degree node are split across tasks in every join and combined map-side in every aggregation.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmetrics.operators.joins import broadcast_if_small, skew_aware_join
from deskmetrics.operators.ordered import build_ordered_groups
from deskmetrics.session import checkpoint, materialize


def page_rank(edges: DataFrame, iterations: int, damping: float = 0.85) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each ``node``. Sinks distribute their score evenly to all nodes."""
    edges = checkpoint(edges.select("src", "dst", "weight"))
    endpoints = edges.select(F.col("src").alias("node"), "weight").union(
        edges.select("dst", F.lit(0))
    )
    nodes = endpoints.groupBy("node").agg(F.sum("weight").alias("out_weight"))
    is_sink = F.col("out_weight") == 0
    num_nodes, num_sinks = nodes.agg(F.count("*"), F.count_if(is_sink)).first()

    edges_by_src = build_ordered_groups(edges, ["src"], ["dst"])
    scores = nodes.withColumn("score", F.try_divide(F.lit(1), F.lit(num_nodes)))
    for _ in range(iterations if num_nodes else 0):
        scores = checkpoint(scores)
        sink_mass = (
            scores.where(is_sink).agg(F.sum("score")).scalar()
            if num_sinks
            else F.lit(0.0)
        )
        src_scores = scores.select(
            F.col("node").alias("src"),
            F.try_divide("score", "out_weight").alias("per_weight"),
        )
        contributions = edges_by_src.join(
            broadcast_if_small(src_scores, num_nodes)
        ).rows.select(
            F.col("dst").alias("node"),
            (damping * F.col("per_weight") * F.col("weight")).alias("score"),
        )
        scores = (
            scores.withColumn("score", (1 - damping + damping * sink_mass) / num_nodes)
            .unionByName(contributions, allowMissingColumns=True)
            .groupBy("node")
            .agg(F.max("out_weight").alias("out_weight"), F.sum("score").alias("score"))
        )
    return scores.select("node", "score")


def propagate_labels(edges: DataFrame, iterations: int) -> DataFrame:
    """Assign each ``node`` a community ``label`` by synchronous label propagation over undirected weighted edges.

    Each node takes the label with the most votes, breaking ties by smallest label. A self-loop with the
    node's maximum edge weight prevents two nodes from swapping labels indefinitely.
    """
    undirected = (
        _symmetrize_edges(edges, "weight")
        .groupBy("src", "dst")
        .agg(F.sum("weight").alias("weight"))
    )
    self_loops = undirected.groupBy("src").agg(
        F.col("src").alias("dst"), F.max("weight").alias("weight")
    )
    all_edges = checkpoint(undirected.unionByName(self_loops))
    edges_by_src = build_ordered_groups(all_edges, ["src"], ["dst"])

    labels = all_edges.where(F.col("src") == F.col("dst")).select(
        "src", F.col("src").alias("label")
    )
    num_nodes = labels.count()
    for _ in range(iterations):
        labelled_edges = edges_by_src.join(broadcast_if_small(labels, num_nodes)).rows
        votes = labelled_edges.groupBy("dst", "label").agg(
            F.sum("weight").alias("votes")
        )
        top_label = F.min(F.struct(-F.col("votes"), "label"))["label"]
        labels = checkpoint(
            votes.groupBy(F.col("dst").alias("src")).agg(top_label.alias("label"))
        )
    return labels.select(F.col("src").alias("node"), "label")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` connected to another with its ``component``, the minimum node ID in that component.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), which halve long paths instead of traversing them. Before each pair of
    steps, every task contracts its edges locally, which eliminates most iterations.
    """
    current_edges = edges.select("src", "dst").where(F.col("src") != F.col("dst"))
    while True:
        current_edges = _contract_edges(current_edges.distinct())
        if _is_star_forest(current_edges):
            roots = current_edges.select("dst", "dst").distinct()
            return current_edges.union(roots).toDF("node", "component")
        current_edges = _small_star(materialize(_large_star(current_edges)))


def _symmetrize_edges(edges: DataFrame, *extra_cols: str) -> DataFrame:
    reversed_edge = F.struct(F.col("dst").alias("src"), F.col("src").alias("dst"))
    return edges.select(
        F.inline(F.array(F.struct("src", "dst"), reversed_edge)), *extra_cols
    )


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Replace each batch with edges from its nodes to the minimum node of their component within the batch.

    The result depends on how rows are batched, so it is materialized before any shuffle. Otherwise a
    retry after executor loss could mix output from two attempts and disconnect a component.
    """

    def contract_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            codes, nodes = pd.factorize(
                np.concatenate([batch["src"], batch["dst"]]), sort=True
            )
            endpoints = codes.reshape(2, -1)
            parent = np.arange(len(nodes))
            while (parent[endpoints[0]] != parent[endpoints[1]]).any():
                np.minimum.at(
                    parent, parent[endpoints].max(axis=0), parent[endpoints].min(axis=0)
                )
                while (parent[parent] != parent).any():
                    parent = parent[parent]
            is_non_root = parent != np.arange(len(nodes))
            yield pd.DataFrame(
                {"src": nodes[is_non_root], "dst": nodes[parent[is_non_root]]}
            )

    return materialize(edges.mapInPandas(contract_batches, edges.schema))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("src")
        .agg(F.count("*").alias("degree"), F.min("dst").alias("least"))
    )
    return nodes.where(
        (F.col("least") < F.col("src")) & (F.col("degree") > 1)
    ).isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbours = (
        _symmetrize_edges(edges)
        .groupBy("dst")
        .agg(F.least("dst", F.min("src")).alias("least"))
    )
    joined = skew_aware_join(edges, min_neighbours, ["dst"], ["src"], 2 * edges.count())
    return joined.select("src", F.col("least").alias("dst")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    min_neighbours = edges.groupBy("src").agg(F.min("dst").alias("least"))
    joined = skew_aware_join(edges, min_neighbours, ["src"], ["dst"], edges.count())
    new_edges = joined.select(
        F.explode(F.array("src", "dst")).alias("node"), "least"
    ).toDF("src", "dst")
    return new_edges.where(F.col("src") != F.col("dst"))
