"""Root resolution and connected components, in a number of iterations logarithmic in the longest path.

Each iteration is materialised to a scratch table, so query plans stay short and executor loss costs at most one iteration.
"""

import itertools
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverstar.operators.joins import join_dimension, with_size_stats
from coverstar.scratch import materialize


def trace_to_roots(links: DataFrame) -> DataFrame:
    """Resolve each node's root by pointer jumping over `links` (node, parent), which has one row per node.

    Returns node, root, depth and dangling. The root is the last known node on the path, and
    `dangling` is true if its parent is an unknown node rather than null. All three are null for
    a node in a cycle or leading into one. Each iteration doubles the distance covered by unresolved
    nodes. While an acyclic path is unresolved, every iteration resolves at least one node, so an
    iteration that resolves none means only cycles remain.
    """
    state = materialize(_init_traversal(materialize(links)))
    is_unresolved = F.col("dangling").isNull()
    resolved = [state.filter(~is_unresolved)]
    while not resolved[-1].isEmpty() and not state.filter(is_unresolved).isEmpty():
        all_nodes = reduce(DataFrame.union, resolved[:-1], state)
        ancestors = all_nodes.toDF("root", "next_root", "further", "next_dangling")
        # Every unresolved node has a match. An inner join lets Spark broadcast them once few remain.
        joined = join_dimension(
            state.filter(is_unresolved), ancestors, ["root"], "inner"
        )
        state = materialize(
            joined.select(
                "node", "next_root", F.col("depth") + F.col("further"), "next_dangling"
            ).toDF(*state.columns)
        )
        resolved.append(state.filter(~is_unresolved))
    cyclic_nodes = state.filter(is_unresolved).select("node")
    return reduce(DataFrame.union, resolved).unionByName(
        cyclic_nodes, allowMissingColumns=True
    )


def _init_traversal(links: DataFrame) -> DataFrame:
    """Mark the roots as resolved and point every other node at its parent."""
    known_nodes = links.select(
        F.col("node").alias("parent"), F.lit(True).alias("has_parent")
    )
    has_parent = F.col("has_parent").isNotNull()
    return join_dimension(links, known_nodes, ["parent"]).select(
        "node",
        F.when(has_parent, F.col("parent")).otherwise(F.col("node")).alias("root"),
        has_parent.cast("bigint").alias("depth"),
        F.when(~has_parent, F.col("parent").isNotNull()).alias("dangling"),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Compute the connected components of undirected `edges` (node, neighbour), returning node and component.

    Each component is labelled with one of its nodes. Isolated nodes are omitted.
    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020): each iteration merges nodes into nearby representatives, shrinking the graph by a
    constant factor. A high-degree node is only aggregated or looked up; its edges are never collected in one task.
    """
    mappings = []
    edges = materialize(_deduplicate_edges(edges))
    for seed in itertools.count():
        if edges.isEmpty():
            break
        mapping = materialize(_choose_representatives(edges, seed))
        partly_relabelled = _relabel_nodes(edges, "node", mapping)
        edges = materialize(
            _deduplicate_edges(
                _relabel_nodes(partly_relabelled, "neighbour", mapping, keys_like=edges)
            )
        )
        mappings.append(mapping)

    labels = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        labels = _relabel_nodes(mapping, "component", with_size_stats(labels))
    return labels


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    without_self_loops = edges.filter(F.col("node") != F.col("neighbour"))
    endpoints = ("node", "neighbour")
    return without_self_loops.select(
        F.least(*endpoints).alias("node"), F.greatest(*endpoints).alias("neighbour")
    ).distinct()


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to its lowest-hash neighbour, then to that neighbour's own choice if its hash is lower still.

    The hash seed changes with each iteration. The second hop contracts a star in a single iteration.
    """

    def node_hash(column: str) -> Column:
        return F.xxhash64(F.lit(seed), column)

    symmetric_edges = edges.union(edges.select("neighbour", "node"))
    candidates = with_size_stats(
        symmetric_edges.groupBy("node").agg(
            F.min_by("neighbour", node_hash("neighbour")).alias("component")
        )
    )
    return _relabel_nodes(
        candidates,
        "component",
        candidates.filter(node_hash("component") < node_hash("node")),
    )


def _relabel_nodes(
    rows: DataFrame, column: str, labels: DataFrame, keys_like: DataFrame | None = None
) -> DataFrame:
    """Replace each id in `column` with its component from `labels` (node, component), if it has one."""
    joined = join_dimension(
        rows, labels.toDF(column, "_label"), [column], keys_like=keys_like
    )
    return joined.withColumn(column, F.coalesce("_label", column)).drop("_label")
