"""Hamming-distance similarity join on 64-bit values, implemented as a self-join of their binary trie.

Trie nodes are traversed in pairs, counting the bits in which their prefixes differ. A pair that
exceeds the error budget is pruned, along with all pairs of values below it.

Spark traverses the top of the trie, four bits per pass, until both nodes of a pair are small. Tasks
continue from there, one bit at a time. Dense subtries are split further, so no task holds more than
two small nodes and results are never truncated.

For any two matching values, one half contains at most half the differing bits. The first 32 levels therefore
get half the budget, and a second trie, with the halves swapped, finds the remaining pairs. With a budget of 2,
a node at depth d is paired with d others rather than d^2/2: for thirty billion values, each is shuffled
42 times instead of 211.
"""

from collections.abc import Iterator
from functools import cache, partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverstar.operators.joins import join_dimension, with_size_stats
from coverstar.scratch import materialize
from coverstar.session import run_in_parallel, shuffle_partitions
from coverstar.small import create_small_df
from coverstar.workers import distribute_package

BITS = 64
STRIDE = 4
MAX_NODE_VALUES = 1 << 16
# Tasks expand this many node pairs at a time, depth-first, to bound memory usage.
_PAIRS_PER_BATCH = 1 << 14


def build_hamming_edges(
    values: DataFrame, max_distance: int, max_node_values: int = MAX_NODE_VALUES
) -> DataFrame:
    """Return edges (node, neighbour) with the same connected components as all pairs within `max_distance` bits.

    `values` must have one column of distinct, non-null longs, and is read several times. Each pair of small
    nodes emits a spanning forest of its matches, so a dense cluster produces few edges rather than all its pairs.
    """
    if max_distance < 0 or max_node_values < 1:
        raise ValueError(
            "max_distance must not be negative, and max_node_values must be positive"
        )
    distribute_package(values.sparkSession)
    traversals = (
        partial(_traverse_trie, trie, max_distance, max_node_values)
        for trie in (values, _swap_halves(values))
    )
    edges, swapped_edges = run_in_parallel(values.sparkSession, *traversals)
    return edges.union(_swap_halves(swapped_edges))


def error_budget(depth: int, max_distance: int) -> int:
    """Return the maximum Hamming distance allowed between two node prefixes at `depth`."""
    return max_distance // 2 if depth <= BITS // 2 else max_distance


def find_matching_pairs(
    values: np.ndarray, root_pair: list[int], depth: int, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield index pairs into the sorted `values` that fall under `root_pair` and stay within the error budget.

    A node is represented by the index range of its values, and a node pair by (left start, left end,
    right start, right end, errors so far). Two single-value nodes are compared directly.
    """

    @cache
    def cumulative_zero_counts(bit: int) -> np.ndarray:
        return np.append(0, np.cumsum(values >> bit & 1 == 0)).astype(np.int32)

    stack = [(depth, np.array(root_pair, np.int32)[:, None])]
    while stack:
        depth, pairs = stack.pop()
        is_leaf_pair = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        left, right = leaf_pairs = pairs[[0, 2]].compress(is_leaf_pair, axis=1)
        yield leaf_pairs[
            :,
            (left != right)
            & (np.bitwise_count(values[left] ^ values[right]) <= max_distance),
        ]
        if is_leaf_pair.all():
            continue

        left, left_end, right, right_end, errors = pairs.compress(~is_leaf_pair, axis=1)
        zero_counts = cumulative_zero_counts(BITS - 1 - depth)
        left_split = left + zero_counts[left_end] - zero_counts[left]
        right_split = right + zero_counts[right_end] - zero_counts[right]
        children = np.hstack(
            [
                [left, left_split, right, right_split, errors],
                [left_split, left_end, right_split, right_end, errors],
                [left, left_split, right_split, right_end, errors + 1],
                [left_split, left_end, right, right_split, errors + 1],
            ]
        )
        left, left_end, right, right_end, errors = children
        non_empty = (left < left_end) & (right < right_end)
        candidates = children.compress(
            non_empty
            & (left <= right)
            & (errors <= error_budget(depth + 1, max_distance)),
            axis=1,
        )
        stack += (
            (depth + 1, candidates[:, i : i + _PAIRS_PER_BATCH])
            for i in range(0, candidates.shape[1], _PAIRS_PER_BATCH)
        )


def _traverse_trie(
    values: DataFrame, max_distance: int, max_node_values: int
) -> DataFrame:
    spark = values.sparkSession
    values = values.toDF("value")
    small_pair_dfs = []
    pairs = create_small_df(
        spark,
        [{"left": 0, "right": 0, "errors": 0}],
        "left bigint, right bigint, errors int",
    )
    for depth in range(STRIDE, BITS + 1, STRIDE):
        node_values = values.select(
            "value", F.shiftrightunsigned("value", BITS - depth).alias("node")
        )
        nodes = materialize(
            node_values.groupBy("node").agg(
                (F.count("*") <= max_node_values).alias("is_small")
            )
        )
        children = materialize(
            _expand_child_pairs(pairs, nodes, error_budget(depth, max_distance))
        )
        small_node_values = join_dimension(
            node_values, nodes.filter("is_small").select("node"), ["node"], "left_semi"
        )
        small_pair_dfs.append(
            _join_node_values(
                children.filter("both_small"), small_node_values
            ).withColumn("depth", F.lit(depth))
        )

        pairs = children.filter("NOT both_small").drop("both_small")
        if pairs.isEmpty():
            break
        pending_nodes = pairs.select(
            F.explode(F.array("left", "right")).alias("node")
        ).distinct()
        values = materialize(
            join_dimension(
                node_values, with_size_stats(pending_nodes), ["node"], "left_semi"
            ).select("value")
        )

    # These rows are few but expensive to process, so repartition them across all tasks regardless of size.
    repartitioned = reduce(DataFrame.unionByName, small_pair_dfs).repartition(
        shuffle_partitions(spark), "depth", "left", "right"
    )
    return repartitioned.mapInArrow(
        partial(_join_subtries, max_distance=max_distance),
        "node bigint, neighbour bigint",
    )


def _swap_halves(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        *(
            f"{name} << {BITS // 2} | {name} >>> {BITS // 2} AS {name}"
            for name in df.columns
        )
    )


def _expand_child_pairs(pairs: DataFrame, nodes: DataFrame, budget: int) -> DataFrame:
    """Expand both nodes of each pair by one stride (at most 16 children each), skipping symmetric duplicates."""

    def select_children(side: str) -> DataFrame:
        parent = F.shiftrightunsigned("node", STRIDE)
        return nodes.select(parent, "node", "is_small").toDF(
            side, f"{side}_child", f"{side}_is_small"
        )

    def branch_bits(side: str) -> Column:
        return F.col(f"{side}_child").bitwiseAND((1 << STRIDE) - 1)

    errors = F.col("errors") + F.bit_count(
        branch_bits("left").bitwiseXOR(branch_bits("right"))
    )
    is_ordered = (F.col("left") != F.col("right")) | (
        branch_bits("left") <= branch_bits("right")
    )
    child_pairs = pairs.join(select_children("left"), "left").join(
        select_children("right"), "right"
    )
    candidates = child_pairs.filter(is_ordered & (errors <= budget))
    return candidates.select(
        "left_child",
        "right_child",
        errors,
        F.col("left_is_small") & F.col("right_is_small"),
    ).toDF("left", "right", "errors", "both_small")


def _join_node_values(pairs: DataFrame, node_values: DataFrame) -> DataFrame:
    value_lists = node_values.groupBy("node").agg(F.collect_list("value"))
    return pairs.join(value_lists.toDF("left", "left_values"), "left").join(
        value_lists.toDF("right", "right_values"), "right"
    )


def _join_subtries(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_index, pair in enumerate(
            batch.select(["left", "right", "errors", "depth"]).to_pylist()
        ):
            sides = [
                batch[side][row_index].values.to_numpy().view(np.uint64)
                for side in ("left_values", "right_values")
            ]
            values = np.sort(
                sides[0] if pair["left"] == pair["right"] else np.concatenate(sides)
            )
            root_pair = [
                0,
                len(sides[0]),
                len(values) - len(sides[1]),
                len(values),
                pair["errors"],
            ]
            roots = np.arange(len(values))
            for matches in find_matching_pairs(
                values, root_pair, pair["depth"], max_distance
            ):
                _union_pairs(roots, matches)
            is_non_root = roots != np.arange(len(values))
            signed_values = values.view(np.int64)
            yield pa.record_batch(
                {
                    "node": signed_values[is_non_root],
                    "neighbour": signed_values[roots[is_non_root]],
                }
            )


def _union_pairs(roots: np.ndarray, pairs: np.ndarray) -> None:
    """Apply union-find with path compression in place, so `roots` maps each index to the smallest in its component."""
    while (unmerged := roots[pairs[0]] != roots[pairs[1]]).any():
        pairs = pairs[:, unmerged]
        np.minimum.at(roots, roots[pairs].max(axis=0), roots[pairs].min(axis=0))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]
