"""Regression tree structures and the Spark expressions that traverse them."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, reduce
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, greatest, least, lit

from adclick.functions.literals import sql_number_array


@dataclass(frozen=True)
class Split:
    """A node's split slot, its position in the `slots` array, and the variance reduction."""

    slot: int
    position: int
    gain: float


@dataclass(frozen=True)
class Node:
    """A tree node with its training row count, mean label and optional split."""

    n_rows: int
    mean: float
    split: Split | None = None


# Nodes by id, with the root at 1. Rows go from node n to 2n + 1 if its slot is active, else to 2n.
Tree = dict[int, Node]
Forest = Sequence[Tree]

# Placeholder split for leaves. It never matches, so rows stay at the leaf.
_SENTINEL_SPLIT = Split(slot=-2, position=0, gain=0.0)


def iter_nodes(forest: Forest) -> Iterator[tuple[int, int, Node]]:
    """Yield (tree index, node id, node) for every node in the forest."""
    for tree_idx, tree in enumerate(forest):
        for node_id in sorted(tree):
            yield tree_idx, node_id, tree[node_id]


def path_to(tree: Tree, node_id: int) -> frozenset[tuple[int, bool]]:
    """Return the (slot, is_set) conditions on the decision path from the root to a node."""
    path_ids = (node_id >> shift for shift in range(node_id.bit_length() - 1))
    return frozenset(
        (tree[child_id // 2].split.slot, child_id % 2 == 1) for child_id in path_ids
    )


def prune(forest: Forest, n_trees: int, max_depth: int) -> Forest:
    """Return the first `n_trees` trees truncated to `max_depth`, as if trained with those limits."""
    return [
        {
            node_id: node if node_id < 2 ** max_depth else replace(node, split=None)
            for node_id, node in tree.items()
            if node_id < 2 ** (max_depth + 1)
        }
        for tree in forest[:n_trees]
    ]


def mean_leaf(forest: Forest, conditions: Mapping[int, str]) -> Column:
    """Build a column that averages the tree predictions, given each split slot's SQL condition."""

    def build_tree_sql(tree: Tree, node_id: int) -> str:
        node = tree[node_id]
        if not node.split:
            return f"{node.mean!r}D"
        right_sql = build_tree_sql(tree, 2 * node_id + 1)
        left_sql = build_tree_sql(tree, 2 * node_id)
        return f"if({conditions[node.split.slot]}, {right_sql}, {left_sql})"

    predictions = [expr(build_tree_sql(tree, 1)) for tree in forest]
    lower_bound = lit(min(node.mean for _, _, node in iter_nodes(forest)))
    # Floating-point error can push the mean outside the range of the leaf values. Clamping it
    # references each tree twice, so Spark generates a separate method per tree. A single method
    # for all trees is too large for the JVM to optimise, making scoring several times slower.
    mean = reduce(add, predictions) / len(predictions)
    return least(greatest(mean, lower_bound), greatest(lower_bound, *predictions))


class NodeIndex:
    """A flat, zero-based index of tree nodes, for looking up node values in array literals.

    The root of tree t has index t, and siblings are adjacent. The lookups need no join, and the
    size of Spark's generated code is independent of the number of trees.
    """

    def __init__(self, trees: Sequence[Tree]):
        self.entries = sorted(
            iter_nodes(trees), key=lambda entry: entry[1].bit_length()
        )
        self.nodes = [node for _, _, node in self.entries]
        self.depth = self.entries[-1][1].bit_length() - 1

    @staticmethod
    def at_node(values: Sequence[float | None], data_type: str) -> str:
        """Return SQL that indexes the per-node `values` by the `node` column, with None as 0.

        The result is never null. Otherwise Spark would infer a null filter and push it down
        through `descend`, multiplying the predicate's size at every level.
        """
        return f"coalesce(get({sql_number_array(values, data_type)}, node), 0)"

    def descend(self, df: DataFrame) -> DataFrame:
        """Route each row from a root to a leaf based on its `slots`, updating the `node` column."""
        routed_df = df
        next_node = expr(self._next_node())
        for _ in range(self.depth):
            routed_df = routed_df.withColumn("node", next_node)
        return routed_df

    def mean_leaf(self, slots: np.ndarray, roots: np.ndarray) -> np.ndarray:
        """Predict each row of `slots` by averaging the trees in the matching row of `roots`."""
        left_children, positions, split_slots = map(np.array, self._steps)
        means = np.array([node.mean for node in self.nodes])
        offsets = np.arange(len(slots)) * slots.shape[1]
        total = np.zeros(len(slots))
        for nodes in roots.T:
            for _ in range(self.depth):
                nodes = left_children[nodes] + (
                    slots.take(offsets + positions[nodes]) == split_slots[nodes]
                )
            total += means[nodes]
        return total / roots.shape[1]

    @cached_property
    def _steps(self) -> tuple[list[int], list[int], list[int]]:
        """Each node's left child index (its own for a leaf), split position and split slot."""
        index_by_key = {
            entry[:2]: node_idx for node_idx, entry in enumerate(self.entries)
        }
        left_children = [
            index_by_key[tree_idx, 2 * node_id if node.split else node_id]
            for tree_idx, node_id, node in self.entries
        ]
        splits = [node.split or _SENTINEL_SPLIT for node in self.nodes]
        return (
            left_children,
            [split.position for split in splits],
            [split.slot for split in splits],
        )

    def _next_node(self) -> str:
        left_child, position, slot = map(
            self.at_node, self._steps, ("INT", "INT", "BIGINT")
        )
        return f"{left_child} + int(get(slots, {position}) <=> {slot})"
