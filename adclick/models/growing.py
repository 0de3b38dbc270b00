"""Train regression forests on one-hot features, with one aggregation per tree level.

MLlib's random forest stores a bin for every slot (feature vector index) of every row, so it needs
O(rows * slots) memory: tens of gigabytes for 100,000 log rows. However, the sufficient statistics
for a split are the count and label sum of the rows where the slot is active, and each row has only
one active slot per column. Grouping those entries by (node, slot) scores every candidate split at
a cost independent of the vector size.

Most slots are far too rare to split a large node, so tasks shuffle only their top-k slots for it,
plus an upper bound on the gain of the rest. A split is accepted if it exceeds that bound. Otherwise
all slots of the node are aggregated, so the trees always match those from a full aggregation.

All trees across all folds are trained together. Only the best split per node is collected to the
driver. Each level routes the rows from the roots again, so the lineage never grows.
"""

import math
import random
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, when

from adclick.functions.literals import sql_number_array
from adclick.functions.rates import sum_columns
from adclick.models.slot_sums import (
    SPLIT_STATS_SCHEMA,
    SPLIT_STATS_COLUMNS,
    Level,
    OpenNode,
    SharedNodeGroup,
)
from adclick.models.training_data import TrainingData
from adclick.models.trees import Forest, Node, NodeIndex, Split, path_to
from adclick.shipping import ship_library

# Random draws are hashes mapped uniformly to this many buckets.
_N_DRAWS = 4096
_TIE_TOLERANCE = 1e-9

# A node is considered large if it exceeds both this row count and this fraction of all rows.
_LARGE_NODE_ROWS = 5_000
_LARGE_NODE_SHARE = 0.05
# Number of top slots that each block of examples emits for a large node on the first pass.
_N_LISTED = 256
# A split must beat the gain bound of partially aggregated slots by more than the tie tolerance.
_SAFE_GAIN_RATIO = 1 + 1e-5


@dataclass(frozen=True)
class ForestSettings:
    """Hyperparameters for a random forest that minimises squared error.

    Each node samples a `slot_share` fraction of the features, rounded up. Gains equal to about
    seven digits are tied, and ties go to the lowest slot. `exact` adds two passes per level to
    compute node statistics directly rather than by subtraction, and to treat gains within a
    relative tolerance of 1e-9 of the best as tied.
    """

    n_trees: int = 20
    max_depth: int = 5
    slot_share: float = 1 / 3
    bootstrap: bool = True
    min_leaf_rows: int = 1
    min_gain: float = 1e-12
    seed: int = 42
    exact: bool = False

    def __post_init__(self):
        if self.n_trees < 1 or self.min_leaf_rows < 1:
            raise ValueError("n_trees and min_leaf_rows must be at least 1")
        if not 0 <= self.max_depth <= 30:
            raise ValueError("max_depth must lie between 0 and 30")
        if not 0 < self.slot_share <= 1:
            raise ValueError("slot_share must be above 0 and at most 1")


DEFAULT_FOREST = ForestSettings()
SINGLE_TREE = ForestSettings(n_trees=1, slot_share=1, bootstrap=False, exact=True)


def with_split_gain(slots: DataFrame) -> DataFrame:
    """Add mean_set, mean_rest and gain columns, computed from n_set, sum_set, n_all and mean_all.

    The gain is the variance reduction from splitting on the slot:
    p * (1 - p) * (mean_set - mean_rest)^2, where p = n_set / n_all.
    """
    return slots.selectExpr(
        "*",
        "sum_set / n_set AS mean_set",
        "try_divide(n_all * mean_all - sum_set, n_all - n_set) AS mean_rest",
    ).selectExpr(
        "*",
        "n_set / n_all * (1 - n_set / n_all) * pow(mean_set - mean_rest, 2) AS gain",
    )


def grow_forests(
    data: TrainingData,
    examples_df: DataFrame,
    settings: ForestSettings,
    n_folds: int = 1,
    held_out_folds: Sequence[int | None] = (None,),
) -> list[Forest]:
    """Train one forest per entry of `held_out_folds`, excluding that fold (None uses all folds)."""
    builder = _ForestBuilder(data, examples_df, settings, n_folds, held_out_folds)
    builder.count_level()
    while builder.depth < settings.max_depth and builder.split_level():
        if settings.exact:
            builder.count_level()
    offsets = range(0, len(builder.trees), settings.n_trees)
    return [builder.trees[offset : offset + settings.n_trees] for offset in offsets]


def feature_permutation(n_features: int, seed: int, node_key: int) -> tuple[int, int]:
    """Return (step, shift) for a node's random feature permutation, f -> (step * f + shift) mod n."""
    rng = random.Random(f"{seed} {node_key}")
    step = 0
    while math.gcd(step, n_features) != 1:
        step = rng.randrange(min(n_features, 2**62 // n_features))
    return step, rng.randrange(n_features)


def _bootstrap_weights() -> list[int]:
    """Build a lookup table from random draw to Poisson(1) bootstrap weight."""
    cdf = list(accumulate(1 / (math.e * math.factorial(k)) for k in range(12)))
    return [
        sum(cum_prob < (draw + 0.5) / _N_DRAWS for cum_prob in cdf)
        for draw in range(_N_DRAWS)
    ]


class _ForestBuilder:
    """Builds the trees of several forests level by level, tracking the current `depth`."""

    def __init__(
        self,
        data: TrainingData,
        examples_df: DataFrame,
        settings: ForestSettings,
        n_folds: int,
        held_out_folds: Sequence[int | None],
    ):
        self.data = data
        self.examples = examples_df
        self.settings = settings
        self.n_folds = n_folds
        self.depth = 0
        # Bitmask of training folds for each tree.
        self.seen_folds = [
            sum(1 << fold for fold in range(n_folds) if fold != held_out_fold)
            for held_out_fold in held_out_folds
            for _ in range(settings.n_trees)
        ]
        # A tree's sample can be empty on tiny datasets, so roots default to the global mean.
        root = self._node(0, data.labels.mean)
        self.trees = [{1: root} for _ in self.seen_folds]
        self.at_roots = self._sample(examples_df)

    def count_level(self) -> None:
        """Update the weighted row count and mean label of the current leaves."""
        index = NodeIndex(self.trees)
        by_node = index.descend(self.at_roots).groupBy("node")
        node_stats_df = by_node.agg(F.sum("weight"), expr("sum(weight * label)"))
        for node_idx, n_rows, label_sum in node_stats_df.collect():
            tree_idx, node_id, _ = index.entries[node_idx]
            self.trees[tree_idx][node_id] = self._node(n_rows, label_sum / n_rows)

    def split_level(self) -> bool:
        """Split the deepest nodes that have sufficient gain. Return True if any were split."""
        index = NodeIndex(self.trees)
        selected_splits = self._chosen_splits(index)
        for best in selected_splits:
            tree_idx, node_id, node = index.entries[best.node]
            split = Split(
                best.slot, self.data.features.position_of(best.slot), best.gain
            )
            self.trees[tree_idx] |= {
                node_id: replace(node, split=split),
                2 * node_id: self._node(node.n_rows - best.n_set, best.mean_rest),
                2 * node_id + 1: self._node(best.n_set, best.mean_set),
            }
        self.depth += 1
        return bool(selected_splits)

    def _node(self, n_rows: int, mean: float) -> Node:
        label_stats = self.data.labels
        return Node(n_rows, min(max(mean, label_stats.lowest), label_stats.highest))

    def _draw(self, tree_idx: int | str) -> str:
        """Return SQL for a row's random draw in a tree. Draws are identical across forests."""
        return f"smallint(xxhash64({self.settings.seed}, row_key, {tree_idx}) & {_N_DRAWS - 1})"

    def _sample(self, examples_df: DataFrame) -> DataFrame:
        """Assign each example to the root of every tree that trains on it, with a sample weight."""
        weight_sql = "1L"
        if self.settings.bootstrap:
            draw_sql = self._draw(f"node % {self.settings.n_trees}")
            weight_sql = (
                f"get({sql_number_array(_bootstrap_weights(), 'BIGINT')}, {draw_sql})"
            )
        roots_sql = f"posexplode({sql_number_array(self.seen_folds, 'BIGINT')}) AS (node, seen_folds)"
        return (
            examples_df.selectExpr("*", roots_sql)
            .filter("getbit(seen_folds, fold) = 1")
            .selectExpr("node", "fold", "slots", "label", f"{weight_sql} AS weight")
            .filter("weight > 0")
        )

    def _chosen_splits(self, index: NodeIndex) -> list[Row]:
        """Return the best split of each node at the current depth, if it exceeds `min_gain`."""
        large_node_threshold = max(
            _LARGE_NODE_ROWS, _LARGE_NODE_SHARE * self.data.labels.n_rows
        )
        n_listed = {
            node_idx: _N_LISTED if node.n_rows > large_node_threshold else None
            for node_idx, (_, node_id, node) in enumerate(index.entries)
            if node_id >= 2**self.depth
        }
        selected_splits = []
        min_gain = self.settings.min_gain
        while n_listed:
            best_splits = self._best_splits(self._candidate_splits(index, n_listed))
            n_listed = {}
            for best in best_splits:
                if best.n_shortened and best.rival * _SAFE_GAIN_RATIO >= max(
                    best.gain or 0, min_gain
                ):
                    n_listed[best.node] = None
                elif best.merit is not None and best.merit > min_gain:
                    selected_splits.append(best)
        return selected_splits

    def _level(self, index: NodeIndex, n_listed: Mapping[int, int | None]) -> Level:
        """Build a `Level` of node groups from `n_listed`, which maps node index to top-k limit.

        All forests use the same random draws, so they mostly choose the same splits. Nodes in a
        group have the same path and differ only in their training folds, so they share aggregates.
        """
        features = self.data.features
        settings = self.settings
        n_features = max(features.n_features, 1)
        nodes_by_group = defaultdict(list)
        for node_idx, top_k in n_listed.items():
            tree_idx, node_id, node = index.entries[node_idx]
            fold_mask = [
                self.seen_folds[tree_idx] >> fold & 1 for fold in range(self.n_folds)
            ]
            group_key = (
                tree_idx % settings.n_trees,
                node_id,
                path_to(self.trees[tree_idx], node_id),
            )
            nodes_by_group[group_key].append(
                OpenNode(node_idx, fold_mask, node.mean, top_k)
            )
        groups = [
            SharedNodeGroup(
                tree_idx,
                [(features.position_of(slot), slot, is_set) for slot, is_set in path],
                feature_permutation(
                    n_features, settings.seed, tree_idx * 2**32 + node_id
                ),
                nodes,
            )
            for (tree_idx, node_id, path), nodes in nodes_by_group.items()
        ]
        return Level(
            groups,
            weights=_bootstrap_weights() if settings.bootstrap else [1] * _N_DRAWS,
            n_folds=self.n_folds,
            n_features=n_features,
            n_tried=math.ceil(settings.slot_share * n_features),
            n_categories=features.vocabulary.n_slots,
            threshold_features=features.threshold_features,
        )

    def _candidate_splits(
        self, index: NodeIndex, n_listed: Mapping[int, int | None]
    ) -> DataFrame:
        """Aggregate split statistics by (node, slot). Gain is null if a child has too few rows."""
        ship_library(self.examples.sparkSession)
        draws_sql = f"array({', '.join(map(self._draw, range(self.settings.n_trees)))}) AS draws"
        has_min_rows = f"least(n_set, n_all - n_set) >= {self.settings.min_leaf_rows}"
        return (
            self.examples.selectExpr(
                "slots", "double(label) AS label", "fold", draws_sql
            )
            .mapInArrow(self._level(index, n_listed).report, SPLIT_STATS_SCHEMA)
            .groupBy(expr("int(node) AS node"), "slot")
            .agg(*sum_columns(*SPLIT_STATS_COLUMNS))
            .selectExpr(
                "*",
                f"{index.at_node([node.n_rows for node in index.nodes], 'BIGINT')} AS n_all",
                f"{index.at_node([node.mean for node in index.nodes], 'DOUBLE')} AS mean_all",
            )
            .withColumn("n_set", expr(f"if({has_min_rows}, n_set, NULL)"))
            .transform(with_split_gain)
        )

    def _best_splits(self, candidates_df: DataFrame) -> list[Row]:
        """Collect the best fully aggregated split of each node, as one small row per node.

        A slot is fully aggregated if it appears in every truncated block output for its node.
        `rival` is an upper bound on the gain of the remaining slots.
        """
        group_cols = ["node", "n_shortened"]
        if self.settings.exact:
            max_gain_df = candidates_df.groupBy(*group_cols).agg(
                F.max("gain").alias("merit")
            )
            scored_df = candidates_df.join(broadcast(max_gain_df), group_cols)
            order_sql = f"if(gain >= merit * {1 - _TIE_TOLERANCE!r}D, -slot, NULL)"
        else:
            scored_df = candidates_df.withColumn("merit", col("gain").cast("float"))
            # The slot term is below float precision, so it only breaks ties. Ordering by a
            # scalar instead of a struct avoids sorting all candidates.
            order_sql = f"double(merit) * (1 - slot / {(self.data.features.n_slots + 1) * 2**25}D)"
        split_cols = ("slot", "n_set", "mean_set", "mean_rest", "gain", "merit")
        best_split_aggs = [
            expr(f"max_by({name}, {order_sql}) AS {name}") for name in split_cols
        ]
        bound_aggs = [
            expr(f"max({name} / n_all) AS {name}") for name in ("surplus", "cutoff")
        ]

        node_window = Window.partitionBy("node")
        surplus = when(col("is_full"), 0.0).otherwise(col("surplus"))
        return (
            scored_df.groupBy(*group_cols)
            .agg(*best_split_aggs, *bound_aggs)
            .withColumn(
                "is_full", col("n_shortened") == F.max("n_shortened").over(node_window)
            )
            .withColumn(
                "rival",
                F.max("cutoff").over(node_window) + F.max(surplus).over(node_window),
            )
            .filter("is_full")
            .collect()
        )
