"""Map-side aggregation of candidate split statistics for one tree level.

A slot's score in a block of examples is the reduction in squared error from predicting each side
of the split with its block-local mean instead of the node mean. A global split fits only two means
across all blocks, so its error reduction is bounded by the sum of its block scores. Each block can
therefore emit only its top-k slots, with the highest omitted score as an upper bound for the rest.
"""

import functools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from adclick.shipping import Batches

# Output truncated to the top k sets n_shortened to 1 for each slot and adds a sentinel row
# (slot -1) that holds the `cutoff`. `surplus` is a slot's score minus that cutoff.
SPLIT_STATS_SCHEMA = (
    "node BIGINT, slot BIGINT, n_set BIGINT, sum_set DOUBLE,"
    " n_shortened BIGINT, surplus DOUBLE, cutoff DOUBLE"
)
SPLIT_STATS_COLUMNS = ("n_set", "sum_set", "n_shortened", "surplus", "cutoff")

_BLOCK_ROWS = 125_000


@dataclass(frozen=True)
class OpenNode:
    """A node to be split. `seen` is a 0/1 mask of its training folds.

    Each block emits its top `n_listed` slots for the node, or all slots if `n_listed` is None.
    """

    number: int
    seen: Sequence[int]
    mean: float
    n_listed: int | None


@dataclass(frozen=True)
class SharedNodeGroup:
    """Nodes that differ only in their training folds and can share aggregates.

    `path` holds the (position, slot, is_set) conditions of their ancestor splits. `order` is the
    (step, shift) of their feature permutation.
    """

    tree_no: int
    path: Sequence[tuple[int, int, bool]]
    order: tuple[int, int]
    nodes: Sequence[OpenNode]


@dataclass(frozen=True)
class Level:
    """The nodes to split at one depth across forests, with row and feature sampling parameters.

    `weights` maps each random draw to a sample weight. Slots from `n_categories` onwards are
    numeric thresholds, which `threshold_features` maps to features.
    """

    groups: Sequence[SharedNodeGroup]
    weights: Sequence[int]
    n_folds: int
    n_features: int
    n_tried: int
    n_categories: int
    threshold_features: Sequence[int]

    def report(self, batches: Batches) -> Batches:
        """Yield `SPLIT_STATS_SCHEMA` batches from slots, label, fold and draws (one per tree)."""
        for block in _iter_blocks(batches):
            for node_stats in self._reports(block):
                columns = map(np.concatenate, zip(*node_stats, strict=True))
                yield pa.record_batch(
                    list(columns), ["node", "slot", *SPLIT_STATS_COLUMNS]
                )

    def _reports(self, block: pa.Table) -> Iterator[list[tuple]]:
        slots, draws = (
            as_matrix(block[name].combine_chunks()) for name in ("slots", "draws")
        )
        labels = block["label"].to_numpy()
        folds = block["fold"].to_numpy()
        slots = np.ascontiguousarray(slots.T)
        encoded = pa.array(slots.ravel()).dictionary_encode()
        unique_slots = encoded.dictionary.to_numpy()
        codes = encoded.indices.to_numpy()
        bin_ids = codes.reshape(slots.shape) + folds.astype(np.int64) * len(
            unique_slots
        )
        features = self._features(unique_slots)
        weight_by_draw = np.array(self.weights, float)

        @functools.lru_cache(256)
        def get_split_mask(position: int, slot: int, is_set: bool) -> np.ndarray:
            return (slots[position] == slot) == is_set

        @functools.lru_cache(1)
        def sample_rows(tree_idx: int) -> tuple[np.ndarray, np.ndarray]:
            weights = weight_by_draw[draws[:, tree_idx]]
            # Pack weights and weighted labels into complex numbers to sum both in one addition.
            return weights + 1j * (weights * labels), weights > 0

        node_stats, n_rows = [], 0
        for group in sorted(self.groups, key=lambda group: group.tree_no):
            row_stats, row_mask = sample_rows(group.tree_no)
            for condition in group.path:
                row_mask = row_mask & get_split_mask(*condition)
            sampled_codes, sums, totals = self._sums(
                group, bin_ids, features, row_stats, row_mask
            )
            for node in group.nodes:
                train_folds = np.flatnonzero(node.seen)
                slot_sums = sum(sums[fold] for fold in train_folds)
                node_stats.append(
                    _build_split_stats(
                        node,
                        unique_slots[sampled_codes],
                        slot_sums,
                        totals[train_folds].sum(),
                    )
                )
                n_rows += len(node_stats[-1][0])
            if n_rows >= _BLOCK_ROWS:
                yield node_stats
                node_stats, n_rows = [], 0
        if n_rows:
            yield node_stats

    def _features(self, slots: np.ndarray) -> np.ndarray:
        features = slots.astype(np.int64)
        is_numeric = slots >= self.n_categories
        threshold_features = np.array(self.threshold_features, np.int64)
        features[is_numeric] = threshold_features[slots[is_numeric] - self.n_categories]
        return features

    def _sums(
        self,
        group: SharedNodeGroup,
        bin_ids: np.ndarray,
        features: np.ndarray,
        row_stats: np.ndarray,
        row_mask: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the group's sampled slot codes, the sums by (fold, slot) and the totals by fold.

        `bin_ids` holds the flattened (fold, slot code) index for each position and row.
        """
        row_indices = np.flatnonzero(row_mask)
        codes = None
        row_stats = row_stats.take(row_indices)
        n_codes = len(features)
        columns = (column.take(row_indices) for column in bin_ids)
        if len(row_indices) * len(bin_ids) < n_codes // 4:
            folds, ids = np.divmod(bin_ids[:, row_indices], n_codes)
            codes, inverse = np.unique(ids, return_inverse=True)
            n_codes = len(codes)
            columns = folds * len(codes) + inverse.reshape(ids.shape)

        sums = np.zeros((self.n_folds, n_codes), complex)
        for column in columns:
            np.add.at(sums.ravel(), column, row_stats)
        nonzero = np.flatnonzero(sums.real.any(axis=0))
        codes = nonzero if codes is None else codes[nonzero]
        ids, (step, shift) = features[codes], group.order
        sampled = np.flatnonzero(
            (ids >= 0) & ((step * ids + shift) % self.n_features < self.n_tried)
        )
        return (
            codes[sampled],
            sums.take(nonzero[sampled], 1),
            sums.sum(axis=1) / len(bin_ids),
        )


def as_matrix(list_array: pa.Array) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length numeric lists to a 2D NumPy array."""
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def _iter_blocks(batches: Batches) -> Iterator[pa.Table]:
    """Rebatch the input into blocks of bounded size.

    A small remainder is merged into the last block, as its slot ranking would be noisy.
    """
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered += len(batch)
        while n_buffered >= 2 * _BLOCK_ROWS:
            table = pa.Table.from_batches(buffer)
            yield table[:_BLOCK_ROWS]
            buffer = table[_BLOCK_ROWS:].to_batches()
            n_buffered = n_buffered - _BLOCK_ROWS
    if n_buffered:
        yield pa.Table.from_batches(buffer)


def _build_split_stats(
    node: OpenNode, slots: np.ndarray, sums: np.ndarray, total: complex
) -> tuple[np.ndarray, ...]:
    """Build the `SPLIT_STATS_SCHEMA` columns for one node in one block."""
    nonzero = np.flatnonzero(sums.real > 0)
    slots, n_set, sum_set = slots[nonzero], sums.real[nonzero], sums.imag[nonzero]
    n_all, sum_all = total.real, total.imag
    is_truncated = node.n_listed is not None and len(slots) > node.n_listed
    surplus = cutoffs = np.zeros(len(slots))
    if is_truncated:
        residual_set = sum_set - n_set * node.mean
        residual_rest = sum_all - n_all * node.mean - residual_set
        scores = residual_set**2 / n_set + residual_rest**2 / np.maximum(
            n_all - n_set, 1
        )
        cutoff = np.partition(scores, -node.n_listed - 1)[-node.n_listed - 1]
        top_indices = np.flatnonzero(scores > cutoff)
        slots, surplus = np.append(slots[top_indices], -1), np.append(
            scores[top_indices] - cutoff, 0
        )
        n_set = np.append(n_set[top_indices], 0)
        sum_set = np.append(sum_set[top_indices], 0)
        cutoffs = np.append(np.zeros(len(top_indices)), cutoff)
    node_indices, truncated_flags = (
        np.full(len(slots), value, np.int64) for value in (node.number, is_truncated)
    )
    return (
        node_indices,
        slots.astype(np.int64),
        n_set.astype(np.int64),
        sum_set,
        truncated_flags,
        surplus,
        cutoffs,
    )
