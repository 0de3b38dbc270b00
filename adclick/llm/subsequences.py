"""The gap-weighted subsequence kernel of Lodhi et al. (2002), between words and landmarks."""

import functools
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

from adclick.llm.arrays import code_points, concat_ranges

# Three 21-bit code points pack into one integer, so subsequences are compared exactly.
_SUBSEQUENCE_LENGTH = 3
_CODE_POINT_BITS = 21
_WORDS_PER_BATCH = 256


@dataclass(frozen=True)
class SubsequenceKernel:
    """Compares words by their three-character subsequences (triples), contiguous or not.

    A triple's weight is `decay` raised to the number of skipped characters (at most `max_gaps`).
    Word boundary markers count as characters. The kernel is the cosine similarity of two words'
    weight vectors raised to `degree`, so an inserted character downweights shared triples rather
    than removing them.
    """

    decay: float = 0.8
    max_gaps: int = 3
    degree: int = 3

    def features(self, words: Sequence[str]) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (word indices, batch rows, triples, weights) per batch of equal-length words."""
        lengths = np.fromiter(map(len, words), np.intp, len(words))
        for length in np.unique(lengths[lengths > 0]):
            positions, weights = _patterns(self, int(length) + 2)
            same_length = np.flatnonzero(lengths == length)
            for start in range(0, len(same_length), _WORDS_PER_BATCH):
                indices = same_length[start : start + _WORDS_PER_BATCH]
                encoded = code_points(
                    "".join([f"^{words[idx]}$" for idx in indices.tolist()])
                )
                chars = encoded.astype(np.int64).reshape(len(indices), -1)
                triples = sum(
                    chars[:, pos] << _CODE_POINT_BITS * i
                    for i, pos in enumerate(positions)
                )
                yield indices, *_sum_and_normalise_rows(triples, weights)


class LandmarkIndex:
    """An inverted index of landmark words' triples, for computing any word's kernel with each."""

    def __init__(self, kernel: SubsequenceKernel, words: Sequence[str]):
        self.kernel, self.words = kernel, list(words)
        batches = [
            (indices[rows], *rest) for indices, rows, *rest in kernel.features(words)
        ]
        landmark_ids, triples, weights = map(np.concatenate, zip(*batches, strict=True))
        order = np.argsort(triples, kind="stable")
        self._owners = landmark_ids[order]
        self._weights = weights[order]
        self._triples, self._starts, self._lengths = np.unique(
            triples[order], return_index=True, return_counts=True
        )

    def project(self, words: Sequence[str], matrix: np.ndarray) -> np.ndarray:
        """Multiply the word-by-landmark kernel matrix by a matrix or vector."""
        projected = np.zeros((len(words), *matrix.shape[1:]), dtype=matrix.dtype)
        for indices, rows, triples, weights in self.kernel.features(words):
            slots = np.minimum(
                self._triples.searchsorted(triples), len(self._triples) - 1
            )
            lengths = np.where(self._triples[slots] == triples, self._lengths[slots], 0)
            postings = concat_ranges(self._starts[slots], lengths)
            flat_indices = (
                np.repeat(rows * len(self.words), lengths) + self._owners[postings]
            )
            products = np.repeat(weights, lengths) * self._weights[postings]
            cosines = np.bincount(
                flat_indices, products, len(indices) * len(self.words)
            )
            cosines = cosines.astype(matrix.dtype, copy=False).reshape(len(indices), -1)
            projected[indices] = math.prod([cosines] * self.kernel.degree) @ matrix
        return projected

    def whitening(self) -> np.ndarray:
        """Return the Nyström map, under which dot products of words approximate the kernel."""
        eigvals, eigvecs = np.linalg.eigh(
            self.project(self.words, np.eye(len(self.words)))
        )
        is_stable = eigvals > 1e-6 * eigvals[-1]
        return eigvecs[:, is_stable] / np.sqrt(eigvals[is_stable])


@functools.cache
def _patterns(kernel: SubsequenceKernel, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and weights of all allowed triples in a word of the given length."""
    positions = np.array(list(combinations(range(length), _SUBSEQUENCE_LENGTH)))
    gaps = positions[:, -1] - positions[:, 0] + 1 - _SUBSEQUENCE_LENGTH
    allowed = gaps <= kernel.max_gaps
    return positions[allowed].T, kernel.decay ** gaps[allowed]


def _sum_and_normalise_rows(
    triples: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Sum the weights of duplicate triples within each row, then L2-normalise the rows."""
    order = np.argsort(triples, axis=1)
    sorted_triples = np.take_along_axis(triples, order, axis=1)
    starts = np.flatnonzero(np.diff(sorted_triples, axis=1, prepend=-1))
    rows = starts // triples.shape[1]
    sums = np.add.reduceat(weights[order].ravel(), starts)
    return (
        rows,
        sorted_triples.ravel()[starts],
        sums / np.sqrt(np.bincount(rows, sums**2))[rows],
    )
