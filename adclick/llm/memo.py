"""Memoization to run expensive functions once per distinct word instead of once per occurrence."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class ArrowStringCache:
    """Caches the results of a string function in roughly `max_bytes` of Arrow arrays.

    Arrow arrays fit several times more entries than a dict of the same size. Frequent words tend
    to appear early, so a full cache stops adding entries instead of evicting them.
    """

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], max_bytes: int = 64 * 2**20
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._known = pa.array([], pa.string())
        self._results = compute(self._known)
        # Sorted hashes of the cached strings, and the corresponding indices into `_known`.
        self._hashes = np.empty(0, dtype=np.int64)
        self._places = np.empty(0, dtype=np.int32)

    def look_up(self, strings: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return each input string's index into the results, and one result per distinct string."""
        encoded = strings.cast(pa.string()).dictionary_encode()
        distinct = encoded.dictionary
        hashes = np.fromiter(
            map(hash, distinct.to_numpy(zero_copy_only=False)), np.int64
        )
        hash_order = np.argsort(hashes)
        indices = self._find(distinct, hashes, hash_order)

        misses = np.flatnonzero(indices < 0)
        indices[misses] = len(self._known) + np.arange(len(misses))
        uncached = distinct.take(misses)
        results = pa.concat_arrays([self._results, self._compute(uncached)])
        if self._known.nbytes + uncached.nbytes + results.nbytes <= self._max_bytes:
            sorted_misses = hash_order[indices[hash_order] >= len(self._known)]
            positions = self._hashes.searchsorted(hashes[sorted_misses])
            self._hashes = np.insert(self._hashes, positions, hashes[sorted_misses])
            self._places = np.insert(self._places, positions, indices[sorted_misses])
            self._known, self._results = (
                pa.concat_arrays([self._known, uncached]),
                results,
            )
        return encoded.indices.to_numpy(), results.take(indices)

    def _find(
        self, strings: pa.Array, hashes: np.ndarray, hash_order: np.ndarray
    ) -> np.ndarray:
        """Return each string's cache index or -1, comparing values to rule out hash collisions."""
        indices = np.full(len(strings), -1)
        if len(self._known):
            positions = self._hashes.searchsorted(hashes[hash_order])
            indices[hash_order] = self._places.take(positions, mode="clip")
            indices[np.asarray(pc.not_equal(self._known.take(indices), strings))] = -1
        return indices
