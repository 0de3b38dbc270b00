"""NumPy helpers that tasks share: ragged ranges, bounded slices and n-gram hashes."""

from collections.abc import Iterable, Iterator

import numpy as np
from xxhash import xxh32_intdigest

# The odd number nearest to 2^32 divided by the golden ratio, as in multiplicative hashing.
_MULTIPLIER = np.uint32(0x9E3779B9)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of several ranges, one range after the other."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(lengths.sum())


def bounded_slices(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Consecutive runs of items whose sizes fit the budget. A larger item is a run by itself."""
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(ends):
        fitting = np.searchsorted(
            ends, ends[start] - sizes[start] + budget, side="right"
        )
        stop = max(int(fitting), start + 1)
        yield slice(start, stop)
        start = stop


def code_points(text: str) -> np.ndarray:
    """A text's characters as numbers."""
    return np.frombuffer(text.encode("utf-32-le"), dtype="<u4")


def word_hashes(words: Iterable[bytes]) -> np.ndarray:
    """A 32-bit hash of each word."""
    return np.fromiter(map(xxh32_intdigest, words), np.uint32)


def ngram_hashes(symbols: np.ndarray, longest: int) -> list[np.ndarray]:
    """For each n from 1 to `longest`, a 32-bit hash of every n adjacent symbols.

    The high bits are the best mixed, so take buckets from them.
    """
    by_length = [symbols * _MULTIPLIER]
    for offset in range(1, longest):
        shorter = by_length[-1][:-1]
        by_length.append(((shorter >> 15 ^ shorter) + symbols[offset:]) * _MULTIPLIER)
    return by_length


def logistic(log_odds: np.ndarray) -> np.ndarray:
    """Chances from log odds of any size, without overflow."""
    return np.exp(-np.logaddexp(0, -np.asarray(log_odds, dtype=np.float64)))
