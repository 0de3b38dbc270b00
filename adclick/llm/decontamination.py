"""Benchmark decontamination using size-partitioned MinHash containment search.

MinHash estimates Jaccard similarity, which is near zero for a short item in a long document. As in
LSH Ensemble (Zhu et al., 2016), bounds on both set sizes convert the containment threshold into a
detectable Jaccard threshold. Benchmark items are partitioned by shingle count, and each partition
splits documents into windows of a matching size, so recall does not degrade with document length.
Candidates are verified by computing exact containment against the full document.

If a document contains a fraction t of an item's q shingles, contiguous or not, then for each hash
function the item's MinHash collides with that of some window of w shingles with probability at
least t q / (q + w - 1). An item shorter than the shingle size is treated as a single shingle and
looked up by hash.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, islice

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length

from adclick.llm.arrays import ngram_hashes, concat_ranges, word_hashes
from adclick.llm.blocks import search_in_blocks
from adclick.llm.documents import document_key, pack_rows, sanitize_text
from adclick.llm.tasks import Batches, map_batches, text_slices

# Words match \w+. A translation table replaces ASCII symbols with spaces much faster than a regex.
_BLANK_ASCII_SYMBOLS = re.sub(rb"[^\w\x80-\xff]", b" ", bytes(range(256)))
_OTHER_SYMBOL = re.compile(r"[^\x00-\x7f\w]")
_SHINGLES_PER_BATCH = 2**14
_FILTER_SLOTS = 2**20
# Each posting stores a signature value and an item index.
_POSTING_BYTES = 16


@dataclass(frozen=True)
class ContainmentSearch:
    """Finds documents that contain at least `threshold` of an item's distinct word shingles.

    Words are case-insensitive alphanumeric tokens. An item shorter than one shingle matches any
    document that contains its words consecutively, however common the phrase. Documents and items
    that are null or have no words never match. There are no false positives, and the false negative
    probability is at most `miss_chance`. The search does not shuffle documents: it scans them once
    per `block_bytes` of item texts and signatures.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_chance: float = 1e-6
    block_bytes: int = 64 * 2**20
    seed: int = 42

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1
            and 0 < self.miss_chance < 1
            and self.shingle_words > 0
        ):
            raise ValueError(
                "threshold and miss_chance are shares, and a shingle needs a word"
            )

    @property
    def n_hashes(self) -> int:
        """Number of hash functions needed for the worst case: an item half its window size."""
        return max(
            64, math.ceil(math.log(self.miss_chance) / math.log1p(-self.threshold / 3))
        )

    def matches(self, docs: DataFrame, items: DataFrame) -> DataFrame:
        """Return matches as doc_id, item_id, item_shingles, shared_shingles and containment.

        `items` must have item_id and text columns, and is deduplicated. Each row of `docs` is
        searched independently, so duplicate documents produce duplicate matches. Null ids are
        preserved, other columns are ignored, and an empty input returns no rows.
        """
        return self._search(docs, items).selectExpr(
            "key.doc_id",
            "* EXCEPT (key)",
            "shared_shingles / item_shingles AS containment",
        )

    def drop_contaminated(self, docs: DataFrame, items: DataFrame) -> DataFrame:
        """Return the rows of `docs` that match no item, preserving all columns and duplicates."""
        keyed_docs = pack_rows(docs, document_key())
        return keyed_docs.join(self._search(docs, items), "key", "left_anti").select(
            "row.*"
        )

    def _search(self, docs: DataFrame, items: DataFrame) -> DataFrame:
        texts = docs.select(document_key(), sanitize_text().alias("text"))
        items = items.select("item_id", sanitize_text().alias("text"))
        schema = (
            f"key {dict(texts.dtypes)['key']}, item_id {dict(items.dtypes)['item_id']}, "
            "item_shingles BIGINT, shared_shingles BIGINT"
        )

        def scan_docs(index: Broadcast) -> DataFrame:
            return map_batches(
                texts, lambda batches: index.value.search(batches), schema
            )

        item_bytes = octet_length("text") + _POSTING_BYTES * self.n_hashes
        return search_in_blocks(
            items,
            item_bytes,
            self.block_bytes,
            lambda block: _ItemIndex(block, self),
            scan_docs,
        )


class _SizePartition:
    """Inverted index over the MinHash signatures of items with the same window size."""

    def __init__(self, items: list[int], signatures: np.ndarray, min_agreements: int):
        self.min_agreements = min_agreements
        n_hashes = signatures.shape[1]
        keys = (np.arange(n_hashes) << 32 | signatures).ravel()
        order = np.argsort(keys)
        self.keys = keys[order]
        self.items = np.repeat(items, n_hashes)[order]
        # Prefilter that rejects most of a document's MinHash values without a binary search.
        self.filter = np.zeros(_FILTER_SLOTS, dtype=bool)
        self.filter[signatures % _FILTER_SLOTS] = True

    def probes(self, signatures: np.ndarray) -> np.ndarray:
        """Return the windows' (hash index, MinHash value) lookup keys that pass the prefilter."""
        indices = np.flatnonzero(self.filter.take(signatures & _FILTER_SLOTS - 1))
        return indices % signatures.shape[1] << 32 | signatures.ravel()[indices]

    def candidates(self, probes: np.ndarray) -> np.ndarray:
        """Return items that collide with any window on at least `min_agreements` hash functions."""
        probes = np.unique(probes)
        starts = self.keys.searchsorted(probes)
        lengths = self.keys.searchsorted(probes, side="right") - starts
        if lengths.sum() < self.min_agreements:
            return self.items[:0]
        items, counts = np.unique(
            self.items[concat_ranges(starts, lengths)], return_counts=True
        )
        return items[counts >= self.min_agreements]


class _ShortItemPartition:
    """Hash index over items that have the same word count and are shorter than one shingle."""

    def __init__(self, items: list[int], hashes: list[np.uint32]):
        order = np.argsort(hashes)
        self.items = np.array(items)[order]
        self.hashes = np.array(hashes)[order]
        self.filter = np.zeros(_FILTER_SLOTS, dtype=bool)
        self.filter[self.hashes % _FILTER_SLOTS] = True

    def candidates(self, doc_hashes: np.ndarray) -> np.ndarray:
        """Return items whose hash matches a document n-gram of the same length."""
        probes = np.unique(doc_hashes[self.filter.take(doc_hashes & _FILTER_SLOTS - 1)])
        starts = self.hashes.searchsorted(probes)
        return self.items[
            concat_ranges(
                starts, self.hashes.searchsorted(probes, side="right") - starts
            )
        ]


class _ItemIndex:
    """Index over one block of items, partitioned by power-of-two size (word count if short)."""

    def __init__(self, items: pa.Table, settings: ContainmentSearch):
        self.settings = settings
        self.item_ids = items["item_id"].combine_chunks()
        self.texts = items["text"].to_pylist()
        random_ints = np.random.default_rng(settings.seed).integers(
            2**32, size=settings.n_hashes
        )
        self.multipliers = random_ints.astype(np.uint32) | 1

        by_window = defaultdict(list)
        by_length = defaultdict(list)
        for item_idx, words in enumerate(map(_words, self.texts)):
            shingles = np.unique(self._shingle_hashes(words))
            if size := len(shingles):
                signature = self._signatures(shingles, size)[0]
                by_window[1 << (size - 1).bit_length()].append(
                    (item_idx, size, signature)
                )
            elif words:
                item_hash = ngram_hashes(word_hashes(words), len(words))[-1][0]
                by_length[len(words)].append((item_idx, item_hash))
        self.short_partitions = {
            n_words: _ShortItemPartition(*zip(*entries, strict=True))
            for n_words, entries in by_length.items()
        }
        self.partitions = {}
        for window, entries in sorted(by_window.items()):
            indices, sizes, signatures = zip(*entries, strict=True)
            collision_prob = settings.threshold * min(sizes) / (min(sizes) + window - 1)
            cutoff = _binomial_quantile(
                settings.n_hashes, collision_prob, settings.miss_chance
            )
            self.partitions[window] = _SizePartition(
                indices, np.array(signatures), max(cutoff, 1)
            )

    def search(self, batches: Batches) -> Batches:
        """Yield verified matches for document batches with key and text columns."""
        for batch in batches:
            for chunk in text_slices(batch["text"]):
                texts = enumerate(batch["text"][chunk].to_pylist(), start=chunk.start)
                matches = [
                    (row, *match)
                    for row, text in texts
                    for match in self._matches(text)
                ]
                rows, items, sizes, n_shared = (
                    np.array(matches, dtype=np.int64).reshape(-1, 4).T
                )
                ids = {
                    "key": batch["key"].take(rows),
                    "item_id": self.item_ids.take(items),
                }
                yield pa.record_batch(
                    {**ids, "item_shingles": sizes, "shared_shingles": n_shared}
                )

    def _matches(self, text: str) -> Iterator[tuple[int, int, int]]:
        words = _words(text)
        hashes_by_length = ngram_hashes(word_hashes(words), self.settings.shingle_words)
        candidates = self._candidates(hashes_by_length[-1])
        for n_words, partition in self.short_partitions.items():
            candidates.extend(partition.candidates(hashes_by_length[n_words - 1]))
        if candidates:
            shingles_by_item = {
                item_idx: self._item_shingles(item_idx) for item_idx in candidates
            }
            candidate_shingles = set().union(*shingles_by_item.values())
            matched_shingles = set()
            for n_words in set(map(len, candidate_shingles)):
                matched_shingles |= candidate_shingles.intersection(
                    _shingles(words, n_words)
                )
            for item_idx, shingles in shingles_by_item.items():
                n_shared = len(shingles & matched_shingles)
                if n_shared / len(shingles) >= self.settings.threshold:
                    yield item_idx, len(shingles), n_shared

    def _candidates(self, shingles: np.ndarray) -> list[int]:
        if not (self.partitions and len(shingles)):
            return []
        min_size = min(self.partitions)
        step = max(_SHINGLES_PER_BATCH, *self.partitions)
        probes = defaultdict(list)
        for start in range(0, len(shingles), step):
            signatures = self._signatures(shingles[start : start + step], min_size)
            size = min_size
            for window, partition in self.partitions.items():
                signatures = _chunk_minima(signatures, window // size)
                size = window
                probes[partition].append(partition.probes(signatures))
        hits = (
            partition.candidates(np.concatenate(keys))
            for partition, keys in probes.items()
        )
        return [item_idx for items in hits for item_idx in items]

    def _signatures(self, shingles: np.ndarray, window: int) -> np.ndarray:
        return _chunk_minima(shingles[:, None] * self.multipliers, window)

    def _shingle_hashes(self, words: list[bytes]) -> np.ndarray:
        return ngram_hashes(word_hashes(words), self.settings.shingle_words)[-1]

    def _item_shingles(self, item_idx: int) -> set[tuple[bytes, ...]]:
        words = _words(self.texts[item_idx])
        return set(_shingles(words, min(len(words), self.settings.shingle_words)))


def _shingles(words: list[bytes], n_words: int) -> Iterator[tuple[bytes, ...]]:
    return zip(
        *(islice(words, offset, None) for offset in range(n_words)), strict=False
    )


def _words(text: str) -> list[bytes]:
    normalised = (
        text.lower() if text.isascii() else _OTHER_SYMBOL.sub(" ", text.casefold())
    )
    return normalised.encode().translate(_BLANK_ASCII_SYMBOLS).split()


def _chunk_minima(rows: np.ndarray, chunk_size: int) -> np.ndarray:
    """Return column-wise minima per `chunk_size` rows, including any final partial chunk."""
    if chunk_size == 1:
        return rows
    split_at = len(rows) - len(rows) % chunk_size
    minima = rows[:split_at].reshape(-1, chunk_size, rows.shape[1]).min(axis=1)
    return (
        minima
        if split_at == len(rows)
        else np.vstack([minima, rows[split_at:].min(axis=0)])
    )


def _binomial_quantile(n_trials: int, p: float, tail_prob: float) -> int:
    """Return the largest k such that P(X < k) <= `tail_prob`, for X ~ Binomial(n_trials, p)."""
    pmf = (
        math.comb(n_trials, k) * p**k * (1 - p) ** (n_trials - k)
        for k in range(n_trials + 1)
    )
    return next(k for k, cdf in enumerate(accumulate(pmf)) if cdf > tail_prob)
