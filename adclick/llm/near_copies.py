"""Near-duplicate detection within a labelled sample, using MinHash over word shingles."""

from collections import Counter
from dataclasses import dataclass

import numpy as np
from xxhash import xxh3_64_intdigest

from adclick.llm.arrays import ngram_hashes, word_hashes
from adclick.llm.sampling import LabelledSample, Shard

_SHINGLE_WORDS = 3
_N_HASHES = 64
_MIN_SIMILARITY = 0.5
_SHINGLES_PER_BATCH = 2**14


@dataclass(frozen=True)
class NearCopies:
    """Near-duplicate group ids by text hash, and per-label counts with each group counted once."""

    groups: dict[int, int]
    counts: Counter

    @classmethod
    def find(cls, sample: LabelledSample, seed: int) -> "NearCopies":
        """Group each text with the most similar earlier one, if estimated Jaccard is >= 0.5."""
        multipliers = (
            np.random.default_rng(seed).integers(2**32, size=_N_HASHES, dtype="u4") | 1
        )

        def compute_signatures(shard: Shard) -> list[tuple[int, object, np.ndarray]]:
            rows = zip(shard.texts, shard.labels, strict=True)
            return [
                (_hash_text(text), label, _minhash_signature(text, multipliers))
                for text, label in rows
            ]

        rows = [
            row
            for result in sample.map_shards(compute_signatures, seed)
            for row in result
        ]
        signatures = np.array([signature for _, _, signature in rows])
        first_seen, groups, label_groups = {}, {}, set()
        for row_idx, (text_hash, label, signature) in enumerate(rows):
            matching_rows = {
                first_seen.setdefault(value, row_idx) for value in signature.tolist()
            }
            if candidates := sorted(matching_rows - {row_idx}):
                similarities = (signatures[candidates] == signature).mean(axis=1)
                if similarities.max() >= _MIN_SIMILARITY:
                    nearest_idx = candidates[similarities.argmax()]
                    groups[text_hash] = groups.setdefault(
                        rows[nearest_idx][0], nearest_idx
                    )
            label_groups.add((label, groups.get(text_hash, row_idx)))
        return cls(groups, Counter(label for label, _ in label_groups))

    def group_of(self, text: str) -> int | None:
        """Return the text's group id, or None if it has no near-duplicates."""
        return self.groups.get(_hash_text(text))


def _hash_text(text: str) -> int:
    return xxh3_64_intdigest(text.encode())


def _minhash_signature(text: str, multipliers: np.ndarray) -> np.ndarray:
    token_hashes = word_hashes(text.lower().encode().split() or [b""])
    shingles = ngram_hashes(token_hashes, min(len(token_hashes), _SHINGLE_WORDS))[-1]
    batches = np.split(
        shingles, range(_SHINGLES_PER_BATCH, len(shingles), _SHINGLES_PER_BATCH)
    )
    return np.min(
        [(batch[:, None] * multipliers).min(axis=0) for batch in batches], axis=0
    )
