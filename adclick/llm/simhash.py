"""SimHash near-duplicate detection using a byte-position inverted index and count filtering.

Fingerprints that differ in at most d bits match in at least 8 - d of their eight bytes. Distinct
fingerprints are indexed by (position, byte), shared postings are counted for each pair, and pairs
that reach that minimum are verified by Hamming distance.

Work is partitioned by posting list. A pair is assigned to the list of its first shared byte, which
is among the first d + 1, and that list's task counts matches at the later positions. An oversized
list is recursively split into its intersections with the lists of the pair's next shared byte.
Splitting drops no pairs, and keeps lists short whether they grow with the corpus or with a large
group of near duplicates.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    lower,
    lpad,
    min_by,
    struct,
)
from xxhash import xxh64_intdigest

from adclick.llm.arrays import bounded_slices, concat_ranges
from adclick.llm.components import connected_components, to_star_edges
from adclick.llm.documents import document_key, pack_rows
from adclick.llm.tasks import Batches, map_batches, apply_text_udf, rebatch_by_key
from adclick.operators.joins import union_all
from adclick.sources.scratch import materialize

_N_BYTES = 8
_HASH_SEED = 42
_HASHES_PER_BATCH = 2**15
_COUNTS_PER_BATCH = 1_000_000


@dataclass(frozen=True)
class SimHash:
    """Links documents whose fingerprints differ in at most `max_distance` bits.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than a
    shingle forms a single shingle. Null texts and texts with no words have fingerprint zero, so
    they are duplicates of each other. Texts are never truncated. Posting lists longer than
    `max_list` are split; this affects performance but never the result.
    """

    shingle_words: int = 3
    max_distance: int = 3
    max_list: int = 2048

    def __post_init__(self):
        if not 0 <= self.max_distance < _N_BYTES:
            raise ValueError(
                "max_distance must lie between 0 and 7, or no byte need be shared"
            )
        if self.shingle_words < 1:
            raise ValueError("shingle_words must be at least 1")

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return doc_id, hex fingerprint and component_id for each input row, including duplicates.

        component_id is the smallest doc_id in the connected component. It is null only if every id
        in the component is null. Other columns are ignored, and empty input gives empty output.
        """
        members = materialize(self._members(docs), "simhash-members")
        component_ids = members.groupBy("root").agg(
            F.min("key.doc_id").alias("component_id")
        )
        joined = members.join(materialize(component_ids, "simhash-names"), "root")
        fingerprint_hex = lower(lpad(F.hex("fingerprint"), 2 * _N_BYTES, "0"))
        return joined.select(
            "key.doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
        )

    def drop_duplicates(self, docs: DataFrame) -> DataFrame:
        """Keep only the row with the smallest doc_id in each group, preserving all columns.

        Null ids sort last. Ties between rows with the same id and text are broken arbitrarily.
        """
        min_key = min_by("key", struct(isnull("key.doc_id"), "key")).alias("key")
        canonical_keys = self._members(docs).groupBy("root").agg(min_key)
        # Matching the key types exactly lets the join reuse the deduplication shuffle.
        key = document_key().cast(canonical_keys.schema["key"].dataType).alias("key")
        deduped_df = pack_rows(docs, key).dropDuplicates(["key"])
        return deduped_df.join(canonical_keys, "key", "left_semi").select("row.*")

    def fingerprints(self, texts: list[str]) -> np.ndarray:
        """Compute each text's fingerprint as the bitwise majority of its shingles' XXH64 hashes."""
        majority_bits = np.zeros((len(texts), 8 * _N_BYTES), dtype=bool)
        for row, text in enumerate(texts):
            words = text.encode().lower().split()
            shingle_size = min(self.shingle_words, len(words))
            shifted = (islice(words, offset, None) for offset in range(shingle_size))
            shingles = map(b" ".join, zip(*shifted, strict=False))
            hashes = np.fromiter(
                map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64
            )
            majority_bits[row] = _count_bits(hashes) > len(hashes) // 2
        return np.packbits(majority_bits).view(np.int64)

    def links(self, fingerprints: DataFrame) -> DataFrame:
        """Return (node, root) edges connecting near duplicates in the BIGINT column `fingerprint`.

        Each task reduces its verified pairs to star edges, so a dense group never emits all pairs.
        """

        def verify_pairs(batches: Batches) -> Batches:
            for batch in rebatch_by_key(batches, "list_id"):
                for left, right in _find_candidate_pairs(batch):
                    is_match = (
                        np.bitwise_count((left ^ right).view(np.uint64))
                        <= self.max_distance
                    )
                    yield to_star_edges(
                        pa.array(left[is_match]), pa.array(right[is_match])
                    )

        distinct = materialize(
            fingerprints.select("fingerprint").distinct(), "fingerprints"
        )
        index = (
            self._posting_lists(distinct)
            .repartition("list_id")
            .sortWithinPartitions("list_id")
        )
        return materialize(
            map_batches(index, verify_pairs, "node BIGINT, root BIGINT"),
            "simhash-links",
        )

    def _members(self, docs: DataFrame) -> DataFrame:
        """Return each row's key, fingerprint and `root`, its group's representative fingerprint."""
        fingerprint = apply_text_udf(docs.sparkSession, self.fingerprints, "BIGINT")
        hashed = materialize(
            docs.select(document_key(), fingerprint.alias("fingerprint")), "marks"
        )
        roots = connected_components(self.links(hashed)).toDF("fingerprint", "root")
        joined = hashed.join(roots, "fingerprint", "left")
        return joined.withColumn("root", coalesce("root", "fingerprint"))

    def _posting_lists(self, fingerprints: DataFrame) -> DataFrame:
        """Build posting lists whose pairs must share `needed` more bytes from position `open` on.

        Lists keyed on all 8 - d bytes are not split further. They hold at most 256^d fingerprints.
        """
        finished = []
        entries = fingerprints.selectExpr("fingerprint", "0L AS list_id", "0 AS open")
        for needed in reversed(range(1, _N_BYTES - self.max_distance)):
            entries = _explode_next_byte_position(entries, needed)
            list_sizes = entries.groupBy("list_id").count()
            oversized = materialize(
                list_sizes.filter(col("count") > self.max_list), "long-lists"
            )
            if oversized.isEmpty():
                return union_all([*finished, entries])
            finished.append(entries.join(oversized, "list_id", "left_anti"))
            entries = materialize(
                entries.join(oversized, "list_id", "left_semi"), "long-entries"
            )
        # Keep the byte used for the final split open, since its postings are the pairs to verify.
        overrides = {"open": col("open") - 1, "needed": lit(1)}
        return union_all(
            [*finished, _explode_next_byte_position(entries, 0).withColumns(overrides)]
        )


def _count_bits(hashes: np.ndarray) -> np.ndarray:
    counts = np.zeros(8 * _N_BYTES, dtype=np.int64)
    for start in range(0, len(hashes), _HASHES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _HASHES_PER_BATCH].view(np.uint8))
        counts += bits.reshape(-1, len(counts)).sum(axis=0, dtype=np.uint16)
    return counts


def _explode_next_byte_position(entries: DataFrame, needed: int) -> DataFrame:
    """Explode entries over the positions from `open` on with at least `needed` bytes after them."""
    positions = f"explode(sequence(open, {_N_BYTES - 1 - needed})) AS position"
    return entries.selectExpr("*", positions).selectExpr(
        "fingerprint",
        "xxhash64(list_id, position, shiftright(fingerprint, 8 * position) & 255) AS list_id",
        "position + 1 AS open",
        f"{needed} AS needed",
    )


def _find_candidate_pairs(
    batch: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the fingerprint pairs that share enough bytes, given a batch of complete posting lists.

    Each list is indexed by (position, byte), and each entry is matched against later postings.
    """
    fingerprints = batch["fingerprint"].to_numpy()
    needed = batch["needed"].to_numpy()
    list_indices = np.unique(batch["list_id"].to_numpy(), return_inverse=True)[1]
    positions = np.arange(_N_BYTES)
    byte_values = fingerprints[:, None] >> 8 * positions & 255
    terms = (list_indices[:, None] * _N_BYTES + positions) * 256 + byte_values

    order = np.argsort(terms, axis=None, kind="stable")
    postings = order // _N_BYTES
    next_offsets = np.argsort(order).reshape(terms.shape) + 1
    n_later = np.searchsorted(terms.ravel()[order], terms, side="right") - next_offsets
    n_later[positions < batch["open"].to_numpy()[:, None]] = 0

    n_matches = n_later.sum(axis=1)
    for chunk in bounded_slices(n_matches, _COUNTS_PER_BATCH):
        probes = np.repeat(np.arange(chunk.start, chunk.stop), n_matches[chunk])
        matches = postings[
            concat_ranges(next_offsets[chunk].ravel(), n_later[chunk].ravel())
        ]
        pairs, n_shared = np.unique(probes * len(batch) + matches, return_counts=True)
        left, right = np.divmod(pairs, len(batch))
        is_candidate = n_shared >= needed[left]
        yield fingerprints[left[is_candidate]], fingerprints[right[is_candidate]]
