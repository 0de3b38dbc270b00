"""Maximum inner product search over randomly rotated one-bit codes (RaBitQ; Gao and Long, 2024).

Each vector's residual from a shared centre is randomly rotated and quantized to one sign bit per
dimension. Two scalars are stored with the code: a scale that makes the inner product estimate
unbiased, and a standard error used to bound it. A task reranks a candidate with its original
vector only if the estimate's upper bound reaches the task's current k-th best score.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit, size, xxhash64

from adclick.llm.blocks import search_in_blocks
from adclick.llm.tasks import Batches, map_batches
from adclick.operators.ordering import top_n, top_n_per_group
from adclick.sources.scratch import materialize

# These tile sizes limit a task's working set to tens of megabytes.
_QUERIES_PER_BATCH = 256
_CODES_PER_TILE = 4096
_COMPONENTS_PER_BATCH = 2**20
# Widens each bound beyond the floating-point error of an estimate, so that ties are reranked.
_ROUNDING_TOLERANCE = 1e-6


@dataclass(frozen=True)
class Quantizer:
    """One-bit quantizer with a centre and a row-orthonormal matrix that rotates residuals."""

    centre: np.ndarray
    rotation: np.ndarray

    @classmethod
    def around(cls, centre: np.ndarray, min_bits: int, seed: int) -> "Quantizer":
        """Sample a rotation for codes of max(dimension, `min_bits`) bits, rounded up to bytes."""
        n_bits = 8 * math.ceil(max(len(centre), min_bits) / 8)
        gaussian = np.random.default_rng(seed).standard_normal((n_bits, len(centre)))
        return cls(centre, np.linalg.qr(gaussian).Q.T)

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each vector's packed sign bits, scale and standard error for a unit-norm query."""
        unit_residuals, norms = _l2_normalise(vectors - self.centre)
        rotated = unit_residuals @ self.rotation
        n_bits = rotated.shape[1]
        # Cosine similarity between each rotated residual and its sign vector, typically about 0.8.
        cosine = np.where(norms > 0, np.abs(rotated).sum(axis=1) / math.sqrt(n_bits), 1)
        std_error = (
            norms / cosine * np.sqrt(np.maximum(1 - cosine**2, 0) / (n_bits - 1))
        )
        return (
            np.packbits(rotated > 0, axis=1),
            norms / cosine / math.sqrt(n_bits),
            std_error,
        )

    def estimate(
        self, queries: np.ndarray, codes: np.ndarray, scales: np.ndarray
    ) -> np.ndarray:
        """Estimate the inner product of each unit-norm query with each quantized vector."""
        signs = np.unpackbits(codes, axis=1).astype(np.float32) * 2 - 1
        rotated = (queries @ self.rotation).astype(np.float32)
        return rotated @ signs.T * scales + (queries @ self.centre)[:, None]


@dataclass(frozen=True)
class OneBitIndex:
    """A materialized index table (vec_id, embedding, code, scale, error) and its quantizer.

    Index and query rows are dropped if the id is null, or if the vector is null, empty, all zeros,
    has a null or non-finite component, or does not have the most common dimension. Duplicate index
    rows are separate candidates, while queries are deduplicated. Other columns are ignored.
    """

    quantizer: Quantizer
    table: DataFrame

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        min_bits: int = 256,
        sample_size: int = 2048,
        seed: int = 42,
    ) -> "OneBitIndex":
        """Build an index by quantizing a DataFrame with vec_id and embedding columns.

        The centre is the median of at most `sample_size` sampled vectors. Estimation error falls
        with the square root of the code length, so short vectors are padded to `min_bits`.
        """
        valid_df = _filter_valid_vectors(vectors)
        dim_counts = valid_df.groupBy(size("embedding").alias("length")).count()
        mode_row = dim_counts.orderBy(desc("count"), "length").first()
        centre = np.zeros(1)
        if mode_row:
            valid_df = valid_df.filter(size("embedding") == mode_row.length)
            order_by = [xxhash64("vec_id", lit(seed)), "embedding"]
            sample = (
                top_n(valid_df, order_by, sample_size, "rank")
                .select("embedding")
                .toArrow()
            )
            centre = np.median(
                _to_matrix(sample["embedding"].combine_chunks(), mode_row.length), 0
            )
        quantizer = Quantizer.around(centre, min_bits, seed)

        def encode(batches: Batches) -> Batches:
            for tile in _iter_tiles(batches):
                codes, scales, errors = quantizer.encode(
                    _to_matrix(tile["embedding"], len(centre))
                )
                columns = [
                    *tile.columns,
                    pa.array(map(bytes, codes), pa.binary()),
                    scales,
                    errors,
                ]
                yield pa.record_batch(
                    columns, [*tile.schema.names, "code", "scale", "error"]
                )

        schema = f"vec_id BIGINT, embedding {dict(valid_df.dtypes)['embedding']}"
        index = map_batches(
            valid_df, encode, f"{schema}, code BINARY, scale DOUBLE, error DOUBLE"
        )
        return cls(quantizer, materialize(index, "one-bit-index"))

    def search(
        self,
        queries: DataFrame,
        k: int,
        margin: float = 2.5,
        block_bytes: int = 32 * 2**20,
    ) -> DataFrame:
        """Return each query's approximate top `k` as query_id, rank, vec_id and exact score.

        `queries` must have vec_id and embedding columns. A query never matches its own id, and ties
        are broken by ascending vec_id. All candidates are returned if there are fewer than `k`, and
        an empty input returns no rows. Confidence bounds are `margin` standard errors from the
        estimate. The index is never shuffled: it is scanned once per `block_bytes` of queries and
        their intermediate results.
        """
        quantizer = self.quantizer
        queries = _filter_valid_vectors(queries).filter(
            size("embedding") == len(quantizer.centre)
        )

        def scan(query_block: Broadcast) -> DataFrame:
            def search_partition(batches: Batches) -> Batches:
                chunks = query_block.value.to_batches(_QUERIES_PER_BATCH)
                accumulators = [
                    _TopKAccumulator(quantizer, chunk, k, margin) for chunk in chunks
                ]
                for tile in _iter_tiles(batches):
                    for acc in accumulators:
                        acc.visit(tile)
                return (acc.found() for acc in accumulators)

            schema = "query_id BIGINT, vec_id BIGINT, score DOUBLE"
            candidates = map_batches(self.table, search_partition, schema)
            top_k = top_n_per_group(
                candidates, "query_id", [desc("score"), "vec_id"], k, "rank"
            )
            return top_k.select("query_id", "rank", "vec_id", "score")

        query_bytes = lit(16 * (len(quantizer.centre) + k))
        return search_in_blocks(
            queries, query_bytes, block_bytes, pa.Table.combine_chunks, scan
        )


class _TopKAccumulator:
    """Tracks the running top-k exact scores for a batch of queries across index tiles."""

    def __init__(
        self, quantizer: Quantizer, queries: pa.RecordBatch, k: int, margin: float
    ):
        self.quantizer = quantizer
        self.k = k
        self.margin = margin
        self.query_ids = queries["vec_id"].to_numpy()
        self.queries = _to_matrix(queries["embedding"], len(quantizer.centre))
        self.directions, self.lengths = _l2_normalise(self.queries)
        self.scores = np.full((len(queries), k), -np.inf)
        self.ids = np.zeros((len(queries), k), dtype=np.int64)

    def visit(self, tile: pa.RecordBatch) -> None:
        """Rerank the tile's candidates by exact score and merge them into the top k."""
        rows, columns = np.nonzero(self.worth_reranking(tile))
        dimension = self.queries.shape[1]
        step = max(_COMPONENTS_PER_BATCH // dimension, 1)
        for start in range(0, len(rows), step):
            query_idx = rows[start : start + step]
            candidate_idx = columns[start : start + step]
            embeddings = _to_matrix(tile["embedding"].take(candidate_idx), dimension)
            # Row-wise sums give identical vectors identical scores, which a matrix product may not.
            scores = (self.queries[query_idx] * embeddings).sum(axis=1)
            self._merge(query_idx, tile["vec_id"].to_numpy()[candidate_idx], scores)

    def worth_reranking(self, tile: pa.RecordBatch) -> np.ndarray:
        """Flag pairs whose upper bound reaches both the k-th exact score and k-th lower bound."""
        n_bytes = self.quantizer.rotation.shape[1] // 8
        codes = np.frombuffer(b"".join(tile["code"].to_pylist()), np.uint8).reshape(
            -1, n_bytes
        )
        estimates = self.quantizer.estimate(
            self.directions, codes, tile["scale"].to_numpy()
        )
        is_self_match = self.query_ids[:, None] == tile["vec_id"].to_numpy()
        estimates[is_self_match] = -np.inf

        tolerance = _ROUNDING_TOLERANCE * np.linalg.norm(self.quantizer.centre)
        error_bounds = self.margin * tile["error"].to_numpy() + tolerance
        thresholds = self.scores[:, -1] / self.lengths
        if len(tile) > self.k:
            kth_lower_bounds = np.partition(estimates - error_bounds, -self.k, axis=1)[
                :, -self.k
            ]
            thresholds = np.maximum(thresholds, kth_lower_bounds)
        return (estimates + error_bounds >= thresholds[:, None]) & ~is_self_match

    def found(self) -> pa.RecordBatch:
        """Return the accumulated results, with up to k rows per query."""
        is_filled = self.scores > -np.inf
        query_ids = np.repeat(self.query_ids, is_filled.sum(axis=1))
        data = {
            "query_id": query_ids,
            "vec_id": self.ids[is_filled],
            "score": self.scores[is_filled],
        }
        return pa.record_batch(data)

    def _merge(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        query_indices = np.arange(len(self.queries))
        rows = np.concatenate([np.repeat(query_indices, self.k), rows])
        ids = np.concatenate([self.ids.ravel(), ids])
        scores = np.concatenate([self.scores.ravel(), scores])
        order = np.lexsort((ids, -scores, rows))
        top_k = order[
            np.searchsorted(rows[order], query_indices)[:, None] + np.arange(self.k)
        ]
        self.ids, self.scores = ids[top_k], scores[top_k]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    finite = "forall(embedding, x -> abs(x) < double('Infinity'))"
    valid_df = vectors.filter(
        f"vec_id IS NOT NULL AND {finite} AND exists(embedding, x -> x != 0)"
    )
    return valid_df.select(col("vec_id").cast("long"), "embedding")


def _iter_tiles(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _CODES_PER_TILE):
            yield batch[start : start + _CODES_PER_TILE]


def _to_matrix(vectors: pa.Array, dimension: int) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(np.float64).reshape(-1, dimension)


def _l2_normalise(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the L2-normalised rows and their original norms. Zero rows are left unchanged."""
    norms = np.hypot.reduce(vectors, axis=1, initial=0)
    return vectors / np.where(norms > 0, norms, 1)[:, None], norms
