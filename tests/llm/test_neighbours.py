"""Tests for one-bit quantization and nearest neighbour search against exact inner products."""

import math

import numpy as np
import pyarrow as pa
import pytest

from adclick.functions.literals import create_literal_df
from adclick.llm.neighbours import OneBitIndex, Quantizer, _TopKAccumulator
from tests.llm.corpus import with_clashing_columns


def make_vectors_df(spark, rows):
    return with_clashing_columns(
        create_literal_df(spark, rows, "vec_id BIGINT, embedding ARRAY<FLOAT>")
    )


@pytest.fixture(scope="module")
def vectors():
    """Return uncentred vectors of varying norm, so inner product and distance rankings differ."""
    rng = np.random.default_rng(1)
    scaled = rng.normal(size=(3_000, 48)) * rng.uniform(0.5, 2, (3_000, 1))
    return (scaled + 0.3).astype(np.float32).astype(float)


@pytest.fixture(scope="module")
def index(spark, vectors):
    return OneBitIndex.build(make_vectors_df(spark, list(enumerate(vectors.tolist()))))


def test_estimates_are_unbiased_and_within_error_bounds(vectors):
    quantizer = Quantizer.around(vectors.mean(axis=0), min_bits=256, seed=1)
    codes, scales, errors = quantizer.encode(vectors)
    queries = vectors[:50] / np.linalg.norm(vectors[:50], axis=1, keepdims=True)
    z_scores = (
        quantizer.estimate(queries, codes, scales) - queries @ vectors.T
    ) / errors
    assert codes.shape == (3_000, 32)
    assert abs(z_scores.mean()) < 0.02
    assert z_scores.std() == pytest.approx(1, abs=0.05)


@pytest.mark.parametrize(
    "block_bytes", [2**20, 40_000], ids=["one block", "two blocks"]
)
def test_recall_is_high_and_scores_are_exact(index, vectors, block_bytes):
    actual = index.search(
        index.table.filter("vec_id % 50 = 0"), 10, block_bytes=block_bytes
    )
    actual = sorted(actual.collect())
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    queries = range(0, 3_000, 50)
    expected = {
        (query, vec_id)
        for query in queries
        for vec_id in np.argsort(-scores[query])[:10]
    }

    assert [row[:2] for row in actual] == [
        (query, rank) for query in queries for rank in range(1, 11)
    ]
    assert actual == sorted(actual, key=lambda row: (row.query_id, -row.score))
    assert all(
        math.isclose(row.score, scores[row.query_id, row.vec_id]) for row in actual
    )
    assert len(expected & {(row.query_id, row.vec_id) for row in actual}) >= 0.98 * len(
        expected
    )


def test_error_bounds_prune_most_candidates_before_reranking(index):
    batch = pa.concat_batches(index.table.toArrow().to_batches())
    accumulator = _TopKAccumulator(index.quantizer, batch[:40], k=10, margin=2.5)
    assert accumulator.worth_reranking(batch).mean() < 0.15


def test_search_skips_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid_rows = [
        (4, [1, 0]),
        (3, [1, 0]),
        (2, [1, 0]),
        (1, [-2, 3e38]),
        (1, [-2, 3e38]),
    ]
    invalid_vectors = [
        None,
        [],
        [0, -0.0],
        [1, None],
        [math.nan, 1],
        [1, -math.inf],
        [9, 9, 9],
    ]
    df = make_vectors_df(
        spark, [*valid_rows, *enumerate(invalid_vectors, start=10), (None, [5, 5])]
    )
    actual = sorted(OneBitIndex.build(df).search(df, k=20).collect())
    assert {row.query_id for row in actual} == {1, 2, 3, 4}
    assert [row[2:] for row in actual if row.query_id == 1] == [
        (2, -2),
        (3, -2),
        (4, -2),
    ]
    assert [row.vec_id for row in actual if row.query_id == 3] == [2, 4, 1, 1]


def test_search_handles_heavily_duplicated_vector(spark, vectors):
    rows = [(i, vectors[i if i % 3 else 0].tolist()) for i in reversed(range(900))]
    df = make_vectors_df(spark, rows)
    actual = OneBitIndex.build(df).search(df.filter("vec_id = 6"), k=4).collect()
    assert [row.vec_id for row in sorted(actual)] == [0, 3, 9, 12]


def test_empty_input_returns_no_neighbours(spark):
    empty_df = make_vectors_df(spark, [])
    assert OneBitIndex.build(empty_df).search(empty_df, k=3).collect() == []
