"""Tests that measure the quality of the predefined corpus jobs on the supplied tables."""

import zlib

import numpy as np
import pandas as pd
import pytest

from adclick.llm import queries, queries_sql
from tests.comparing import assert_same_table, run_sql


def read_supplied_table(supplied_dir, name):
    return pd.read_parquet(f"{supplied_dir}/{name}.parquet")


def held_out_rows(result_df, ground_truth, fold, n_folds):
    rows = result_df.toPandas()
    folds = rows.doc_id.map(lambda doc_id: zlib.crc32(str(doc_id).encode()) % n_folds)
    assert rows.doc_id.is_unique and rows.score.between(0, 1).all()
    assert rows.held_out.equals(folds == fold)
    return rows[rows.held_out].merge(ground_truth, on="doc_id")


def test_neighbour_recall(spark, supplied_dir):
    vectors = read_supplied_table(supplied_dir, "embeddings")
    ids = vectors.vec_id.to_numpy()
    matrix = np.stack(vectors.embedding).astype(float)
    scores = matrix @ matrix.T
    np.fill_diagonal(scores, -np.inf)
    query_indices = np.flatnonzero(ids % 20 == 0)
    expected = {
        (ids[i], vec_id)
        for i in query_indices
        for vec_id in ids[np.argsort(-scores[i])[:20]]
    }
    actual = (
        queries.nearest_neighbours(spark, supplied_dir)
        .select("query_id", "vec_id")
        .collect()
    )
    assert len(actual) == len(expected) and len(expected & set(actual)) >= 0.98 * len(
        expected
    )


def test_contamination_matches_exhaustive_shingle_join(spark, supplied_dir):
    expected = run_sql(queries_sql.CONTAINED_ITEMS_SQL, supplied_dir)
    assert expected.num_rows > 0
    assert_same_table(queries.benchmark_contamination(spark, supplied_dir), expected)


def test_language_accuracy(spark, supplied_dir):
    ground_truth = read_supplied_table(supplied_dir, "documents")
    rows = held_out_rows(
        queries.language_id(spark, supplied_dir), ground_truth, fold=2, n_folds=4
    )
    assert (rows.lang_pred == rows.lang).mean() >= 0.98


@pytest.mark.parametrize(
    ("job", "label", "least"),
    [
        (queries.quality_scores, "quality", 0.95),
        (queries.toxicity_scores, "toxic", 0.75),
    ],
)
def test_classifier_balanced_accuracy(spark, supplied_dir, job, label, least):
    ground_truth = read_supplied_table(supplied_dir, "labels")
    rows = held_out_rows(job(spark, supplied_dir), ground_truth, fold=0, n_folds=5)
    assert (rows.predicted == rows[label]).groupby(rows[label]).mean().mean() >= least


def test_default_mix_weights_sources_five_two_one(spark, supplied_dir):
    plan = queries.curriculum_mix(spark, supplied_dir).toPandas()
    sources = plan.groupby("source").agg(
        {"target": "max", "taken": "sum", "size": "max"}
    )
    weights = np.resize([5, 2, 1], len(sources))
    assert len(plan) == len(read_supplied_table(supplied_dir, "documents"))
    assert sources.target.to_numpy() == pytest.approx(
        plan["size"].sum() * weights / weights.sum()
    )
    assert ((sources.taken - sources.target).abs() <= sources["size"] / 2).all()
