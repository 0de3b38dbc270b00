"""Tests for vocabularies and feature vectors, using MLlib stages as the reference."""

import random

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.linalg import Vectors
from pyspark.sql.functions import array

from adclick.functions.vectors import one_hot_vector
from adclick.operators.encoding import Vocabulary
from tests.tables import make_typed_df


def test_vectors_match_mllib(spark):
    rng = random.Random(3)
    columns = ["user_id", "gender", "ad_id"]
    rows = [
        tuple(str(rng.randrange(cardinality)) for cardinality in (40, 2, 12))
        for _ in range(150)
    ]
    df = make_typed_df(spark, " ".join(columns), rows)
    index_cols, onehot_cols = (
        [f"{name}_{suffix}" for name in columns] for suffix in ("index", "block")
    )
    stages = [
        StringIndexer(inputCols=columns, outputCols=index_cols),
        OneHotEncoder(inputCols=index_cols, outputCols=onehot_cols),
        VectorAssembler(inputCols=onehot_cols, outputCol="expected"),
    ]
    expected_df = Pipeline(stages=stages).fit(df).transform(df)

    vocabulary = Vocabulary.fit(df, columns)
    encoded_rows = vocabulary.with_block_vectors(
        vocabulary.with_features(expected_df)
    ).collect()
    assert len(encoded_rows) == len(rows)
    assert all(row.features == row.expected for row in encoded_rows)
    assert all(row.ad_id_onehot == row.ad_id_block for row in encoded_rows)


def test_reloaded_vocabulary_encodes_null_unseen_and_last_categories_as_zeros(
    spark, tmp_path
):
    columns = "user_id gender title_id ad_id"
    train_rows = [("a", "1", None, "x"), ("a", "1", None, "y"), ("b", None, None, "z")]
    Vocabulary.fit(make_typed_df(spark, columns, train_rows), columns.split()).save(
        f"{tmp_path}/saved"
    )
    vocabulary = Vocabulary.load(spark, f"{tmp_path}/saved")
    assert [len(block) for block in vocabulary.blocks.values()] == [1, 0, 0, 2]

    expected = {
        ("a", "1", "t", "y"): [0, 2],
        ("b", None, None, "z"): [],
        ("x", "2", "t", "x"): [1],
    }
    encoded_rows = vocabulary.with_features(
        make_typed_df(spark, columns, list(expected))
    ).collect()
    assert {row[:4]: list(row.features.indices) for row in encoded_rows} == expected
    assert {row.features.size for row in encoded_rows} == {3}


def test_describe_features_matches_for_dense_and_sparse_vectors(spark):
    vectors = [(Vectors.dense(0, 1, 0, 0, 0),), (Vectors.sparse(5, {1: 1.0, 4: 0.0}),)]
    vocabulary = Vocabulary(spark.range(0), {"user_id": range(3), "ad_id": range(3, 5)})
    summary_df = vocabulary.describe_features(
        spark.createDataFrame(vectors, ["features"])
    )
    assert summary_df.collect() == [(5, 1, None)] * 2


def test_one_hot_vector_rejects_size_above_limit(spark):
    with pytest.raises(ValueError, match="cannot hold"):
        one_hot_vector(array(), 2**31)
