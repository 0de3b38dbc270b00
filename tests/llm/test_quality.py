"""Tests for the quality classifier: gradient check and held-out accuracy on synthetic junk text."""

import random
from dataclasses import replace

import numpy as np
import pytest

from adclick.llm.arrays import code_points, ngram_hashes, word_hashes
from adclick.llm.quality import QualityModel
from adclick.llm.sampling import Shard
from tests.llm.corpus import make_documents_df, junk, labels, prose


def make_docs_with_junk(seed, n_docs):
    """Generate (doc_id, text) rows in which every fourth document is junk."""
    rng = random.Random(seed)
    return [
        (i, (prose if i % 4 else junk)(rng, rng.randint(20, 90))) for i in range(n_docs)
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = make_docs_with_junk(1, 1_200)
    label_rows = [(i, int(i % 4 > 0)) for i, _ in rows] + [
        (1, 1),
        (-1, 0),
        (-2, None),
        (None, 1),
    ]
    return QualityModel.fit(
        make_documents_df(spark, [*rows, (-1, None), (-2, "")]),
        labels(spark, label_rows),
    )


def test_gradient_step_matches_finite_differences():
    rng, text = np.random.default_rng(1), "ka ka rito"
    initial = QualityModel(
        rng.normal(size=(8, 3)), rng.normal(size=(3, 2)), np.zeros(2)
    )
    updated_embeddings, _, _ = initial._descend(np.ones(1), Shard([text], [1], rng))

    def loss(delta):
        return -np.log(
            replace(initial, embeddings=initial.embeddings + delta).chances([text])[0]
        )

    gradient = [
        (loss(delta) - loss(-delta)) / 0.02
        for delta in 0.01 * np.eye(24).reshape(24, 8, 3)
    ]
    assert (initial.embeddings - updated_embeddings).ravel() == pytest.approx(
        gradient, abs=1e-4
    )


def test_filter_drops_held_out_junk_and_keeps_prose(spark, model):
    docs = make_documents_df(spark, make_docs_with_junk(2, 200))
    filtered_df = model.keep_good(docs, threshold=0.5)
    assert filtered_df.columns == docs.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == [
        i for i in range(200) if i % 4
    ]


def test_scores_empty_texts_and_long_texts_with_clean_prefix(spark, model):
    rng = random.Random(3)
    long_prose = prose(rng, 20_000)
    long_junk = prose(rng, 500) + " ka$$$" * 20_000
    rows = [
        (None, text, "old")
        for text in (None, "", " \n", long_prose, long_junk, long_junk)
    ]
    scores = [
        row.score
        for row in model.score(
            make_documents_df(spark, rows, ", score STRING")
        ).collect()
    ]
    assert 0 < scores[0] == scores[1] == scores[2] < 1
    assert scores[3] > 0.5 > scores[4] == scores[5] >= 0


@pytest.mark.parametrize(
    "filler", ["", "x", "\u2003\n"], ids=["prose", "long word", "long gap"]
)
def test_chunked_features_match_full_text_features(filler):
    # Synthetic data: a passage that repeats more than one chunk later.
    passage = prose(random.Random(4), 50_000)
    text = f"{passage} {filler * 600_000} {passage}"
    unigrams = word_hashes(map(str.encode, text.split()))
    char_ngrams = ngram_hashes(code_points(f" {' '.join(text.split())} "), 4)[1:]
    trigrams = ngram_hashes(unigrams, 3)[-1]
    n_repeats = (
        len(trigrams)
        - len(set(trigrams))
        + np.count_nonzero(unigrams[1:] == unigrams[:-1])
    )
    expected = (
        np.concatenate([unigrams, *char_ngrams, np.zeros(n_repeats, np.uint32)]) >> 15
    )
    untrained = QualityModel(np.zeros((2**17, 1)), np.zeros((1, 2)), np.zeros(2))
    assert np.array_equal(
        np.sort(np.concatenate([*untrained.buckets(text)])), np.sort(expected)
    )


def test_scores_one_half_without_training_data(spark):
    untrained = QualityModel.fit(make_documents_df(spark, []), labels(spark, []))
    assert untrained.score(make_documents_df(spark, [])).collect() == []
    assert untrained.chances(["ka ri", ""]).tolist() == [0.5, 0.5]
