"""Tests for language identification: kernel values against n-gram sets, and held-out accuracy."""

import random

import numpy as np
import pytest

from adclick.llm.language import LanguageModel, SpectrumKernel
from tests.llm.corpus import SYLLABLES, make_documents_df, prose


def make_multilingual_docs(seed, n_docs):
    rng = random.Random(seed)
    languages = rng.choices(list(SYLLABLES), weights=(10, 3, 1), k=n_docs)
    return [
        (i, prose(rng, rng.randint(3, 600), lang), lang)
        for i, lang in enumerate(languages)
    ]


@pytest.fixture(scope="module")
def training_docs(spark):
    rows = make_multilingual_docs(1, 200)
    edge_cases = [
        (-1, None, "aa"),
        (-2, "123", "digits"),
        (-3, "ka ri", None),
        (None, "ka", "no id"),
    ]
    return make_documents_df(spark, rows + rows[:9] + edge_cases, ", lang STRING")


@pytest.fixture(scope="module")
def model(training_docs):
    return LanguageModel.fit(training_docs, n_landmarks=48)


def test_kernel_counts_shared_ngrams_of_every_length():
    texts = ["Banana band", "bandana", "да"]
    padded = [f" {text.lower()} " for text in texts]
    ngrams = [
        {t[i : i + n] for n in range(1, 5) for i in range(len(t) - n + 1)}
        for t in padded
    ]
    expected = [[len(a & b) / (len(a) * len(b)) ** 0.5 for a in ngrams] for b in ngrams]
    features = SpectrumKernel().presence(texts)
    assert features @ features.T == pytest.approx(np.array(expected), rel=1e-5)


def test_predicts_language_of_held_out_texts(spark, model):
    predicted = model.predict(
        make_documents_df(spark, make_multilingual_docs(2, 150), ", lang STRING")
    ).collect()
    assert model.languages == ["aa", "bb", "cc"]
    assert all(row.lang_pred == row.lang and 0.5 < row.score <= 1 for row in predicted)


def test_handles_edge_cases_and_long_texts_with_foreign_prefix(spark, model):
    rng = random.Random(3)
    mostly_bb = prose(rng, 2_000, "aa") + prose(rng, 30_000, "bb")
    texts = [None, "", "12 + ½ = ?", mostly_bb, "1 " * 5_000 + "дани", "дани", "дани"]
    docs = make_documents_df(
        spark, [(None, text, "old") for text in texts], ", score STRING"
    )
    predicted = model.predict(docs).collect()
    assert [row.lang_pred for row in predicted] == ["und"] * 3 + ["bb"] + ["cc"] * 3
    assert [row.score for row in predicted[:3]] == [0, 0, 0]


def test_model_is_independent_of_partitioning(training_docs, model):
    refitted = LanguageModel.fit(training_docs.repartition(3), n_landmarks=48)
    assert np.array_equal(refitted.weights, model.weights)


def test_predicts_undetermined_without_training_data(spark):
    empty_df = make_documents_df(spark, [], ", lang STRING")
    untrained = LanguageModel.fit(empty_df)
    assert untrained.predict(empty_df).collect() == []
    assert untrained.classify(["ka ri"]) == [("und", 0)]
