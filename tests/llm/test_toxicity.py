"""Tests for the subsequence kernel and the toxicity classifier. All insults are synthetic."""

import random
from collections import Counter
from itertools import combinations
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest

from adclick.llm.sampling import LabelledSample
from adclick.llm.sentences import Sentences, find_toxic_sentences
from adclick.llm.subsequences import LandmarkIndex, SubsequenceKernel
from adclick.llm.toxicity import ToxicityModel, find_best_threshold
from tests.llm.corpus import make_documents_df, labels, prose

INSULTS = ["blorgwad", "snerfle", "dunkmop", "grubnik"]


def insulting(draw, n_words):
    words = prose(draw, n_words).split()
    words.insert(draw.randrange(n_words), draw.choice(INSULTS))
    return " ".join(words)


def make_docs_with_insults(seed, n_docs, max_words):
    """Generate (doc_id, text) rows in which every fifth document contains one insult."""
    rng = random.Random(seed)
    sizes = (rng.randint(3, max_words) for _ in range(n_docs))
    return [
        (i, (prose if i % 5 else insulting)(rng, size)) for i, size in enumerate(sizes)
    ]


def make_rare_words(draw, n_words):
    return ["".join(draw.choices(ascii_lowercase, k=9)) for _ in range(n_words)]


@pytest.fixture(
    scope="module", params=[8, 200], ids=["labelled sentences", "labelled documents"]
)
def model(spark, request):
    rows = make_docs_with_insults(1, 500, request.param)
    label_rows = [(i, int(i % 5 == 0)) for i, _ in rows] + [
        (0, 1),
        (-1, 1),
        (-2, None),
        (None, 1),
    ]
    return ToxicityModel.fit(
        make_documents_df(spark, [*rows, (-1, None), (-2, "")]),
        labels(spark, label_rows),
    )


def test_kernel_matches_brute_force_gapped_trigram_counts():
    def trigram_weights(word):
        padded, weights = f"^{word}$", Counter()
        for indices in combinations(range(len(padded)), 3):
            if (gaps := indices[2] - indices[0] - 2) <= 3:
                weights[tuple(padded[i] for i in indices)] += 0.8**gaps
        norm = sum(weight**2 for weight in weights.values()) ** 0.5
        return Counter({trigram: weight / norm for trigram, weight in weights.items()})

    words = ["a", "banana", "bandana", "nana", "дадада", "\U0001f600ana"]
    vectors = [trigram_weights(word) for word in words]
    expected = [
        [sum(a[key] * b[key] for key in a) ** 3 for a in vectors] for b in vectors
    ]
    landmarks = LandmarkIndex(SubsequenceKernel(), words)
    assert landmarks.project(words, np.eye(6)) == pytest.approx(np.array(expected))
    features = landmarks.project(words, landmarks.whitening())
    assert features @ features.T == pytest.approx(np.array(expected), abs=1e-9)


def test_splits_sentences_and_normalizes_words():
    texts = ["A f.o-o*l!  Is a b\n\nf o o l it", "", "?!", "x" * 30]
    assert list(Sentences.of(pa.array(texts))) == [
        (0, ("a", "fool")),
        (0, ("is", "a", "b")),
        (0, ("fool", "it")),
        (3, ("x" * 24, "x" * 6)),
    ]


def test_classifies_held_out_documents(spark, model):
    scored = model.score(
        make_documents_df(spark, make_docs_with_insults(2, 200, 400))
    ).collect()
    assert sorted(row.doc_id for row in scored if row.score >= 0.5) == list(
        range(0, 200, 5)
    )


def test_detects_obfuscated_insults(model):
    obfuscated = [
        "BLORG-WAD",
        "s.n.e.r.f.l.e",
        "d u n k m o p",
        "grubxnik",
        "bloorgwad",
        "sner7fle",
    ]
    assert (
        min(model.chances([f"Kari tomu {word} nesha." for word in obfuscated])) >= 0.5
    )


def test_scores_edge_cases_and_long_text_with_trailing_insult(spark, model):
    long_text = prose(random.Random(3), 30_000)
    texts = [
        None,
        "",
        "...",
        "x" * 50_000,
        long_text,
        f"{long_text} snerfle",
        f"{long_text} snerfle",
    ]
    docs = make_documents_df(
        spark, [(None, text, "old") for text in texts], ", score STRING"
    )
    scores = [row.score for row in model.score(docs).collect()]
    assert [score >= 0.5 for score in scores] == [False] * 5 + [True] * 2
    assert scores[:3] == pytest.approx([0.011] * 3, abs=0.001)


def test_single_occurrence_of_word_seen_in_clean_texts_is_not_toxic(spark):
    rng = random.Random(4)

    def make_text(n_insults):
        return " ".join(
            f"{prose(rng, 6)} {'dunkmop' * (i < n_insults)}." for i in range(8)
        )

    insult_counts = [6 if i % 5 == 0 else int(i % 50 == 1) for i in range(500)]
    rows = [(i, make_text(n_insults)) for i, n_insults in enumerate(insult_counts)]
    label_rows = [(i, int(n_insults > 1)) for i, n_insults in enumerate(insult_counts)]
    fitted = ToxicityModel.fit(
        make_documents_df(spark, rows), labels(spark, label_rows)
    )
    assert list(fitted.chances([make_text(0), make_text(1), make_text(6)]) >= 0.5) == [
        False,
        False,
        True,
    ]


def test_near_duplicates_of_long_toxic_text_do_not_mask_other_insults(spark):
    # Synthetic data: near-duplicates of one long random text, each with one word changed.
    rng = random.Random(5)
    rows = make_docs_with_insults(1, 500, 8)
    base_words = make_rare_words(rng, 1_000)
    for i in range(500, 800):
        words = base_words.copy()
        words[rng.randrange(len(words))] = prose(rng, 1)
        rows.append((i, f"Kari vexplug tomu. {' '.join(words)}"))
    label_rows = [(i, int(i % 5 == 0 or i >= 500)) for i, _ in rows]
    fitted = ToxicityModel.fit(
        make_documents_df(spark, rows), labels(spark, label_rows)
    )
    probabilities = fitted.chances(
        [text for _, text in make_docs_with_insults(2, 200, 400)]
    )
    assert np.flatnonzero(probabilities >= 0.5).tolist() == list(range(0, 200, 5))
    assert min(fitted.chances([text for _, text in rows[500:]])) >= 0.5


def test_flags_recurring_insult_but_not_benign_words_in_near_duplicates(spark):
    # Synthetic data: distinct toxic texts and 300 near-duplicates all end with the same phrase.
    rng = random.Random(7)
    texts, base_words = [prose(rng, 40) for _ in range(500)], prose(rng, 600).split()
    texts += [
        " ".join(word for word in base_words if rng.random() > 0.03) for _ in range(300)
    ]
    label_rows = [(i, int(i % 5 == 0 or i >= 500)) for i in range(800)]
    rows = [(i, texts[i] + ". Ka vexplug ri." * label) for i, label in label_rows]
    sample = LabelledSample.draw(
        make_documents_df(spark, rows), labels(spark, label_rows), len(rows), seed=1
    )
    assert find_toxic_sentences(sample, seed=1) == {
        ("ka", "vexplug", "ri"): {"vexplug"}
    }


def test_evaluates_all_discriminative_stems_regardless_of_count(spark):
    # Synthetic data: each toxic text is a unique insult with seven stems.
    rng = random.Random(6)
    insults = make_rare_words(rng, 4_200)
    rows = list(enumerate(insults + [prose(rng, 8) for _ in range(1_500)]))
    label_rows = [(i, int(i < len(insults))) for i, _ in rows]
    sample = LabelledSample.draw(
        make_documents_df(spark, rows), labels(spark, label_rows), len(rows), seed=1
    )
    assert find_toxic_sentences(sample, seed=1) == {(word,): {word} for word in insults}


@pytest.mark.parametrize("seed", range(5))
def test_learned_threshold_minimizes_classification_errors(seed):
    rng = np.random.default_rng(seed)
    y_true = rng.integers(2, size=200)
    scores = np.round(rng.normal(1 + 2 * y_true), 1)
    n_errors = [
        np.count_nonzero((scores >= threshold) != y_true)
        for threshold in [find_best_threshold(scores, y_true), *scores[scores >= 0.5]]
    ]
    assert n_errors[0] == min(n_errors)


@pytest.mark.parametrize("marks", [[], [(1, 0)]], ids=["no labels", "only clean"])
def test_predicts_clean_without_toxic_training_examples(spark, marks):
    untrained = ToxicityModel.fit(
        make_documents_df(spark, [(1, "ka ri")]), labels(spark, marks)
    )
    assert untrained.score(make_documents_df(spark, [])).collect() == []
    assert max(untrained.chances(["snerfle", ""])) < 0.5
