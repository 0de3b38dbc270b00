"""Toxicity classification using a support vector machine (SVM) with a subsequence string kernel.

The kernel of two sentences sums the subsequence kernel over all pairs of their distinct words, so
a toxic word has the same weight regardless of sentence length. A Nystroem approximation reduces it
to a few hundred features, using the detected toxic words and the most similar clean words as
landmarks. The SVM is trained on labelled sentences with rounds of hard negative mining. A text of
any length scores at least as high as its most toxic sentence. The decision threshold is learned
from the labelled texts, since some toxic words also have harmless uses.
"""

from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from functools import partial
from string import ascii_lowercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from adclick.llm.arrays import logistic
from adclick.llm.memo import ArrowStringCache
from adclick.llm.sampling import LabelledSample, Shard
from adclick.llm.sentences import (
    Sentence,
    Sentences,
    get_sentences_by_label,
    find_toxic_sentences,
)
from adclick.llm.subsequences import LandmarkIndex, SubsequenceKernel
from adclick.llm.tasks import apply_text_udf

# Margin of a sentence with no similarity to any landmark. Fixed so unknown text defaults to clean.
_BIAS = -1.0
# Texts contain many sentences, so the threshold is at least half the SVM's positive margin.
_MIN_THRESHOLD = 0.5
_LOG_ODDS_PER_MARGIN = 3.0
_TEXT_BYTES_PER_BATCH = 6 * 2**20
_SENTENCES_PER_BATCH = 1_000
_MAX_NEWTON_STEPS = 50


class ToxicityModel:
    """A toxicity classifier defined by landmark words, their weights and a decision threshold."""

    def __init__(
        self,
        landmarks: LandmarkIndex | None,
        weights: np.ndarray,
        cutoff: float = _MIN_THRESHOLD,
    ):
        self.landmarks = landmarks
        self.weights = weights
        self.cutoff = cutoff
        self._memo = ArrowStringCache(self._word_margins)

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_rows: int = 6_000,
        max_sentences: int = 3_000,
        n_landmarks: int = 640,
        n_rounds: int = 2,
        cost: float = 15.0,
        kernel: SubsequenceKernel | None = None,
        seed: int = 42,
    ) -> "ToxicityModel":
        """Learn from a sample of at most `max_rows` labelled sentences or longer texts.

        `labels` has doc_id and label, 1 for toxic and 0 for clean. Its other rows are skipped, and
        copies count once. The machine sees up to `max_sentences` toxic sentences, each once more
        with characters inserted, and per round as many clean ones. Without a word that sets the
        toxic texts apart, every text is clean. Where clean texts use such words too, the learned
        `cutoff` rises, and one disguised insult alone may stay below it. Lower it to be stricter.
        """
        kernel = kernel or SubsequenceKernel()
        rng = np.random.default_rng(seed)
        sample = LabelledSample.draw(
            docs, labels.filter("label IN (0, 1)"), max_rows, seed
        )
        toxic_words_by_sentence = find_toxic_sentences(sample, seed)
        if not toxic_words_by_sentence:
            return cls(None, np.zeros(0))
        counts = Counter(
            word for words in toxic_words_by_sentence.values() for word in sorted(words)
        )
        toxic_words = [word for word, _ in counts.most_common(n_landmarks // 2)]
        toxic = _augment_with_obfuscations(toxic_words_by_sentence, max_sentences, rng)

        model = cls(LandmarkIndex(kernel, toxic_words), np.ones(len(toxic_words)))
        clean, words = [], toxic_words
        for _ in range(n_rounds):
            mine_negatives = partial(
                model._hardest_clean, max_sentences // sample.n_shards
            )
            negatives = [
                sentence
                for batch in sample.map_shards(mine_negatives, seed)
                for sentence in batch
            ]
            clean = list(dict.fromkeys(clean + negatives))
            words = words + model._lookalikes(
                negatives, set(words), n_landmarks // 2 // n_rounds
            )
            model = cls.from_sentences(LandmarkIndex(kernel, words), toxic, clean, cost)

        scored_shards = sample.map_shards(
            lambda shard: (model.evidence(shard.texts), shard.labels), seed
        )
        return cls(
            model.landmarks,
            model.weights,
            find_best_threshold(*np.hstack(scored_shards)),
        )

    @classmethod
    def from_sentences(
        cls,
        landmarks: LandmarkIndex,
        toxic: list[Sentence],
        clean: list[Sentence],
        cost: float,
    ) -> "ToxicityModel":
        """Train the machine on labelled sentences. `cost` weighs errors against the margin."""
        whitening = landmarks.whitening().astype(np.float32)
        sentences = toxic + clean
        features = np.empty((len(sentences), whitening.shape[1]), dtype=np.float32)
        for start in range(0, len(sentences), _SENTENCES_PER_BATCH):
            batch = sentences[start : start + _SENTENCES_PER_BATCH]
            words = sorted({word for sentence in batch for word in sentence})
            vectors = dict(zip(words, landmarks.project(words, whitening), strict=True))
            for row, sentence in enumerate(batch, start):
                features[row] = sum(vectors[word] for word in dict.fromkeys(sentence))
        targets = np.repeat(np.float32([1, -1]), [len(toxic), len(clean)])
        return cls(
            landmarks,
            (whitening @ _fit_linear_svm(features, targets, cost)).astype(float),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a `score` column based only on each row's full text. Scores of 0.5 or more are toxic.

        Null text is treated as empty, and text with no words scores at most about 0.01.
        """
        probability = apply_text_udf(
            docs.sparkSession, self.chances, "DOUBLE", _TEXT_BYTES_PER_BATCH
        )
        return docs.withColumn("score", probability)

    def chances(self, texts: list[str]) -> np.ndarray:
        """Map each text's raw score to the range 0 to 1, with the cutoff mapped to 0.5."""
        return logistic(_LOG_ODDS_PER_MARGIN * (self.evidence(texts) - self.cutoff))

    def evidence(self, texts: list[str]) -> np.ndarray:
        """Return each text's raw score: the sum of positive sentence margins, else the maximum."""
        sentences = Sentences.of(pa.array(texts, pa.string()))
        margins = self.margins(sentences)
        max_margins = np.full(len(texts), _BIAS)
        np.maximum.at(max_margins, sentences.text_of_sentence, margins)
        positive_sums = np.bincount(
            sentences.text_of_sentence, np.maximum(margins, 0), len(texts)
        )
        return positive_sums + np.minimum(max_margins, 0)

    def margins(self, sentences: Sentences) -> np.ndarray:
        """Return the SVM decision value for each sentence. Positive values indicate toxicity."""
        word_indices, word_margins = self._memo.look_up(sentences.words)
        packed_keys = np.sort(sentences.sentence_of_word << 32 | word_indices)
        distinct = packed_keys[np.diff(packed_keys, prepend=-1) > 0]
        return _BIAS + np.bincount(
            distinct >> 32, word_margins.to_numpy()[distinct & 2**32 - 1]
        )

    def _word_margins(self, words: pa.Array) -> pa.Array:
        if self.landmarks is None:
            return pa.array(np.zeros(len(words)))
        return pa.array(self.landmarks.project(words.to_pylist(), self.weights))

    def _hardest_clean(self, n_sentences: int, shard: Shard) -> list[Sentence]:
        """Return hard negatives: the highest-margin clean sentences, one per top-scoring word."""
        sentences = get_sentences_by_label(shard, 0)
        candidates = [words for _, words in sentences]
        word_indices, word_margins = self._memo.look_up(sentences.words)
        order = np.lexsort(
            (-word_margins.to_numpy()[word_indices], sentences.sentence_of_word)
        )
        top_word_indices = word_indices[
            order[sentences.sentence_of_word.searchsorted(range(len(candidates)))]
        ]
        hard_negatives = {}
        for row in np.argsort(-self.margins(sentences), kind="stable"):
            hard_negatives.setdefault(top_word_indices[row], candidates[row])
        return list(hard_negatives.values())[:n_sentences]

    def _lookalikes(
        self, clean: Sequence[Sentence], exclude: Collection[str], n: int
    ) -> list[str]:
        """Return the `n` highest-scoring words in clean sentences that are not in `exclude`."""
        words = sorted(
            {word for sentence in clean for word in sentence if word not in exclude}
        )
        order = np.argsort(-self.landmarks.project(words, self.weights), kind="stable")
        return [words[index] for index in order[:n]]


def find_best_threshold(scores: np.ndarray, labels: np.ndarray) -> float:
    """Return the lowest threshold that minimises classification errors.

    Candidates are `_MIN_THRESHOLD` and any higher midpoints between adjacent distinct scores.
    """
    unique_scores = np.unique(scores)
    midpoints = (unique_scores[:-1] + unique_scores[1:]) / 2
    thresholds = np.append(_MIN_THRESHOLD, midpoints[midpoints > _MIN_THRESHOLD])
    clean, toxic = (np.sort(scores[labels == label]) for label in (0, 1))
    n_errors = (
        toxic.searchsorted(thresholds) + len(clean) - clean.searchsorted(thresholds)
    )
    return float(thresholds[n_errors.argmin()])


def _augment_with_obfuscations(
    toxic_words_by_sentence: Mapping[Sentence, Collection[str]],
    n_sentences: int,
    rng: np.random.Generator,
) -> list[Sentence]:
    """Sample toxic sentences, each followed by a copy with a character inserted per toxic word."""

    def obfuscate(word: str) -> str:
        position = rng.integers(1, max(len(word), 2))
        choices = ascii_lowercase + digits + word[position - 1] * 12
        return word[:position] + choices[rng.integers(len(choices))] + word[position:]

    sentences = list(toxic_words_by_sentence)
    augmented = []
    for row in rng.permutation(len(sentences))[:n_sentences]:
        sentence, toxic_words = sentences[row], toxic_words_by_sentence[sentences[row]]
        augmented += [
            sentence,
            tuple(obfuscate(w) if w in toxic_words else w for w in sentence),
        ]
    return augmented


def _fit_linear_svm(
    features: np.ndarray, targets: np.ndarray, cost: float
) -> np.ndarray:
    """Return the weights that minimise |w|^2 plus `cost` times the sum of squared hinge losses.

    Uses Newton's method in the primal (Keerthi and DeCoste, 2005). Each iteration solves a ridge
    regression on the examples within the margin, then halves the step until the objective falls.
    """

    def compute_slack(weights: np.ndarray) -> np.ndarray:
        return 1 - targets * (features @ weights + _BIAS)

    def objective(weights: np.ndarray) -> float:
        return (
            weights @ weights
            + cost * np.square(np.maximum(compute_slack(weights), 0)).sum()
        )

    weights = np.zeros(features.shape[1], dtype=np.float32)
    for _ in range(_MAX_NEWTON_STEPS):
        is_support = compute_slack(weights) >= 0
        support_vectors = features[is_support]
        hessian = support_vectors.T @ support_vectors + np.eye(len(weights)) / cost
        solution = np.linalg.solve(
            hessian, support_vectors.T @ (targets[is_support] - _BIAS)
        )
        step = solution.astype(np.float32) - weights
        prev_loss = objective(weights)
        while (new_loss := objective(weights + step)) > prev_loss:
            step /= 2
        weights += step
        if prev_loss - new_loss <= 1e-4 * prev_loss:
            break
    return weights
