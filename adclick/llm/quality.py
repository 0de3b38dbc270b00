"""A fastText-style quality classifier using supervised subword embeddings (Joulin et al., 2017).

Each document is represented by the mean embedding of its hashed words and character n-grams. A
linear layer and softmax map this mean to low- and high-quality probabilities. The embeddings and
output layer are trained with stochastic gradient descent (SGD). Shards of the sample train in
parallel from the same parameters, which are averaged after each round (McDonald et al., 2010).
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame

from adclick.llm.arrays import code_points, ngram_hashes, word_hashes
from adclick.llm.sampling import LabelledSample, Shard
from adclick.llm.tasks import apply_text_udf

# Features use about 50 bytes per character, so very long texts are processed in sections.
_SECTION_CHARS = 2**18
_SECTION_OF_WHOLE_WORDS = re.compile(rf"\S.{{0,{_SECTION_CHARS}}}\S*", re.DOTALL)
_SHORTEST_NGRAM = 2
_LONGEST_NGRAM = 4
# Mean pooling cannot capture repetition, so a dedicated feature is emitted for each consecutive
# duplicate word and for each word n-gram of this size that occurred earlier in the text.
_REPEAT_NGRAM_SIZE = 3
_REPETITION_HASH = np.uint32(0)
# The output layer gets a full update at every step, whereas each embedding's update is scaled by
# its relative frequency in the text.
_OUTPUT_LEARNING_RATE_SCALE = 1e-3


@dataclass(frozen=True)
class QualityModel:
    """Quality classifier with one embedding per hash bucket and a linear output layer with bias."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_rows: int = 6_000,
        bucket_bits: int = 17,
        dimension: int = 8,
        n_rounds: int = 2,
        steps_per_round: int = 3_000,
        learning_rate: float = 50.0,
        seed: int = 42,
    ) -> "QualityModel":
        """Learn from the whole texts of a sample of at most `max_rows` labelled documents.

        `labels` has doc_id and label, 1 for good and 0 for bad. Its other rows are skipped, and
        copies count once. Without any example, every text scores 0.5.
        """
        sample = LabelledSample.draw(
            docs, labels.filter("label IN (0, 1)"), max_rows, seed
        )
        model = cls(
            np.zeros((2**bucket_bits, dimension), dtype=np.float32),
            np.random.default_rng(seed).normal(0, dimension**-0.5, (dimension, 2)),
            np.zeros(2),
        )
        schedule = np.linspace(
            learning_rate, 0, n_rounds * steps_per_round, endpoint=False
        )
        for round_idx, rates in enumerate(
            np.split(schedule, n_rounds) if sample.counts else []
        ):
            shard_params = sample.map_shards(
                partial(model._descend, rates), seed + round_idx
            )
            model = cls(
                *(
                    sum(values) / len(values)
                    for values in zip(*shard_params, strict=True)
                )
            )
        return model

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a `score` column with the probability that each row's full text is high quality.

        Null text is treated as empty, and a text with no words is scored from the bias alone.
        """
        return docs.withColumn("score", self._chance(docs))

    def keep_good(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Return the rows that score at least `threshold`, preserving columns and duplicates."""
        return docs.filter(self._chance(docs) >= threshold)

    def chances(self, texts: list[str]) -> np.ndarray:
        """Return the probability that each text is high quality."""
        # The output layer is linear, so it can be applied before mean pooling instead of after.
        class_logits = (self.embeddings @ self.output).T.astype(np.float32, order="C")
        sums = np.zeros((len(texts), 2))
        counts = np.zeros((len(texts), 1))
        for row, text in enumerate(texts):
            for buckets in self.buckets(text):
                sums[row] += [
                    logits.take(buckets).sum(dtype=np.float64)
                    for logits in class_logits
                ]
                counts[row] += len(buckets)
        return _softmax(sums / np.maximum(counts, 1) + self.bias)[:, 1]

    def buckets(self, text: str) -> Iterator[np.ndarray]:
        """Yield embedding indices for each section of a text, one per feature occurrence."""
        for hashes in _feature_hashes(text):
            yield (hashes // (2**32 // len(self.embeddings))).astype(np.intp)

    def _chance(self, docs: DataFrame) -> Column:
        return apply_text_udf(docs.sparkSession, self.chances, "DOUBLE")

    def _descend(
        self, learning_rates: np.ndarray, shard: Shard
    ) -> tuple[np.ndarray, ...]:
        """Return the parameters after one single-text cross-entropy SGD step per learning rate."""
        embeddings = self.embeddings.copy()
        output = self.output.copy()
        bias = self.bias.copy()
        features = [_bag_of_features(self.buckets(text)) for text in shard.texts]
        order = np.resize(shard.random.permutation(len(features)), len(learning_rates))
        for row, lr in zip(order, learning_rates, strict=True):
            buckets, frequencies = features[row]
            vectors = embeddings.take(buckets, axis=0)
            pooled = frequencies @ vectors
            grad_logits = _softmax(pooled @ output + bias)
            grad_logits[int(shard.labels[row])] -= 1
            update = (lr * output @ grad_logits).astype(np.float32)
            embeddings[buckets] = vectors - np.outer(frequencies, update)
            output -= lr * _OUTPUT_LEARNING_RATE_SCALE * np.outer(pooled, grad_logits)
            bias -= lr * _OUTPUT_LEARNING_RATE_SCALE * grad_logits
        return embeddings, output, bias


def _feature_hashes(text: str) -> Iterator[np.ndarray]:
    """Yield a text's feature hashes in chunks. Section boundaries do not affect the features."""
    token_hashes, overlap = [], " "
    for section in _SECTION_OF_WHOLE_WORDS.finditer(text):
        words = section[0].split()
        token_hashes.append(word_hashes(map(str.encode, words)))
        pending = [token_hashes[-1]]
        normalised = f"{' '.join(words)} "
        # A single word can exceed the section size.
        for start in range(0, len(normalised), _SECTION_CHARS):
            chunk = overlap + normalised[start : start + _SECTION_CHARS]
            yield np.concatenate([*pending, *_new_ngrams(chunk, len(overlap))])
            pending, overlap = [], chunk[1 - _LONGEST_NGRAM :]
    n_repeats = _count_repeats(np.concatenate(token_hashes)) if token_hashes else 0
    for start in range(0, n_repeats, _SECTION_CHARS):
        yield np.full(min(n_repeats - start, _SECTION_CHARS), _REPETITION_HASH)


def _new_ngrams(chunk: str, n_overlap: int) -> list[np.ndarray]:
    """Return the hashes of the n-grams that end after the first `n_overlap` characters."""
    hashes_by_length = ngram_hashes(code_points(chunk), _LONGEST_NGRAM)
    lengths = range(_SHORTEST_NGRAM, _LONGEST_NGRAM + 1)
    return [hashes_by_length[n - 1][max(n_overlap - n + 1, 0) :] for n in lengths]


def _count_repeats(token_hashes: np.ndarray) -> int:
    ngrams = np.sort(ngram_hashes(token_hashes, _REPEAT_NGRAM_SIZE)[-1])
    return sum(
        np.count_nonzero(hashes[1:] == hashes[:-1]) for hashes in (token_hashes, ngrams)
    )


def _bag_of_features(sections: Iterator[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's distinct hash buckets and their relative frequencies."""
    buckets = np.empty(0, dtype=np.intp)
    counts = np.empty(0)
    for section in sections:
        section_buckets, section_counts = np.unique(section, return_counts=True)
        buckets, inverse = np.unique(
            np.append(buckets, section_buckets), return_inverse=True
        )
        counts = np.bincount(inverse, np.append(counts, section_counts))
    return buckets.astype(np.int32), (counts / max(counts.sum(), 1)).astype(np.float32)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
