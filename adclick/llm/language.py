"""Language identification using kernel ridge regression with a blended-spectrum string kernel.

The kernel counts the character n-grams, up to a maximum length, that two passages share. It is
normalised so that self-similarity is 1 (Ionescu and Popescu's presence bits kernel). N-grams are
compared by hash bucket. The regression is restricted to the span of a small set of landmark
passages (the Nyström method), with a one-vs-rest output for each language.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from adclick.llm.arrays import code_points, ngram_hashes
from adclick.llm.sampling import LabelledSample, Shard
from adclick.llm.tasks import apply_text_udf

UNDETERMINED = "und"

_PASSAGES_PER_BATCH = 64
_MAX_EXCERPT_WORDS = 12


@dataclass(frozen=True)
class SpectrumKernel:
    """Presence kernel on n-grams of up to `longest` characters, in passages up to `passage_chars`.

    Texts are compared passage by passage because a long text contains nearly every common n-gram
    of any language it quotes.
    """

    longest: int = 4
    bucket_bits: int = 15
    passage_chars: int = 2000

    def passages(self, text: str) -> list[str]:
        """Split a text into evenly sized passages, dropping those with no letters."""
        n_chunks = max(math.ceil(len(text) / self.passage_chars), 1)
        boundaries = (len(text) * i // n_chunks for i in range(n_chunks + 1))
        chunks = (text[start:stop] for start, stop in pairwise(boundaries))
        return [chunk for chunk in chunks if any(map(str.isalpha, chunk))]

    def presence(self, passages: list[str]) -> np.ndarray:
        """Return one L2-normalised presence vector per passage. Dot products give the kernel."""
        features = np.zeros((len(passages), 2**self.bucket_bits), dtype=bool)
        for row, passage in zip(features, passages, strict=True):
            chars = code_points(f" {passage.lower().replace('\n', ' ')} ")
            buckets = (
                np.concatenate(ngram_hashes(chars, self.longest))
                >> 32 - self.bucket_bits
            )
            row[buckets.astype(np.intp)] = True
        nonzero_counts = np.array(
            [np.count_nonzero(row) for row in features], dtype=np.float32
        )
        return features * nonzero_counts[:, None] ** -0.5

    def products(self, passages: list[str], matrix: np.ndarray) -> np.ndarray:
        """Multiply the passages' presence vectors by `matrix`, in batches."""
        products = np.empty((len(passages), matrix.shape[1]))
        for start in range(0, len(passages), _PASSAGES_PER_BATCH):
            batch = slice(start, start + _PASSAGES_PER_BATCH)
            products[batch] = self.presence(passages[batch]) @ matrix
        return products


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier whose weights are landmark features times per-language coefficients.

    Precomputing this product makes the cost of scoring independent of the number of landmarks.
    """

    kernel: SpectrumKernel
    languages: list[str]
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        max_rows: int = 6_000,
        n_landmarks: int = 256,
        reg_param: float = 0.1,
        kernel: SpectrumKernel | None = None,
        seed: int = 42,
    ) -> "LanguageModel":
        """Train on the full text and lang label of a sample of at most `max_rows` documents.

        Rows with no id, no lang or no letters are ignored, and duplicates count once. Tasks
        aggregate the normal equations, so the driver only solves a landmarks-by-landmarks system.
        """
        kernel = kernel or SpectrumKernel()
        labels = docs.select("doc_id", col("lang").cast("string").alias("label"))
        sample = LabelledSample.draw(docs, labels, max_rows, seed)
        landmarks_by_language = _choose_landmarks(sample, kernel, n_landmarks, seed)
        languages = list(landmarks_by_language)
        passages = [
            passage for group in landmarks_by_language.values() for passage in group
        ]
        landmarks = kernel.presence(passages)
        if not languages:
            return cls(kernel, [], landmarks.T)

        def build_normal_equations(shard: Shard) -> tuple[np.ndarray, np.ndarray]:
            examples = list(_generate_examples(shard, kernel))
            gram = kernel.products(
                [text for text, _ in examples], kernel.presence(passages).T
            )
            targets = np.eye(len(languages))[
                [languages.index(label) for _, label in examples]
            ]
            return gram.T @ gram, gram.T @ targets

        lhs, rhs = map(
            sum, zip(*sample.map_shards(build_normal_equations, seed), strict=True)
        )
        coefficients = np.linalg.lstsq(
            lhs + reg_param * landmarks @ landmarks.T, rhs, 1e-9
        )[0]
        return cls(kernel, languages, landmarks.T @ coefficients.astype(np.float32))

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add lang_pred and score (0 to 1) columns, based only on each row's full text.

        Passages are weighted by length, and ties are broken by language name. Returns `und` and 0
        for texts that are null or have no letters, and for all rows if the model has no languages.
        """
        pred = apply_text_udf(
            docs.sparkSession, self.classify, "STRUCT<lang: STRING, score: DOUBLE>"
        )
        return docs.withColumns({"lang_pred": pred["lang"], "score": pred["score"]})

    def classify(self, texts: list[str]) -> list[tuple[str, float]]:
        """Return each text's predicted language and its fraction of the total positive output."""
        chunks_by_text = [
            self.kernel.passages(text) if self.languages else [] for text in texts
        ]
        passages = [passage for chunks in chunks_by_text for passage in chunks]
        rows = np.repeat(
            np.arange(len(texts)), [len(chunks) for chunks in chunks_by_text]
        )
        lengths = np.array([len(passage) for passage in passages])

        outputs = np.zeros((len(texts), len(self.languages)))
        np.add.at(
            outputs,
            rows,
            self.kernel.products(passages, self.weights) * lengths[:, None],
        )
        scores = np.maximum(outputs, 1e-9)
        scores /= scores.sum(axis=1, keepdims=True)
        return [
            (
                (self.languages[output.argmax()], text_scores.max())
                if chunks
                else (UNDETERMINED, 0.0)
            )
            for chunks, output, text_scores in zip(
                chunks_by_text, outputs, scores, strict=True
            )
        ]


def _generate_examples(
    shard: Shard, kernel: SpectrumKernel
) -> Iterator[tuple[str, str]]:
    """Yield (passage, language) pairs, adding a random excerpt per text to model short inputs."""
    for text, language in zip(shard.texts, shard.labels, strict=True):
        words = text.split()
        start = shard.random.integers(max(len(words), 1))
        excerpt = " ".join(
            words[start : start + 1 + shard.random.integers(_MAX_EXCERPT_WORDS)]
        )
        for passage in kernel.passages(text) + kernel.passages(excerpt):
            yield passage, language


def _choose_landmarks(
    sample: LabelledSample, kernel: SpectrumKernel, n_landmarks: int, seed: int
) -> dict[str, list[str]]:
    """Sample landmarks with an equal quota per language, omitting languages with no passages."""
    quota = math.ceil(n_landmarks / max(len(sample.counts), 1))

    def sample_candidates(shard: Shard) -> dict[str, list[str]]:
        candidates = {language: [] for language in shard.labels}
        for row in shard.random.permutation(len(shard.texts)):
            passages = kernel.passages(shard.texts[row])
            selected = candidates[shard.labels[row]]
            if passages and len(selected) < quota:
                selected.append(passages[shard.random.integers(len(passages))])
        return candidates

    shard_results = sample.map_shards(sample_candidates, seed)
    merged = {
        language: [
            passage for result in shard_results for passage in result.get(language, [])
        ]
        for language in sample.counts
    }
    return {
        language: passages[:quota] for language, passages in merged.items() if passages
    }
