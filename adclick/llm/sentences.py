"""Split texts into normalised sentences and infer sentence labels from text-level labels.

A text is toxic if any of its sentences is, so its label does not say which. A sentence is treated
as toxic if it contains a cue: a word stem that occurs almost exclusively in toxic texts.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, log, when

from adclick.llm.near_copies import NearCopies
from adclick.llm.sampling import LabelledSample, Shard
from adclick.llm.tasks import Batches, map_batches, text_slices
from adclick.sources.scratch import materialize

Sentence = tuple[str, ...]

_MAX_WORD_CHARS = 24
_MAX_SENTENCE_WORDS = 24
_MIN_SPELLED_OUT = 3

_STEM_LENGTHS = range(3, 9)
_MIN_TOXIC_SHARE = 0.8
# About 1 in 100,000 stems reaches this log-likelihood ratio by chance.
_STRONG_EVIDENCE_THRESHOLD = 11.5


@dataclass(frozen=True)
class Sentences:
    """Tokenized texts: the words in order, with word-to-sentence and sentence-to-text indices."""

    words: pa.Array
    sentence_of_word: np.ndarray
    text_of_sentence: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Sentences":
        """Lowercase texts and split them into sentences at newlines and after `.`, `!` and `?`.

        Symbols within a word are dropped and spelled-out letters are joined, so both `f.o.o.l` and
        `f o o l` become `fool`. Words and sentences over the length limits are split.
        """
        by_text = pc.split_pattern_regex(pc.utf8_lower(texts), r"[.!?]\s|\n")
        cleaned = pc.replace_substring_regex(
            by_text.flatten(), r"[^\pL\pM\pN\pZ\s]+", ""
        )
        cleaned = pc.replace_substring_regex(
            cleaned, rf"\S{{{_MAX_WORD_CHARS}}}", r"\0 "
        )
        by_sentence = pc.utf8_split_whitespace(cleaned)
        lengths = pc.utf8_length(by_sentence.flatten()).to_numpy()
        words = by_sentence.flatten().filter(lengths > 0)
        parents = pc.list_parent_indices(by_sentence).to_numpy()[lengths > 0]

        word_counts = np.bincount(parents, minlength=len(by_sentence))
        positions = (
            np.arange(len(parents)) - (np.cumsum(word_counts) - word_counts)[parents]
        )
        is_sentence_start = positions % _MAX_SENTENCE_WORDS == 0
        starts = np.flatnonzero(
            ~_continues_spelling(lengths[lengths > 0] == 1, is_sentence_start)
        )
        runs = pa.ListArray.from_arrays(np.append(starts, len(words)), words)
        return cls(
            pc.binary_join(runs, pa.scalar("", words.type)),
            np.cumsum(is_sentence_start)[starts] - 1,
            pc.list_parent_indices(by_text).to_numpy()[parents[is_sentence_start]],
        )

    def __iter__(self) -> Iterator[tuple[int, Sentence]]:
        """Yield (text index, sentence) pairs."""
        words, start = self.words.to_pylist(), 0
        word_counts = np.bincount(self.sentence_of_word).tolist()
        for text_idx, n_words in zip(
            self.text_of_sentence.tolist(), word_counts, strict=True
        ):
            yield text_idx, tuple(words[start : start + n_words])
            start += n_words

    def distinct_words(self) -> tuple[np.ndarray, pa.Array]:
        """Return the distinct (text index, word) pairs as two parallel arrays."""
        text_indices = self.text_of_sentence[self.sentence_of_word]
        word_ids = self.words.dictionary_encode().indices.to_numpy()
        _, first_indices = np.unique(text_indices << 32 | word_ids, return_index=True)
        return text_indices[first_indices], self.words.take(first_indices).cast(
            pa.string()
        )


def get_sentences_by_label(shard: Shard, target: int) -> Sentences:
    """Return the sentences of the shard's texts whose label equals `target`."""
    texts = [
        text
        for text, label in zip(shard.texts, shard.labels, strict=True)
        if label == target
    ]
    return Sentences.of(pa.array(texts, pa.string()))


def find_toxic_sentences(sample: LabelledSample, seed: int) -> dict[Sentence, set[str]]:
    """Return the sentences that explain the toxic labels, each mapped to its words matching a cue.

    Stems are selected greedily, most discriminative first, ignoring words that an earlier cue
    already matched. A stem becomes a cue if it covers a text that no earlier cue covers, or if its
    evidence is strong after excluding texts that repeat the same context. When ranking and scoring
    stems, each near-duplicate group counts as one text.
    """
    duplicates = NearCopies.find(sample, seed)
    prior = (duplicates.counts[1] + 0.5) / (duplicates.counts.total() + 1)
    candidates = _rank_discriminative_stems(sample, duplicates, prior)

    def find_matches(
        shard: Shard,
    ) -> dict[tuple[int | None, int | None, Sentence], list[int]]:
        """Map sentences with a candidate stem to text indices, per group or ungrouped text."""
        sentences = get_sentences_by_label(shard, 1)
        matches = defaultdict(list)
        groups = [
            duplicates.group_of(text) for text in compress(shard.texts, shard.labels)
        ]
        words = sentences.words.unique().to_pylist()
        candidate_words = {word for word in words if candidates.keys() & _stems(word)}
        for idx, sentence in sentences:
            if not candidate_words.isdisjoint(sentence):
                matches[
                    groups[idx], idx if groups[idx] is None else None, sentence
                ].append(idx)
        return matches

    matches_by_stem = defaultdict(list)
    for shard_idx, matches in enumerate(sample.map_shards(find_matches, seed)):
        for (group, ungrouped_idx, sentence), text_indices in matches.items():
            dedup_key = (shard_idx, ungrouped_idx) if group is None else group
            text_ids = [(shard_idx, text_idx) for text_idx in text_indices]
            for position, word in enumerate(sentence):
                for stem in candidates.keys() & _stems(word):
                    matches_by_stem[stem].append(
                        (dedup_key, text_ids, sentence, position)
                    )

    toxic_sentences = defaultdict(set)
    covered_ids = set()
    for stem, n_clean in candidates.items():
        contexts = defaultdict(set)
        hits = set()
        matched_ids = set()
        for dedup_key, text_ids, sentence, position in matches_by_stem[stem]:
            if sentence[position] not in toxic_sentences.get(sentence, ()):
                contexts[dedup_key].add(sentence[max(position - 1, 0) : position + 2])
                hits.add((dedup_key, sentence[position]))
                matched_ids.update(text_ids)
        covers_new = matched_ids - covered_ids and _log_likelihood_ratio(
            len(hits), n_clean, prior
        )
        if (
            covers_new
            or _log_likelihood_ratio(
                _count_novel_context_texts(contexts), n_clean, prior
            )
            >= _STRONG_EVIDENCE_THRESHOLD
        ):
            covered_ids.update(matched_ids)
            for _, _, sentence, position in matches_by_stem[stem]:
                toxic_sentences[sentence].add(sentence[position])
    return dict(toxic_sentences)


def _log_likelihood_ratio(n_toxic: int, n_clean: int, prior: float) -> float:
    """Return a stem's log-likelihood ratio against the prior, or 0 if its toxic share is low."""
    share = n_toxic / max(n_toxic + n_clean, 1)
    if share < max(_MIN_TOXIC_SHARE, prior):
        return 0.0
    clean_llr = n_clean * math.log((1 - share) / (1 - prior)) if n_clean else 0
    return n_toxic * math.log(share / prior) + clean_llr


def _count_novel_context_texts(contexts: Mapping[object, set[Sentence]]) -> int:
    """Count the texts that use a stem only in contexts not seen in any earlier text."""
    seen, n_novel = set(), 0
    for text_contexts in contexts.values():
        n_novel += text_contexts.isdisjoint(seen)
        seen |= text_contexts
    return n_novel


def _continues_spelling(
    is_single_char: np.ndarray, is_sentence_start: np.ndarray
) -> np.ndarray:
    """Flag the one-letter words that continue a spelled-out word, such as `o o l` in `f o o l`."""
    continues_run = is_single_char & np.roll(is_single_char, 1) & ~is_sentence_start
    run_ids = np.cumsum(~continues_run)
    return continues_run & (np.bincount(run_ids)[run_ids] >= _MIN_SPELLED_OUT)


def _stems(word: str) -> list[str]:
    """Return the whole word with a trailing space, followed by its prefixes."""
    return [
        f"{word} ",
        *(word[:length] for length in _STEM_LENGTHS if length <= len(word)),
    ]


def _rank_discriminative_stems(
    sample: LabelledSample, duplicates: NearCopies, prior: float
) -> dict[str, int]:
    """Map each stem above the evidence threshold to its clean count, most discriminative first.

    Stems whose evidence comes from near duplicates rank last, as a fallback for covering those
    texts when no other stem does.
    """

    def llr_expr(toxic: Column, clean: Column) -> Column:
        share = toxic / (toxic + clean)
        clean_llr = when(clean > 0, clean * log((1 - share) / (1 - prior))).otherwise(0)
        return when(
            share >= max(_MIN_TOXIC_SHARE, prior),
            toxic * log(share / prior) + clean_llr,
        )

    scored_df = _count_stem_occurrences(sample, duplicates).select(
        *("stem", "toxic", "clean"),
        llr_expr(col("toxic"), col("clean")).alias("evidence"),
        llr_expr(col("all_toxic"), col("clean")).alias("with_copies"),
    )
    stems = materialize(scored_df.filter("evidence IS NOT NULL"), "stems")
    # Mislabelled texts yield only low-scoring stems, so filter those out. In a small sample all
    # scores are low, so the threshold scales with the top score.
    threshold = min(
        _STRONG_EVIDENCE_THRESHOLD, (stems.agg(F.max("evidence")).first()[0] or 0) / 4
    )
    candidates = stems.filter(col("with_copies") > threshold).collect()
    # Break ties by longest stem, since it matches the fewest other words.
    candidates.sort(
        key=lambda row: (-row.evidence, -row.toxic, -len(row.stem), row.stem)
    )
    return {row.stem: row.clean for row in candidates}


def _count_stem_occurrences(
    sample: LabelledSample, duplicates: NearCopies
) -> DataFrame:
    """Count each stem's occurrences in toxic and clean texts.

    `toxic` and `clean` count a near-duplicate group as one text, while `all_toxic` includes the
    duplicates. A text contributes one occurrence per distinct word with that stem.
    """

    def count_words(batches: Batches) -> Batches:
        for batch in batches:
            for chunk in text_slices(batch["text"]):
                texts = batch["text"][chunk]
                labels = batch["label"][chunk].cast(pa.int64())
                groups = pa.array(
                    map(duplicates.group_of, texts.to_pylist()), pa.int64()
                )
                rows, words = Sentences.of(texts).distinct_words()
                columns = {
                    "word": words,
                    "label": labels.take(rows),
                    "copy_of": groups.take(rows),
                }
                grouped = pa.table(columns).group_by(list(columns), use_threads=False)
                yield from grouped.aggregate([([], "count_all")]).to_batches()

    def explode_stems(batches: Batches) -> Batches:
        for batch in batches:
            stems = pa.array(
                map(_stems, batch["word"].to_pylist()), pa.list_(pa.string())
            )
            counts = batch.drop_columns("word").take(pc.list_parent_indices(stems))
            yield counts.append_column("stem", stems.flatten())

    ddl = "word STRING, label BIGINT, copy_of BIGINT, count_all BIGINT"
    partial_counts = map_batches(sample.table, count_words, ddl)
    totals = partial_counts.groupBy("word", "label", "copy_of").agg(
        F.sum("count_all").alias("n")
    )
    label = col("label")
    n_dedup = when(isnull("copy_of"), col("n")).otherwise(1)
    exprs = {
        "toxic": label * n_dedup,
        "clean": (1 - label) * n_dedup,
        "all_toxic": label * col("n"),
    }
    words = totals.groupBy("word").agg(
        *(F.sum(expr).alias(name) for name, expr in exprs.items())
    )
    stems = map_batches(
        words,
        explode_stems,
        "toxic BIGINT, clean BIGINT, all_toxic BIGINT, stem STRING",
    )
    return stems.groupBy("stem").agg(*(F.sum(name).alias(name) for name in exprs))
