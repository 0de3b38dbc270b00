"""Predefined corpus jobs over a folder of Parquet tables, each a function of (spark, data_dir).

The tables are documents (doc_id, text, lang, source), labels (doc_id, quality, toxic), benchmark
(item_id, text) and embeddings (vec_id, embedding).
"""

import os
from itertools import cycle
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from adclick.llm.curriculum import Curriculum, source_names
from adclick.llm.decontamination import ContainmentSearch
from adclick.llm.language import LanguageModel
from adclick.llm.neighbours import OneBitIndex
from adclick.llm.quality import QualityModel
from adclick.llm.simhash import SimHash
from adclick.llm.token_files import read_token_files, write_token_files
from adclick.llm.toxicity import ToxicityModel
from adclick.sources.scratch import scratch_folder

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5
TOKENIZER_NAME = "byte_bpe_50k.json"
END_ID = 2
# Weights at the start, middle and end of training, assigned to sources round-robin. They average
# 5, 2 and 1: training starts with a uniform mix and shifts towards the higher-weighted sources.
SCHEDULES = ((2, 5, 8), (2, 2, 2), (2, 1, 0))


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every twentieth vector."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return OneBitIndex.build(vectors).search(vectors.filter("vec_id % 20 = 0"), k=20)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the (document, benchmark item) pairs where the document contains the item."""
    docs, items = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return ContainmentSearch().matches(docs, items)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return SimHash().groups(read_corpus_table(spark, data_dir, "documents"))


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the training mix: how many words to take from each document, and at which positions."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return build_default_curriculum(docs).plan(docs)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% of the documents from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(2, n_folds=4)
    predictions = LanguageModel.fit(docs.filter(~held_out)).predict(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out 20% of the labels from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = ToxicityModel.fit(docs, _read_training_labels(spark, data_dir, "toxic"))
    return _select_predictions(model.score(docs), TOXICITY_THRESHOLD)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out 20% of the labels from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return _select_predictions(
        fit_quality_model(spark, data_dir).score(docs), QUALITY_THRESHOLD
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files in doc_id order and read back per-document metadata."""
    return export_tokens(read_corpus_table(spark, data_dir, "documents"))


def fit_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit the quality model on the documents and training labels in `data_dir`."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return QualityModel.fit(docs, _read_training_labels(spark, data_dir, "quality"))


def build_default_curriculum(docs: DataFrame) -> Curriculum:
    """Build a curriculum that assigns `SCHEDULES` round-robin to the sources, sorted by name."""
    return Curriculum(dict(zip(source_names(docs), cycle(SCHEDULES))))


def export_tokens(
    docs: DataFrame,
    *order: Column,
    folder: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token files, and read back each document's doc_id, start, n_tokens and ids_crc32.

    `folder` defaults to scratch space, and `tokenizer_dir` to the local folder set in the
    TOKENIZER_DIR environment variable.
    """
    tokenizer_dir = (
        tokenizer_dir or f"file:{Path(os.environ['TOKENIZER_DIR']).resolve()}"
    )
    folder = folder or scratch_folder(docs.sparkSession, "tokens")
    write_token_files(docs, folder, f"{tokenizer_dir}/{TOKENIZER_NAME}", END_ID, order)
    tokens = read_token_files(docs.sparkSession, folder)
    return tokens.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def _in_fold(fold: int, n_folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    labels = read_corpus_table(spark, data_dir, "labels").filter(
        ~_in_fold(0, n_folds=5)
    )
    return labels.select("doc_id", col(label_col).cast("int").alias("label"))


def _select_predictions(scored_df: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", _in_fold(0, n_folds=5).alias("held_out"), "score", predicted
    )
