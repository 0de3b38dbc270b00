"""Jobs that index categories by frequency and one-hot encode rows.

Vectors are returned as their size and nonzero indices (slots), so results have only scalar columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, get

from adclick.functions.vectors import nonzero_indices, vector_length
from adclick.operators.encoding import Vocabulary
from adclick.operators.enrichment import enrich
from adclick.operators.rates import with_label
from adclick.plans import stages
from adclick.plans.warehouse import Warehouse
from adclick.schema import ENCODED_COLUMNS, FEATURE_BLOCKS, ID_FIELDS, LOG_FIELDS
from adclick.sources.delimited import TAB, output_file_pattern, write_delimited
from adclick.sources.scratch import scratch_folder


def category_vocabularies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training category's frequency rank and slot, to map vectors and trees to ids."""
    warehouse = Warehouse(spark, data_dir)
    return _fit_vocabulary_with_display_url(
        warehouse.prepared(warehouse.lean_lookups)
    ).table


def uncut_vocabularies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's frequency rank and slot, fitted on the full enriched log."""
    warehouse = Warehouse(spark, data_dir)
    return _fit_vocabulary_with_display_url(
        enrich(warehouse.log, warehouse.lean_lookups)
    ).table


def index_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nine categorical columns of the training rows with their frequency ranks."""
    df = Warehouse(spark, data_dir).training_rows.select(*ENCODED_COLUMNS)
    return _fit_vocabulary_with_display_url(df).with_indexes(
        df, ENCODED_COLUMNS, counted=True
    )


def index_full_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full log with a frequency rank for each of its eight id columns."""
    log_df = Warehouse(spark, data_dir).log
    vocabulary = Vocabulary.fit(log_df, features=(), also_rank=ID_FIELDS, stored=True)
    return vocabulary.with_indexes(log_df, ID_FIELDS, counted=True)


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the training rows and return each column's vector size and nonzero index."""
    df = Warehouse(spark, data_dir).training_rows.select(*ENCODED_COLUMNS)
    encoded_df = Vocabulary.fit(df, ENCODED_COLUMNS).with_block_vectors(df)
    summary_columns = {}
    for name in df.columns:
        summary_columns[f"{name}_width"] = vector_length(f"{name}_onehot")
        summary_columns[f"{name}_hot"] = get(nonzero_indices(f"{name}_onehot"), 0)
    return encoded_df.withColumns(summary_columns).select(*df.columns, *summary_columns)


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training row's feature columns and their indices in the assembled vector."""
    training_df = Warehouse(spark, data_dir).training_rows
    return _encode_features(training_df, Vocabulary.fit(training_df))


def encode_unlabelled_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the unlabelled rows with the training vocabulary. Unseen values encode as zeros."""
    warehouse = Warehouse(spark, data_dir)
    return _encode_features(
        warehouse.rows_to_score, Vocabulary.fit(warehouse.training_rows)
    )


def derive_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training row's log fields and the label used to train the forest."""
    return Warehouse(spark, data_dir).labelled_rows.select(*LOG_FIELDS, "label")


def select_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training set (label, vector size, nonzero indices) without writing text files."""
    labelled_df = Warehouse(spark, data_dir).labelled_rows
    vocabulary = Vocabulary.fit(labelled_df)
    return stages.training_set(
        stages.encode_rows(labelled_df, vocabulary), vocabulary
    ).select(
        "label",
        vector_length("features").alias("n_slots"),
        array_join(nonzero_indices("features").cast("ARRAY<STRING>"), " ").alias(
            "set_slots"
        ),
    )


def build_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the Parquet training set from the feature files; return each row's slots and label."""
    training_set_dir = _store_training_set(Warehouse(spark, data_dir))
    vocabulary = stages.read_vocabulary(spark, training_set_dir)
    training_df = vocabulary.describe_features(
        stages.read_training_set(spark, training_set_dir)
    )
    return training_df.select("n_slots", *vocabulary.slot_columns, "label")


def extend_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend the saved training set with the later log, assigning new slots to unseen ids."""
    warehouse = Warehouse(spark, data_dir, compact_files=True)
    scratch_dir = scratch_folder(spark, "extension")
    write_delimited(
        with_label(warehouse.later_rows), f"{scratch_dir}/rows", TAB, compact=True
    )
    original_dir = _store_training_set(warehouse)
    extended_dir = f"{scratch_dir}/training-set"
    stages.extend_training_set(
        spark, original_dir, output_file_pattern(f"{scratch_dir}/rows"), extended_dir
    )

    vocabulary = stages.read_vocabulary(spark, extended_dir)
    training_df = vocabulary.describe_features(
        stages.read_training_set(spark, extended_dir)
    )
    decoded_df = vocabulary.with_categories(training_df)
    return decoded_df.select(
        "origin", "n_slots", *vocabulary.slot_columns, *FEATURE_BLOCKS, "label"
    )


def _store_training_set(warehouse: Warehouse) -> str:
    labelled_df = stages.read_labelled_rows(warehouse.spark, warehouse.feature_files)
    vocabulary = Vocabulary.fit(labelled_df)
    output_dir = scratch_folder(warehouse.spark, "training-set")
    stages.write_training_set(
        stages.encode_rows(labelled_df, vocabulary), vocabulary, output_dir
    )
    return output_dir


def _fit_vocabulary_with_display_url(df: DataFrame) -> Vocabulary:
    return Vocabulary.fit(df, also_rank=["display_url"])


def _encode_features(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    return vocabulary.describe_features(
        vocabulary.with_features(df.select(*FEATURE_BLOCKS))
    )
