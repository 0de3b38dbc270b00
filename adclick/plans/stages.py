"""File-based pipeline stages that turn raw logs into a training set.

Each stage writes to a new folder and fails before doing any work if that folder exists.
Text input is parsed once and materialized as Parquet, however many times the stage reads it.
"""

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count
from pyspark.sql.types import DoubleType, StructType

from adclick.functions.vectors import one_hot_vector, nonzero_indices
from adclick.operators.encoding import Vocabulary
from adclick.operators.enrichment import Lookups, enrich, enrich_top_pairs
from adclick.operators.pairs import TOP_PAIRS
from adclick.operators.parsing import (
    cast_log,
    cast_unlabelled_log,
    validate_lines,
    deduplicate_lines,
)
from adclick.operators.rates import rate_features, with_label
from adclick.schema import (
    ENRICHED_LOG_SCHEMA,
    FEATURE_TABLE_SCHEMA,
    LINE_KEY,
    LOG_FIELDS,
    PARSED_LINES_SCHEMA,
)
from adclick.session import run_concurrently
from adclick.sources.delimited import (
    COMMA,
    TAB,
    RawFiles,
    read_delimited,
    write_delimited,
)
from adclick.sources.folders import require_absent
from adclick.sources.scratch import materialize

TRAINING_SET_SCHEMA = (
    StructType().add("features", VectorUDT()).add("label", DoubleType())
)

logger = logging.getLogger(__name__)


def export_raw_files(
    log: DataFrame, lookups: Mapping[str, DataFrame], folder: str
) -> RawFiles:
    """Export the log and lookups as the headerless TSV files that the pipeline takes as input."""
    tables = {"log": log, **lookups}
    write_jobs = [
        partial(
            write_delimited, table, f"{folder}/{name}", TAB, header=False, compact=True
        )
        for name, table in tables.items()
    ]
    run_concurrently(log.sparkSession, *write_jobs)
    return RawFiles(
        f"{folder}/log", {name: f"{folder}/{name}" for name in lookups}, quoted=True
    )


def write_enriched_log(
    spark: SparkSession, raw_files: RawFiles, folder: str, n_pairs: int = TOP_PAIRS
) -> None:
    """Filter the raw log to its most frequent pairs, enrich it and write it as CSV with headers."""
    require_absent(spark, folder)
    log, lookups = _materialize_typed_inputs(
        cast_log(raw_files.read_log(spark)), raw_files
    )
    write_delimited(enrich_top_pairs(log, lookups, n_pairs), folder, COMMA)


def read_enriched_log(spark: SparkSession, pattern: str) -> DataFrame:
    """Read enriched log files as typed rows."""
    return read_delimited(spark, pattern, ENRICHED_LOG_SCHEMA, COMMA)


def write_feature_table(
    spark: SparkSession, enriched_pattern: str, folder: str, compact: bool = False
) -> int:
    """Build the feature table from enriched log files and write it as TSV with headers.

    Returns the input row count, observed during the write since each input row yields one output row.
    """
    require_absent(spark, folder)
    features_df = rate_features(
        materialize(read_enriched_log(spark, enriched_pattern), "enriched")
    )
    observation = Observation()
    observed_df = features_df.observe(observation, count("*").alias("n_rows"))
    write_delimited(observed_df, folder, TAB, compact=compact)
    n_rows = observation.get["n_rows"]
    logger.info("read %d enriched rows from %s", n_rows, enriched_pattern)
    return n_rows


def read_feature_table(spark: SparkSession, pattern: str) -> DataFrame:
    """Read feature table files as typed rows."""
    return read_delimited(spark, pattern, FEATURE_TABLE_SCHEMA, TAB)


def read_labelled_rows(spark: SparkSession, pattern: str) -> DataFrame:
    """Read the feature table columns used for training and scoring: log fields, gender and label."""
    labelled_df = with_label(read_feature_table(spark, pattern))
    return materialize(
        labelled_df.select(*LOG_FIELDS, "gender", "label"), "labelled-rows"
    )


def encode_rows(labelled_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode labelled rows with the vocabulary, returning the slot columns and the label."""
    encoded_df = vocabulary.with_slots(labelled_df.select(*vocabulary.blocks, "label"))
    return encoded_df.select(*vocabulary.slot_columns, "label")


def training_set(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Assemble encoded rows into the `features` vector and `label` that MLlib estimators expect."""
    return encoded_df.select(vocabulary.vector(), "label")


def write_training_set(
    encoded_df: DataFrame, vocabulary: Vocabulary, folder: str
) -> None:
    """Write encoded rows as a Parquet training set, along with its vocabulary."""
    spark = encoded_df.sparkSession
    require_absent(spark, folder)
    run_concurrently(
        spark,
        partial(
            training_set(encoded_df, vocabulary).write.parquet, f"{folder}/examples"
        ),
        partial(vocabulary.save, f"{folder}/vocabulary"),
    )


def extend_training_set(
    spark: SparkSession, folder: str, pattern: str, new_folder: str
) -> None:
    """Copy a training set to `new_folder`, appending labelled rows from TSV files.

    The files must have a header. Unseen ids get new slots, and existing vectors are only padded to
    the new size. Existing and new rows go to the origin=old and origin=new partitions.
    """
    require_absent(spark, new_folder)
    vocabulary = read_vocabulary(spark, folder)
    incoming_df = read_delimited(spark, pattern, None, TAB)
    labelled_df = materialize(
        incoming_df.select(*vocabulary.blocks, col("label").cast("double")), "added"
    )
    extended_vocabulary = vocabulary.extended(labelled_df)

    resized_features = one_hot_vector(
        nonzero_indices("features"), extended_vocabulary.n_slots
    ).alias("features")
    old_df = read_training_set(spark, folder).select(resized_features, "label")
    new_df = training_set(
        encode_rows(labelled_df, extended_vocabulary), extended_vocabulary
    )
    run_concurrently(
        spark,
        partial(old_df.write.parquet, f"{new_folder}/examples/origin=old"),
        partial(new_df.write.parquet, f"{new_folder}/examples/origin=new"),
        partial(extended_vocabulary.save, f"{new_folder}/vocabulary"),
    )


def read_vocabulary(spark: SparkSession, folder: str) -> Vocabulary:
    """Load the vocabulary of a saved training set."""
    return Vocabulary.load(spark, f"{folder}/vocabulary")


def read_training_set(spark: SparkSession, folder: str) -> DataFrame:
    """Read a saved training set. An extended set also has the partition column `origin`."""
    return spark.read.schema(TRAINING_SET_SCHEMA).parquet(f"{folder}/examples")


def read_rows_to_score(
    spark: SparkSession, raw_files: RawFiles, fillers: bool = True
) -> DataFrame:
    """Read, cast and enrich a raw unlabelled log, without filtering to the most frequent pairs."""
    return enrich(
        *_materialize_typed_inputs(
            cast_unlabelled_log(raw_files.read_unlabelled_log(spark, fillers)),
            raw_files,
        )
    )


def validate_and_store_lines(
    lines_df: DataFrame, accepted_folder: str, quarantine_folder: str
) -> None:
    """Write valid lines as typed rows, and quarantine invalid ones as raw text with the reason.

    Both outputs are deduplicated.
    """
    spark = lines_df.sparkSession
    require_absent(spark, accepted_folder, quarantine_folder)
    validated_df = validate_lines(lines_df)
    accepted_df = validated_df.filter("reason IS NULL").select(
        *PARSED_LINES_SCHEMA.names
    )
    rejected_df = validated_df.filter("reason IS NOT NULL").select(
        *LINE_KEY, "reason", "line_text"
    )
    run_concurrently(
        spark,
        partial(deduplicate_lines(accepted_df).write.parquet, accepted_folder),
        partial(deduplicate_lines(rejected_df).write.parquet, quarantine_folder),
    )


def _materialize_typed_inputs(
    log: DataFrame, raw_files: RawFiles
) -> tuple[DataFrame, Lookups]:
    """Materialize a typed log and its lookups as Parquet concurrently."""
    spark = log.sparkSession

    def materialize_lookups() -> Lookups:
        return Lookups.from_raw(raw_files.read_lookups(spark)).stored(spark)

    materialize_log = partial(materialize, log, "log", compact=True)
    return tuple(run_concurrently(spark, materialize_log, materialize_lookups))
