"""Jobs that write logs, lookup tables and training sets to files and read them back."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from adclick.operators.encoding import Vocabulary
from adclick.operators.enrichment import enrich
from adclick.operators.joins import union_all
from adclick.operators.rates import rate_features, with_label
from adclick.plans import stages
from adclick.plans.warehouse import Warehouse
from adclick.schema import LOG_FIELDS, PAIR_KEY, PAIR_RATE_KEYS, TOKEN_LOOKUPS
from adclick.sources.delimited import (
    COMMA,
    TAB,
    output_file_pattern,
    read_delimited,
    read_raw,
    write_delimited,
)
from adclick.sources.scratch import scratch_folder


def scan_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the click log through headerless TSV files, leaving all fields as strings."""
    return _round_trip_raw_files(Warehouse(spark, data_dir).raw("ad_log"))


def scan_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the four token lookup tables through headerless TSV files and union them."""
    return union_all(
        _round_trip_raw_files(lookup_df)
        .select(lit(name), "*")
        .toDF("lookup_name", "lookup_id", "tokens")
        for name, lookup_df in Warehouse(spark, data_dir)
        .raw_lookups(TOKEN_LOOKUPS)
        .items()
    )


def scan_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user profiles as read from headerless tab-separated files."""
    return _round_trip_raw_files(Warehouse(spark, data_dir).raw("user_dim"))


def export_enriched_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the enriched later log as CSV with headers and read it back."""
    warehouse = Warehouse(spark, data_dir)
    return _round_trip_delimited_files(
        [enrich(warehouse.later_log.select(*LOG_FIELDS), warehouse.lookups())], COMMA
    )


def export_line_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the later log's rate features as TSV with headers and read them back."""
    log_df = Warehouse(spark, data_dir).later_log.select(*LOG_FIELDS)
    return _round_trip_delimited_files([rate_features(log_df)], TAB)


def combine_exported_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the two click logs separately as CSV and read them back with one glob pattern."""
    return _round_trip_delimited_files(_read_both_logs(spark, data_dir), COMMA)


def combine_exported_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each click log with its own targets as TSV and read both with one glob pattern."""
    target_dfs = [
        rate_features(log_df, PAIR_RATE_KEYS)
        for log_df in _read_both_logs(spark, data_dir)
    ]
    # Rows for the same ad share most field values, so sorting improves compression.
    return _round_trip_delimited_files(
        [df.sortWithinPartitions(*PAIR_KEY) for df in target_dfs], TAB
    )


def export_later_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the later log with the training vocabulary and save it as a Parquet test set."""
    warehouse = Warehouse(spark, data_dir)
    vocabulary = Vocabulary.fit(warehouse.training_rows)
    test_set_dir = scratch_folder(spark, "test-set")
    encoded_df = stages.encode_rows(with_label(warehouse.later_rows), vocabulary)
    stages.write_training_set(encoded_df, vocabulary, test_set_dir)
    return vocabulary.describe_features(stages.read_training_set(spark, test_set_dir))


def _read_both_logs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    warehouse = Warehouse(spark, data_dir)
    return [warehouse.log, warehouse.later_log.select(*LOG_FIELDS)]


def _round_trip_raw_files(table: DataFrame) -> DataFrame:
    raw_dir = scratch_folder(table.sparkSession, "raw")
    write_delimited(table, raw_dir, TAB, header=False)
    return read_raw(table.sparkSession, raw_dir, table.columns, quoted=True)


def _round_trip_delimited_files(dfs: list[DataFrame], separator: str) -> DataFrame:
    """Write DataFrames with the same schema to separate directories and read them back as one."""
    spark = dfs[0].sparkSession
    export_dir = scratch_folder(spark, "export")
    for index, df in enumerate(dfs):
        write_delimited(df, f"{export_dir}/{index}", separator, compact=True)
    pattern = output_file_pattern(f"{export_dir}/*")
    return read_delimited(spark, pattern, dfs[0].schema, separator)
