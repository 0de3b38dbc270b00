"""Jobs that cast the logs, filter them to the most frequent pairs and join the lookup tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from adclick.operators.enrichment import enrich, enrich_top_pairs
from adclick.operators.pairs import (
    count_pairs,
    get_top_pairs,
    filter_by_pairs,
    rank_pairs,
)
from adclick.operators.relevance import with_text_similarities
from adclick.plans import stages
from adclick.plans.warehouse import Warehouse
from adclick.schema import PAIR_KEY
from adclick.sources.delimited import output_file_pattern
from adclick.sources.scratch import scratch_folder
from adclick.sources.tables import spread


def typed_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the training log's count and placement fields to numbers, or null if unparseable."""
    return Warehouse(spark, data_dir).log


def typed_unlabelled_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the ten fields of the unlabelled log and drop the two placeholder columns."""
    return Warehouse(spark, data_dir).unlabelled_log


def typed_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user profiles with age as a number. Gender stays text."""
    return Warehouse(spark, data_dir).lookup("user_dim")


def parse_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and deduplicate the raw log lines, keeping short, long and unparseable ones."""
    return Warehouse(spark, data_dir).later_log


def pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the log rows for each (ad, query) pair."""
    return count_pairs(Warehouse(spark, data_dir).log)


def top_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top 25,000 pairs by row count. Training is restricted to these pairs."""
    return rank_pairs(pair_counts(spark, data_dir)).select(
        "pair_rank", *PAIR_KEY, "pair_rows"
    )


def keep_top_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the typed log to the 25,000 most frequent pairs."""
    log_df = Warehouse(spark, data_dir).log
    return filter_by_pairs(log_df, get_top_pairs(log_df))


def join_query_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the log with the query tokens, dropping unmatched rows."""
    return _join_log_with_lookup(spark, data_dir, "query_dim")


def join_keyword_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the log with the purchased keyword tokens, dropping unmatched rows."""
    return _join_log_with_lookup(spark, data_dir, "keyword_dim")


def join_title_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the log with the title tokens, dropping unmatched rows."""
    return _join_log_with_lookup(spark, data_dir, "title_dim")


def join_description_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the log with the description tokens, dropping unmatched rows."""
    return _join_log_with_lookup(spark, data_dir, "description_dim")


def join_user_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the log with the user profiles (gender and age), dropping unmatched rows."""
    return _join_log_with_lookup(spark, data_dir, "user_dim")


def enrich_full_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the full training log with all four token columns and the user profile."""
    warehouse = Warehouse(spark, data_dir)
    return enrich(warehouse.log, warehouse.lookups())


def enrich_later_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the full later log with all four token columns and the user profile."""
    warehouse = Warehouse(spark, data_dir)
    return enrich(warehouse.later_log, warehouse.lookups())


def prepare_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the enriched log for the top 25,000 pairs from raw files, save it and read it back."""
    warehouse = Warehouse(spark, data_dir)
    scratch_dir = scratch_folder(spark, "prepare")
    log_df = spread(warehouse.raw("ad_log"))
    raw_files = stages.export_raw_files(
        log_df, warehouse.raw_lookups(), f"{scratch_dir}/raw"
    )
    stages.write_enriched_log(spark, raw_files, f"{scratch_dir}/enriched_log")
    return stages.read_enriched_log(
        spark, output_file_pattern(f"{scratch_dir}/enriched_log")
    )


def count_prepared_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the training rows that remain after preparation."""
    warehouse = Warehouse(spark, data_dir)
    return enrich_top_pairs(warehouse.log, warehouse.lean_lookups).agg(
        count("*").alias("n_rows")
    )


def prepare_unlabelled_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the unlabelled log from raw files, then cast and enrich it for scoring."""
    warehouse = Warehouse(spark, data_dir)
    raw_dir = scratch_folder(spark, "raw")
    raw_files = stages.export_raw_files(
        warehouse.raw("unlabelled_log"), warehouse.raw_lookups(), raw_dir
    )
    return stages.read_rows_to_score(spark, raw_files)


def text_relevance_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the similarity of each enriched row's query to its keyword, title and description."""
    warehouse = Warehouse(spark, data_dir)
    return with_text_similarities(warehouse.log, warehouse.lookups())


def _join_log_with_lookup(
    spark: SparkSession, data_dir: str, lookup_name: str
) -> DataFrame:
    warehouse = Warehouse(spark, data_dir)
    return enrich(warehouse.log, warehouse.lookups([lookup_name]))
