"""Jobs that check data quality in the logs and lookup tables, and estimate the size of a run."""

from pyspark.sql import DataFrame, SparkSession

from adclick.plans.stages import validate_and_store_lines
from adclick.plans.warehouse import Warehouse
from adclick.reports import quality, sizing
from adclick.sources.scratch import scratch_folder


def quarantine_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid lines to a typed table and return quarantined lines with rejection reasons."""
    output_dir = scratch_folder(spark, "lines")
    lines_df = Warehouse(spark, data_dir).raw("log_lines")
    validate_and_store_lines(
        lines_df, f"{output_dir}/accepted", f"{output_dir}/quarantine"
    )
    return spark.read.parquet(f"{output_dir}/quarantine")


def log_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the twelve log fields for missing and unparseable values, range and skew."""
    return quality.profile_fields(Warehouse(spark, data_dir).raw("ad_log"))


def lookup_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each lookup table for key uniqueness and coverage of the log."""
    warehouse = Warehouse(spark, data_dir)
    return quality.audit_lookups(warehouse.log, warehouse.raw_lookups())


def missing_lookup_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log ids missing from their lookup table, with the traffic lost for each."""
    warehouse = Warehouse(spark, data_dir)
    return quality.find_unmatched_ids(warehouse.log, warehouse.lookups())


def unseen_category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per column, how much of the unlabelled log has categories unseen in training."""
    warehouse = Warehouse(spark, data_dir)
    return quality.count_unseen_categories(
        warehouse.training_rows, warehouse.rows_to_score
    )


def preparation_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, pairs and clicks left after the top-pairs filter and each lookup join."""
    warehouse = Warehouse(spark, data_dir)
    return sizing.compute_funnel(warehouse.log, warehouse.lookups())


def top_pair_cut_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how the top-pairs cutoff affects row count, click rate and vector size."""
    return sizing.compute_cutoff_stats(Warehouse(spark, data_dir).log)
