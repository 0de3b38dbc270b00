"""Jobs that compute click rates and join them to log rows as features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adclick.operators.homes import BUCKET_COLUMN
from adclick.operators.joins import attach
from adclick.operators.ordering import top_n
from adclick.operators.rates import (
    attach_scaled_rates,
    fit_rates,
    bucket_by_ad,
    key_totals,
    point_in_time_features,
    rate_features,
    rate_table,
    with_rate,
)
from adclick.plans import stages
from adclick.plans.warehouse import Warehouse
from adclick.schema import (
    COUNT_FIELDS,
    ID_RATE_KEYS,
    LINE_KEY,
    PAIR_KEY,
    PAIR_RATE_KEYS,
    PLACEMENT_FIELDS,
    SCALED_RATE_COLUMNS,
    TARGET_COLUMN,
)
from adclick.sources.scratch import materialize


def key_click_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals and click rates per value of each of the eight ID columns in the full log."""
    return with_rate(key_totals(Warehouse(spark, data_dir).log, stored=True))


def pair_click_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals and click rates per (ad, query) pair in the full log."""
    return rate_table(Warehouse(spark, data_dir).log, PAIR_KEY)


def training_key_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-ID rates used in the feature table, from prepared training rows only."""
    return with_rate(key_totals(Warehouse(spark, data_dir).training_rows))


def training_pair_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pair rates used for labels, from prepared training rows only."""
    return rate_table(Warehouse(spark, data_dir).training_rows, PAIR_KEY)


def attach_key_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the unscaled click rates of all eight ID columns to each log row."""
    log = bucket_by_ad(Warehouse(spark, data_dir).log, ID_RATE_KEYS)
    return attach(log, fit_rates(log, ID_RATE_KEYS, stored=True), counted=True).drop(
        BUCKET_COLUMN
    )


def attach_pair_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the unscaled pair click rate to each log row."""
    log = Warehouse(spark, data_dir).log
    return attach(log, fit_rates(log, PAIR_RATE_KEYS), counted=True)


def scale_key_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the position-scaled click rates of all eight ID columns to each log row."""
    return rate_features(Warehouse(spark, data_dir).log, ID_RATE_KEYS, stored=True)


def scale_pair_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the position-scaled pair click rate to each log row."""
    return rate_features(Warehouse(spark, data_dir).log, PAIR_RATE_KEYS)


def full_log_rate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add all nine position-scaled rates to the full log, without top-pair filtering or lookups."""
    return rate_features(Warehouse(spark, data_dir).log, stored=True)


def rates_for_unlabelled_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the training log's nine rates to each unlabelled row, scaled by that row's position."""
    warehouse = Warehouse(spark, data_dir)
    return attach_scaled_rates(
        warehouse.unlabelled_log, fit_rates(warehouse.log, stored=True)
    )


def backfill_point_in_time_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each later line's nine scaled rates as of the start of its hour, to avoid leakage."""
    warehouse = Warehouse(spark, data_dir)
    later_log = materialize(warehouse.later_log, "lines")
    features_df = point_in_time_features(warehouse.log, later_log, stored=True)
    return features_df.select(
        *LINE_KEY, "log_hour", *COUNT_FIELDS, *SCALED_RATE_COLUMNS
    )


def build_rate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the feature table from the enriched log files, then read it back."""
    return stages.read_feature_table(spark, Warehouse(spark, data_dir).feature_files)


def preview_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 feature table rows by target, as a sanity check before training."""
    display_columns = (*PAIR_KEY, "user_id", *PLACEMENT_FIELDS, *COUNT_FIELDS)
    features_df = rate_features(
        Warehouse(spark, data_dir).training_rows.select(*display_columns),
        PAIR_RATE_KEYS,
    )
    top_df = top_n(
        features_df, [F.round(TARGET_COLUMN, 9).desc(), *display_columns], 20, "row_no"
    )
    return top_df.select("row_no", *display_columns, TARGET_COLUMN)
