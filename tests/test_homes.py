"""Tests that a large log is materialized once, however many large tables it is joined to."""

import pytest
from pyspark.sql.functions import spark_partition_id

from adclick.operators.homes import split_for_sort
from adclick.operators.rates import bucket_by_ad
from adclick.queries import preparation, rates
from adclick.session import get_max_partition_bytes
from adclick.sources.scratch import materialize
from adclick.sources.tables import read_table
from tests.comparing import (
    NO_BROADCAST_SETTINGS,
    count_rows_with_column,
    list_scratch_files,
    settings,
)


def test_scale_key_rates_materializes_log_once(spark, odd_dir):
    files_before = list_scratch_files(spark)
    with settings(spark, NO_BROADCAST_SETTINGS):
        conf_before = spark.conf.getAll
        rates.scale_key_rates(spark, odd_dir)
        assert spark.conf.getAll == conf_before
    n_stored = count_rows_with_column(
        "ad_depth", list_scratch_files(spark) - files_before
    )
    assert 1 <= n_stored / read_table(spark, odd_dir, "ad_log").count() < 1.1


def test_bucket_by_ad_colocates_rows_except_for_hot_keys(spark):
    log_df = spark.range(0, 90_000, numPartitions=2).selectExpr(
        "if(id % 3 = 0, NULL, string(id % 10000)) AS ad_id"
    )
    with settings(spark, NO_BROADCAST_SETTINGS):
        bucketed_df = bucket_by_ad(materialize(log_df, "log"))
    assignments_pdf = bucketed_df.select(
        "ad_id", spark_partition_id().alias("task")
    ).toPandas()
    partition_sizes = assignments_pdf.groupby("task").size()
    assert partition_sizes.sum() == 90_000
    assert partition_sizes.max() < 1.5 * 90_000 / spark.sparkContext.defaultParallelism
    assert len(assignments_pdf.drop_duplicates()) < 1.1 * 10_000


def test_enrich_full_log_materializes_log_once(spark, odd_dir):
    files_before = list_scratch_files(spark)
    with settings(spark, NO_BROADCAST_SETTINGS):
        preparation.enrich_full_log(spark, odd_dir)
    n_stored = count_rows_with_column(
        "ad_depth", list_scratch_files(spark) - files_before
    )
    assert 1 <= n_stored / read_table(spark, odd_dir, "ad_log").count() < 1.1


def test_split_for_sort_repartitions_only_oversized_splits(spark):
    log_df = spark.range(0, 4_000, numPartitions=1).selectExpr(
        "id", "nullif(id % 999, 7) AS key"
    )
    materialized_df = materialize(log_df, "log")
    one_gib_per_core = 2**30 * spark.sparkContext.defaultParallelism
    split_df = split_for_sort(materialized_df, ["key"], 16, one_gib_per_core)
    assert sorted(split_df.collect()) == log_df.collect()
    assert (
        max(
            size for _, size in split_df.groupBy(spark_partition_id()).count().collect()
        )
        < 1_500
    )
    assert split_for_sort(materialized_df, ["key"], 16, 2**20) is materialized_df


@pytest.mark.parametrize("setting", ["16m", "16MB", "16384k", "16777216", "16777216b"])
def test_get_max_partition_bytes_parses_size_units(spark, setting):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": setting}):
        assert get_max_partition_bytes(spark) == 16 * 2**20
