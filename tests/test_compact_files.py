"""Tests that intermediate text files passed between job stages are compressed."""

from pathlib import Path

from adclick.plans import stages
from adclick.queries import files
from adclick.sources.delimited import (
    TAB,
    output_file_pattern,
    read_delimited,
    write_delimited,
)
from tests.comparing import assert_same_table


def get_file_suffixes(df):
    return {Path(path).suffix for path in df.inputFiles()}


def test_compact_output_is_split_into_files_with_headers(spark, tmp_path):
    write_delimited(
        spark.range(0, 250_001, numPartitions=1), f"{tmp_path}/out", TAB, compact=True
    )
    loaded_df = read_delimited(spark, output_file_pattern(f"{tmp_path}/out"), None, TAB)
    assert len(loaded_df.inputFiles()) == 2
    assert tuple(loaded_df.selectExpr("count(*)", "max(int(id))").first()) == (
        250_001,
        250_000,
    )


def test_warehouse_feature_files_can_be_compressed(spark, warehouse, odd_dir):
    pattern = warehouse(odd_dir, compact_files=True).feature_files
    assert get_file_suffixes(stages.read_feature_table(spark, pattern)) == {".gz"}


def test_exported_raw_files_are_compressed(spark, warehouse, odd_dir, tmp_path):
    log_df = warehouse(odd_dir).raw("ad_log")
    loaded_df = stages.export_raw_files(log_df, {}, str(tmp_path)).read_log(spark)
    assert get_file_suffixes(loaded_df) == {".gz"}
    assert_same_table(loaded_df, log_df.replace("", None).toArrow())


def test_exported_targets_are_compressed(spark, odd_dir):
    assert get_file_suffixes(files.combine_exported_targets(spark, odd_dir)) == {".gz"}
