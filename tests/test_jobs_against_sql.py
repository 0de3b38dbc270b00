"""Tests that every job with an exact result matches its reference SQL."""

import pytest

from adclick.cli import jobs
from adclick.queries import (
    encoding_sql,
    evaluation_sql,
    files_sql,
    learning_sql,
    preparation_sql,
    quality_sql,
    rates_sql,
    reporting_sql,
    shared_sql,
    upkeep_sql,
)
from tests import tables
from tests.comparing import assert_same_table, run_sql

pytestmark = pytest.mark.usefixtures("warehouse")

EXPECTED_SQL_BY_JOB = {
    "backfill_point_in_time_rates": rates_sql.POINT_IN_TIME_RATES,
    "extend_training_set": encoding_sql.EXTENDED_TRAINING_SET,
    "text_relevance_features": preparation_sql.TEXT_SIMILARITIES,
    "scan_log": files_sql.RAW_LOG,
    "scan_tokens": files_sql.RAW_TOKENS,
    "scan_profiles": files_sql.RAW_PROFILES,
    "export_enriched_lines": files_sql.ENRICHED_LINES,
    "combine_exported_logs": files_sql.BOTH_LOGS,
    "export_line_features": files_sql.LINE_FEATURES,
    "combine_exported_targets": files_sql.BOTH_TARGETS,
    "export_later_training_set": files_sql.LATER_TRAINING_SET,
    "typed_log": shared_sql.LOG,
    "typed_unlabelled_log": shared_sql.UNLABELLED_LOG,
    "typed_profiles": preparation_sql.TYPED_PROFILES,
    "parse_log_lines": shared_sql.PARSED_LINES,
    "pair_counts": shared_sql.PAIR_COUNTS,
    "top_pairs": shared_sql.TOP_PAIRS,
    "keep_top_pairs": shared_sql.TOP_PAIR_ROWS,
    "join_query_tokens": preparation_sql.LOG_WITH_QUERIES,
    "join_keyword_tokens": preparation_sql.LOG_WITH_KEYWORDS,
    "join_title_tokens": preparation_sql.LOG_WITH_TITLES,
    "join_description_tokens": preparation_sql.LOG_WITH_DESCRIPTIONS,
    "join_user_profile": preparation_sql.LOG_WITH_PROFILES,
    "enrich_later_log": preparation_sql.ENRICHED_LATER_LOG,
    "enrich_full_log": preparation_sql.ENRICHED_FULL_LOG,
    "prepare_log": shared_sql.PREPARED_LOG,
    "count_prepared_rows": preparation_sql.PREPARED_ROW_COUNT,
    "prepare_unlabelled_log": preparation_sql.PREPARED_UNLABELLED_LOG,
    "key_click_rates": rates_sql.KEY_RATES,
    "pair_click_rates": rates_sql.PAIR_RATES,
    "training_key_rates": rates_sql.TRAINING_KEY_RATES,
    "training_pair_rates": rates_sql.TRAINING_PAIR_RATES,
    "attach_key_rates": rates_sql.LOG_WITH_KEY_RATES,
    "attach_pair_rate": rates_sql.LOG_WITH_PAIR_RATE,
    "scale_key_rates": rates_sql.LOG_WITH_SCALED_KEY_RATES,
    "scale_pair_rate": rates_sql.LOG_WITH_SCALED_PAIR_RATE,
    "full_log_rate_features": rates_sql.FULL_LOG_FEATURES,
    "rates_for_unlabelled_log": rates_sql.UNLABELLED_FEATURES,
    "build_rate_features": rates_sql.FEATURE_TABLE,
    "preview_feature_rows": rates_sql.HIGHEST_TARGETS,
    "category_vocabularies": encoding_sql.VOCABULARIES,
    "uncut_vocabularies": encoding_sql.UNCUT_VOCABULARIES,
    "index_categories": encoding_sql.INDEXED_CATEGORIES,
    "index_full_log": encoding_sql.INDEXED_FULL_LOG,
    "one_hot_encode": encoding_sql.ONE_HOT_BLOCKS,
    "assemble_features": encoding_sql.ENCODED_TRAINING_ROWS,
    "encode_unlabelled_log": encoding_sql.ENCODED_UNLABELLED_ROWS,
    "derive_label": encoding_sql.LABELS,
    "select_training_set": encoding_sql.TRAINING_SLOT_LISTS,
    "build_training_set": encoding_sql.TRAINING_SET,
    "quarantine_log_lines": quality_sql.QUARANTINED_LINES,
    "log_field_profile": quality_sql.FIELD_PROFILE,
    "lookup_key_audit": quality_sql.LOOKUP_AUDIT,
    "missing_lookup_ids": quality_sql.MISSING_IDS,
    "unseen_category_report": quality_sql.UNSEEN_CATEGORIES,
    "preparation_funnel": quality_sql.FUNNEL,
    "top_pair_cut_sizing": quality_sql.CUTOFF_STATS,
    "position_click_rates": reporting_sql.PLACEMENT_RATES,
    "fit_position_effects": reporting_sql.POSITION_EFFECTS,
    "audience_click_rates": reporting_sql.AUDIENCE_RATES,
    "advertiser_rate_totals": reporting_sql.ACCOUNT_TOTALS,
    "best_ads_per_query": reporting_sql.BEST_ADS,
    "creative_click_lift": reporting_sql.CREATIVE_LIFT,
    "ad_rate_drift": reporting_sql.RATE_DRIFT,
    "token_click_rates": reporting_sql.TOKEN_RATES,
    "token_match_click_rates": reporting_sql.WORD_OVERLAP_RATES,
    "approx_frequent_pairs": reporting_sql.HEAVY_PAIRS,
    "approx_rate_quantiles": reporting_sql.RATE_QUANTILES,
    "slot_split_gains": learning_sql.SLOT_GAINS,
    "grow_regression_tree": learning_sql.REGRESSION_TREE,
    "rate_baseline_rmse": evaluation_sql.RATE_ERRORS,
    "rate_ranking_auc": evaluation_sql.RANKING_AUC,
    "merge_key_rate_totals": upkeep_sql.MERGED_KEY_RATES,
    "refresh_top_pairs": upkeep_sql.TOP_PAIR_CHANGES,
    "restate_daily_ad_rates": upkeep_sql.DAILY_AD_RATES,
    "stream_ingest_log_lines": upkeep_sql.FILE_LEDGER,
    "stream_prepare_log": upkeep_sql.PREPARED_LINES,
    "stream_pair_click_rates": upkeep_sql.LATER_PAIR_RATES,
    "stream_hourly_advertiser_rates": upkeep_sql.HOURLY_ADVERTISER_RATES,
}


def assert_job_matches_sql(spark, job_name, data_dir):
    expected = run_sql(EXPECTED_SQL_BY_JOB[job_name], data_dir)
    assert_same_table(jobs()[job_name](spark, data_dir), expected)
    return expected.num_rows


@pytest.mark.parametrize("name", EXPECTED_SQL_BY_JOB)
def test_job_matches_sql_on_dirty_tables(spark, odd_dir, name):
    assert assert_job_matches_sql(spark, name, odd_dir) > 0


@pytest.mark.parametrize(
    "name",
    [
        "top_pairs",
        "prepare_log",
        "build_training_set",
        "preparation_funnel",
        "top_pair_cut_sizing",
        "refresh_top_pairs",
        "grow_regression_tree",
        "enrich_full_log",
        "uncut_vocabularies",
    ],
)
def test_job_matches_sql_when_cutoff_drops_pairs(spark, supplied_dir, name):
    assert assert_job_matches_sql(spark, name, supplied_dir) > 0


@pytest.mark.parametrize(
    "name",
    [
        "prepare_log",
        "full_log_rate_features",
        "encode_unlabelled_log",
        "token_match_click_rates",
        "creative_click_lift",
        "index_full_log",
        "stream_prepare_log",
        "backfill_point_in_time_rates",
        "text_relevance_features",
    ],
)
def test_job_matches_sql_with_broadcast_disabled(spark, tmp_path, no_broadcasts, name):
    assert (
        assert_job_matches_sql(
            spark, name, tables.write(tmp_path, tables.make_dirty_tables())
        )
        > 0
    )


@pytest.mark.parametrize(
    "name",
    [
        "build_training_set",
        "log_field_profile",
        "lookup_key_audit",
        "unseen_category_report",
        "preparation_funnel",
        "top_pair_cut_sizing",
        "advertiser_rate_totals",
        "approx_rate_quantiles",
        "rate_baseline_rmse",
        "rate_ranking_auc",
        "restate_daily_ad_rates",
        "stream_pair_click_rates",
    ],
)
def test_job_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_job_matches_sql(spark, name, empty_dir)
