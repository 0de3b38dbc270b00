"""Test physical plan properties that matter at scale but are not visible in small test results."""

import re

import pytest

from adclick.queries import learning, preparation, rates, reporting
from tests.comparing import get_physical_plan

pytestmark = pytest.mark.usefixtures("warehouse")


def test_top_pairs_prunes_columns_and_avoids_global_sort(spark, odd_dir):
    plan = get_physical_plan(preparation.top_pairs(spark, odd_dir))
    assert "ReadSchema: struct<ad_id:string,query_id:string>" in plan
    assert "partial_count" in plan
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan


def test_eight_rate_tables_share_one_scan_and_one_shuffle(spark, odd_dir):
    plan = get_physical_plan(rates.key_click_rates(spark, odd_dir))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)


def test_rate_features_scan_once_per_rate_and_use_no_window(spark, odd_dir):
    plan = get_physical_plan(rates.full_log_rate_features(spark, odd_dir))
    assert plan.count("FileScan") == 10
    assert "Window" not in plan


def test_best_ads_apply_window_group_limit_before_shuffle(spark, odd_dir):
    plan = get_physical_plan(reporting.best_ads_per_query(spark, odd_dir))
    assert re.search("WindowGroupLimit.*Partial", plan)


def test_scoring_adds_no_join_shuffle_or_python_udf(warehouse, odd_dir):
    tables = warehouse(odd_dir)
    plan = get_physical_plan(tables.model.score(tables.training_rows))
    assert not re.search("Join|Exchange|Python", plan)


@pytest.mark.parametrize(
    "job",
    [
        preparation.enrich_full_log,
        reporting.approx_frequent_pairs,
        reporting.token_click_rates,
        learning.slot_split_gains,
    ],
)
def test_all_joins_are_equi_joins(spark, odd_dir, job):
    assert not re.search(
        "Cartesian|NestedLoop|Python", get_physical_plan(job(spark, odd_dir))
    )
