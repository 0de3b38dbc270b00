"""Tests that large layers of stored totals are repartitioned by key before any aggregation."""

import re

from adclick.operators import stacking
from adclick.queries import upkeep, upkeep_sql
from adclick.sources import versioned
from tests.comparing import assert_same_table, get_physical_plan, run_sql


def test_merge_partition_count_scales_with_stored_size(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(stacking, "_MAX_BYTES_IN_ONE_SCAN", 0)
    monkeypatch.setattr(versioned, "_MERGED_BYTES_PER_TASK", 300)
    merged_df = upkeep.merge_key_rate_totals(spark, odd_dir)

    plan = get_physical_plan(merged_df)
    assert "HashAggregate" not in plan.partition("Exchange")[2]
    assert int(re.search(r"(\d+)\), REPARTITION_BY_NUM", plan)[1]) > 8
    assert_same_table(merged_df, run_sql(upkeep_sql.MERGED_KEY_RATES, odd_dir))
