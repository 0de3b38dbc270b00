"""Tests for rate features when the rate tables are too large to broadcast."""

from adclick.queries import rates, rates_sql
from tests import tables
from tests.comparing import (
    NO_BROADCAST_SETTINGS,
    assert_same_table,
    get_physical_plan,
    run_sql,
    settings,
)


def test_scale_key_rates_joins_rates_without_shuffle(spark, tmp_path):
    data_dir = tables.write(tmp_path, tables.make_dirty_tables())
    with settings(spark, NO_BROADCAST_SETTINGS):
        scaled_df = rates.scale_key_rates(spark, data_dir)
        assert "Exchange" not in get_physical_plan(scaled_df)
    assert_same_table(scaled_df, run_sql(rates_sql.LOG_WITH_SCALED_KEY_RATES, data_dir))
