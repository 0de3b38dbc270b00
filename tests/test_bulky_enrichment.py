"""Tests for enriching the full log with lookup tables too large to broadcast."""

from adclick.queries import preparation, preparation_sql
from tests import tables
from tests.comparing import (
    NO_BROADCAST_SETTINGS,
    assert_same_table,
    get_physical_plan,
    run_sql,
    settings,
)


def test_enrich_full_log_joins_lookups_without_shuffle(spark, tmp_path):
    data_dir = tables.write(tmp_path, tables.make_dirty_tables())
    with settings(spark, NO_BROADCAST_SETTINGS):
        enriched_df = preparation.enrich_full_log(spark, data_dir)
        assert "Exchange" not in get_physical_plan(enriched_df)
    assert_same_table(enriched_df, run_sql(preparation_sql.ENRICHED_FULL_LOG, data_dir))
