"""Test that materialized logs are aggregated per ID column, so no task holds the values of all columns."""

from adclick.operators import stacking
from adclick.operators.encoding import Vocabulary
from adclick.operators.rates import explode_rate_keys
from adclick.schema import COUNT_FIELDS, ID_FIELDS
from tests.comparing import assert_same_table, get_physical_plan


def test_large_materialized_log_is_scanned_once_per_key(
    warehouse, odd_dir, monkeypatch
):
    monkeypatch.setattr(stacking, "_MAX_BYTES_IN_ONE_SCAN", 0)
    log_df = warehouse(odd_dir).log
    per_key_df, single_scan_df = (
        explode_rate_keys(log_df, COUNT_FIELDS, stored=stored)
        for stored in (True, False)
    )
    assert [
        get_physical_plan(df).count("FileScan") for df in (per_key_df, single_scan_df)
    ] == [9, 1]
    assert_same_table(per_key_df, single_scan_df.toArrow())


def test_vocabulary_ranks_are_independent_of_scan_strategy(
    warehouse, odd_dir, monkeypatch
):
    monkeypatch.setattr(stacking, "_MAX_BYTES_IN_ONE_SCAN", 0)
    log_df = warehouse(odd_dir).log
    per_key_df, single_scan_df = (
        Vocabulary.fit(log_df, ID_FIELDS, stored=stored).table
        for stored in (True, False)
    )
    assert_same_table(per_key_df, single_scan_df.toArrow())
