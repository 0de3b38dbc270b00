"""Tests that a large key-only lookup filters and fans out log rows without shuffling the log."""

from collections import Counter

import pytest

from adclick.functions.literals import create_literal_df
from adclick.operators.enrichment import Lookups, enrich
from adclick.session import BROADCAST_BYTES_SETTING
from tests.comparing import get_physical_plan, settings


@pytest.mark.parametrize(("n_unknown", "n_nulls"), [(2, 0), (2, 3), (300, 1)])
def test_log_is_shuffled_only_if_many_keys_are_missing_or_duplicated(
    spark, n_unknown, n_nulls
):
    lookup_keys = [*map(str, range(500)), "7", "7", "499", *[None] * n_nulls]
    log_keys = [*map(str, range(-n_unknown, 400)), "7", "007", None, None]
    log_df, lookup_df = (
        create_literal_df(spark, [(key,) for key in keys], "query_id STRING")
        for keys in (log_keys, lookup_keys)
    )
    with settings(spark, {BROADCAST_BYTES_SETTING: "2000"}):
        enriched_df = enrich(log_df, Lookups({"query_dim": lookup_df}))
    assert ("hashpartitioning" in get_physical_plan(enriched_df)) == (n_unknown == 300)
    expected = Counter(
        (key,) for key in log_keys for lookup_key in lookup_keys if key == lookup_key
    )
    assert Counter(map(tuple, enriched_df.collect())) == expected
