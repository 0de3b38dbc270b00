"""Tests that ad ID columns are excluded from log shuffles and restored unchanged."""

import re
from collections import Counter
from itertools import product

import pytest
from pyspark.sql.functions import xxhash64

from adclick.functions.literals import create_literal_df
from adclick.operators import joins
from tests.comparing import get_physical_plan, settings

JOIN_KEYS = ("user_id", "ad_id", "title_id", "keyword_id")
LOOKUP_ROWS = [("a", 1), ("a", 2), (None, 3)]
ROWS = [
    ("url", *ids) for ids in product(["a", "unknown", None], repeat=len(JOIN_KEYS))
] * 2


def join_test_lookups(spark, how):
    log_df = create_literal_df(
        spark, ROWS, ", ".join(f"{name} STRING" for name in ("display_url", *JOIN_KEYS))
    )
    sides = [
        (create_literal_df(spark, LOOKUP_ROWS, f"{key} STRING, of_{key} INT"), [key])
        for key in JOIN_KEYS
    ]
    return joins.attach(log_df, joins.measure_join_sides(sides, unique=False), how)


def expected(how):
    def get_matches(join_key):
        matches = [value for key, value in LOOKUP_ROWS if key == join_key]
        return matches or ([None] if how == "left" else [])

    return Counter(
        (*row, *values)
        for row in ROWS
        for values in product(*map(get_matches, row[1:]))
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_ad_id_columns_are_restored_after_last_shuffle(spark, no_broadcasts, how):
    joined_df = join_test_lookups(spark, how)
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert re.search("ReadSchema: struct<display_url", get_physical_plan(joined_df))
    assert Counter(map(tuple, joined_df.collect())) == expected(how)


def test_hash_collisions_do_not_change_join_results(spark, no_broadcasts, monkeypatch):
    monkeypatch.setattr(joins, "_code_of", lambda columns: xxhash64(*columns) % 2)
    assert Counter(map(tuple, join_test_lookups(spark, "left").collect())) == expected(
        "left"
    )
