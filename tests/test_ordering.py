"""Test distributed ranking, prefix sums and filtering to the most frequent pairs."""

import random
from itertools import accumulate

import pytest
from pyspark.sql.functions import desc

from adclick.functions.literals import create_literal_df
from adclick.operators import ordering, pairs
from tests.comparing import settings
from tests.tables import make_typed_df

GROUP_SIZES = {"a": 1, "hot": 700, "z": 150}


@pytest.fixture
def numbers(spark):
    """Yield a DataFrame of grouped numbers in random order, with AQE partition coalescing disabled."""
    rows = [
        (group, number) for group, size in GROUP_SIZES.items() for number in range(size)
    ]
    random.Random(1).shuffle(rows)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield create_literal_df(spark, rows, "name STRING, number INT")


def test_ranks_continue_across_range_partitions(numbers):
    ranked_df, sizes = ordering.rank_in_groups(
        numbers, "name", [desc("number")], "rank"
    )
    assert sizes == GROUP_SIZES
    assert len(ranked_df.inputFiles()) > len(GROUP_SIZES)
    assert all(
        rank == GROUP_SIZES[name] - 1 - number
        for name, number, rank in ranked_df.collect()
    )


def test_prefix_sums_continue_across_range_partitions(numbers):
    rows = ordering.with_exclusive_prefix_sum(
        numbers, "name", ["number"], "number", "before"
    ).collect()
    expected = list(accumulate(range(700), initial=0))
    assert len(rows) == sum(GROUP_SIZES.values())
    assert all(prefix_sum == expected[number] for _, number, prefix_sum in rows)


def test_top_n_is_correct_with_multi_stage_merge(numbers, monkeypatch):
    monkeypatch.setattr(ordering, "_MAX_ROWS_PER_MERGE", 1)
    top_rows = ordering.top_n(numbers, ["number", "name"], 4, "rank").collect()
    assert top_rows == [("a", 0, 1), ("hot", 0, 2), ("z", 0, 3), ("hot", 1, 4)]


@pytest.mark.parametrize("short_list", [100, 0], ids=["one task", "distributed"])
def test_ties_sort_nulls_first_then_by_code_point(spark, monkeypatch, short_list):
    monkeypatch.setattr(pairs, "_SHORT_LIST", short_list)
    expected_order = [
        ("z", "1"),
        (None, "2"),
        ("10", None),
        ("10", "1"),
        ("9", "1"),
        ("～", "1"),
    ]
    rows = [("\U0001f600", "1"), *expected_order] * 2 + [("z", "1"), ("0", "0")]
    counts_df = pairs.count_pairs(make_typed_df(spark, "ad_id query_id", rows))
    ranked_rows = pairs.rank_pairs(counts_df, 6).orderBy("pair_rank").collect()
    assert [row[:2] for row in ranked_rows] == expected_order
    assert [row.pair_rank for row in ranked_rows] == [1, 2, 3, 4, 5, 6]


def test_top_pairs_filter_keeps_all_matching_rows_and_is_idempotent(spark):
    log_df = make_typed_df(
        spark, "ad_id query_id", [("1", "1")] * 3 + [(None, "2"), ("2", "2")] * 2
    )
    for _ in range(2):
        filtered_df = pairs.filter_by_pairs(log_df, pairs.get_top_pairs(log_df, 2))
        assert (
            filtered_df.orderBy("query_id").collect()
            == [("1", "1", 3)] * 3 + [(None, "2", 2)] * 2
        )
        log_df = filtered_df.drop("pair_rows")
