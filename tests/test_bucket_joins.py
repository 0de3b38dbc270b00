"""Tests that a large log uses bucketed joins and returns the same rows as a shuffle join."""

from collections import Counter
from itertools import product

import pytest
from pyspark.sql.functions import spark_partition_id

from adclick.functions.literals import create_literal_df
from adclick.operators.joins import attach, measure_join_sides
from adclick.sources.scratch import materialize
from tests.comparing import NO_BROADCAST_SETTINGS, get_physical_plan, settings

JOIN_KEYS = ("user_id", "ad_id", "title_id", "keyword_id")
LOOKUP_ROWS = [("0", 1), ("0", 2), (None, 3)]
ROWS = list(product(["0", "unknown", None], repeat=len(JOIN_KEYS))) * 20


@pytest.mark.parametrize("how", ["left", "inner"])
def test_null_unmatched_and_duplicate_keys_join_without_shuffle(spark, how):
    def get_matches(join_key):
        matches = [value for key, value in LOOKUP_ROWS if key == join_key]
        return matches or ([None] if how == "left" else [])

    log_df = materialize(
        create_literal_df(spark, ROWS, ", ".join(f"{key} STRING" for key in JOIN_KEYS)),
        "log",
    )
    sides = [
        (create_literal_df(spark, LOOKUP_ROWS, f"{key} STRING, of_{key} INT"), [key])
        for key in JOIN_KEYS
    ]
    with settings(spark, NO_BROADCAST_SETTINGS):
        joined_df = attach(log_df, measure_join_sides(sides, unique=False), how)
        assert "Exchange" not in get_physical_plan(joined_df)
    expected = Counter(
        (*row, *values) for row in ROWS for values in product(*map(get_matches, row))
    )
    assert Counter(map(tuple, joined_df.collect())) == expected
    assert not spark.catalog.listTables(pattern="adclick*")


def test_hot_key_is_distributed_across_buckets(spark):
    log_df = spark.range(90_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    sides = [
        (spark.range(90_000).selectExpr(f"id AS {key}", f"-id AS of_{key}"), [key])
        for key in log_df.columns
    ]
    with settings(spark, NO_BROADCAST_SETTINGS):
        joined_df = attach(materialize(log_df, "log"), measure_join_sides(sides))
        assert "Exchange" not in get_physical_plan(joined_df)
        sizes = [
            size
            for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert (
        sum(sizes)
        == joined_df.filter("of_key = -key AND of_id = -id").count()
        == 90_000
    )
    assert max(sizes) < 2 * 90_000 / len(sizes)
