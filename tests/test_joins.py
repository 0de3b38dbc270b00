"""Tests that size-aware joins return the same rows with every strategy and handle key skew."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, raise_error, spark_partition_id

from adclick.functions.literals import create_literal_df
from adclick.operators import buckets
from adclick.operators.encoding import Vocabulary
from adclick.operators.enrichment import Lookups
from adclick.operators.joins import attach, measure_join_sides, narrowed, store_side
from adclick.session import BROADCAST_BYTES_SETTING
from adclick.sources.scratch import materialize
from tests.comparing import get_physical_plan, settings

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize("threshold", ["10MB", "-1"])
def test_join_is_null_safe_and_fans_out_on_duplicate_keys(spark, how, threshold):
    keys = (
        ["hot"] * 900 + [None] * 900 + ["unknown"] * 600 + [str(n) for n in range(600)]
    )
    lookup_rows = [
        ("hot", 1),
        ("hot", 2),
        (None, 3),
        ("7", 4),
        ("7", 4),
        ("007", 5),
        ("", 6),
    ]
    df = create_literal_df(spark, [(key,) for key in keys], "key STRING")
    sides = measure_join_sides(
        [(create_literal_df(spark, lookup_rows, "key STRING, value INT"), ["key"])],
        unique=False,
    )

    unmatched = [None] if how == "left" else []
    expected = Counter(
        (key, value)
        for key in keys
        for value in [value for lookup_key, value in lookup_rows if lookup_key == key]
        or unmatched
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        assert Counter(map(tuple, attach(df, sides, how).collect())) == expected


@pytest.mark.parametrize(
    "other_column", ["id", "0"], ids=["different rows", "exact copies"]
)
def test_hot_key_is_distributed_across_partitions(spark, no_broadcasts, other_column):
    df = spark.range(0, 90_000, numPartitions=1).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", f"{other_column} AS other"
    )
    sides = measure_join_sides(
        [(spark.range(90_000).selectExpr("id AS key", "-id AS value"), ["key"])]
    )
    with settings(spark, NO_COALESCE_CONF):
        partition_counts = (
            attach(df, sides, "inner").groupBy(spark_partition_id()).count().collect()
        )
    partition_sizes = [size for _, size in partition_counts]
    assert sum(partition_sizes) == 90_000
    assert max(partition_sizes) < 2 * 90_000 / len(partition_sizes)


@pytest.mark.parametrize("hot", ["'hot'", "NULL"])
def test_precomputed_counts_mitigate_skew_without_scan(spark, no_broadcasts, hot):
    df = spark.range(90_000).selectExpr(
        "id", f"if(id % 3 = 0, {hot}, string(id)) AS ad_id"
    )
    vocabulary = Vocabulary.fit(df, ["ad_id"])
    fail_on_scan_df = df.withColumn("id", raise_error("scanned").cast("long"))
    vocabulary.with_indexes(fail_on_scan_df, ["ad_id"], counted=True)

    with settings(spark, NO_COALESCE_CONF):
        indexed_df = vocabulary.with_indexes(df, ["ad_id"], counted=True)
        stats_df = indexed_df.groupBy(spark_partition_id()).agg(
            count("*"), F.max("ad_id_index")
        )
        partition_sizes = [size for _, size, _ in stats_df.collect()]
    assert sum(partition_sizes) == 90_000
    assert max(partition_sizes) < 2 * 90_000 / len(partition_sizes)


@pytest.mark.parametrize("n_wanted", [3, 600])
def test_bucketed_side_is_prefiltered_without_shuffle(spark, monkeypatch, n_wanted):
    (side,) = measure_join_sides(
        [(spark.range(5_000).withColumn("value", -col("id")), ["id"])]
    )
    bucketed_side = buckets.BucketedSide.store(side, bucket_bytes=20_000)
    plans = []

    def capture_plan_and_materialize(df, label):
        plans.append(get_physical_plan(df))
        return materialize(df, label)

    monkeypatch.setattr(buckets, "materialize", capture_plan_and_materialize)
    # 600 keys exceed the size limit for a single broadcast.
    with settings(spark, {BROADCAST_BYTES_SETTING: "10000"}):
        filtered_side = bucketed_side.for_rows(spark.range(n_wanted))
    assert sorted(filtered_side.table.collect()) == [
        (key, -key) for key in range(n_wanted)
    ]
    assert "hashpartitioning" not in plans[-1]
    assert "PartitionFilters: [_bucket" in plans[-1]


def test_broadcasts_only_sides_within_threshold(spark):
    def make_sides(text_length):
        df = spark.range(100).selectExpr(
            "id", f"repeat('x', int(id) + {text_length}) AS text"
        )
        return measure_join_sides([(df, ["id"])])

    with settings(spark, {BROADCAST_BYTES_SETTING: "50000"}):
        assert "Broadcast" in get_physical_plan(attach(spark.range(10), make_sides(1)))
        assert "Broadcast" not in get_physical_plan(
            attach(spark.range(10), make_sides(1_000))
        )


def test_large_side_is_prefiltered_only_for_small_key_sets(spark):
    (side,) = measure_join_sides(
        [(spark.range(5_000).withColumn("value", lit(1)), ["id"])]
    )
    with settings(spark, {BROADCAST_BYTES_SETTING: "10000"}):
        (filtered_side,) = narrowed([side], spark.range(3).union(spark.range(3)))
        assert narrowed([side], spark.range(4_000)) == [side]
        assert narrowed([side], spark.range(3).toDF("other")) == [side]
    assert sorted(filtered_side.table.collect()) == [(0, 1), (1, 1), (2, 1)]
    assert filtered_side.n_bytes < 10_000


@pytest.mark.parametrize("n_rows", [0, 300])
def test_store_side_size_matches_measured_size(spark, n_rows):
    df = spark.range(n_rows).selectExpr(
        "id", "nullif(repeat('é', int(id)), '') AS text"
    )
    side = store_side(df.distinct(), ["id"], "side")
    assert side.n_bytes == measure_join_sides([(df, ["id"])])[0].n_bytes
    assert sorted(side.table.collect()) == df.collect()


def test_clearly_oversized_lookup_is_sized_without_scan(spark, tmp_path):
    users_dir = str(tmp_path / "user profiles")
    spark.range(5_000).selectExpr("string(id) AS user_id").write.parquet(users_dir)
    fail_on_scan_df = spark.read.parquet(users_dir).withColumn(
        "age", raise_error("user_id").cast("int")
    )
    queries_df = create_literal_df(
        spark, [("1", "a")], "query_id STRING, query_tokens STRING"
    )
    with settings(spark, {BROADCAST_BYTES_SETTING: "100"}):
        large_side, small_side = Lookups(
            {"user_dim": fail_on_scan_df, "query_dim": queries_df}
        ).sides
    assert large_side.n_bytes > 100 >= small_side.n_bytes > 0


def test_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="left or inner"):
        attach(spark.range(1), [], "full")
