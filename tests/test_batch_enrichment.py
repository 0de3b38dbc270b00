"""Tests that lookups run concurrently, so a batch only waits for the slowest one."""

from threading import Barrier

from adclick.operators.buckets import BucketedSide
from adclick.operators.enrichment import BatchEnricher, Lookups
from adclick.session import BROADCAST_BYTES_SETTING
from tests.comparing import settings


def test_large_lookups_are_filtered_to_batch_keys_concurrently(spark, monkeypatch):
    barrier = Barrier(2, timeout=60)
    original_for_rows = BucketedSide.for_rows

    def for_rows_with_barrier(side, rows):
        barrier.wait()
        return original_for_rows(side, rows)

    monkeypatch.setattr(BucketedSide, "for_rows", for_rows_with_barrier)
    ids_df = spark.range(500).selectExpr("string(id)")
    lookups = Lookups(
        {"query_dim": ids_df.toDF("query_id"), "user_dim": ids_df.toDF("user_id")}
    )
    batch_df = spark.range(3).selectExpr(
        "string(id) AS query_id", "string(id - 1) AS user_id"
    )
    with settings(spark, {BROADCAST_BYTES_SETTING: "2000"}):
        enriched_df = BatchEnricher(lookups).enrich(batch_df)
    assert sorted(enriched_df.collect()) == [("1", "0"), ("2", "1")]
