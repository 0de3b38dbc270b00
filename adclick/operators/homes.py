"""Bucket a large table once so that later joins do not need to shuffle it."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    when,
    xxhash64,
)

from adclick.session import (
    clone_session_with_defaults,
    get_shuffle_partitions,
    get_max_partition_bytes,
)
from adclick.sources.folders import estimate_file_bytes
from adclick.sources.scratch import materialize_buckets

# The column that identifies a row's bucket.
BUCKET_COLUMN = "_home"

# A key with more than 1/8 of a bucket's rows is hot and is distributed across all buckets.
_KEYS_PER_BUCKET = 8
_CANDIDATE_KEYS_PER_BUCKET = 32
# Each task sorts its rows by bucket before writing, and can sort this much without spilling.
_MAX_SORT_BYTES = 256 * 2**20
_MAX_SCANS = 8


def materialize_bucketed(
    df: DataFrame, keys: Sequence[str], n_buckets: int, sample: DataFrame
) -> DataFrame:
    """Add `BUCKET_COLUMN` and write balanced buckets, co-locating rows by key except for hot keys.

    The result uses a separate session in which joining or grouping on `BUCKET_COLUMN` plus any
    other columns needs no shuffle. Hot keys are detected from `sample`. Missing one causes skew
    but does not affect correctness.
    """
    spark = df.sparkSession
    key_hash = xxhash64(*keys)
    hot_threshold = max(sample.count() / (_KEYS_PER_BUCKET * n_buckets), 1)
    hot_keys = (
        sample.groupBy(key_hash).count().filter(col("count") > hot_threshold).collect()
    )
    # A row is valid in any bucket, so it is safe for a retried task to assign different ids.
    salt = when(
        key_hash.isin([row[0] for row in hot_keys]), monotonically_increasing_id()
    )
    bucket_key = _find_bucket_keys(spark, n_buckets)[
        pmod(salt.otherwise(key_hash), n_buckets).cast("int")
    ]
    with_bucket = df.withColumn(BUCKET_COLUMN, bucket_key)
    materialized = materialize_buckets(
        with_bucket,
        [BUCKET_COLUMN],
        n_buckets,
        _create_bucket_join_session(spark, n_buckets),
    )
    # Spark reads one bucket per task only if the scan uses the bucket column, so filter on it.
    return materialized.filter(col(BUCKET_COLUMN).isNotNull())


def split_for_sort(
    df: DataFrame, keys: Sequence[str], n_buckets: int, n_bytes: float
) -> DataFrame:
    """Split `df` into tasks small enough for `materialize_bucketed` to sort without spilling.

    `n_bytes` is the in-memory size of `df`. An input split of ids can decompress to a gigabyte,
    in which case several tasks scan it, each keeping the rows for a subset of the buckets.
    """
    spark = df.sparkSession
    n_splits = estimate_file_bytes(df) / get_max_partition_bytes(spark)
    task_bytes = n_bytes / max(n_splits, spark.sparkContext.defaultParallelism)
    n_scans = min(math.ceil(task_bytes / _MAX_SORT_BYTES), _MAX_SCANS)
    if n_scans <= 1:
        return df
    scan_id = pmod(xxhash64(*keys), n_buckets) % n_scans
    scans = (df.filter(scan_id == index) for index in range(n_scans))
    return reduce(lambda left, right: left.union(right), scans)


def _find_bucket_keys(spark: SparkSession, n_buckets: int) -> Column:
    """Return an array with one integer per bucket that Spark hashes to that bucket."""
    candidates = spark.range(0, _CANDIDATE_KEYS_PER_BUCKET * n_buckets, numPartitions=1)
    bucket_keys = candidates.groupBy(pmod(F.hash("id"), n_buckets)).min("id").collect()
    return lit([key for _, key in sorted(bucket_keys)]).cast("array<bigint>")


def _create_bucket_join_session(spark: SparkSession, n_buckets: int) -> SparkSession:
    # Shuffled key rows are so narrow that a default 64 MB partition would exceed sort memory.
    session = clone_session_with_defaults(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m"}
    )
    session.conf.set(
        "spark.sql.shuffle.partitions", max(get_shuffle_partitions(spark), n_buckets)
    )
    session.conf.set("spark.sql.requireAllClusterKeysForCoPartition", False)
    session.conf.set("spark.sql.sources.bucketing.enabled", True)
    session.conf.set("spark.sql.sources.bucketing.autoBucketedScan.enabled", False)
    return session
