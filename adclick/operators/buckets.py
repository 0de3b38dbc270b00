"""Large lookup tables bucketed by join key, for repeated joins against small batches."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, pmod, xxhash64

from adclick.operators.joins import (
    JoinSide,
    measure_join_sides,
    null_safe_join,
    row_bytes_sql,
    union_all,
)
from adclick.session import get_broadcast_threshold
from adclick.sources.scratch import materialize

_BUCKET_BYTES = 32 * 2**20
_MAX_BUCKETS = 2**14


@dataclass(frozen=True)
class BucketedSide:
    """A join side stored with one partition directory per hash bucket of its join keys."""

    side: JoinSide
    stored: DataFrame
    n_buckets: int

    @classmethod
    def store(cls, side: JoinSide, bucket_bytes: int = _BUCKET_BYTES) -> "BucketedSide":
        """Write a join side partitioned by hash bucket, so later joins need not shuffle it."""
        n_buckets = min(max(math.ceil(side.n_bytes / bucket_bytes), 1), _MAX_BUCKETS)
        bucketed_df = side.table.withColumn("_bucket", _bucket(side.keys, n_buckets))
        return cls(
            side,
            materialize(bucketed_df.repartition("_bucket"), "buckets", "_bucket"),
            n_buckets,
        )

    def for_rows(self, batch_df: DataFrame) -> JoinSide:
        """Filter the join side to rows that `batch_df` can match, reading only the relevant buckets.

        The batch's join keys are broadcast in groups of buckets that fit the broadcast threshold.
        A bucket whose keys alone exceed it is included unfiltered, as most of it is needed anyway.
        """
        keys = self.side.keys
        threshold = get_broadcast_threshold(batch_df.sparkSession)
        keys_df = batch_df.select(*keys).distinct()
        bucketed_keys_df = materialize(
            keys_df.withColumn("_bucket", _bucket(keys, self.n_buckets)), "keys"
        )
        key_sizes = (
            bucketed_keys_df.groupBy("_bucket")
            .agg(F.sum(expr(row_bytes_sql(keys_df))))
            .collect()
        )

        def filter_buckets(df: DataFrame, buckets: Sequence[int]) -> DataFrame:
            buckets_sql = ", ".join(map(str, buckets)) or "NULL"
            return df.filter(f"_bucket IN ({buckets_sql})").drop("_bucket")

        lookup_dfs = [
            filter_buckets(
                self.stored,
                [bucket for bucket, n_bytes in key_sizes if n_bytes > threshold],
            )
        ]
        for buckets in _group_by_size_limit(threshold, key_sizes):
            broadcast_keys_df = broadcast(filter_buckets(bucketed_keys_df, buckets))
            lookup_dfs.append(
                null_safe_join(
                    filter_buckets(self.stored, buckets),
                    broadcast_keys_df,
                    keys,
                    "left_semi",
                )
            )
        return measure_join_sides(
            [(materialize(union_all(lookup_dfs), "narrowed"), keys)], self.side.unique
        )[0]


def _bucket(keys: Sequence[str], n_buckets: int) -> Column:
    return pmod(xxhash64(*keys), n_buckets)


def _group_by_size_limit(
    max_bytes: int, sizes: Sequence[tuple[int, int]]
) -> Iterator[list[int]]:
    group, group_bytes = [], 0
    for bucket, n_bytes in sorted(sizes):
        if n_bytes > max_bytes:
            continue
        if group_bytes + n_bytes > max_bytes:
            yield group
            group, group_bytes = [], 0
        group.append(bucket)
        group_bytes += n_bytes
    if group:
        yield group
