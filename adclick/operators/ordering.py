"""Ranking, running totals and top-N queries for tables too large to sort in one task.

Every `order` argument must be a total order (no ties), so results never depend on partitioning.
"""

import math
from collections import Counter
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from adclick.functions.literals import collection_literal
from adclick.session import get_shuffle_partitions
from adclick.sources.scratch import materialize

Order = Sequence[Column | str]

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_ROW_NUMBER_MASK = 2**33 - 1
_MAX_ROWS_PER_MERGE = 10_000_000


def _row_index_in_partition() -> Column:
    return monotonically_increasing_id().bitwiseAND(_ROW_NUMBER_MASK)


def top_n(table: DataFrame, order: Order, n: int, rank_column: str) -> DataFrame:
    """Return the top `n` rows, ranked from 1 in `rank_column`. They must fit in one task.

    Spark sends the top `n` rows of every partition to a single task. With thousands of partitions
    that is too many rows, so an intermediate merge stage reduces them first.
    """
    n_partitions = get_shuffle_partitions(table.sparkSession)
    if n * n_partitions > _MAX_ROWS_PER_MERGE:
        candidates = table.sortWithinPartitions(*order).withColumn(
            "_place", _row_index_in_partition()
        )
        candidates = candidates.filter(col("_place") < n).drop("_place")
        table = candidates.repartition(math.isqrt(n_partitions), *table.columns)
    top_rows = table.orderBy(*order).limit(n)
    return top_rows.withColumn(rank_column, row_number().over(Window.orderBy(*order)))


def top_n_per_group(
    table: DataFrame, group_column: str, order: Order, n: int, rank_column: str
) -> DataFrame:
    """Return the top `n` rows of each group, ranked from 1 in `rank_column`. Intended for small `n`.

    Spark also applies the limit before the shuffle, so a skewed group shuffles only `n` rows per
    partition.
    """
    ranked = table.withColumn(
        rank_column, row_number().over(Window.partitionBy(group_column).orderBy(*order))
    )
    return ranked.filter(col(rank_column) <= n)


def rank_in_groups(
    table: DataFrame, group_column: str, order: Order, name: str
) -> tuple[DataFrame, dict[str, int]]:
    """Return the rows with a zero-based rank within their group, and the size of each group.

    `group_column` must be a low-cardinality string column. Range partitions are sorted in parallel
    and materialized, so a group can be any size. Only row counts are collected to the driver,
    about one per shuffle partition.
    """
    partitioned = table.repartitionByRange(group_column, *order).sortWithinPartitions(
        group_column, *order
    )
    position_columns = {
        "_range": spark_partition_id(),
        "_place": _row_index_in_partition(),
    }
    materialized = materialize(partitioned.withColumns(position_columns), "sorted")

    group_sizes = Counter()
    partition_sizes = Counter()
    for group_name, partition_id, n_rows in sorted(
        materialized.groupBy(group_column, "_range").count().collect()
    ):
        group_sizes[group_name] += n_rows
        partition_sizes[partition_id] += n_rows
    preceding_sizes = (
        partition_sizes[index] for index in range(max(partition_sizes, default=0))
    )
    partition_offsets = list(accumulate(preceding_sizes, initial=0))
    group_offsets = dict(
        zip(group_sizes, accumulate(group_sizes.values(), initial=0), strict=False)
    )

    position = collection_literal(partition_offsets, "ARRAY<BIGINT>")[
        col("_range")
    ] + col("_place")
    rank = (
        position
        - collection_literal(group_offsets, "MAP<STRING, BIGINT>")[col(group_column)]
    )
    return materialized.select(*table.columns, rank.alias(name)), dict(group_sizes)


def with_exclusive_prefix_sum(
    table: DataFrame, group_column: str, order: Order, weight_column: str, name: str
) -> DataFrame:
    """Add the sum of `weight_column` over the preceding rows in each group, for groups of any size.

    Groups are range partitioned. Each partition computes a local prefix sum, which is then offset
    by the group's total from preceding partitions.
    """
    partitioned = table.repartitionByRange(group_column, *order).withColumn(
        "_range", spark_partition_id()
    )
    materialized = materialize(partitioned, "ranges")

    def sum_preceding(window: WindowSpec) -> Column:
        return F.sum(weight_column).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    # Only a partition's first group can start in an earlier partition, so there is at most one
    # offset row per partition.
    preceding_total = sum_preceding(Window.partitionBy(group_column).orderBy("_range"))
    offsets = (
        materialized.groupBy(group_column, "_range")
        .agg(F.sum(weight_column).alias(weight_column))
        .select(group_column, "_range", preceding_total.alias("_carried"))
        .filter("_carried IS NOT NULL")
    )
    local_sum = sum_preceding(
        Window.partitionBy(group_column, "_range").orderBy(*order)
    )
    total = coalesce("_carried", lit(0)) + coalesce(local_sum, lit(0))
    joined = materialized.join(broadcast(offsets), [group_column, "_range"], "left")
    return joined.select(*table.columns, total.alias(name))
