"""Null-safe joins between a large, skewed table and tables of any size.

Each join side is measured first. Sides within the broadcast threshold are broadcast. The rest
are shuffled, with each hot key salted across enough partitions to keep tasks roughly balanced.
Both strategies return the same rows.

Ad id columns make up most of a log row. When several sides keyed on them need a shuffle, a
single surrogate key replaces those columns until the last join.

A large table with several large sides is written once to compressed buckets instead of being
shuffled. Only each bucket's distinct keys are shuffled to join with a side, and the matching
rows are written to the corresponding buckets.
"""

import math
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import groupby

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import NumericType

from adclick.functions.literals import create_literal_df, sql_name
from adclick.operators.homes import BUCKET_COLUMN, split_for_sort, materialize_bucketed
from adclick.schema import AD_ID_FIELDS
from adclick.session import (
    get_broadcast_threshold,
    run_concurrently,
    get_shuffle_partitions,
)
from adclick.sources.folders import estimate_file_bytes
from adclick.sources.scratch import materialize, materialize_buckets

# Fraction of rows sampled to detect hot keys when counts are unavailable. Missing one causes
# skew but does not affect correctness.
_SAMPLE_FRACTION = 0.01
_SAMPLE_SEED = 42
_MIN_SAMPLE_COUNT = 2
# Each salt of a hot key covers at most about 1/8 of an average partition's rows.
_SALTS_PER_PARTITION = 8
# Random seed values per salt, enough to keep the salts' row counts within 1/8 of each other.
_SEEDS_PER_SALT = 8
# Pre-joining costs about two shuffles of the log, so it pays off with three or more sides.
_MIN_PREJOIN_SIDES = 3
_PREJOIN_COLUMNS = {
    *AD_ID_FIELDS,
    *(f"{name}_slot" for name in AD_ID_FIELDS),
    "log_hour",
}
_MAX_HASH_TABLE_BYTES = 64 * 2**20
# Per-field and per-row overhead in a join hash table, excluding string data.
_FIELD_BYTES = 8
_ROW_BYTES = 32
# xxhash64 returns its seed for a null key.
_NULL_HASH = 42
# Bucket tables whose files exceed this multiple of the broadcast threshold. Below that, a
# shuffle is faster.
_LARGE_TABLE_FACTOR = 4
# Parquet bytes per bucket, small enough for a task to sort the rows in memory.
_BUCKET_FILE_BYTES = 48 * 2**20
# In-memory bytes per bucket, leaving a task room for the join sides' hash tables.
_BUCKET_ROW_BYTES = 128 * 2**20
# Every task writes one file per bucket, so a shuffle is cheaper above this many buckets.
_MAX_BUCKETS = 256


@dataclass(frozen=True)
class JoinSide:
    """A table to join on `keys`, with its in-memory size in bytes.

    `unique` declares that there are no duplicate keys. A side aggregated from a log may provide
    `counts`, which holds each key's n_rows in that log.
    """

    table: DataFrame
    keys: tuple[str, ...]
    n_bytes: int
    unique: bool
    counts: DataFrame | None = None

    @property
    def values(self) -> list[str]:
        """The non-key columns added by the join."""
        return [name for name in self.table.columns if name not in self.keys]


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )


def with_every_group(table: DataFrame, column: str, groups: Iterable) -> DataFrame:
    """Append a null placeholder row per group so that grouped reports include empty groups."""
    ddl = f"{column} {table.schema[column].dataType.simpleString()}"
    return union_all(
        [
            table,
            create_literal_df(table.sparkSession, [(group,) for group in groups], ddl),
        ]
    )


def count_row_occurrences(table: DataFrame, name: str) -> DataFrame:
    """Deduplicate rows and add their counts, so joins can weight rows instead of fanning out."""
    return table.groupBy(*table.columns).agg(count("*").alias(name))


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    also: str = "true",
) -> DataFrame:
    """Perform an inner, left, semi or anti join on shared key columns, treating nulls as equal.

    `also` is an additional SQL join condition.
    """
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        [*(f"`{key}` <=> `{alias}`" for key, alias in right_aliases.items()), also]
    )
    return left.join(
        right.withColumnsRenamed(right_aliases), expr(condition), how
    ).drop(*right_aliases.values())


def measure_join_sides(
    sides: Sequence[tuple[DataFrame, Sequence[str]]], unique: bool = True
) -> list[JoinSide]:
    """Measure (table, keys) pairs in one job. Callers should materialize expensive tables first."""
    if not sides:
        return []
    sizes = union_all(
        table.selectExpr(f"{index} AS side", f"{row_bytes_sql(table)} AS n_bytes")
        for index, (table, _) in enumerate(sides)
    )
    n_bytes = dict(sizes.groupBy("side").sum("n_bytes").collect())
    return [
        JoinSide(table, tuple(keys), n_bytes.get(index, 0), unique)
        for index, (table, keys) in enumerate(sides)
    ]


def store_side(
    table: DataFrame, keys: Sequence[str], label: str, unique: bool = True
) -> JoinSide:
    """Materialize a table, measuring its size during the write to avoid a second scan."""
    observation = Observation()
    materialized = materialize(
        table.observe(observation, expr(f"sum({row_bytes_sql(table)}) AS n_bytes")),
        label,
    )
    return JoinSide(materialized, tuple(keys), observation.get["n_bytes"] or 0, unique)


def measure_sizes_by_group(table: DataFrame, group_column: str) -> Counter[str]:
    """Measure each group's size in bytes in one scan. `group_column` must have low cardinality."""
    return Counter(
        dict(
            table.groupBy(group_column)
            .agg(F.sum(expr(row_bytes_sql(table.drop(group_column)))))
            .collect()
        )
    )


def attach(
    rows: DataFrame,
    sides: Sequence[JoinSide],
    how: str = "left",
    counted: bool = False,
    n_buckets: int | None = None,
) -> DataFrame:
    """Add the value columns of every side to `rows` using left or inner joins.

    If a side is too large to broadcast, `rows` is scanned more than once, or bucketed if large.
    Set `counted` if the sides' counts were computed from `rows` and so identify its hot keys.
    Pass `n_buckets` when file size underestimates the size of `rows` (see `bucket_count`).
    Rows bucketed by `bucket_if_large` are joined in their existing buckets.
    """
    if how not in ("left", "inner"):
        raise ValueError(f"attach joins are left or inner, not {how}")
    threshold = get_broadcast_threshold(rows.sparkSession)
    large_sides = [side for side in sides if side.n_bytes > threshold]
    small_sides = [side for side in sides if side.n_bytes <= threshold]

    # Join the large sides first to keep the broadcast sides' columns out of the shuffles.
    joined = (
        _join_large(rows, large_sides, how, counted, n_buckets) if large_sides else rows
    )
    for side in small_sides:
        joined = null_safe_join(joined, broadcast(side.table), side.keys, how)
    return joined.select(
        *rows.columns, *(name for side in sides for name in side.values)
    )


def narrowed(sides: Sequence[JoinSide], required_keys: DataFrame) -> list[JoinSide]:
    """Semi join large sides to `required_keys` where its distinct keys are few enough to broadcast.

    A large side is then scanned instead of shuffled, and often becomes small enough to broadcast.
    """
    threshold = get_broadcast_threshold(required_keys.sparkSession)
    large_sides = {
        index: side
        for index, side in enumerate(sides)
        if side.n_bytes > threshold >= 0
        and set(side.keys) <= set(required_keys.columns)
    }
    key_filters = measure_join_sides(
        [
            (required_keys.select(*side.keys).distinct(), side.keys)
            for side in large_sides.values()
        ]
    )
    pruned = {}
    for (index, side), key_filter in zip(large_sides.items(), key_filters, strict=True):
        if key_filter.n_bytes <= threshold:
            matched = null_safe_join(
                side.table, broadcast(key_filter.table), side.keys, "left_semi"
            )
            pruned[index] = store_side(matched, side.keys, "narrowed", unique=False)
    return [pruned.get(index, side) for index, side in enumerate(sides)]


def row_bytes_sql(table: DataFrame) -> str:
    """Return a SQL expression that estimates a row's size in a join hash table."""
    fields = table.schema.fields
    length_exprs = [
        f"coalesce(octet_length(CAST(`{field.name}` AS STRING)), 0)"
        for field in fields
        if not isinstance(field.dataType, NumericType)
    ]
    return " + ".join([f"{_ROW_BYTES + _FIELD_BYTES * len(fields)}L", *length_exprs])


def bucket_count(n_file_bytes: int, spark: SparkSession) -> int | None:
    """Return the bucket count for a table of this file size, or None if a shuffle is cheaper."""
    min_buckets = math.ceil(n_file_bytes / _BUCKET_FILE_BYTES)
    if (
        not 0 <= _LARGE_TABLE_FACTOR * get_broadcast_threshold(spark) < n_file_bytes
        or min_buckets > _MAX_BUCKETS
    ):
        return None
    return _round_up_to_core_multiple(min_buckets, spark)


def bucket_if_large(
    rows: DataFrame, keys: Sequence[str], n_buckets: int | None = None
) -> DataFrame:
    """Bucket a large table by `keys`, adding `BUCKET_COLUMN`. Return other tables unchanged.

    File size is a poor estimate of in-memory size, so sampling may increase the bucket count.
    """
    spark = rows.sparkSession
    n_buckets = n_buckets or bucket_count(estimate_file_bytes(rows), spark)
    if not n_buckets:
        return rows
    sample = store_side(
        rows.sample(_SAMPLE_FRACTION, _SAMPLE_SEED), keys, "sample", unique=False
    )
    n_bytes = sample.n_bytes / _SAMPLE_FRACTION
    n_buckets = max(
        n_buckets,
        _round_up_to_core_multiple(math.ceil(n_bytes / _BUCKET_ROW_BYTES), spark),
    )
    return materialize_bucketed(
        split_for_sort(rows, keys, n_buckets, n_bytes), keys, n_buckets, sample.table
    )


def _round_up_to_core_multiple(n_buckets: int, spark: SparkSession) -> int:
    cores = spark.sparkContext.defaultParallelism
    return min(math.ceil(n_buckets / cores) * cores, _MAX_BUCKETS)


def _join_large(
    rows: DataFrame,
    sides: Sequence[JoinSide],
    how: str,
    counted: bool,
    n_buckets: int | None,
) -> DataFrame:
    # Ad id columns are correlated, so clustering by one of them also clusters the others.
    primary_side = max(
        sides, key=lambda side: (set(side.keys) <= _PREJOIN_COLUMNS, side.n_bytes)
    )
    if BUCKET_COLUMN not in rows.columns and (n_buckets or len(sides) > 1):
        rows = bucket_if_large(rows, primary_side.keys, n_buckets)
    if BUCKET_COLUMN not in rows.columns:
        return _join_salted(*_prejoin_ad_sides(rows, sides, how), how, counted)
    return _join_bucketed(
        rows, primary_side, [side for side in sides if side is not primary_side], how
    )


def _join_bucketed(
    rows: DataFrame, primary_side: JoinSide, other_sides: Sequence[JoinSide], how: str
) -> DataFrame:
    """Join all sides in a single pass over the bucketed rows.

    The output is sorted by the keys of `primary_side`, so repeated values compress well.
    """
    n_buckets = rows.select(BUCKET_COLUMN).rdd.getNumPartitions()
    replicate_tasks = (
        partial(_replicate_to_buckets, side, rows, n_buckets)
        for side in (*other_sides, primary_side)
    )
    *bucketed_others, bucketed_primary = run_concurrently(
        rows.sparkSession, *replicate_tasks
    )
    # Run the sort-merge joins first, while the rows are still narrow.
    merge_sides = [
        side for side in bucketed_others if side.n_bytes > _MAX_HASH_TABLE_BYTES
    ]
    hash_sides = [
        side for side in bucketed_others if side.n_bytes <= _MAX_HASH_TABLE_BYTES
    ]
    for join_hint, sides in (
        ("merge", [*merge_sides, bucketed_primary]),
        ("shuffle_hash", hash_sides),
    ):
        for side in sides:
            table = side.table.withColumnRenamed(BUCKET_COLUMN, "_sent_to").hint(
                join_hint
            )
            rows = null_safe_join(
                rows, table, side.keys, how, also=f"{BUCKET_COLUMN} = _sent_to"
            )
            rows = rows.drop("_sent_to")
    return rows


def _replicate_to_buckets(side: JoinSide, rows: DataFrame, n_buckets: int) -> JoinSide:
    """Replicate each row of `side` to every bucket that contains its key.

    The returned size is that of the largest bucket. Keys are deduplicated per bucket, so hot keys
    do not skew this join.
    """
    distinct_keys = rows.select(BUCKET_COLUMN, *side.keys).distinct()
    matched = null_safe_join(distinct_keys, side.table.hint("merge"), side.keys)
    materialized = materialize_buckets(matched, [BUCKET_COLUMN], n_buckets)
    max_bucket_bytes = max(
        measure_sizes_by_group(materialized, BUCKET_COLUMN).values(), default=0
    )
    return JoinSide(materialized, side.keys, max_bucket_bytes, unique=False)


def _prejoin_ad_sides(
    rows: DataFrame, sides: Sequence[JoinSide], how: str
) -> tuple[DataFrame, Sequence[JoinSide]]:
    """Rewrite the join inputs to give the same result with narrower rows and fewer shuffles.

    Sides keyed on ad ids are first joined to the distinct combinations of those ids. The rows
    carry a surrogate key instead, which the last shuffle uses to add the values and restore the ids.
    """
    ad_sides = [side for side in sides if set(side.keys) <= _PREJOIN_COLUMNS]
    other_sides = [side for side in sides if not set(side.keys) <= _PREJOIN_COLUMNS]
    if len(ad_sides) < _MIN_PREJOIN_SIDES:
        return rows, sides
    id_columns = [name for name in rows.columns if name in _PREJOIN_COLUMNS]
    join_key = ("_code",)
    surrogate_key = _code_of(id_columns).alias(*join_key)
    combinations = store_side(
        count_row_occurrences(rows.select(*id_columns), "n_rows"),
        join_key,
        "id-combinations",
    )
    key_mapping = combinations.table.select("*", surrogate_key)
    if not key_mapping.groupBy(*join_key).count().filter("count > 1").isEmpty():
        return rows, sides

    ad_keys = dict.fromkeys(name for side in ad_sides for name in side.keys)
    joined = _join_salted(key_mapping.select(*join_key, *ad_keys), ad_sides, how).drop(
        *ad_keys
    )
    value_side = store_side(
        joined, join_key, "bundle", unique=all(side.unique for side in ad_sides)
    )
    dropped_ids = [
        name
        for name in id_columns
        if not any(name in side.keys for side in other_sides)
    ]
    id_side = replace(combinations, table=key_mapping.select(*join_key, *dropped_ids))
    prejoined_sides = [
        replace(side, counts=key_mapping.select(*join_key, "n_rows"))
        for side in (value_side, id_side)
    ]
    return rows.select("*", surrogate_key).drop(*dropped_ids), [
        *other_sides,
        *prejoined_sides,
    ]


def _code_of(columns: Sequence[str]) -> Column:
    """Hash the columns together with their null flags, so null positions affect the result."""
    return xxhash64(*columns, *map(isnull, columns))


def _join_salted(
    rows: DataFrame, sides: Sequence[JoinSide], how: str, counted: bool = False
) -> DataFrame:
    side_groups = [list(group) for _, group in groupby(sides, lambda side: side.keys)]
    first_sides = [group[0] for group in side_groups]
    known_hot_keys = _hot_keys_from_counts(first_sides) if counted else None
    joined, hot_keys_by_group = _with_salt_seed(
        rows, [side.keys for side in first_sides], known_hot_keys
    )
    for group, hot_keys in zip(side_groups, hot_keys_by_group, strict=True):
        joined = _shuffle_join(joined, group, hot_keys, how)
    return joined.drop("_spread")


def _with_salt_seed(
    rows: DataFrame,
    key_sets: Sequence[Sequence[str]],
    hot_keys_by_set: list[dict[int, int]] | None = None,
) -> tuple[DataFrame, list[dict[int, int]]]:
    """Return the rows with the salt seed column `_spread`, and the hot keys for each key set."""
    # Derive the seed from the row's content and partition so it is stable across task retries.
    # Only exact duplicates within a partition always share a salt.
    seeded = rows.withColumn("_spread", xxhash64(*rows.columns, spark_partition_id()))
    if hot_keys_by_set is None:
        hot_rows, *hot_keys_by_set = _sample_hot_keys(rows, [rows.columns, *key_sets])
        if hot_rows:
            # Separating exact duplicates requires row ids. Sort first to keep them deterministic.
            ordered = seeded.sortWithinPartitions("_spread", *rows.columns)
            seeded = ordered.withColumn(
                "_spread", xxhash64(monotonically_increasing_id())
            )
    # Random values do not compress, so bound the seed and zero it for rows that are not salted.
    is_hot = " OR ".join(map(_key_hash_in_sql, key_sets, hot_keys_by_set))
    max_salts = max(
        (n_salts for hot_keys in hot_keys_by_set for n_salts in hot_keys.values()),
        default=1,
    )
    seed_sql = f"if({is_hot}, pmod(_spread, {_SEEDS_PER_SALT * max_salts}), 0)"
    return seeded.withColumn("_spread", expr(seed_sql)), hot_keys_by_set


def _key_hash_in_sql(keys: Sequence[str], key_hashes: Iterable[int]) -> str:
    in_list = ", ".join(f"{key_hash}L" for key_hash in key_hashes) or "NULL"
    return f"xxhash64({', '.join(map(sql_name, keys))}) IN ({in_list})"


def _shuffle_join(
    rows: DataFrame, sides: Sequence[JoinSide], hot_keys: dict[int, int], how: str
) -> DataFrame:
    """Join sides that share the same join keys, shuffling `rows` only once."""
    spark = rows.sparkSession
    tables, keys = [side.table for side in sides], sides[0].keys
    if hot_keys:
        rows = _salt_rows(rows, keys, hot_keys)
        tables = [_replicate_across_salts(table, keys, hot_keys) for table in tables]
        keys = (*keys, "_salt")
    for side, table in zip(sides, tables, strict=True):
        # Unique keys are evenly distributed, so the side's size determines whether each partition
        # fits in a hash table. If so, a shuffle hash join avoids sorting the rows.
        use_hash_join = (
            side.unique
            and side.n_bytes <= _MAX_HASH_TABLE_BYTES * get_shuffle_partitions(spark)
        )
        rows = null_safe_join(
            rows, table.hint("shuffle_hash" if use_hash_join else "merge"), keys, how
        )
    return rows.drop("_salt")


def _salt_rows(
    rows: DataFrame, keys: Sequence[str], hot_keys: dict[int, int]
) -> DataFrame:
    return _with_salt(
        rows, keys, hot_keys, expr("pmod(_spread, coalesce(_n_salts, 1))")
    )


def _replicate_across_salts(
    table: DataFrame, keys: Sequence[str], hot_keys: dict[int, int]
) -> DataFrame:
    all_salts = expr("explode(sequence(0L, coalesce(_n_salts, 1) - 1))")
    return _with_salt(table, keys, hot_keys, all_salts)


def _with_salt(
    table: DataFrame, keys: Sequence[str], hot_keys: dict[int, int], salt: Column
) -> DataFrame:
    """Add `_salt`. The hot keys are few enough to broadcast (see `_compute_salt_counts`)."""
    ddl = "_key_hash BIGINT, _n_salts BIGINT"
    salt_counts = create_literal_df(table.sparkSession, list(hot_keys.items()), ddl)
    joined = table.join(
        broadcast(salt_counts), xxhash64(*keys) == col("_key_hash"), "left"
    )
    return joined.select(*table.columns, salt.alias("_salt"))


def _sample_hot_keys(
    rows: DataFrame, key_sets: Sequence[Sequence[str]]
) -> list[dict[int, int]]:
    """Detect the hot keys for each key set from a sample of the rows."""
    hashes = array(*(xxhash64(*keys) for keys in key_sets))
    sample = rows.sample(_SAMPLE_FRACTION, _SAMPLE_SEED)
    counts = (
        sample.select(posexplode(hashes).alias("set", "key"))
        .groupBy("set", "key")
        .count()
    )
    return _compute_salt_counts(counts, len(key_sets))


def _hot_keys_from_counts(sides: Sequence[JoinSide]) -> list[dict[int, int]]:
    """Detect hot keys from each side's counts. Counts may omit null, so it is assumed to be hot."""
    counts = union_all(
        side.counts.select(
            lit(index).alias("set"), xxhash64(*side.keys).alias("key"), "n_rows"
        )
        for index, side in enumerate(sides)
    ).withColumnRenamed("n_rows", "count")
    null_key_salts = {
        _NULL_HASH: _SALTS_PER_PARTITION * get_shuffle_partitions(counts.sparkSession)
    }
    return [
        null_key_salts | salt_counts
        for salt_counts in _compute_salt_counts(counts, len(sides))
    ]


def _compute_salt_counts(counts: DataFrame, n_sets: int) -> list[dict[int, int]]:
    """For each key set, map the hash of each key too frequent for one task to its salt count.

    A hot key covers more than 1/n of the rows, so each set has fewer than n of them, where n
    depends only on the number of shuffle partitions.
    """
    total_salts = _SALTS_PER_PARTITION * get_shuffle_partitions(counts.sparkSession)
    rows_per_salt = counts.select(F.sum("count") / (n_sets * total_salts)).scalar()
    salt_estimates = counts.withColumn("shares", col("count") / rows_per_salt)

    salt_counts = [{} for _ in range(n_sets)]
    for row in salt_estimates.filter(
        f"shares > 1 AND count >= {_MIN_SAMPLE_COUNT}"
    ).collect():
        salt_counts[row.set][row.key] = math.ceil(row.shares)
    return salt_counts
