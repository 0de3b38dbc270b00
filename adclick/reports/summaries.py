"""Full-log summaries that use sketches and histograms to avoid counting every id or joining every row."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    nullif,
    pmod,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    try_divide,
    xxhash64,
)

from adclick.functions.rates import position_factor, conditional_sum, total_aggs
from adclick.operators.joins import with_every_group
from adclick.operators.ordering import with_exclusive_prefix_sum
from adclick.operators.rates import explode_rate_keys
from adclick.schema import COUNT_FIELDS, PAIR_KEY, RATE_KEYS, SCALED_RATE_COLUMNS
from adclick.sources.scratch import materialize

UNKNOWN_USER_ID = "0"
PERCENTILES = (1, 10, 25, 50, 75, 90, 99)

# Log2 of the sketch sizes, giving standard errors of about 0.8% and 1.1%.
_HLL_LG_CONFIG_K = 14
_THETA_LG_NOM_ENTRIES = 13
_N_MERGE_GROUPS = 64
_BUCKETS_PER_HEAVY_PAIR = 16


def _merge_group_id() -> Column:
    """Return the group id for a two-stage merge, so no task receives a sketch from every input split."""
    return (spark_partition_id() % _N_MERGE_GROUPS).alias("merge_group")


def estimate_distinct_counts(log: DataFrame) -> DataFrame:
    """Estimate the distinct count of each id column and of ad-query pairs using HyperLogLog."""
    hash_exprs = [
        f"if({' AND '.join(f'{field} IS NOT NULL' for field in fields)},"
        f" xxhash64({', '.join(fields)}), NULL) AS {name}"
        for name, fields in RATE_KEYS.items()
    ]
    summary_exprs = [
        f"struct('{name}' AS key_name, count({name}) AS n_rows,"
        f" hll_sketch_agg({name}, {_HLL_LG_CONFIG_K}) AS sketch)"
        for name in RATE_KEYS
    ]
    return (
        log.selectExpr(*hash_exprs)
        .groupBy(_merge_group_id())
        .agg(expr(f"array({', '.join(summary_exprs)}) AS summaries"))
        .select(inline("summaries"))
        .transform(with_every_group, "key_name", RATE_KEYS)
        .groupBy("key_name")
        .agg(
            conditional_sum("n_rows", "n_rows"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_distinct"),
        )
    )


def estimate_advertiser_reach(log: DataFrame) -> DataFrame:
    """Estimate the number of distinct known users and queries that each advertiser reached.

    A theta sketch retains the smallest hashes. It is compact and exact for small advertisers,
    and is unaffected by duplicates or row order.
    """
    known_user_id = nullif("user_id", lit(UNKNOWN_USER_ID))

    def estimate_distinct(name: str) -> Column:
        return theta_sketch_estimate(
            theta_union_agg(name, _THETA_LG_NOM_ENTRIES)
        ).alias(f"approx_{name}")

    return (
        log.groupBy("advertiser_id", _merge_group_id())
        .agg(
            count("*").alias("n_rows"),
            theta_sketch_agg(known_user_id, _THETA_LG_NOM_ENTRIES).alias("users"),
            theta_sketch_agg("query_id", _THETA_LG_NOM_ENTRIES).alias("queries"),
        )
        .groupBy("advertiser_id")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            estimate_distinct("users"),
            estimate_distinct("queries"),
        )
    )


def find_heavy_hitter_pairs(log: DataFrame, one_in: int = 5_000) -> DataFrame:
    """Return the pairs that account for more than `1 / one_in` of the log rows, with row counts.

    The first pass counts rows per hash bucket of the pair key. A heavy hitter pushes its bucket
    over the threshold, which fewer than `one_in` buckets can exceed. The second pass counts pairs
    in those buckets only, so few rare pairs are shuffled, no heavy hitter is missed, and the
    counts are exact.
    """
    bucket = pmod(xxhash64(*PAIR_KEY), _BUCKETS_PER_HEAVY_PAIR * one_in)
    pairs = log.select(*PAIR_KEY, bucket.alias("bucket"))
    is_heavy = col("count") * one_in > col("log_rows")

    total_rows = F.sum("count").over(Window.partitionBy())
    bucket_counts = pairs.groupBy("bucket").count().withColumn("log_rows", total_rows)
    candidates = pairs.join(
        broadcast(bucket_counts.filter(is_heavy).drop("count")), "bucket"
    )
    heavy_hitters = candidates.groupBy(*PAIR_KEY, "log_rows").count().filter(is_heavy)
    return heavy_hitters.select(
        *PAIR_KEY, col("count").alias("approx_rows"), "log_rows"
    )


def scaled_rate_quantiles(
    log: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute percentiles of each of the nine position-scaled rates over the log rows.

    Rows with the same key and position factor have the same value, so the percentiles come from
    a histogram of those groups, without joining the rates back to the log.
    """
    keys = ("key_name", "key_0", "key_1")
    exploded = explode_rate_keys(
        log.withColumn("factor", position_factor()), (*COUNT_FIELDS, "factor")
    )
    group_totals = exploded.groupBy(*keys, "factor").agg(*total_aggs())
    key_window = Window.partitionBy(*keys)
    clicks = F.sum("click_sum").over(key_window)
    rate = try_divide(clicks, F.sum("impression_sum").over(key_window))
    histogram = materialize(
        group_totals.withColumn("approx_value", rate * col("factor"))
        .filter("approx_value IS NOT NULL")
        .groupBy(expr("key_name || '_rate_norm' AS rate_name"), "approx_value")
        .agg(F.sum("n_rows").alias("n_rows")),
        "rate-histogram",
    )

    requested_percentiles = (
        with_every_group(histogram, "rate_name", SCALED_RATE_COLUMNS)
        .groupBy("rate_name")
        .agg(conditional_sum("n_rows", "n_values"))
        .withColumn("pct", explode(lit(list(percentiles))))
    )
    percentile_values = (
        with_exclusive_prefix_sum(
            histogram, "rate_name", ["approx_value"], "n_rows", "n_lower"
        )
        .join(broadcast(requested_percentiles), "rate_name")
        .withColumn("place", expr("greatest((n_values * pct + 99) DIV 100, 1)"))
        .filter("place BETWEEN n_lower + 1 AND n_lower + n_rows")
        .select("rate_name", "pct", "approx_value")
    )
    return requested_percentiles.join(percentile_values, ["rate_name", "pct"], "left")
