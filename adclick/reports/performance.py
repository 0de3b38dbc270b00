"""Observed click rates by placement, audience, account, query, creative and period."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr, isnull, lit, try_divide, when

from adclick.functions.rates import (
    click_rate,
    position_factor,
    sum_columns,
    total_aggs,
    weighted_total_aggs,
)
from adclick.operators.joins import (
    attach,
    count_row_occurrences,
    measure_join_sides,
    union_all,
    with_every_group,
)
from adclick.operators.ordering import top_n_per_group
from adclick.operators.rates import (
    explode_rate_keys,
    rate_table,
    with_group_rate,
    with_rate,
)
from adclick.schema import COUNT_FIELDS, PAIR_KEY, PLACEMENT_FIELDS

_HIERARCHY = ("advertiser_id", "ad_id", "keyword_id")
_GRAINS = {
    "all": (),
    "advertiser": _HIERARCHY[:1],
    "ad": _HIERARCHY[:2],
    "keyword": _HIERARCHY,
}
_CREATIVE_KEY = ("ad_id", "title_id", "description_id")


def rates_by_placement(log: DataFrame) -> DataFrame:
    """Compute each placement's rate, position factor and ratio to position 1 at the same depth."""
    top_position_rate = expr(
        "max(if(ad_position = 1, rate, NULL)) OVER (PARTITION BY ad_depth)"
    )
    return rate_table(log, PLACEMENT_FIELDS).withColumns(
        {
            "position_factor": position_factor(),
            "rate_vs_first": try_divide("rate", top_position_rate),
        }
    )


def rates_by_audience(log: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute each advertiser's rate by gender and age band, excluding users without a profile."""
    join_sides = measure_join_sides(
        [(count_row_occurrences(profiles, "copies"), ["user_id"])], unique=False
    )
    joined_df = attach(
        log.select(*COUNT_FIELDS, "advertiser_id", "user_id"), join_sides, "inner"
    )
    segment_totals = joined_df.groupBy("advertiser_id", "gender", "age").agg(
        *weighted_total_aggs("copies")
    )
    return with_group_rate(segment_totals, "advertiser_id", "advertiser_rate").drop(
        "n_cells"
    )


def account_totals(log: DataFrame) -> DataFrame:
    """Total the log overall and by advertiser, ad and keyword. `grain` disambiguates null keys."""
    exploded_df = explode_rate_keys(log, COUNT_FIELDS, _GRAINS).toDF(
        "grain", *_HIERARCHY, *COUNT_FIELDS
    )
    # Unlike a rollup, this produces a grand total row even for an empty log.
    padded_df = with_every_group(
        exploded_df.withColumn("times", lit(1)), "grain", ["all"]
    )
    return with_rate(
        padded_df.groupBy("grain", *_HIERARCHY).agg(
            *weighted_total_aggs("coalesce(times, 0)")
        )
    )


def best_observed_ads(
    log: DataFrame, n: int = 3, min_impressions: int = 10
) -> DataFrame:
    """Return each query's top `n` ads by click rate, among those meeting `min_impressions`."""
    pair_rates = rate_table(log.dropna(subset=list(PAIR_KEY)), PAIR_KEY)
    eligible_pairs = pair_rates.filter(
        f"click_sum IS NOT NULL AND impression_sum >= {min_impressions}"
    )
    order_by = [desc("rate"), desc("impression_sum"), "ad_id"]
    top_ads = top_n_per_group(eligible_pairs, "query_id", order_by, n, "ad_rank")
    return top_ads.select(
        "query_id", "ad_rank", "ad_id", "click_sum", "impression_sum", "rate"
    )


def creative_lift(log: DataFrame) -> DataFrame:
    """Compute each (title, description) variant's lift over its ad's rate, for multi-variant ads."""
    variant_totals = (
        log.dropna(subset=list(_CREATIVE_KEY))
        .groupBy(*_CREATIVE_KEY)
        .agg(*total_aggs())
    )
    variant_rates = (
        with_group_rate(variant_totals, "ad_id", "ad_rate")
        .filter("n_cells > 1")
        .drop("n_cells")
    )
    return variant_rates.withColumn("lift", try_divide("rate", "ad_rate"))


def rate_drift(old_log: DataFrame, new_log: DataFrame, key: str = "ad_id") -> DataFrame:
    """Compare impressions and rates per `key` across two periods, with the new-to-old rate ratio."""

    def aggregate_period(log: DataFrame, prefix: str) -> DataFrame:
        return (
            log.groupBy(key)
            .agg(*total_aggs())
            .select(
                key,
                col("n_rows").alias(f"{prefix}_rows"),
                col("impression_sum").alias(f"{prefix}_impressions"),
                click_rate(f"{prefix}_rate"),
            )
        )

    metric_columns = ("old_impressions", "new_impressions", "old_rate", "new_rate")
    periods_df = union_all(
        [aggregate_period(old_log, "old"), aggregate_period(new_log, "new")]
    )
    comparison_df = periods_df.groupBy(key).agg(
        *sum_columns("old_rows", "new_rows", *metric_columns)
    )
    presence = (
        when(isnull("old_rows"), "new_only")
        .when(isnull("new_rows"), "old_only")
        .otherwise("both")
    )
    ratio = try_divide("new_rate", "old_rate")
    return comparison_df.select(
        key, presence.alias("presence"), *metric_columns, ratio.alias("rate_ratio")
    )
