"""Expressions for click totals and click-through rates.

A rate is always a ratio of sums, never a mean of ratios, so totals can be rolled up across
groups, files and days before dividing.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

TOTAL_COLUMNS = ("n_rows", "click_sum", "impression_sum")


def total_aggs() -> list[Column]:
    """Return aggregates that compute `TOTAL_COLUMNS` from log rows. Sums skip nulls per column."""
    return [
        expr("count(*) AS n_rows"),
        expr("sum(click) AS click_sum"),
        expr("sum(impression) AS impression_sum"),
    ]


def weighted_total_aggs(weight: str) -> list[Column]:
    """Return a weighted version of `total_aggs`, where each row represents `weight` log rows."""
    return [
        expr(f"sum({weight}) AS n_rows"),
        expr(f"sum({weight} * click) AS click_sum"),
        expr(f"sum({weight} * impression) AS impression_sum"),
    ]


def sum_columns(*names: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to its original name."""
    return [expr(f"sum(`{name}`) AS `{name}`") for name in names]


def conditional_sum(value_expr: str, name: str, condition: str = "true") -> Column:
    """Sum `value_expr` over the rows matching `condition`, or return 0 if none match."""
    return expr(
        f"coalesce(sum({value_expr}) FILTER (WHERE {condition}), 0) AS `{name}`"
    )


def click_rate(name: str = "rate") -> Column:
    """Return click_sum / impression_sum, or null if either is null or there are no impressions."""
    return expr(f"try_divide(click_sum, impression_sum) AS `{name}`")


def position_factor() -> Column:
    """Return ad_position / ad_depth, unclamped, or null if either is null or the depth is 0."""
    return expr("try_divide(ad_position, ad_depth)")


def scale_by_position(rate_col: str) -> Column:
    """Discount a rate for position bias, since ads near the top of the page get more attention."""
    return col(rate_col) * position_factor()


def has_valid_counts() -> Column:
    """Check that impression > 0 and 0 <= click <= impression. Null for null counts."""
    return expr("impression > 0 AND click BETWEEN 0 AND impression")


def has_valid_position() -> Column:
    """Check that ad_position is between 1 and ad_depth. Null for a null position or depth."""
    return expr("ad_position BETWEEN 1 AND ad_depth")
