"""Click-rate tables and the position-scaled rate features derived from them."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from adclick.functions.rates import (
    TOTAL_COLUMNS,
    click_rate,
    scale_by_position,
    sum_columns,
    total_aggs,
)
from adclick.operators.homes import BUCKET_COLUMN
from adclick.operators.joins import (
    JoinSide,
    attach,
    bucket_if_large,
    measure_join_sides,
    measure_sizes_by_group,
    union_all,
)
from adclick.operators.stacking import plan_scan_groups, unpivot_ids
from adclick.schema import (
    COUNT_FIELDS,
    ID_FIELDS,
    LOOKUP_KEYS,
    PAIR_RATE_KEYS,
    RATE_KEYS,
    TARGET_COLUMN,
)
from adclick.sources.scratch import materialize

RateKeys = Mapping[str, Sequence[str]]


def with_rate(table: DataFrame) -> DataFrame:
    """Add the click rate computed from each row's click_sum and impression_sum."""
    return table.select("*", click_rate())


def rate_table(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute n_rows, click_sum, impression_sum and rate grouped by `keys`, including null keys."""
    return with_rate(log.groupBy(*keys).agg(*total_aggs()))


def key_totals(
    log: DataFrame, ids: Sequence[str] = ID_FIELDS, stored: bool = False
) -> DataFrame:
    """Aggregate totals for several id columns by key_name and key_value in a single shuffle.

    Throughout this module, `stored` means the input is read directly from Parquet. See
    `plan_scan_groups`.
    """
    unpivoted_df = unpivot_ids(log, COUNT_FIELDS, ids, stored)
    return unpivoted_df.groupBy("key_name", "key_value").agg(*total_aggs())


def lookup_id_totals(log: DataFrame, lookup_names: Sequence[str]) -> DataFrame:
    """Aggregate totals for every lookup key in the log, by lookup_name and id."""
    ids_df = log.selectExpr(
        *COUNT_FIELDS, *(f"{LOOKUP_KEYS[name]} AS {name}" for name in lookup_names)
    )
    return key_totals(ids_df, lookup_names).toDF("lookup_name", "id", *TOTAL_COLUMNS)


def explode_rate_keys(
    df: DataFrame,
    keep: Sequence[str],
    rate_keys: RateKeys = RATE_KEYS,
    stored: bool = False,
) -> DataFrame:
    """Explode each row into one row per rate, with key_name and key fields key_0, key_1, ...

    Grouping the result aggregates all rates in one shuffle.
    """
    key_width = max(map(len, rate_keys.values()))
    stack_args = {
        name: ", ".join([f"'{name}'", *fields, *["NULL"] * (key_width - len(fields))])
        for name, fields in rate_keys.items()
    }
    key_aliases = ", ".join(f"key_{i}" for i in range(key_width))
    stack_exprs = (
        f"stack({len(group)}, {', '.join(map(stack_args.get, group))}) AS (key_name, {key_aliases})"
        for group in plan_scan_groups(df, rate_keys, stored)
    )
    return union_all(df.selectExpr(stack_expr, *keep) for stack_expr in stack_exprs)


def bucket_by_ad(log: DataFrame, rate_keys: RateKeys = RATE_KEYS) -> DataFrame:
    """Bucket a large log by ad_id if several of its own rates will be joined back to it.

    Each task then sees few distinct values of the ad-related ids, so it shuffles few partial
    aggregates, and the joins reuse the same buckets. Drop `BUCKET_COLUMN` after the last join.
    """
    return (
        bucket_if_large(log, ["ad_id"])
        if len(rate_keys) > 1 and "ad_id" in log.columns
        else log
    )


def fit_rates(
    log: DataFrame, rate_keys: RateKeys = RATE_KEYS, stored: bool = False
) -> list[JoinSide]:
    """Compute and materialize one `<name>_rate` table per rate, each returned as a `JoinSide`."""
    keyed_df = explode_rate_keys(log, COUNT_FIELDS, rate_keys, stored)
    keys = [name for name in keyed_df.columns if name not in COUNT_FIELDS]
    return _materialize_rates(
        rate_table(keyed_df, keys).select(*keys, "n_rows", "rate"), rate_keys
    )


def point_in_time_features(
    history_df: DataFrame, lines_df: DataFrame, stored: bool = False
) -> DataFrame:
    """Add position-scaled rates to parsed lines, as of the start of each line's hour.

    The rates cover all of `history_df`, plus the lines both logged and delivered before that time.
    Running sums use totals pre-aggregated by key and timestamp, so a hot key adds no rows to a
    window. The history is aggregated by key outside the window, so it is shuffled only once.
    """
    events_df = union_all(
        [
            lines_df.selectExpr(
                *ID_FIELDS, *COUNT_FIELDS, "greatest(log_hour, arrived_at) AS log_hour"
            ),
            lines_df.selectExpr(*ID_FIELDS, "1 AS asks", "log_hour"),
        ]
    )
    keys = ["key_name", "key_0", "key_1", "nulls"]

    def explode_null_safe_keys(
        df: DataFrame, *keep: str, stored: bool = False
    ) -> DataFrame:
        # Encode nulls in a bitmask: a join on non-null keys can reuse the groupBy partitioning.
        return explode_rate_keys(df, keep, stored=stored).selectExpr(
            "key_name",
            *(f"coalesce(key_{i}, '') AS key_{i}" for i in (0, 1)),
            "int(key_0 IS NULL) + 2 * int(key_1 IS NULL) AS nulls",
            *keep,
        )

    history_aggs = (F.sum(name).alias(f"past_{name}") for name in COUNT_FIELDS)
    history_totals_df = (
        explode_null_safe_keys(history_df, *COUNT_FIELDS, stored=stored)
        .groupBy(*keys)
        .agg(*history_aggs)
    )
    grouped_events = explode_null_safe_keys(
        events_df, *COUNT_FIELDS, "asks", "log_hour"
    ).groupBy(*keys, "log_hour")
    key_window = Window.partitionBy(*keys).orderBy("log_hour")
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    running_totals_df = (
        grouped_events.agg(*sum_columns(*COUNT_FIELDS), count("asks").alias("n_rows"))
        .withColumns(
            {name: F.sum(name).over(preceding_window) for name in COUNT_FIELDS}
        )
        .filter("n_rows > 0")
    )
    totals_sql = ", ".join(
        f"coalesce({name} + past_{name}, {name}, past_{name})" for name in COUNT_FIELDS
    )
    rates_df = running_totals_df.join(
        history_totals_df.hint("merge"), keys, "left"
    ).selectExpr(
        "key_name",
        *(f"if(getbit(nulls, {i}) = 0, key_{i}, NULL) AS key_{i}" for i in (0, 1)),
        "log_hour",
        "n_rows",
        f"if(log_hour IS NOT NULL, try_divide({totals_sql}), NULL) AS rate",
    )
    return attach_scaled_rates(
        lines_df, _materialize_rates(rates_df, RATE_KEYS, "log_hour"), counted=True
    )


def attach_scaled_rates(
    df: DataFrame, rates: Sequence[JoinSide], counted: bool = False
) -> DataFrame:
    """Join each rate as `<name>_rate_norm`, scaled by ad position. Unmatched keys get null."""
    scaled_columns = [
        scale_by_position(name).alias(f"{name}_norm")
        for side in rates
        for name in side.values
    ]
    return attach(df, rates, counted=counted).select(*df.columns, *scaled_columns)


def rate_features(
    log: DataFrame, rate_keys: RateKeys = RATE_KEYS, stored: bool = False
) -> DataFrame:
    """Add position-scaled rates computed from the log itself, including each row's own counts."""
    df = bucket_by_ad(log, rate_keys) if stored else log
    return attach_scaled_rates(df, fit_rates(df, rate_keys, stored), counted=True).drop(
        BUCKET_COLUMN
    )


def with_label(log: DataFrame) -> DataFrame:
    """Add `label`, the position-scaled pair rate, computing the rate only if it is missing."""
    features_df = (
        log if TARGET_COLUMN in log.columns else rate_features(log, PAIR_RATE_KEYS)
    )
    return features_df.withColumnRenamed(TARGET_COLUMN, "label")


def with_group_rate(totals_df: DataFrame, group_key: str, name: str) -> DataFrame:
    """Add each row's rate, its group's rate, and the group's row count as n_cells.

    Uses a join instead of a window because of skew: one group may hold a large share of the rows.
    """
    materialized_df = materialize(totals_df, "cells")
    group_totals_df = materialized_df.groupBy(group_key).agg(
        *sum_columns(*TOTAL_COLUMNS), expr("count(*) AS n_cells")
    )
    join_sides = measure_join_sides(
        [(group_totals_df.select(group_key, click_rate(name), "n_cells"), [group_key])]
    )
    return attach(with_rate(materialized_df), join_sides)


def _materialize_rates(
    rates_df: DataFrame, rate_keys: RateKeys, *extra_keys: str
) -> list[JoinSide]:
    """Materialize n_rows and rate, keyed as in `explode_rate_keys`, as one join side per rate."""
    materialized_df = materialize(rates_df, "rates", partition_by="key_name")

    def select_partition(name: str, value_expr: str) -> DataFrame:
        key_exprs = [f"key_{i} AS {field}" for i, field in enumerate(rate_keys[name])]
        return materialized_df.filter(f"key_name = '{name}'").selectExpr(
            *key_exprs, *extra_keys, value_expr
        )

    def build_join_side(name: str) -> JoinSide:
        join_keys = (*rate_keys[name], *extra_keys)
        counts_df = select_partition(name, "n_rows")
        return JoinSide(
            select_partition(name, f"rate AS {name}_rate"),
            join_keys,
            bytes_by_rate[name],
            True,
            counts_df,
        )

    bytes_by_rate = measure_sizes_by_group(materialized_df.drop("n_rows"), "key_name")
    return [build_join_side(name) for name in rate_keys]
