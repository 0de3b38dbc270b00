"""Estimate position bias by separating placement effects from ad attractiveness."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, try_divide

from adclick.functions.rates import has_valid_counts, has_valid_position, total_aggs
from adclick.operators.joins import JoinSide, attach, measure_join_sides
from adclick.schema import PAIR_KEY, PLACEMENT_FIELDS
from adclick.sources.scratch import materialize

_ITERATIONS_PER_CHECKPOINT = 5


def position_effects(log_df: DataFrame, n_iterations: int = 10) -> DataFrame:
    """Fit clicks = impressions * pair attractiveness * placement effect by alternating updates.

    Good ads are ranked higher, so raw click-through rates overstate the effect of a placement.
    Each iteration solves for attractiveness (`appeal`) with the effects fixed, then vice versa.
    Return one row per placement, with its effect normalised by the maximum.
    """
    valid_df = log_df.filter(has_valid_counts() & has_valid_position())
    totals_df = materialize(
        valid_df.groupBy(*PAIR_KEY, *PLACEMENT_FIELDS).agg(*total_aggs()), "pair-places"
    )
    placements_df = materialize(
        totals_df.groupBy(*PLACEMENT_FIELDS).agg(F.sum("n_rows").alias("n_rows")),
        "places",
    )
    # Iterations never add placements, so the join side only needs to be measured once.
    (effects,) = measure_join_sides(
        [
            (
                placements_df.select(*PLACEMENT_FIELDS, lit(1.0).alias("effect")),
                PLACEMENT_FIELDS,
            )
        ]
    )

    # Pairs without clicks have zero attractiveness and do not affect any sum. The rest stay
    # partitioned by pair, so each iteration shuffles only one row per placement per task.
    pair_clicks = F.sum("click_sum").over(Window.partitionBy(*PAIR_KEY))
    partitioned_df = totals_df.repartition(
        max(totals_df.rdd.getNumPartitions(), 1), *PAIR_KEY
    )
    clicked_df = (
        partitioned_df.withColumn("pair_clicks", pair_clicks)
        .filter("pair_clicks > 0")
        .persist()
    )
    try:
        clicked_df.count()
        for iteration in range(1, n_iterations + 1):
            effects_df = _update_effects(clicked_df, effects)
            if iteration % _ITERATIONS_PER_CHECKPOINT == 0 or iteration == n_iterations:
                effects_df = materialize(effects_df, "effects")
            effects = replace(effects, table=effects_df)
    finally:
        clicked_df.unpersist()

    max_effect = effects.table.agg(F.max("effect")).scalar()
    relative_effect = try_divide(coalesce("effect", lit(0.0)), max_effect)
    return attach(placements_df, [effects]).select(
        *PLACEMENT_FIELDS, "n_rows", relative_effect.alias("relative_effect")
    )


def _update_effects(totals_df: DataFrame, effects: JoinSide) -> DataFrame:
    exposure = F.sum(expr("impression_sum * effect")).over(
        Window.partitionBy(*PAIR_KEY)
    )
    effect = _ratio_or_zero(F.sum("click_sum"), expr("sum(impression_sum * appeal)"))
    return (
        attach(totals_df, [effects])
        .withColumn("appeal", _ratio_or_zero(col("pair_clicks"), exposure))
        .groupBy(*PLACEMENT_FIELDS)
        .agg(effect.alias("effect"))
    )


def _ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))
