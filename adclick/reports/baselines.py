"""Model-free baselines for the random forest, measuring how well IDs alone predict clicks."""

from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, stack, stddev_pop

from adclick.functions.rates import (
    click_rate,
    has_valid_counts,
    sum_columns,
    conditional_sum,
    total_aggs,
)
from adclick.models.growing import with_split_gain
from adclick.models.training_data import LabelSummary
from adclick.models.validation import rmse
from adclick.operators.encoding import Vocabulary
from adclick.operators.joins import union_all, with_every_group
from adclick.operators.ordering import with_exclusive_prefix_sum
from adclick.operators.rates import explode_rate_keys, with_label
from adclick.schema import COUNT_FIELDS, ID_FIELDS, RATE_KEYS


def compute_baseline_errors(feature_table: DataFrame) -> DataFrame:
    """Compute the RMSE of each ID's scaled rate, and of the mean label, as label predictors."""
    metrics = [
        (lit(name), expr(f"count(label, {name}_rate_norm)"), rmse(f"{name}_rate_norm"))
        for name in ID_FIELDS
    ]
    metrics.append((lit("mean"), count("label"), stddev_pop("label")))
    stacked_metrics = stack(lit(len(metrics)), *chain(*metrics))
    return with_label(feature_table).select(
        stacked_metrics.alias("predictor", "n_rows", "rmse")
    )


def compute_ranking_auc(past_log: DataFrame, later_log: DataFrame) -> DataFrame:
    """Compute the ROC AUC of each historical rate as a predictor of clicks in the later log.

    The AUC is exact. Impressions are aggregated per distinct score, and each positive outranks
    all negatives with a lower score, with ties counting as half. Key values without a
    historical rate fall back to the global historical rate.
    """
    outcome_columns = ("positives", "negatives")
    test_df = later_log.filter(has_valid_counts()).selectExpr(
        *ID_FIELDS, "click AS positives", "impression - click AS negatives"
    )
    global_rate = past_log.agg(*total_aggs()).select(click_rate()).scalar()
    score_totals = (
        explode_rate_keys(
            union_all([past_log, test_df]), (*COUNT_FIELDS, *outcome_columns)
        )
        .groupBy("key_name", "key_0", "key_1")
        .agg(*total_aggs(), *sum_columns(*outcome_columns))
        .filter("positives IS NOT NULL")
        .withColumn("score", coalesce(click_rate(), global_rate, lit(0.0)))
        .groupBy(col("key_name").alias("predictor"), "score")
        .agg(*sum_columns(*outcome_columns))
    )
    cumulative_df = with_exclusive_prefix_sum(
        score_totals, "predictor", ["score"], "negatives", "lower_negatives"
    )
    return (
        with_every_group(cumulative_df, "predictor", RATE_KEYS)
        .groupBy("predictor")
        .agg(
            *(conditional_sum(name, name) for name in outcome_columns),
            expr("sum(positives * (lower_negatives + negatives / 2)) AS wins"),
        )
        .withColumn("auc", expr("try_divide(wins, double(positives) * negatives)"))
        .drop("wins")
    )


def compute_split_gains(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Compute the label variance reduction from splitting on each non-constant feature slot."""
    label_summary = LabelSummary.of(df)
    category_stats = (
        df.filter("label IS NOT NULL")
        .unpivot("label", list(vocabulary.blocks), "column_name", "category")
        .groupBy("column_name", "category")
        .agg(count("*").alias("n_set"), F.sum("label").alias("sum_set"))
        .filter(col("n_set") < label_summary.n_rows)
    )
    slot_stats = category_stats.join(
        vocabulary.table.filter("slot IS NOT NULL"), ["column_name", "category"]
    )
    global_stats = {
        "n_all": lit(label_summary.n_rows),
        "mean_all": lit(label_summary.mean),
    }
    gains = with_split_gain(slot_stats.withColumns(global_stats))
    return gains.select(
        "slot", "column_name", "category", "n_set", "mean_set", "mean_rest", "gain"
    )
