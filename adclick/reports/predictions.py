"""Reports on a fitted model: prediction error, calibration, feature importance and top ads."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    dense_rank,
    desc,
    expr,
    isnotnull,
    lit,
    row_number,
    stddev_pop,
)

from adclick.functions.rates import total_aggs
from adclick.models.click_model import ClickModel
from adclick.models.validation import mean_prediction, rmse
from adclick.operators.joins import attach, measure_join_sides
from adclick.operators.ordering import top_n_per_group
from adclick.schema import PAIR_KEY, PLACEMENT_FIELDS
from adclick.sources.scratch import materialize


def errors_by_placement(scored_df: DataFrame) -> DataFrame:
    """Compute label statistics, mean prediction and RMSE per placement."""
    return (
        scored_df.filter("label IS NOT NULL")
        .groupBy(*PLACEMENT_FIELDS)
        .agg(
            count("*").alias("n_rows"),
            avg("label").alias("mean_label"),
            stddev_pop("label").alias("label_stddev"),
            mean_prediction().alias("mean_prediction"),
            rmse().alias("rmse"),
        )
    )


def errors_by_seen_pair(scored_df: DataFrame, training_df: DataFrame) -> DataFrame:
    """Compare model RMSE with a training-mean baseline, for pairs seen and unseen in training."""
    labelled_df = training_df.filter("label IS NOT NULL")
    seen_pairs = materialize(
        labelled_df.select(*PAIR_KEY, lit(True).alias("seen")).distinct(), "seen-pairs"
    )
    test_df = scored_df.filter("label IS NOT NULL").select(
        *PAIR_KEY, "label", "prediction"
    )
    return (
        attach(test_df, measure_join_sides([(seen_pairs, PAIR_KEY)]))
        .withColumn("baseline", labelled_df.agg(avg("label")).scalar())
        .groupBy(isnotnull("seen").alias("pair_seen"))
        .agg(
            count("*").alias("n_rows"),
            avg("label").alias("mean_label"),
            mean_prediction().alias("mean_prediction"),
            rmse().alias("rmse"),
            rmse("baseline").alias("baseline_rmse"),
        )
    )


def compute_calibration(scored_df: DataFrame) -> DataFrame:
    """Compare predicted and observed clicks in power-of-two bins of `probability`.

    Ranking ads only needs the right order, but pricing needs calibrated probabilities. Each bin
    covers [band_start, 2 * band_start). A click_ratio above 1 means the model underpredicts.
    """
    log_loss_sql = (
        "-click * ln(probability) - (impression - click) * ln(1 - probability)"
    )
    return (
        scored_df.groupBy(expr("pow(2, floor(log2(probability))) AS band_start"))
        .agg(
            *total_aggs(),
            expr("sum(impression * probability) AS expected_clicks"),
            expr(f"sum({log_loss_sql}) / sum(impression) AS log_loss"),
        )
        .withColumn("click_ratio", expr("click_sum / expected_clicks"))
    )


def best_predicted_ads(scored_df: DataFrame, n: int = 3) -> DataFrame:
    """Return each query's top `n` ads by mean prediction, with its number of candidate ads.

    Means are rounded to nine decimals so that floating-point summation order cannot break ties.
    """
    rounded_mean = F.round(mean_prediction(), 9).alias("prediction")
    candidates = materialize(
        scored_df.dropna(subset=list(PAIR_KEY)).groupBy(*PAIR_KEY).agg(rounded_mean),
        "ads",
    )
    candidate_counts = candidates.groupBy("query_id").agg(
        count("*").alias("n_candidates")
    )
    order_by = [desc("prediction"), "ad_id"]
    top_ads = top_n_per_group(candidates, "query_id", order_by, n, "ad_rank")
    columns = ("query_id", "ad_rank", "ad_id", "prediction", "n_candidates")
    return top_ads.join(candidate_counts, "query_id").select(*columns)


def rank_feature_importances(model: ClickModel) -> DataFrame:
    """Rank the categories used in splits by importance, with each column's total importance."""
    importances = model.importances().withColumn(
        "block_importance", F.sum("importance").over(Window.partitionBy("column_name"))
    )
    category_window = Window.orderBy(desc("importance"), "column_name", "category")
    block_window = Window.orderBy(desc("block_importance"), "column_name")
    return importances.select(
        row_number().over(category_window).alias("importance_rank"),
        "*",
        dense_rank().over(block_window).alias("block_rank"),
    )
