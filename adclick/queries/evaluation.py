"""Jobs that evaluate the predictive performance of the models and baselines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit, stddev_pop

from adclick.functions.literals import create_literal_df
from adclick.models.growing import DEFAULT_FOREST
from adclick.models.training_data import LabelSummary
from adclick.models.validation import (
    CrossValidationResult,
    cross_validate,
    rmse,
    settings_grid,
    validate_by_group,
)
from adclick.operators.rates import rate_features, with_label
from adclick.plans.warehouse import Warehouse
from adclick.queries.learning import click_probability_model
from adclick.reports import baselines, predictions
from adclick.schema import PAIR_KEY
from adclick.sources.scratch import scratch_folder


def rate_baseline_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline RMSE of each normalised id rate and of the global mean."""
    return baselines.compute_baseline_errors(
        rate_features(Warehouse(spark, data_dir).training_rows)
    )


def rate_ranking_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the AUC of each id's historical rate as a click predictor on the later log."""
    warehouse = Warehouse(spark, data_dir)
    return baselines.compute_ranking_auc(warehouse.log, warehouse.later_log)


def training_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the forest's training RMSE and the label standard deviation."""
    warehouse = Warehouse(spark, data_dir)
    return _compute_overall_error(warehouse.model.score(warehouse.labelled_rows))


def overfitting_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the refitted forest's training RMSE with its cross-validation RMSE."""
    warehouse = Warehouse(spark, data_dir)
    cv_result = cross_validate(warehouse.training_data)
    error_df = _compute_overall_error(cv_result.model.score(warehouse.labelled_rows))
    return error_df.withColumn(
        "cv_rmse", lit(cv_result.mean_rmse(DEFAULT_FOREST)).cast("double")
    )


def cross_validate_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the forest's validation RMSE with a mean baseline in each of five folds."""
    training_data = Warehouse(spark, data_dir).training_data
    label_stats = (training_data.labels.n_rows, training_data.labels.stddev)
    return create_literal_df(
        spark,
        [
            (
                fold_no,
                *label_stats,
                fold.n_rows,
                fold.rmse.get(DEFAULT_FOREST),
                fold.baseline_rmse,
            )
            for fold_no, fold in enumerate(
                cross_validate(training_data, refit=False).folds
            )
        ],
        "fold_no INT, n_labelled BIGINT, label_stddev DOUBLE,"
        " n_test BIGINT, rmse DOUBLE, baseline_rmse DOUBLE",
    )


def tune_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-search depth and tree count by validation RMSE, then refit and save the best model."""
    training_data = Warehouse(spark, data_dir).training_data
    search = cross_validate(
        training_data, settings_grid(max_depth=(3, 5), n_trees=(10, 20))
    )
    search.model.save(scratch_folder(spark, "tuned-model"))
    return _summarise_grid_search(spark, search, training_data.labels)


def error_by_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute validation RMSE at each depth up to the default, to show the gain per level."""
    training_data = Warehouse(spark, data_dir).training_data
    param_grid = settings_grid(max_depth=range(DEFAULT_FOREST.max_depth + 1))
    return _summarise_grid_search(
        spark,
        cross_validate(training_data, param_grid, refit=False),
        training_data.labels,
    )


def evaluate_on_unseen_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error for each pair, using a forest trained with that pair held out."""
    return validate_by_group(Warehouse(spark, data_dir).training_data, PAIR_KEY)


def evaluate_on_later_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the forest's error on the later log, separately for seen and unseen pairs."""
    warehouse = Warehouse(spark, data_dir)
    scored_df = warehouse.model.score(with_label(warehouse.later_rows))
    return predictions.errors_by_seen_pair(scored_df, warehouse.labelled_rows)


def prediction_error_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the forest's error by placement, which affects the target but is not a feature."""
    warehouse = Warehouse(spark, data_dir)
    return predictions.errors_by_placement(
        warehouse.model.score(warehouse.labelled_rows)
    )


def click_probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed click rates on the later log, by ascending probability bin."""
    return predictions.compute_calibration(
        click_probability_model(spark, data_dir)
    ).orderBy("band_start")


def _compute_overall_error(scored_df: DataFrame) -> DataFrame:
    return scored_df.agg(
        count("label").alias("n_labelled"),
        stddev_pop("label").alias("label_stddev"),
        rmse().alias("rmse"),
    )


def _summarise_grid_search(
    spark: SparkSession, search: CrossValidationResult, labels: LabelSummary
) -> DataFrame:
    label_stats = (labels.n_rows, labels.stddev)
    best_params = search.best
    return create_literal_df(
        spark,
        [
            (
                params.max_depth,
                params.n_trees,
                *label_stats,
                search.mean_rmse(params),
                params == best_params,
            )
            for params in search.candidates
        ],
        "max_depth INT, n_trees INT, n_labelled BIGINT, label_stddev DOUBLE,"
        " mean_rmse DOUBLE, is_best BOOLEAN",
    )
