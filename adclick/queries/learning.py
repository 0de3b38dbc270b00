"""Jobs for model training, scoring and inspection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, length, min_by, when

from adclick.functions.rates import has_valid_counts
from adclick.models.click_chance import ClickChanceModel
from adclick.models.click_model import ClickModel
from adclick.models.growing import DEFAULT_FOREST, SINGLE_TREE
from adclick.models.training_data import TrainingData
from adclick.models.validation import cross_validate, settings_grid
from adclick.operators.encoding import Vocabulary
from adclick.operators.enrichment import enrich
from adclick.operators.ordering import top_n
from adclick.operators.parsing import split_lines
from adclick.operators.rates import with_label
from adclick.plans import promotion, stages
from adclick.plans.training_run import TrainingRun, score_labelled_rows
from adclick.plans.warehouse import Warehouse
from adclick.reports.baselines import compute_split_gains
from adclick.reports.predictions import best_predicted_ads, rank_feature_importances
from adclick.schema import (
    COUNT_FIELDS,
    ENCODED_COLUMNS,
    LINE_KEY,
    LOG_FIELDS,
    PLACEMENT_FIELDS,
    UNLABELLED_FIELDS,
)
from adclick.session import run_concurrently
from adclick.sources.scratch import materialize, scratch_folder
from adclick.sources.tables import spread

_SCORED_COLUMNS = (*LOG_FIELDS, "gender", "label", "prediction")


def train_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the forest on the saved feature table, refit it, and score every row.

    The scored rows were used for training, so their error is optimistic. cv_rmse is the held-out error.
    """
    labelled_df = stages.read_labelled_rows(
        spark, Warehouse(spark, data_dir).feature_files
    )
    vocabulary = Vocabulary.fit(labelled_df)
    encoded_df = materialize(stages.encode_rows(labelled_df, vocabulary), "encoded")
    training_set_dir = scratch_folder(spark, "training-set")
    _, cv_result = run_concurrently(
        spark,
        lambda: stages.write_training_set(encoded_df, vocabulary, training_set_dir),
        lambda: cross_validate(TrainingData.from_slots(encoded_df, vocabulary)),
    )
    return score_labelled_rows(
        labelled_df, cv_result.model, cv_result.mean_rmse(DEFAULT_FOREST)
    )


def raw_files_to_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full training pipeline on the log lines from raw files, saving every stage."""
    warehouse = Warehouse(spark, data_dir)
    run_dir = scratch_folder(spark, "run")
    log_df = split_lines(warehouse.raw("log_lines")).select(*LOG_FIELDS)
    raw_files = stages.export_raw_files(
        log_df, warehouse.raw_lookups(), f"{run_dir}/raw"
    )
    training_run = TrainingRun(spark, raw_files, run_dir)
    training_run.run()
    return training_run.predictions()


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the serving forest with one tuned on the extended log, using the latest day."""
    param_grid = settings_grid(max_depth=(3, 5), n_trees=(10, 20))
    return promotion.retrain(
        spark, data_dir, scratch_folder(spark, "models"), param_grid
    )


def score_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every training row with the forest, skipping file export and cross-validation."""
    warehouse = Warehouse(spark, data_dir)
    return warehouse.model.score(warehouse.labelled_rows).select(*_SCORED_COLUMNS)


def preview_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 training rows with the largest absolute error, as a post-training check."""
    sort_keys = [F.abs(col("label") - col("prediction")).desc(), *_SCORED_COLUMNS]
    top_errors_df = top_n(score_training_rows(spark, data_dir), sort_keys, 20, "row_no")
    return top_errors_df.select("row_no", *_SCORED_COLUMNS)


def score_unlabelled_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the unlabelled placements with a saved and reloaded model."""
    warehouse = Warehouse(spark, data_dir)
    scored_df = ClickModel.load(spark, warehouse.model_folder).score(
        warehouse.rows_to_score
    )
    return scored_df.select(*UNLABELLED_FIELDS, "gender", "prediction")


def rank_ads_by_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three ads by predicted rate for each query in the unlabelled log."""
    return best_predicted_ads(score_unlabelled_log(spark, data_dir))


def train_forest_uncut(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the forest on the full enriched log, without the top-pairs filter, and score it."""
    warehouse = Warehouse(spark, data_dir)
    enriched_df = enrich(spread(warehouse.log), warehouse.lean_lookups)
    labelled_df = with_label(materialize(enriched_df, "uncut-rows", compact=True))
    training_df = materialize(labelled_df, "uncut-labels", compact=True)
    return (
        ClickModel.fit(TrainingData.from_rows(training_df))
        .score(training_df)
        .select(*_SCORED_COLUMNS)
    )


def forest_with_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and apply a forest that also uses display URL and numeric depth, position and age."""
    labelled_df = Warehouse(spark, data_dir).labelled_rows
    model = ClickModel.fit(
        TrainingData.from_rows(labelled_df, ENCODED_COLUMNS, (*PLACEMENT_FIELDS, "age"))
    )
    return model.score(labelled_df).select(
        *LOG_FIELDS, "gender", "age", "label", "prediction"
    )


def summarise_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sample size, node and leaf counts, depth and root split of each fitted tree."""
    return (
        Warehouse(spark, data_dir)
        .model.nodes()
        .groupBy("tree_no")
        .agg(
            F.max("n_rows").alias("sampled_rows"),
            count("*").alias("n_nodes"),
            count_if(isnull("split_column")).alias("n_leaves"),
            (length(F.bin(F.max("node_id"))) - 1).alias("tree_depth"),
            min_by("split_column", "node_id").alias("root_column"),
            min_by("split_category", "node_id").alias("root_category"),
        )
    )


def export_forest_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the forest as a node table using the original ids, for review or external scoring.

    Rows matching the split category of node n go to node 2n + 1, all others to 2n. A prediction
    is the mean of the leaf values reached.
    """
    nodes_df = Warehouse(spark, data_dir).model.nodes()
    leaf_value = when(isnull("split_column"), col("mean_label")).alias("leaf_value")
    return nodes_df.select(
        "tree_no", "node_id", "split_column", "split_category", leaf_value
    )


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ids and their feature blocks by feature importance in the forest."""
    return rank_feature_importances(Warehouse(spark, data_dir).model)


def slot_split_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the reduction in target variance from splitting on each one-hot feature."""
    labelled_df = Warehouse(spark, data_dir).labelled_rows
    return compute_split_gains(labelled_df, Vocabulary.fit(labelled_df))


def grow_regression_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one deterministic regression tree as an interpretable segmentation of the target."""
    model = ClickModel.fit(Warehouse(spark, data_dir).training_data, SINGLE_TREE)
    return model.nodes().drop("tree_no")


def click_probability_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on the full training log and predict click probability for each valid later log line."""
    warehouse = Warehouse(spark, data_dir)
    valid_df = warehouse.later_log.filter(has_valid_counts()).select(
        *LINE_KEY, *LOG_FIELDS
    )
    materialized_df = materialize(valid_df, "usable-lines", compact=True)
    return (
        ClickChanceModel.fit(warehouse.log)
        .score(materialized_df)
        .select(*LINE_KEY, *COUNT_FIELDS, "probability")
    )
