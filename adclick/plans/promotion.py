"""Retrain on the log plus new data, and promote the result only if it beats the serving model."""

import uuid
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from adclick.functions.literals import create_literal_df
from adclick.functions.utc import utc_date
from adclick.models.click_model import ClickModel
from adclick.models.growing import DEFAULT_FOREST, ForestSettings
from adclick.models.training_data import LabelSummary, TrainingData
from adclick.models.validation import cross_validate, rmse
from adclick.operators.enrichment import enrich, enrich_top_pairs
from adclick.operators.rates import with_label
from adclick.plans.warehouse import Warehouse
from adclick.schema import LOG_FIELDS
from adclick.session import run_concurrently
from adclick.shipping import ship_library
from adclick.sources import folders
from adclick.sources.scratch import materialize, scratch_scope
from adclick.sources.versioned import VersionedFolder

_COMPARISON_SCHEMA = (
    "model_name STRING, max_depth INT, n_trees INT, n_labelled BIGINT, n_slots BIGINT,"
    " n_test BIGINT, rmse DOUBLE, baseline_rmse DOUBLE, is_serving BOOLEAN"
)


class ModelStore:
    """Append-only registry of saved models, keyed by id, and their promotion history."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.promotions = VersionedFolder(spark, f"{folder}/serving")

    def add(
        self, model: ClickModel, settings: ForestSettings, label_summary: LabelSummary
    ) -> str:
        """Save a model with its vocabulary and training metadata, and return its id."""
        model_id = uuid.uuid4().hex
        model.save(f"{self.folder}/{model_id}/forest")
        metadata = {"max_depth": settings.max_depth, "n_trees": settings.n_trees}
        metadata |= {
            "n_labelled": label_summary.n_rows,
            "mean_label": label_summary.mean,
        }
        folders.write_json(self.spark, f"{self.folder}/{model_id}/card.json", metadata)
        return model_id

    def load(self, model_id: str) -> tuple[ClickModel, dict]:
        """Load a saved model and the metadata recorded by `add`."""
        metadata = folders.read_json(self.spark, f"{self.folder}/{model_id}/card.json")
        return ClickModel.load(self.spark, f"{self.folder}/{model_id}/forest"), metadata

    def serving(self) -> str | None:
        """Return the id of the most recently promoted model, if any."""
        return next(reversed(self.promotions.versions()), None)

    def promote(self, model_id: str) -> None:
        """Promote a newly saved model to serving. The switch is a single file, so it is atomic."""
        self.promotions.commit(model_id, write=lambda folder: None)


def retrain(
    spark: SparkSession,
    data_dir: str,
    folder: str,
    candidates: Sequence[ForestSettings],
) -> DataFrame:
    """Tune a forest on the log and all ingested lines, holding out the latest day for testing.

    The new model replaces the serving model in `folder` only if its holdout RMSE is strictly
    lower. If no model is serving yet, the default forest fitted on the training log is promoted
    first. Returns the evaluation metrics of both models.
    """
    warehouse = Warehouse(spark, data_dir)
    store = ModelStore(spark, folder)

    def ensure_serving_model() -> str:
        if not store.serving():
            store.promote(
                store.add(
                    warehouse.model, DEFAULT_FOREST, warehouse.training_data.labels
                )
            )
        return store.serving()

    def train_challenger(new_rows_df: DataFrame) -> str:
        combined_df = warehouse.log.unionByName(new_rows_df)
        training_data = TrainingData.from_rows(
            _materialize_labelled_rows(
                enrich_top_pairs(combined_df, warehouse.lean_lookups)
            )
        )
        cv_result = cross_validate(training_data, candidates)
        return store.add(cv_result.model, cv_result.best, training_data.labels)

    with scratch_scope(spark):
        dated_df = warehouse.later_log.select(
            *LOG_FIELDS, utc_date("log_hour").alias("day")
        )
        materialize_lines = partial(materialize, dated_df, "lines")
        lines_df, lookups = run_concurrently(
            spark, materialize_lines, warehouse.lean_lookups.measured
        )
        is_holdout = col("day") == lines_df.agg(F.max("day")).first()[0]
        ship_library(spark)
        # Run concurrently: training is many short steps, so one model would leave most cores idle.
        model_ids = {}
        model_ids["current"], model_ids["retrained"], test_df = run_concurrently(
            spark,
            ensure_serving_model,
            lambda: train_challenger(lines_df.filter(~is_holdout).drop("day")),
            lambda: _materialize_labelled_rows(
                enrich(lines_df.filter(is_holdout), lookups)
            ),
        )
        metrics = {
            name: _evaluate_model(*store.load(model_id), test_df)
            for name, model_id in model_ids.items()
        }

    if (
        metrics["current"]["n_test"]
        and metrics["retrained"]["rmse"] < metrics["current"]["rmse"]
    ):
        store.promote(model_ids["retrained"])
    rows = [
        (name, *metrics[name].values(), model_ids[name] == store.serving())
        for name in model_ids
    ]
    return create_literal_df(spark, rows, _COMPARISON_SCHEMA)


def _materialize_labelled_rows(enriched_df: DataFrame) -> DataFrame:
    return materialize(
        with_label(materialize(enriched_df, "enriched")), "labelled-rows"
    )


def _evaluate_model(model: ClickModel, metadata: dict, test_df: DataFrame) -> dict:
    scored_df = model.score(test_df).withColumn("baseline", lit(metadata["mean_label"]))
    metrics_df = scored_df.agg(
        count("label").alias("n_test"),
        rmse().alias("rmse"),
        rmse("baseline").alias("baseline"),
    )
    training_info = {
        name: metadata[name] for name in ("max_depth", "n_trees", "n_labelled")
    }
    return {
        **training_info,
        "n_slots": model.features.n_slots,
        **metrics_df.first().asDict(),
    }
