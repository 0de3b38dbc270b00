"""Forest evaluation: k-fold cross-validation, hyperparameter search and group k-fold."""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import product
from statistics import fmean

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import arrow_udf, avg, col, count, expr, posexplode_outer

from adclick.models.click_model import ClickModel
from adclick.models.growing import DEFAULT_FOREST, ForestSettings, grow_forests
from adclick.models.slot_sums import as_matrix
from adclick.models.training_data import LabelSummary, TrainingData
from adclick.models.trees import Forest, NodeIndex, prune
from adclick.shipping import ship_library
from adclick.sources.scratch import materialize

N_FOLDS = 5
_MAX_FOLDS = 32


def rmse(prediction_col: str = "prediction") -> Column:
    """Return an RMSE aggregate against `label`, ignoring rows where either value is null."""
    return expr(f"sqrt(avg(pow(label - `{prediction_col}`, 2)))")


def mean_prediction(weight_sql: str = "1") -> Column:
    """Return the weighted mean prediction, clamped to [min, max] to guard against rounding error."""
    mean_sql = f"sum({weight_sql} * prediction) / sum({weight_sql})"
    return expr(f"least(greatest({mean_sql}, min(prediction)), max(prediction))")


def settings_grid(
    base: ForestSettings = DEFAULT_FOREST, **param_grid: Sequence
) -> list[ForestSettings]:
    """Return every combination of the given hyperparameter values, or just `base` if none."""
    return [
        replace(base, **dict(zip(param_grid, values, strict=True)))
        for values in product(*param_grid.values())
    ]


@dataclass(frozen=True)
class FoldResult:
    """Error metrics for one held-out fold. There are none if the fold is empty or has all rows."""

    n_rows: int
    baseline_rmse: float | None
    rmse: Mapping[ForestSettings, float]


@dataclass(frozen=True)
class CrossValidationResult:
    """Validation metrics for each candidate, and the best model if it was refitted."""

    candidates: Sequence[ForestSettings]
    folds: Sequence[FoldResult]
    model: ClickModel | None = None

    def mean_rmse(self, candidate: ForestSettings) -> float | None:
        """Return a candidate's mean RMSE across folds, or None if no fold was scored."""
        errors = [fold.rmse[candidate] for fold in self.folds if fold.rmse]
        return fmean(errors) if errors else None

    @property
    def best(self) -> ForestSettings:
        """The candidate with the lowest mean RMSE. Ties go to shallower, then fewer, trees."""
        return min(
            self.candidates,
            key=lambda candidate: (
                self.mean_rmse(candidate) or 0,
                candidate.max_depth,
                candidate.n_trees,
            ),
        )


def cross_validate(
    data: TrainingData,
    candidates: Sequence[ForestSettings] = (DEFAULT_FOREST,),
    n_folds: int = N_FOLDS,
    refit: bool = True,
) -> CrossValidationResult:
    """Score all candidates on the same random folds, and optionally refit the best.

    The refitted forest is trained on all labelled rows, in the same passes as the per-fold forests.
    """
    data.require_labels()
    held_out_folds = [*_fold_numbers(n_folds), *([None] if refit else [])]
    n_trees = len(held_out_folds) * max(settings.n_trees for settings in candidates)
    with data.examples(n_trees, candidates[0].seed, n_folds) as examples_df:
        forests = _grow_candidates(
            data, examples_df, candidates, n_folds, held_out_folds
        )
        result = CrossValidationResult(
            candidates, _score_folds(examples_df, data.labels, forests, n_folds)
        )
    if not refit:
        return result
    return replace(
        result, model=ClickModel.from_forest(data.features, forests[result.best][-1])
    )


def validate_by_group(
    data: TrainingData,
    group_cols: Sequence[str],
    settings: ForestSettings = DEFAULT_FOREST,
    n_folds: int = N_FOLDS,
) -> DataFrame:
    """Run group k-fold cross-validation and return the out-of-fold error for each group.

    Rows of the same pair share an underlying label rate, so random row-level folds leak labels
    and give optimistic scores. Holding out whole pairs measures performance on unseen pairs.
    """
    data.require_labels()
    with data.examples(
        n_folds * settings.n_trees, settings.seed, n_folds, group_cols
    ) as examples_df:
        forests = grow_forests(
            data, examples_df, settings, n_folds, _fold_numbers(n_folds)
        )
        errors_df = (
            _predict_held_out(examples_df, [forests], n_folds)
            .groupBy(*group_cols, col("fold").alias("fold_no"))
            .agg(
                count("*").alias("n_rows"),
                avg("label").alias("mean_label"),
                mean_prediction().alias("mean_prediction"),
                expr("sum(pow(label - prediction, 2)) AS squared_error"),
            )
        )
        return materialize(errors_df, "group-errors")


def _fold_numbers(n_folds: int) -> range:
    if not 2 <= n_folds <= _MAX_FOLDS:
        raise ValueError(f"validation needs between 2 and {_MAX_FOLDS} folds")
    return range(n_folds)


def _predict_held_out(
    examples_df: DataFrame, forests: Sequence[Sequence[Forest]], n_folds: int
) -> DataFrame:
    """Return one row per example and `candidate`, predicted by `forests[candidate][fold]`."""
    trees = []
    roots_by_fold = [[] for _ in range(n_folds)]
    for fold_forests in forests:
        for roots, forest in zip(roots_by_fold, fold_forests[:n_folds], strict=True):
            roots.append(list(range(len(trees), len(trees) + len(forest))))
            trees.extend(forest)

    index = NodeIndex(trees)
    roots_by_candidate = list(map(np.array, zip(*roots_by_fold, strict=True)))

    @arrow_udf("ARRAY<DOUBLE>")
    def predict(slots: pa.Array, folds: pa.Array) -> pa.Array:
        slot_matrix = as_matrix(slots)
        fold_ids = folds.to_numpy()
        predictions = np.column_stack(
            [
                index.mean_leaf(slot_matrix, roots[fold_ids])
                for roots in roots_by_candidate
            ]
        )
        offsets = np.arange(
            0, predictions.size + 1, predictions.shape[1], dtype=np.int32
        )
        return pa.ListArray.from_arrays(offsets, predictions.ravel())

    ship_library(examples_df.sparkSession)
    predictions_df = examples_df.withColumn("predictions", predict("slots", "fold"))
    exploded_predictions = posexplode_outer("predictions").alias(
        "candidate", "prediction"
    )
    return predictions_df.select(*examples_df.columns, exploded_predictions)


def _grow_candidates(
    data: TrainingData,
    examples_df: DataFrame,
    candidates: Sequence[ForestSettings],
    n_folds: int,
    held_out_folds: Sequence[int | None],
) -> dict[ForestSettings, list[Forest]]:
    """Train the forests for each candidate.

    Candidates that differ only in `n_trees` and `max_depth` are pruned from a single training run.
    """
    candidate_groups = defaultdict(list)
    for settings in candidates:
        candidate_groups[replace(settings, n_trees=1, max_depth=0)].append(settings)

    forests = {}
    for shared_settings, group in candidate_groups.items():
        max_settings = replace(
            shared_settings,
            n_trees=max(candidate.n_trees for candidate in group),
            max_depth=max(candidate.max_depth for candidate in group),
        )
        full_forests = grow_forests(
            data, examples_df, max_settings, n_folds, held_out_folds
        )
        for candidate in group:
            forests[candidate] = [
                prune(forest, candidate.n_trees, candidate.max_depth)
                for forest in full_forests
            ]
    return forests


def _score_folds(
    examples_df: DataFrame,
    label_stats: LabelSummary,
    forests: Mapping[ForestSettings, Sequence[Forest]],
    n_folds: int,
) -> list[FoldResult]:
    centred_label = col("label") - label_stats.mean
    scores_df = (
        _predict_held_out(examples_df, list(forests.values()), n_folds)
        .groupBy("fold", "candidate")
        .agg(
            count("*").alias("n_rows"),
            avg(centred_label).alias("offset"),
            avg(centred_label * centred_label).alias("spread"),
            rmse().alias("rmse"),
        )
    )
    scores_by_fold = defaultdict(list)
    for score in sorted(scores_df.collect()):
        scores_by_fold[score.fold].append(score)
    return [
        _build_fold_result(scores_by_fold[fold], list(forests), label_stats)
        for fold in range(n_folds)
    ]


def _build_fold_result(
    scores: Sequence[Row],
    candidates: Sequence[ForestSettings],
    label_stats: LabelSummary,
) -> FoldResult:
    n_rows = scores[0].n_rows if scores else 0
    if n_rows in (0, label_stats.n_rows):
        return FoldResult(n_rows, None, {})
    # Centred labels sum to zero, so this fold's mean offset determines that of the training folds.
    fold_stats = scores[0]
    train_offset = -fold_stats.offset * n_rows / (label_stats.n_rows - n_rows)
    baseline_rmse = math.sqrt(
        fold_stats.spread - 2 * train_offset * fold_stats.offset + train_offset**2
    )
    return FoldResult(
        n_rows,
        baseline_rmse,
        {candidates[score.candidate]: score.rmse for score in scores},
    )
