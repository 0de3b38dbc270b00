"""Test randomized model jobs against a Python traversal of the exported trees and held-out error."""

import math
from collections import Counter, defaultdict
from statistics import fmean, pstdev

import pytest

from adclick.models import click_chance
from adclick.models.click_chance import ClickChanceModel
from adclick.plans.warehouse import Warehouse
from adclick.queries import evaluation, learning, upkeep
from adclick.queries.files_sql import ENRICHED_LINES
from adclick.queries.preparation_sql import ENRICHED_FULL_LOG, PREPARED_UNLABELLED_LOG
from adclick.queries.shared_sql import LABELLED_ROWS, LOG, PARSED_LINES, with_label_sql
from adclick.schema import (
    FEATURE_BLOCKS,
    LOG_FIELDS,
    PAIR_KEY,
    PLACEMENT_FIELDS,
    UNLABELLED_FIELDS,
)
from tests.comparing import assert_same_table, run_sql
from tests.tables import HOT_QUERY

pytestmark = pytest.mark.usefixtures("warehouse")

LABELLED_COLUMNS = [*LOG_FIELDS, "gender", "label"]
VALID_ROWS_FILTER = "WHERE impression > 0 AND click BETWEEN 0 AND impression"


def group_rows(rows, keys):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


def mean(rows, column):
    return fmean(row[column] for row in rows)


def compute_rmse(rows, constant_prediction=None):
    residuals = [
        row["label"]
        - (row["prediction"] if constant_prediction is None else constant_prediction)
        for row in rows
        if row["label"] is not None
    ]
    return math.sqrt(fmean(residual**2 for residual in residuals))


def assert_valid_predictions(result_df, expected, columns=LABELLED_COLUMNS):
    """Assert that rows match and predictions stay in the label range and beat the mean baseline."""
    table = result_df.toArrow()
    assert_same_table(table.select(columns), expected.select(columns))
    rows = table.to_pylist()
    labels = [row["label"] for row in rows if row["label"] is not None]
    assert min(labels) <= min(row["prediction"] for row in rows)
    assert max(labels) >= max(row["prediction"] for row in rows)
    assert compute_rmse(rows) <= 0.95 * pstdev(labels)
    return rows, pstdev(labels)


@pytest.fixture(scope="module")
def nodes(spark, odd_dir, warehouse):
    exported = learning.export_forest_nodes(spark, odd_dir).collect()
    return {(node.tree_no, node.node_id): node for node in exported}


@pytest.fixture(scope="module")
def walked(nodes, odd_dir):
    """Return a function that runs a SQL query and scores its rows by traversing the exported trees."""

    def predict_tree(row, tree_no, node_id=1):
        node = nodes[tree_no, node_id]
        if node.split_column is None:
            return node.leaf_value
        return predict_tree(
            row, tree_no, 2 * node_id + (row[node.split_column] == node.split_category)
        )

    def score_query(sql):
        table = run_sql(sql, odd_dir)
        predictions = [
            fmean(predict_tree(row, tree_no) for tree_no in range(20))
            for row in table.to_pylist()
        ]
        return table.append_column("prediction", [predictions])

    return score_query


@pytest.fixture(scope="module")
def learned(walked):
    return [
        row for row in walked(LABELLED_ROWS).to_pylist() if row["label"] is not None
    ]


@pytest.fixture(scope="module")
def label_spread(learned):
    return pstdev(row["label"] for row in learned)


def test_exported_trees_are_well_formed_with_no_repeated_split_on_a_path(nodes):
    assert {tree_no for tree_no, node_id in nodes if node_id == 1} == set(range(20))
    for (tree_no, node_id), node in nodes.items():
        is_internal = node.split_column is not None
        assert node_id <= 63
        assert (
            (node.leaf_value is None)
            == (node.split_category is not None)
            == is_internal
        )
        assert [(tree_no, 2 * node_id + side) in nodes for side in (0, 1)] == [
            is_internal
        ] * 2
        path = [
            nodes[tree_no, node_id >> levels_up][2:4]
            for levels_up in range(node_id.bit_length())
        ]
        assert len(set(path)) == len(path)


def test_forest_summary_matches_exported_trees(spark, odd_dir, nodes):
    trees = learning.summarise_forest(spark, odd_dir).collect()
    assert len(trees) == 20
    for tree in trees:
        node_ids = [node_id for tree_no, node_id in nodes if tree_no == tree.tree_no]
        assert (tree.n_nodes, tree.n_leaves) == (
            len(node_ids),
            (len(node_ids) + 1) // 2,
        )
        assert tree.tree_depth == max(node_ids).bit_length() - 1
        assert (tree.root_column, tree.root_category) == nodes[tree.tree_no, 1][2:4]


def test_feature_importance_ranks_predictive_query_first(spark, odd_dir, nodes):
    ranking = sorted(learning.forest_feature_importance(spark, odd_dir).collect())
    split_counts = Counter(node[2:4] for node in nodes.values() if node.split_column)
    assert {
        (row.column_name, row.category): row.n_splits for row in ranking
    } == split_counts
    assert sum(row.importance for row in ranking) == pytest.approx(1)
    assert sum({row.block_importance for row in ranking}) == pytest.approx(1)
    top = ranking[0]
    assert (top.column_name, top.category, top.block_rank) == ("query_id", HOT_QUERY, 1)


def test_training_predictions_match_exported_trees(spark, odd_dir, walked):
    scored_df = learning.score_training_rows(spark, odd_dir)
    assert_valid_predictions(scored_df, walked(LABELLED_ROWS), scored_df.columns)


@pytest.mark.parametrize(
    "job", [learning.score_unlabelled_log, upkeep.stream_score_unlabelled]
)
def test_unlabelled_predictions_match_exported_trees(spark, odd_dir, walked, job):
    expected = walked(PREPARED_UNLABELLED_LOG).select(
        [*UNLABELLED_FIELDS, "gender", "prediction"]
    )
    assert_same_table(job(spark, odd_dir), expected)


def test_ads_are_ranked_by_mean_prediction(spark, odd_dir, walked):
    rows = walked(PREPARED_UNLABELLED_LOG).to_pylist()
    candidates = defaultdict(list)
    for (ad, query), group in group_rows(rows, PAIR_KEY).items():
        if None not in (ad, query):
            candidates[query].append((-round(mean(group, "prediction"), 9), ad))
    expected = [
        (query, rank, ad, -score, len(ads))
        for query, ads in candidates.items()
        for rank, (score, ad) in enumerate(sorted(ads)[:3], start=1)
    ]
    assert sorted(learning.rank_ads_by_prediction(spark, odd_dir).collect()) == sorted(
        expected
    )


def test_preview_contains_largest_errors(spark, odd_dir, learned):
    preview = sorted(learning.preview_predictions(spark, odd_dir).collect())
    largest_errors = sorted((compute_rmse([row]) for row in learned), reverse=True)[:20]
    assert [compute_rmse([row]) for row in preview] == pytest.approx(largest_errors)


def test_training_error(spark, odd_dir, learned, label_spread):
    expected = (len(learned), label_spread, compute_rmse(learned))
    assert tuple(evaluation.training_error(spark, odd_dir).first()) == pytest.approx(
        expected
    )


def test_error_by_position(spark, odd_dir, learned):
    def compute_metrics(rows):
        stddev = pstdev(row["label"] for row in rows)
        return (
            len(rows),
            mean(rows, "label"),
            stddev,
            mean(rows, "prediction"),
            compute_rmse(rows),
        )

    report = evaluation.prediction_error_by_position(spark, odd_dir).collect()
    assert {row[:2]: row[2:] for row in report} == {
        key: pytest.approx(compute_metrics(rows))
        for key, rows in group_rows(learned, PLACEMENT_FIELDS).items()
    }


def test_error_on_later_log(spark, odd_dir, walked, learned):
    def compute_metrics(rows):
        baseline = compute_rmse(rows, mean(learned, "label"))
        return (
            len(rows),
            mean(rows, "label"),
            mean(rows, "prediction"),
            compute_rmse(rows),
            baseline,
        )

    training_pairs = group_rows(learned, PAIR_KEY)
    later_rows = [
        {**row, "seen": (row["ad_id"], row["query_id"]) in training_pairs}
        for row in walked(with_label_sql(ENRICHED_LINES)).to_pylist()
        if row["label"] is not None
    ]
    unseen_pairs, seen_pairs = sorted(
        evaluation.evaluate_on_later_log(spark, odd_dir).collect()
    )
    assert {row[:1]: row[1:] for row in (unseen_pairs, seen_pairs)} == {
        key: pytest.approx(compute_metrics(rows))
        for key, rows in group_rows(later_rows, ["seen"]).items()
    }
    assert seen_pairs.rmse < seen_pairs.baseline_rmse


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        pytest.param(learning.train_and_score, LABELLED_ROWS, id="training log"),
        pytest.param(
            learning.raw_files_to_predictions,
            with_label_sql(ENRICHED_LINES),
            id="later log",
        ),
    ],
)
def test_file_based_training_beats_mean_baseline_on_held_out_rows(
    spark, odd_dir, job, sql
):
    rows, label_stddev = assert_valid_predictions(
        job(spark, odd_dir), run_sql(sql, odd_dir)
    )
    (cv_rmse,) = {row["cv_rmse"] for row in rows}
    assert compute_rmse(rows) < cv_rmse <= 0.97 * label_stddev
    assert len(group_rows(rows, FEATURE_BLOCKS)) == len(
        group_rows(rows, (*FEATURE_BLOCKS, "prediction"))
    )


def test_forest_beats_mean_baseline_when_top_pairs_filter_drops_rows(
    spark, supplied_dir
):
    result_df = learning.train_and_score(spark, supplied_dir)
    rows, label_stddev = assert_valid_predictions(
        result_df, run_sql(LABELLED_ROWS, supplied_dir)
    )
    assert rows[0]["cv_rmse"] <= 0.97 * label_stddev


def test_unfiltered_forest_scores_rows_outside_top_pairs(spark, supplied_dir):
    expected = run_sql(with_label_sql(ENRICHED_FULL_LOG), supplied_dir)
    assert expected.num_rows > run_sql(LABELLED_ROWS, supplied_dir).num_rows
    assert_valid_predictions(learning.train_forest_uncut(spark, supplied_dir), expected)


def test_forest_is_unchanged_without_broadcast_joins(
    spark, odd_dir, walked, no_broadcasts
):
    tables = Warehouse(spark, odd_dir)
    scored_df = tables.model.score(tables.labelled_rows)
    assert_valid_predictions(
        scored_df, walked(LABELLED_ROWS), [*LABELLED_COLUMNS, "prediction"]
    )


def test_placement_features_affect_predictions_and_reduce_rmse(spark, odd_dir, learned):
    result_df = learning.forest_with_placement(spark, odd_dir)
    expected = run_sql(LABELLED_ROWS, odd_dir)
    rows, _ = assert_valid_predictions(result_df, expected, [*LABELLED_COLUMNS, "age"])
    other_features = (*FEATURE_BLOCKS, "display_url", "age")
    assert len(group_rows(rows, (*other_features, "prediction"))) > len(
        group_rows(rows, other_features)
    )
    assert compute_rmse(rows) < compute_rmse(learned)


def test_cross_validation_jobs_are_consistent(spark, odd_dir, learned, label_spread):
    folds = sorted(evaluation.cross_validate_forest(spark, odd_dir).collect())
    assert [fold[:3] for fold in folds] == [
        (fold_no, len(learned), pytest.approx(label_spread)) for fold_no in range(5)
    ]
    assert sum(fold.n_test for fold in folds) == len(learned)
    assert all(0.15 <= fold.n_test / len(learned) <= 0.25 for fold in folds)
    cv_rmse = mean(folds, "rmse")
    assert cv_rmse <= 0.97 * label_spread

    grid_results = {
        row[:2]: row for row in evaluation.tune_forest(spark, odd_dir).collect()
    }
    assert set(grid_results) == {(3, 10), (3, 20), (5, 10), (5, 20)}
    assert grid_results[5, 20].mean_rmse == pytest.approx(cv_rmse)
    best = min(grid_results.values(), key=lambda row: row.mean_rmse)
    assert [row for row in grid_results.values() if row.is_best] == [best]

    depth_results = sorted(evaluation.error_by_depth(spark, odd_dir).collect())
    rmse_by_depth = [row.mean_rmse for row in depth_results]
    assert rmse_by_depth[0] == pytest.approx(label_spread, rel=0.01)
    assert rmse_by_depth[3::2] == pytest.approx(
        [grid_results[3, 20].mean_rmse, cv_rmse]
    )

    gap = evaluation.overfitting_gap(spark, odd_dir).first()
    assert (gap.rmse, gap.cv_rmse) == pytest.approx((compute_rmse(learned), cv_rmse))


def test_error_on_unseen_pairs(spark, odd_dir, learned, label_spread):
    report = evaluation.evaluate_on_unseen_pairs(spark, odd_dir).collect()
    assert {row[:2]: (row.n_rows, row.mean_label) for row in report} == {
        pair: pytest.approx((len(rows), mean(rows, "label")))
        for pair, rows in group_rows(learned, PAIR_KEY).items()
    }
    assert {row.fold_no for row in report} == set(range(5))
    for row in report:
        assert (
            row.squared_error
            >= row.n_rows * (row.mean_label - row.mean_prediction) ** 2 - 1e-12
        )
    assert sum(row.squared_error for row in report) / len(learned) < label_spread**2


def compute_log_loss(rows, probability_fn):
    log_likelihoods = (
        row["click"] * math.log(probability_fn(row))
        + (row["impression"] - row["click"]) * math.log(1 - probability_fn(row))
        for row in rows
    )
    return -sum(log_likelihoods)


def test_click_probabilities_beat_global_ctr_on_later_log(spark, supplied_dir):
    rows = learning.click_probability_model(spark, supplied_dir).collect()
    ctr = run_sql(
        f"SELECT sum(click) / sum(impression) FROM ({LOG}) {VALID_ROWS_FILTER}",
        supplied_dir,
    )
    baseline = compute_log_loss(rows, lambda _: ctr[0][0].as_py())
    assert compute_log_loss(rows, lambda row: row.probability) <= 0.95 * baseline


def test_every_valid_edge_case_line_gets_a_click_probability(spark, odd_dir):
    table = learning.click_probability_model(spark, odd_dir).toArrow()
    valid_lines_sql = f"SELECT file_id, line_no, click, impression FROM ({PARSED_LINES}) {VALID_ROWS_FILTER}"
    assert_same_table(
        table.drop_columns("probability"), run_sql(valid_lines_sql, odd_dir)
    )
    assert all(0 < probability < 1 for probability in table["probability"].to_pylist())


def test_regression_is_fitted_on_all_valid_rows(
    warehouse, odd_dir, no_broadcasts, monkeypatch
):
    regression_inputs = []

    def fake_fit_weights(df):
        regression_inputs.append(df.select(*LOG_FIELDS).toArrow())
        return 0.0, [0.1] * 9

    monkeypatch.setattr(click_chance, "_weigh", fake_fit_weights)
    log_df = warehouse(odd_dir).log
    scored_rows = ClickChanceModel.fit(log_df).score(log_df).collect()
    assert_same_table(
        *regression_inputs, run_sql(f"FROM ({LOG}) {VALID_ROWS_FILTER}", odd_dir)
    )
    assert len(scored_rows) == log_df.count() and all(
        0 < row.probability < 1 for row in scored_rows
    )


def test_calibration_aggregates_click_probabilities_by_band(spark, odd_dir):
    rows = learning.click_probability_model(spark, odd_dir).collect()
    bands = evaluation.click_probability_calibration(spark, odd_dir).collect()
    assert sum(band.n_rows for band in bands) == len(rows)
    for band in bands:
        band_rows = [
            row
            for row in rows
            if band.band_start <= row.probability < 2 * band.band_start
        ]
        clicks, impressions = (
            sum(row[name] for row in band_rows) for name in ("click", "impression")
        )
        expected_clicks = sum(row.impression * row.probability for row in band_rows)
        loss = compute_log_loss(band_rows, lambda row: row.probability) / impressions
        assert band[2:] == pytest.approx(
            (clicks, impressions, expected_clicks, loss, clicks / expected_clicks)
        )


def test_training_without_clicks_gives_low_probabilities(warehouse, odd_dir):
    log_df = warehouse(odd_dir).log
    scored_rows = (
        ClickChanceModel.fit(log_df.filter("click = 0")).score(log_df).collect()
    )
    assert all(0 < row.probability < 0.01 for row in scored_rows)
