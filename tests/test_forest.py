"""Tests for random forest training, validation and persistence, against MLlib and plain Python."""

import math
import random
from dataclasses import replace
from statistics import fmean, stdev

import pytest
from pyspark.ml.regression import DecisionTreeRegressor, RandomForestRegressor
from pyspark.sql.functions import lit, spark_partition_id, stddev

from adclick.functions.literals import create_literal_df
from adclick.models.click_model import ClickModel
from adclick.models.features import DEFAULT_MAX_BINS, FeatureSpace
from adclick.models.growing import (
    SINGLE_TREE,
    ForestSettings,
    grow_forests,
    feature_permutation,
)
from adclick.models.training_data import TrainingData
from adclick.models.trees import prune, iter_nodes
from adclick.models.validation import (
    cross_validate,
    rmse,
    settings_grid,
    validate_by_group,
)

COLUMNS = ("user_id", "query_id", "ad_id")
SCHEMA = "user_id STRING, query_id STRING, ad_id STRING, age INT, label DOUBLE"
PLAIN_TREE = replace(SINGLE_TREE, exact=False)


def make_noisy_rows(seed, n_rows):
    """Generate rows whose label depends on the query and ad, with ad IDs that need escaping."""
    rng = random.Random(seed)
    ad_ids = ["it's", "\\", '"', "${x}", "é\n", None, "1", "2"]
    rows = []
    for _ in range(n_rows):
        query_id = rng.randrange(6)
        ad_index = rng.randrange(len(ad_ids))
        label = (query_id == 0) + (len(ad_ids) - ad_index) ** 2 / 50 + rng.gauss(0, 0.1)
        rows.append(
            (str(rng.randrange(30)), str(query_id), ad_ids[ad_index], None, label)
        )
    return [*rows, ("unlabelled", "0", "1", None, None)]


def splits_of(forest):
    return [
        (*position, node.n_rows, node.split and node.split.slot)
        for *position, node in iter_nodes(forest)
    ]


@pytest.fixture(scope="module")
def rows(spark):
    return create_literal_df(spark, make_noisy_rows(1, 1_500), SCHEMA)


@pytest.fixture(scope="module")
def data(rows):
    return TrainingData.from_rows(rows, COLUMNS)


@pytest.fixture(scope="module")
def model(data):
    return ClickModel.fit(data)


def test_single_tree_predictions_match_mllib(rows, data):
    features_df = data.features.vocabulary.with_features(rows).filter(
        "label IS NOT NULL"
    )
    mllib_model = DecisionTreeRegressor(
        predictionCol="expected", minInstancesPerNode=3
    ).fit(features_df)
    click_model = ClickModel.fit(data, replace(SINGLE_TREE, min_leaf_rows=3))

    scored_rows = click_model.score(mllib_model.transform(features_df)).collect()
    assert len(click_model.forest[0]) == mllib_model.numNodes
    assert [row.prediction for row in scored_rows] == pytest.approx(
        [row.expected for row in scored_rows]
    )


def test_forest_rmse_is_close_to_mllib_on_unseen_data(spark, rows, data, model):
    encode = data.features.vocabulary.with_features
    mllib_rf = RandomForestRegressor(predictionCol="expected", seed=1)
    mllib_rf = mllib_rf.fit(encode(rows).filter("label IS NOT NULL"))

    scored_df = model.score(
        mllib_rf.transform(
            encode(create_literal_df(spark, make_noisy_rows(2, 1_000), SCHEMA))
        )
    )
    model_rmse, mllib_rmse, label_stddev = scored_df.agg(
        rmse(), rmse("expected"), stddev("label")
    ).first()
    assert model_rmse < 0.5 * label_stddev
    assert model_rmse == pytest.approx(mllib_rmse, rel=0.2)


def test_trees_use_different_bootstrap_samples_and_features(model):
    roots = [tree[1] for tree in model.forest]
    assert len({root.n_rows for root in roots}) > 10
    assert fmean(root.n_rows for root in roots) == pytest.approx(1_500, rel=0.03)
    assert len({root.split.slot for root in roots}) > 2


def test_smaller_forest_on_repartitioned_data_matches_pruned_forest(data, model):
    repartitioned_data = replace(data, encoded=data.encoded.repartition(5))
    smaller_model = ClickModel.fit(
        repartitioned_data, ForestSettings(n_trees=7, max_depth=2)
    )
    assert splits_of(smaller_model.forest) == splits_of(prune(model.forest, 7, 2))


def test_forests_sharing_aggregates_match_separately_trained_forests(data):
    settings = ForestSettings(n_trees=6, max_depth=3)
    with data.examples(24, settings.seed, n_folds=3) as examples_df:
        forests = grow_forests(data, examples_df, settings, 3, [0, 1, 2, None])
        for forest, train_df in [
            (forests[1], examples_df.filter("fold != 1")),
            (forests[3], examples_df),
        ]:
            (expected_forest,) = grow_forests(
                data, train_df.withColumn("fold", lit(0)), settings
            )
            assert splits_of(forest) == splits_of(expected_forest)


def test_split_ties_are_broken_by_lowest_feature_index(spark):
    values = [(name, name, name, None, float(name == "a")) for name in "aaabbc"]
    data = TrainingData.from_rows(create_literal_df(spark, values, SCHEMA), COLUMNS)
    for settings in (PLAIN_TREE, SINGLE_TREE):
        assert ClickModel.fit(data, settings).tested == {0: ("user_id", "a")}


def test_model_save_load_round_trip(spark, rows, model, tmp_path):
    model_dir = str(tmp_path / "model")
    with pytest.raises(FileNotFoundError):
        ClickModel.load(spark, model_dir)
    model.save(model_dir)
    with pytest.raises(FileExistsError):
        model.save(model_dir)

    loaded_model = ClickModel.load(spark, model_dir)
    assert (loaded_model.forest, loaded_model.tested) == (model.forest, model.tested)
    assert loaded_model.score(rows).collect() == model.score(rows).collect()


def test_fold_rmse_matches_stumps_fitted_in_python(data):
    mean_only, stump = settings_grid(PLAIN_TREE, max_depth=(0, 1))
    large_leaf = replace(stump, min_leaf_rows=10_000)
    result = cross_validate(data, [mean_only, stump, large_leaf], n_folds=3)
    with data.examples(1, stump.seed, n_folds=3) as examples_df:
        examples = examples_df.collect()

    def compute_rmse(eval_rows, predict):
        return math.sqrt(fmean((row.label - predict(row)) ** 2 for row in eval_rows))

    def fit_stump(slot, train_rows):
        means = [
            fmean(row.label for row in train_rows if (slot in row.slots) == branch)
            for branch in (0, 1)
        ]
        return lambda row: means[slot in row.slots]

    for fold_index, fold in enumerate(result.folds):
        train_rows = [row for row in examples if row.fold != fold_index]
        held_out_rows = [row for row in examples if row.fold == fold_index]
        stumps = [
            fit_stump(slot, train_rows)
            for slot in {s for row in train_rows for s in row.slots} - {-1}
        ]
        best = min(
            (compute_rmse(train_rows, predict), compute_rmse(held_out_rows, predict))
            for predict in stumps
        )
        train_mean = fmean(row.label for row in train_rows)
        baseline = math.sqrt(
            fmean((row.label - train_mean) ** 2 for row in held_out_rows)
        )

        assert fold.n_rows == len(held_out_rows)
        assert fold.baseline_rmse == pytest.approx(baseline)
        assert fold.rmse == pytest.approx(
            {mean_only: baseline, large_leaf: baseline, stump: best[1]}
        )
    assert result.best == stump
    assert result.model.forest[0][1].n_rows == len(examples) == 1_500


def test_group_validation_does_not_leak_labels(spark):
    # Each ad has a unique label, so it can only be predicted through data leakage.
    values = [("u", "q", str(ad_id), None, 2.0**ad_id) for ad_id in range(12)] * 3
    data = TrainingData.from_rows(create_literal_df(spark, values, SCHEMA), COLUMNS)
    group_errors = validate_by_group(
        data, ["ad_id"], replace(PLAIN_TREE, max_depth=0), 3
    ).collect()

    assert len(group_errors) == 12
    for group in group_errors:
        train_mean = fmean(
            row.mean_label for row in group_errors if row.fold_no != group.fold_no
        )
        assert group.mean_prediction == pytest.approx(train_mean)
        assert group.squared_error == pytest.approx(
            3 * (group.mean_label - train_mean) ** 2
        )


def test_heavily_duplicated_rows_get_independent_folds_and_weights(spark):
    df = spark.range(200_001).selectExpr(
        "string(least(id, 10)) AS ad_id", "1D AS label"
    )
    data = TrainingData.from_rows(df, ["ad_id"])
    settings = ForestSettings(40, max_depth=0)
    with data.examples(settings.n_trees, settings.seed, n_folds=5) as examples_df:
        fold_sizes = dict(examples_df.groupBy("fold").count().collect())
        partition_sizes = dict(
            examples_df.groupBy(spark_partition_id()).count().collect()
        )
        (forest,) = grow_forests(data, examples_df, settings, n_folds=5)
    assert sum(fold_sizes.values()) == 200_001
    assert list(fold_sizes.values()) == pytest.approx([40_000] * 5, rel=0.02)
    assert len(partition_sizes) > 1 and max(partition_sizes.values()) < 1.5 * fmean(
        partition_sizes.values()
    )
    # The sum of n Poisson(1) weights has a standard deviation of sqrt(n).
    assert stdev(tree[1].n_rows for tree in forest) == pytest.approx(447, rel=0.35)


@pytest.mark.parametrize("n_features", [1, 2, 12, 30, 97])
def test_feature_permutation_includes_each_feature_once(n_features):
    for node_key in range(50):
        step, shift = feature_permutation(n_features, 42, node_key)
        positions = [
            (step * feature + shift) % n_features for feature in range(n_features)
        ]
        assert sorted(positions) == list(range(n_features))


def test_single_feature_is_sampled_by_every_tree(spark):
    df = spark.range(200).selectExpr(
        "string(id % 2) AS gender", "double(id % 2) AS label"
    )
    scored_df = ClickModel.fit(TrainingData.from_rows(df, ["gender"])).score(df)
    assert {(row.label, row.prediction) for row in scored_df.collect()} == {
        (0, 0),
        (1, 1),
    }


def test_node_samples_exactly_one_of_three_identical_features(spark):
    values = [(name, name, name, None, float(name == "a")) for name in "aaabb" * 20]
    data = TrainingData.from_rows(create_literal_df(spark, values, SCHEMA), COLUMNS)
    forest = ClickModel.fit(data, ForestSettings(n_trees=300, max_depth=1)).forest
    # Sampling no features would leave the root unsplit; sampling several would favour the lowest index.
    root_slots = [tree[1].split.slot for tree in forest]
    assert [root_slots.count(slot) for slot in range(3)] == pytest.approx(
        [100] * 3, abs=25
    )


def test_numeric_features_split_on_thresholds_with_null_as_zero(spark, tmp_path):
    ages = [None, -3, 1, 2, 3, 4, 5, 6]
    values = [("u", "q", "a", age, float((age or 0) > 3) - (age == -3)) for age in ages]
    df = create_literal_df(spark, values, SCHEMA)
    fitted_model = ClickModel.fit(
        TrainingData.from_rows(df, COLUMNS, ["age"]), PLAIN_TREE
    )
    fitted_model.save(f"{tmp_path}/model")
    model = ClickModel.load(spark, f"{tmp_path}/model")

    assert set(model.tested.values()) == {("age", "> 3.0"), ("age", "> -3.0")}
    assert all(
        row.prediction == pytest.approx(row.label) for row in model.score(df).collect()
    )


def test_thresholds_cover_rare_values_and_respect_max_bins(spark):
    df = spark.range(5_000).selectExpr(
        "'a' AS ad_id", "id AS many", "least(id, 3) AS few"
    )
    thresholds = FeatureSpace.fit(df, ["ad_id"], ["many", "few"]).thresholds
    assert [value for name, value in thresholds if name == "few"] == [0, 1, 2]
    assert sum(name == "many" for name, _ in thresholds) == DEFAULT_MAX_BINS - 1
    assert len(FeatureSpace.fit(df, ["ad_id"], ["many"], max_bins=4).thresholds) == 3


def test_constant_label_yields_single_node_trees_with_exact_predictions(spark):
    df = spark.range(200).selectExpr("string(id % 7) AS ad_id", "0.1D AS label")
    data = TrainingData.from_rows(df, ["ad_id"])
    with data.examples(20, 42) as examples_df:
        (forest,) = grow_forests(data, examples_df, ForestSettings())
    scored_df = ClickModel.from_forest(data.features, forest).score(df)
    assert [len(tree) for tree in forest] == [1] * 20
    assert {row.prediction for row in scored_df.collect()} == {0.1}


def test_cross_validate_fits_model_on_single_labelled_row(spark):
    df = create_literal_df(
        spark, [("u", "q", "a", 1, 0.25), ("v", "q", "b", 1, None)], SCHEMA
    )
    result = cross_validate(TrainingData.from_rows(df, COLUMNS))
    assert result.mean_rmse(result.best) is None
    assert [row.prediction for row in result.model.score(df).collect()] == [0.25, 0.25]


def test_rejects_training_data_without_labels(rows):
    with pytest.raises(ValueError, match="no row has a label"):
        ClickModel.fit(TrainingData.from_rows(rows.filter("label IS NULL"), COLUMNS))


@pytest.mark.parametrize(
    "wrong", [{"n_trees": 0}, {"max_depth": 31}, {"slot_share": 0}]
)
def test_rejects_invalid_forest_settings(wrong):
    with pytest.raises(ValueError, match=next(iter(wrong))):
        ForestSettings(**wrong)
