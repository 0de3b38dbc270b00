"""Tests for batch scoring of held-out rows with their fold's trees."""

from adclick.models.trees import Node, Split
from adclick.models.validation import _predict_held_out
from tests.comparing import get_physical_plan


def make_stump(slot, value_if_unset, value_if_set):
    return {
        1: Node(2, 0.0, Split(slot, 1, 1.0)),
        2: Node(1, value_if_unset),
        3: Node(1, value_if_set),
    }


def test_scores_all_candidates_by_fold_in_one_pass(spark):
    examples_df = spark.range(4).selectExpr(
        "id", "array(-1L, id) AS slots", "int(id % 2) AS fold"
    )
    one_tree_forests = [[make_stump(0, 1.0, 2.0)], [make_stump(3, 3.0, 4.0)]]
    two_tree_forests = [[*forest, {1: Node(2, 10.0)}] for forest in one_tree_forests]
    predictions_df = _predict_held_out(
        examples_df, [one_tree_forests, two_tree_forests], 2
    )

    plan = get_physical_plan(predictions_df)
    assert "lambdafunction" not in plan and plan.count("ArrowEvalPython") == 1
    rows = predictions_df.orderBy("candidate", "id").collect()
    assert [row.prediction for row in rows] == [2, 3, 1, 4, 6, 6.5, 5.5, 7]
