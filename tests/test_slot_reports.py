"""Test that tasks truncate slot reports for large nodes and the trees still match a full aggregation."""

import numpy as np
import pyarrow as pa
import pytest

from adclick.models import growing, slot_sums
from adclick.models.growing import ForestSettings, grow_forests
from adclick.models.slot_sums import Level, OpenNode, SharedNodeGroup
from adclick.models.training_data import TrainingData
from tests.test_forest import splits_of


@pytest.mark.parametrize("n_rows", [1_000, 20_000])
def test_report_size_is_independent_of_rare_slots_per_block(monkeypatch, n_rows):
    monkeypatch.setattr(slot_sums, "_BLOCK_ROWS", n_rows // 2)
    row_ids = np.arange(n_rows)
    examples = pa.record_batch(
        {
            "slots": [[row_id % 2 - 1, 1 + row_id] for row_id in range(n_rows)],
            "label": row_ids % 2 + np.random.default_rng(1).normal(0, 0.1, n_rows),
            "fold": row_ids * 0,
            "draws": [[0]] * n_rows,
        }
    )
    root = SharedNodeGroup(0, [], (1, 0), [OpenNode(0, [1], 0.5, n_listed=5)])
    level = Level([root], [1], 1, n_rows + 1, n_rows + 1, n_rows + 1, [])
    report = pa.Table.from_batches(level.report([examples])).to_pylist()
    assert len(report) == 2 * (5 + 1)
    assert sum(row["n_set"] for row in report if row["slot"] == 0) == n_rows / 2


@pytest.mark.parametrize("exact", [False, True])
def test_truncated_reports_produce_same_trees_as_full_aggregation(
    spark, monkeypatch, exact
):
    # Only one query is predictive. Below its split the labels are noise, so truncated reports are unreliable.
    training_df = spark.range(4_000).selectExpr(
        "string(id % 701) AS user_id",
        "string(id % 5) AS query_id",
        "int(id % 5 = 1) + pmod(xxhash64(id), 1000) / 2000 AS label",
    )
    data = TrainingData.from_rows(training_df, ["user_id", "query_id"])
    settings = ForestSettings(n_trees=3, max_depth=2, slot_share=0.7, exact=exact)
    with data.examples(400, settings.seed, n_folds=2) as examples:
        expected_forests = grow_forests(data, examples, settings, 2, [0, None])
        monkeypatch.setattr(growing, "_LARGE_NODE_ROWS", 0)
        monkeypatch.setattr(growing, "_N_LISTED", 3)
        actual_forests = grow_forests(data, examples, settings, 2, [0, None])
    assert list(map(splits_of, actual_forests)) == list(
        map(splits_of, expected_forests)
    )
