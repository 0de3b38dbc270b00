"""Tests for source mixing: per-source targets, sampling and training order."""

import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from adclick.llm.curriculum import Curriculum, capped_targets, source_names
from tests.comparing import settings
from tests.llm.corpus import make_documents_df

SCHEDULES = {
    "rising": (0, 2, 8),
    "falling": (4, 0, 0),
    None: (1, 1, 1),
    "tiny": (9, 9, 9),
}


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(2)
    sources = (
        ["rising"] * 300
        + ["falling"] * 700
        + [None] * 200
        + ["tiny"] * 5
        + ["other"] * 20
    )
    rows = [
        (i, "word\t " * rng.randint(1, 9), source) for i, source in enumerate(sources)
    ]
    edge_cases = [
        (-1, None, "tiny"),
        (-2, " \n", "tiny"),
        (None, "a\xa0b", "tiny"),
        (0, "x y", "tiny"),
    ]
    return make_documents_df(
        spark, rows + edge_cases + edge_cases[-1:], ", source STRING"
    )


@pytest.fixture(scope="module")
def plan(docs):
    return Curriculum(SCHEDULES).plan(docs).collect()


def test_capped_targets_redistributes_excess():
    weights = np.array([5.0, 2, 1, 1, 0])
    caps = np.array([10.0, 30, 900, 900, 900])
    assert capped_targets(weights, caps, 100).tolist() == [10, 30, 30, 30, 0]
    assert capped_targets(weights, caps, 9_999).tolist() == [10, 30, 900, 900, 0]


def test_sources_are_sorted_by_code_point_with_nulls_last(spark):
    names = ["", "B", "a", "src10", "src2", "～", "\U0001f600", None]
    docs_df = make_documents_df(
        spark, [(1, "", name) for name in reversed(names)], ", source STRING"
    )
    assert source_names(docs_df) == names


def test_sampled_size_is_within_half_a_document_of_target(plan):
    source_sizes, sampled_sizes = Counter(), Counter()
    for row in plan:
        source_sizes[row.source] += row.size * row.n_rows
        sampled_sizes[row.source] += row.taken
        assert (
            row.taken
            == len(row.positions) * row.size * row.n_rows
            <= 3 * row.size * row.n_rows
        )
    unit_share = (source_sizes.total() - 3 * source_sizes["tiny"]) / 5
    targets = {"tiny": 3 * source_sizes["tiny"], "other": 0}
    targets |= {"rising": 3 * unit_share, "falling": unit_share, None: unit_share}

    assert {row.source: row.source_size for row in plan} == source_sizes
    assert {row.source: row.target for row in plan} == pytest.approx(targets)
    assert sampled_sizes == pytest.approx(targets, abs=4.5)
    tiny_doc_stats = {
        row.doc_id: (row.size, row.n_rows) for row in plan if row.source == "tiny"
    }
    assert [tiny_doc_stats[doc_id] for doc_id in (-1, -2, None, 0)] == [
        (0, 1),
        (0, 1),
        (1, 1),
        (2, 2),
    ]


def test_positions_follow_cumulative_schedules(plan):
    time_grid = np.linspace(0, 2, 20_001)
    cumulative_targets = {}
    for source, target in {
        row.source: row.target for row in plan if row.target
    }.items():
        cumulative_weight = np.cumsum(
            np.interp(time_grid, [0, 1, 2], SCHEDULES[source])
        )
        cumulative_targets[source] = target * cumulative_weight / cumulative_weight[-1]
    cumulative_total = sum(cumulative_targets.values())

    sampled_words = Counter()
    samples = [(position, row) for row in plan for position in row.positions]
    for position, row in sorted(samples, key=lambda sample: sample[0]):
        n_words = row.size * row.n_rows
        expected_words = np.interp(
            position, cumulative_total, cumulative_targets[row.source]
        )
        assert sampled_words[row.source] + n_words / 2 == pytest.approx(
            expected_words, abs=0.5
        )
        sampled_words[row.source] += n_words


def test_mix_is_written_in_planned_order_regardless_of_partitioning(
    spark, docs, plan, tmp_path
):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        Curriculum(SCHEDULES).mix(docs.repartition(3)).write.parquet(f"{tmp_path}/mix")
    files = [pq.read_table(path) for path in sorted(tmp_path.glob("mix/*.parquet"))]
    samples = [
        (position, row.doc_id)
        for row in plan
        for position in row.positions * row.n_rows
    ]

    assert len(files) > 1 and files[0].column_names == docs.columns
    written_ids = [doc_id for file in files for doc_id in file["doc_id"].to_pylist()]
    assert written_ids == [doc_id for _, doc_id in sorted(samples)]


@pytest.mark.parametrize(
    ("texts", "taken"), [([], []), ([None], [0]), (["a " * 10**5], [10**5])]
)
def test_plan_handles_empty_corpus_null_text_and_long_document(spark, texts, taken):
    docs_df = make_documents_df(
        spark, [(1, text, None) for text in texts], ", source STRING"
    )
    assert [row.taken for row in Curriculum(SCHEDULES).plan(docs_df).collect()] == taken


@pytest.mark.parametrize(
    "schedules", [{"a": (1,)}, {"a": (1, 1), "b": (1, 1, 1)}, {"a": (1, -1)}]
)
def test_rejects_invalid_schedules(schedules):
    with pytest.raises(ValueError, match="weights"):
        Curriculum(schedules)
