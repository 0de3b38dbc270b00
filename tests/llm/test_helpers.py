"""Tests for utilities shared by the corpus operators."""

import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from adclick.functions.literals import create_literal_df
from adclick.llm import tasks
from adclick.llm.arrays import bounded_slices
from adclick.llm.components import connected_components
from adclick.llm.memo import ArrowStringCache
from adclick.llm.sampling import LabelledSample
from adclick.llm.task_files import write_files
from tests.comparing import settings


def test_slices_fit_size_limit_or_contain_single_item():
    slices = bounded_slices(np.array([0, 3, 2, 9, 0, 1, 4, 1]), 5)
    assert [(part.start, part.stop) for part in slices] == [
        (0, 3),
        (3, 4),
        (4, 7),
        (7, 8),
    ]


def test_rebatch_by_key_never_splits_groups(monkeypatch):
    monkeypatch.setattr(tasks, "_GROUPED_ROWS_AT_ONCE", 2)
    batches = [
        pa.record_batch({"key": keys}) for keys in ([1, 1], [1], [1, 2], [2, 3], [4])
    ]
    rebatched = [
        batch["key"].to_pylist() for batch in tasks.rebatch_by_key(batches, "key")
    ]
    assert rebatched == [[1, 1, 1, 1], [2, 2, 3], [4]]


@pytest.mark.parametrize(("max_bytes", "computed_twice"), [(1_000, []), (30, ["ccc"])])
def test_cache_computes_each_string_once_until_full(max_bytes, computed_twice):
    computed = []

    def compute_lengths(strings):
        computed.extend(strings.to_pylist())
        return pa.array(map(len, strings.to_pylist()), pa.int64())

    cache = ArrowStringCache(compute_lengths, max_bytes)
    for strings in (["a", "bb", "a"], ["ccc", "bb"], [], ["ccc", "a"]):
        indices, results = cache.look_up(pa.array(strings, pa.string()))
        assert results.take(indices).to_pylist() == [len(string) for string in strings]
    assert computed == ["a", "bb", "ccc", *computed_twice]


def test_connected_components_resolves_chains_and_stars_across_partitions(spark):
    chain = random.Random(1).sample(range(100, 400), 300)
    edges = [*pairwise(chain), *((999, leaf) for leaf in range(500, 900)), (7, 7)]
    edges_df = create_literal_df(spark, edges, "a BIGINT, b BIGINT").repartition(4)
    conf = {"spark.sql.shuffle.partitions": "4"}
    with settings(
        spark, {**conf, "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        roots = sorted(connected_components(edges_df).collect())
    star_nodes = [*range(501, 900), 999]
    assert roots == [(node, 100) for node in range(101, 400)] + [
        (node, 500) for node in star_nodes
    ]


def test_sample_respects_max_rows_and_keeps_minority_class(spark):
    df = spark.range(5_000).selectExpr(
        "id doc_id", "string(id) text", "int(id < 7) label"
    )
    assert LabelledSample.draw(df, df, max_rows=100, seed=1).counts == {0: 93, 1: 7}


def test_write_files_cleans_up_on_failure_and_rejects_existing_directory(
    spark, tmp_path
):
    def failing_encoder(batches):
        yield b"half", 1
        raise InterruptedError

    with pytest.raises(Exception, match="InterruptedError"):
        write_files(
            spark.range(1).coalesce(1), failing_encoder, f"{tmp_path}/out", ".bin", 100
        )
    assert list((tmp_path / "out").iterdir()) == []
    with pytest.raises(FileExistsError):
        write_files(spark.range(1), failing_encoder, f"{tmp_path}/out", ".bin", 100)


def test_text_udf_decodes_invalid_utf8_as_replacement_characters(spark):
    # Deliberately corrupted text.
    corrupt_df = spark.range(1).select(expr("CAST(X'61FF' AS STRING) AS text"))
    assert (
        corrupt_df.select(tasks.apply_text_udf(spark, list, "STRING")).first()[0]
        == "a\ufffd"
    )
