"""End-to-end tests from raw documents to token files, on a synthetic corpus with known cases."""

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from adclick.functions.literals import create_literal_df
from tests.llm.corpus import make_documents_df, junk, prose

CLEAN = range(100)
JUNK = range(100, 130)
COPIES = range(130, 140)
LEAKS = range(140, 145)
LONG, NULL_TEXT, EMPTY_TEXT = 200, 201, 202


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    rng = random.Random(8)
    corpus_dir = tmp_path_factory.mktemp("corpus")
    benchmark_text = prose(rng, 30)
    texts = {i: prose(rng, 80) for i in CLEAN} | {i: junk(rng, 80) for i in JUNK}
    texts |= {i: texts[i % 3].replace(" ", "\n", 2).capitalize() for i in COPIES}
    texts |= {i: f"{prose(rng, 200)} {benchmark_text} {prose(rng, 9)}" for i in LEAKS}
    texts |= {
        LONG: prose(rng, 9_000),
        NULL_TEXT: None,
        EMPTY_TEXT: "",
        None: prose(rng, 80),
    }
    rows = [
        (i, text, None, ("a", "b", None)[(i or 0) % 3]) for i, text in texts.items()
    ]
    label_rows = [(i, int(i not in JUNK)) for i in [*CLEAN, *JUNK]]
    tables = {
        "documents": make_documents_df(
            spark, rows + rows[:2], ", lang STRING, source STRING"
        ),
        "labels": create_literal_df(spark, label_rows, "doc_id BIGINT, quality INT"),
        "benchmark": create_literal_df(
            spark, [(0, benchmark_text)], "item_id BIGINT, text STRING"
        ),
    }
    for name, df in tables.items():
        df.coalesce(2).write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def test_stage_outputs_are_correct_and_match_full_run(spark, data_dir, tmp_path):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    outputs = []
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        stage(spark, docs, data_dir).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        outputs.append(pq.read_table(tmp_path / name)["doc_id"].to_pylist())

    filtered, deduplicated, decontaminated, mixed, _ = outputs
    empty_ids = Counter([NULL_TEXT, EMPTY_TEXT])
    valid_ids = [*CLEAN, LONG, None]
    assert Counter(filtered) - empty_ids == Counter([*valid_ids, 0, 1, *COPIES, *LEAKS])
    assert Counter(deduplicated) - empty_ids == Counter([*valid_ids, *LEAKS])
    assert Counter(decontaminated) - empty_ids == Counter(valid_ids)
    assert set(mixed) <= set(valid_ids) and max(Counter(mixed).values()) == 3

    written = docs.orderBy("start").collect()
    assert [row.doc_id for row in written] == mixed
    full_run_df = corpus_pipeline.run(spark, data_dir, f"{tmp_path}/tokens")
    assert full_run_df.orderBy("start").collect() == written
    assert (tmp_path / "tokens" / "manifest.json").exists()


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_stage_returns_no_rows_for_empty_input(spark, data_dir, stage):
    assert (
        stage(
            spark, make_documents_df(spark, [], ", source STRING"), data_dir
        ).collect()
        == []
    )
