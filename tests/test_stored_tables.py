"""Test that table loads are idempotent and that interrupted loads leave tables consistent."""

import shutil
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import raise_error

from adclick.functions.literals import create_literal_df
from adclick.plans.incremental import DailyAdRates
from adclick.sources import folders
from adclick.sources.versioned import (
    TotalsTable,
    UpsertTable,
    VersionedFolder,
    append_batch_idempotently,
    read_appended_batches,
)
from tests.comparing import get_file_mtimes
from tests.tables import WEEK_START, make_typed_df

SCHEMA = "name STRING, n_rows BIGINT"


def stop(*_):
    raise InterruptedError


def counts(spark, counts_by_name):
    return create_literal_df(spark, list(counts_by_name.items()), SCHEMA)


def make_clicked_lines_df(spark, day_offsets):
    """Build a DataFrame with one clicked line per (log day, arrival day) offset pair."""
    rows = [
        (
            WEEK_START + timedelta(log_day, hours=23),
            WEEK_START + timedelta(arrival_day),
            None,
            1,
            2,
        )
        for log_day, arrival_day in day_offsets
    ]
    return make_typed_df(spark, "log_hour arrived_at ad_id click impression", rows)


def test_totals_stay_correct_after_interrupted_or_replayed_load(
    spark, tmp_path, monkeypatch
):
    table = TotalsTable(spark, str(tmp_path), SCHEMA, ["name"])
    assert table.read().collect() == []
    assert table.add(counts(spark, {"a": 1, None: 2}), "first")

    batch_df = counts(spark, {None: 10, "b": 20})
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(folders, "mark_complete", stop)
        table.add(batch_df, "second")
    assert set(table.read().collect()) == {("a", 1, 1), (None, 2, 2)}

    assert table.add(batch_df, "second")
    mtimes_before = get_file_mtimes(tmp_path)
    assert not table.add(batch_df, "second")
    assert not table.add(batch_df, "first")
    assert get_file_mtimes(tmp_path) == mtimes_before
    assert set(table.read().collect()) == {("a", 1, 0), (None, 12, 10), ("b", 20, 20)}


def test_load_writes_only_its_keys_and_superseded_versions_can_be_deleted(
    spark, tmp_path
):
    table = TotalsTable(spark, str(tmp_path), SCHEMA, ["name"], max_layers=2)
    table.add(counts(spark, {"a": 1, "b": 2, None: 3}), "first")
    table.add(counts(spark, {"a": 10}), "second")
    assert [spark.read.parquet(layer).count() for layer in table.layers()] == [3, 1]
    assert table.replaced() == []

    table.add(counts(spark, {"b": 100}), "third")
    assert len(table.replaced()) == 2
    for version in table.replaced():
        shutil.rmtree(version)
    assert not table.add(counts(spark, {"a": 10}), "second")
    assert set(table.read().collect()) == {("a", 11, 0), ("b", 102, 100), (None, 3, 0)}


def test_incomplete_day_is_deferred_or_rejected(spark, tmp_path):
    partial_df, complete_df = (
        make_clicked_lines_df(spark, [(0, 1)] + [(1, 2)] * n_lines)
        for n_lines in (4, 10)
    )
    rates = DailyAdRates(spark, f"{tmp_path}/patient")
    assert rates.catch_up(partial_df, before=date(2025, 3, 5)) == ["2025-03-04"]
    assert rates.catch_up(complete_df) == ["2025-03-05"]
    assert sorted(row.n_rows for row in rates.read().collect()) == [1, 10]

    with pytest.raises(
        ValueError, match="10-lines is stored, but is now offered as .*4-lines"
    ):
        rates.catch_up(partial_df)


def test_late_file_rewrites_only_its_date_partition(spark, tmp_path):
    rates = DailyAdRates(spark, str(tmp_path))
    on_time = [(0, 1), (1, 2)]
    assert rates.catch_up(make_clicked_lines_df(spark, on_time)) == [
        "2025-03-04",
        "2025-03-05",
    ]
    before = rates.table.partitions()

    assert rates.catch_up(make_clicked_lines_df(spark, [*on_time, (0, 4)])) == [
        "2025-03-07"
    ]
    after = rates.table.partitions()
    assert [day for day in after if after[day] != before[day]] == ["2025-03-03"]
    assert rates.read().orderBy("log_date").collect() == [
        (date(2025, 3, 3), None, 2, 2, 4, 0.5, date(2025, 3, 7)),
        (date(2025, 3, 4), None, 1, 1, 2, 0.5, date(2025, 3, 5)),
    ]


def test_upserts_write_only_deltas_until_compaction(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), SCHEMA, ["name"], max_layers=2)
    expected, layer_sizes = {}, []
    for load_no, changes in enumerate(
        [{"a": 1, None: 1, "b": 1}, {"a": None}, {None: 3}, {"c": 4}]
    ):
        assert table.upsert(counts(spark, changes), f"load-{load_no}")
        expected |= changes
        assert dict(table.read().collect()) == expected
        layer_sizes.append(
            [spark.read.parquet(layer).count() for layer in table.layers()]
        )
    assert layer_sizes == [[3], [3, 1], [3], [3, 1]]


def test_load_id_with_path_traversal_is_rejected(spark, tmp_path):
    with pytest.raises(ValueError, match="load id"):
        VersionedFolder(spark, str(tmp_path)).commit("../elsewhere", stop)


def test_batch_append_is_atomic_and_idempotent(spark, tmp_path, monkeypatch):
    table_dir = str(tmp_path)
    df = spark.range(3)
    append_batch_idempotently(df, table_dir, 0)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(folders, "rename", stop)
        append_batch_idempotently(df, table_dir, 1)
    assert read_appended_batches(spark, table_dir, df.schema).count() == 3

    append_batch_idempotently(df, table_dir, 1)
    append_batch_idempotently(
        df.select(raise_error("stored twice").cast("long").alias("id")), table_dir, 1
    )
    assert read_appended_batches(spark, table_dir, df.schema).count() == 6
