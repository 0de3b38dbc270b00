"""Tests that the regression is trained on out-of-fold weight-of-evidence features."""

import math

import pytest

from adclick.models import click_chance
from adclick.schema import AD_ID_FIELDS
from tests.comparing import (
    NO_BROADCAST_SETTINGS,
    assert_same_table,
    get_physical_plan,
    settings,
)


def test_user_evidence_is_computed_out_of_fold(spark, monkeypatch):
    log_df = spark.range(60).selectExpr(
        "int(id % 3 = 0) AS click",
        "1 AS impression",
        "1 AS ad_depth",
        "1 AS ad_position",
        "string(id) AS query_id",
        "nullif(string(id % 7), '0') AS user_id",
        *(f"'1' AS {name}" for name in AD_ID_FIELDS),
    )
    captured_dfs = []
    monkeypatch.setattr(
        click_chance, "_weigh", lambda df: (captured_dfs.append(df), [])
    )
    click_chance.ClickChanceModel.fit(log_df, prior_impressions=30.0)

    assert "_right_fold" in get_physical_plan(*captured_dfs)
    rows, prior = captured_dfs[0].collect(), 20.5 / 61
    assert len(rows) == 60
    for current in rows:
        oof_clicks = [
            row.click
            for row in rows
            if row.user_id == current.user_id and row.fold != current.fold
        ]
        odds = (sum(oof_clicks) + 30 * prior) / (oof_clicks.count(0) + 30 * (1 - prior))
        assert current.user_id_evidence == pytest.approx(
            math.log(odds * (1 - prior) / prior), abs=1e-9
        )


def test_large_log_path_computes_same_evidence_without_shuffle(
    spark, warehouse, odd_dir, monkeypatch
):
    captured_dfs, log_df = [], warehouse(odd_dir).log
    monkeypatch.setattr(
        click_chance, "_weigh", lambda df: (captured_dfs.append(df), [])
    )
    click_chance.ClickChanceModel.fit(log_df)
    monkeypatch.setattr(click_chance, "_MAX_BYTES_IN_ONE_SCAN", 0)
    with settings(spark, NO_BROADCAST_SETTINGS):
        click_chance.ClickChanceModel.fit(log_df)
        small_path_df, large_path_df = captured_dfs
        assert "Exchange" not in get_physical_plan(large_path_df)
    assert_same_table(large_path_df, small_path_df.toArrow())
