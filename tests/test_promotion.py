"""Test that a retrained model is promoted only if it beats the serving model on the latest day."""

from datetime import timedelta
from threading import Barrier

from adclick.models.growing import ForestSettings
from adclick.models.validation import settings_grid
from adclick.plans.promotion import ModelStore, retrain
from adclick.schema import LOG_FIELDS, LOOKUP_KEYS
from tests import tables


def make_daily_log_lines(day, ad_ids):
    """Build one day of log lines in which ad 2 is always clicked and other ads never are."""
    hour = tables.WEEK_START + timedelta(day, hours=23)
    metadata = {"file_id": day, "log_hour": hour, "arrived_at": hour}
    texts = (
        tables.make_log_line(ad_id=ad_id, click=int(ad_id == "2")) for ad_id in ad_ids
    )
    return [
        {**metadata, "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(texts)
    ]


def test_model_is_promoted_only_if_strictly_better(spark, tmp_path):
    unclicked_rows = [{**dict.fromkeys(LOG_FIELDS, "1"), "click": "0"}] * 40
    lookups = {name: [{key: "1"}] for name, key in LOOKUP_KEYS.items()}
    lines = make_daily_log_lines(0, "12" * 15) + make_daily_log_lines(1, "1223")
    data_dir = tables.write(
        tmp_path, {"ad_log": unclicked_rows, "log_lines": lines, **lookups}
    )
    model_dir = f"{tmp_path}/models"
    grid = settings_grid(ForestSettings(3), max_depth=(0, 1))

    current, retrained = retrain(spark, data_dir, model_dir, grid).collect()
    # Ad 3 occurs only on the held-out day, so it has no feature slot.
    assert current[:6] == ("current", 5, 20, 40, 0, 4)
    assert retrained[:6] == ("retrained", 1, 3, 70, 1, 4)
    assert (current.rmse, current.baseline_rmse, retrained.rmse) == (
        0.5**0.5,
        0.5**0.5,
        0.5,
    )
    assert (current.is_serving, retrained.is_serving) == (False, True)

    promoted = ModelStore(spark, model_dir).serving()
    rerun_results = retrain(spark, data_dir, model_dir, grid).collect()
    assert [(row.rmse, row.is_serving) for row in rerun_results] == [
        (0.5, True),
        (0.5, False),
    ]
    assert ModelStore(spark, model_dir).serving() == promoted


def test_initial_model_and_challenger_are_trained_concurrently(
    spark, tmp_path, monkeypatch
):
    barrier = Barrier(2, timeout=180)
    original_add = ModelStore.add

    def add_after_barrier(*args):
        barrier.wait()
        return original_add(*args)

    monkeypatch.setattr(ModelStore, "add", add_after_barrier)
    lookups = {name: [{key: "1"}] for name, key in LOOKUP_KEYS.items()}
    logs = {"ad_log": [dict.fromkeys(LOG_FIELDS, "1")] * 10}
    logs["log_lines"] = make_daily_log_lines(0, "12") + make_daily_log_lines(1, "122")
    data_dir = tables.write(tmp_path, {**logs, **lookups})

    results = retrain(
        spark, data_dir, f"{tmp_path}/models", [ForestSettings(2, 0)]
    ).collect()
    counts = [(row.model_name, row.n_labelled, row.n_test) for row in results]
    assert counts == [("current", 10, 3), ("retrained", 12, 3)]
