"""Test point-in-time click rates, computed as of the start of each line's log hour."""

from datetime import timedelta

from adclick.operators import rates
from adclick.schema import ID_FIELDS
from adclick.sources.scratch import materialize
from tests.comparing import get_physical_plan
from tests.tables import WEEK_START, make_typed_df


def test_history_contributes_to_rates_but_bypasses_window(spark, monkeypatch):
    columns = f"click impression {' '.join(ID_FIELDS)}"
    history_rows = [
        (click, 4, *[value] * len(ID_FIELDS))
        for value, click in [(None, 1), ("", 3), ("a", None)]
    ]
    hours = [WEEK_START + timedelta(hours=offset) for offset in range(2)]
    lookups = [(value, hour) for value in (None, "", "a", "new") for hour in hours]
    lines_df = make_typed_df(
        spark,
        f"line_no log_hour arrived_at ad_depth ad_position {columns}",
        [
            (i, hour, hour, 1, 1, 1, 1, *[value] * len(ID_FIELDS))
            for i, (value, hour) in enumerate(lookups)
        ],
    )
    history_df = materialize(make_typed_df(spark, columns, history_rows), "history")
    plans = []

    def capture_plan_and_materialize(df, *args, **kwargs):
        plans.append(get_physical_plan(df))
        return materialize(df, *args, **kwargs)

    monkeypatch.setattr(rates, "materialize", capture_plan_and_materialize)
    features = (
        rates.point_in_time_features(history_df, lines_df).orderBy("line_no").collect()
    )

    expected = [1 / 4, 2 / 5, 3 / 4, 4 / 5, None, 1 / 5, None, 1]
    assert [row.ad_id_rate_norm for row in features] == expected
    assert [row.pair_rate_norm for row in features] == expected
    history_plan = plans[0].rpartition("LocalTableScan")[2]
    assert (history_plan.count("FileScan"), history_plan.count("Exchange")) == (1, 1)
