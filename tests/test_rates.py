"""Test click rates against hand-calculated values."""

import pytest

from adclick.models.position_effects import position_effects
from adclick.operators.rates import attach_scaled_rates, fit_rates, rate_features
from adclick.reports.baselines import compute_ranking_auc
from adclick.schema import ID_FIELDS, PAIR_RATE_KEYS
from tests.tables import make_typed_df

COLUMNS = "line_no click impression ad_id query_id ad_depth ad_position"
RATE_KEYS = {"ad_id": ("ad_id",), **PAIR_RATE_KEYS}

# Each entry is (input row, (expected scaled ad rate, expected scaled pair rate)).
WORKED_EXAMPLES = [
    ((1, 1, 2, "10", "100", 2, 1), (1 / 10, 1 / 10)),
    ((2, 0, 6, "10", "100", 2, 2), (1 / 5, 1 / 5)),
    ((3, 1, 2, "10", "100", 1, 1), (1 / 5, 1 / 5)),
    ((4, 1, 4, "9", "101", 3, 1), (4 / 27, 1 / 8)),
    ((5, 2, 4, "9", "101", 3, 3), (4 / 9, 3 / 8)),
    ((6, 1, 1, "9", "100", 2, 1), (2 / 9, 1 / 2)),
    ((7, 0, 0, "11", "102", 1, 1), (None, None)),
    ((8, 1, 2, None, "102", 0, 1), (None, None)),
    ((9, 0, 2, None, "102", 2, 1), (1 / 8, 1 / 8)),
    ((10, None, 5, "12", "102", 1, 1), (None, None)),
    ((11, -1, None, "13", "102", 1, 2), (-1 / 2, -1 / 2)),
    ((12, None, 4, "13", "102", None, 1), (None, None)),
]


@pytest.fixture
def log(spark):
    return make_typed_df(spark, COLUMNS, [row for row, _ in WORKED_EXAMPLES])


def test_scaled_rates_are_ratios_of_sums(log):
    features = rate_features(log, RATE_KEYS).orderBy("line_no").collect()
    assert [row[-2:] for row in features] == [
        pytest.approx(rates) for _, rates in WORKED_EXAMPLES
    ]


def test_new_rows_get_historical_rates_scaled_by_their_own_placement(spark, log):
    new_df = make_typed_df(
        spark, "ad_id query_id ad_depth ad_position", [(None, "new", 4, 1)]
    )
    (row,) = attach_scaled_rates(new_df, fit_rates(log, RATE_KEYS)).collect()
    assert (row.ad_id_rate_norm, row.pair_rate_norm) == (1 / 16, None)


def test_auc_counts_equal_rates_as_ties(spark):
    def make_log_df(counts):
        rows = [
            (clicks, impressions, *[key] * len(ID_FIELDS))
            for key, (clicks, impressions) in counts.items()
        ]
        return make_typed_df(spark, f"click impression {' '.join(ID_FIELDS)}", rows)

    history_df = make_log_df({"low": (0, 9), "third": (1, 3), "also third": (2, 6)})
    later_df = make_log_df(
        {"low": (1, 4), "unseen": (1, 2), "third": (2, 2), "also third": (0, 1)}
    )
    # The click on "low" ties with 3 non-clicks, the one on "unseen" outranks 3 and ties with 1,
    # and each click on "third" outranks 4 and ties with 1.
    expected = (4, 5, pytest.approx((1.5 + 3.5 + 2 * 4.5) / 20))
    assert [row[1:] for row in compute_ranking_auc(history_df, later_df).collect()] == [
        expected
    ] * 9


def test_position_effects_control_for_ad_quality(spark):
    # Position 2 halves the click rate, but raw rates are confounded: good ads are mostly in position 1.
    rows = [
        (1, 120, 300, "good", "q", 2, 1),
        (2, 20, 100, "good", "q", 2, 2),
        (3, 10, 100, "poor", "q", 2, 1),
        (4, 15, 300, "poor", "q", 2, 2),
        (5, 0, 10, "never clicked", "q", 3, 3),
    ]
    effects = (
        position_effects(make_typed_df(spark, COLUMNS, rows))
        .orderBy("ad_position")
        .collect()
    )
    assert [row.relative_effect for row in effects] == pytest.approx(
        [1, 0.5, 0], abs=1e-5
    )
