"""Test that sketch-based approximate counts stay within their error bounds."""

import pytest

from adclick.queries import reporting
from adclick.queries.reporting_sql import EXACT_DISTINCT_COUNTS, EXACT_REACH
from adclick.reports.summaries import (
    estimate_advertiser_reach,
    estimate_distinct_counts,
    find_heavy_hitter_pairs,
)
from adclick.schema import ID_FIELDS
from tests.comparing import run_sql


@pytest.mark.parametrize("tables", ["odd_dir", "supplied_dir", "empty_dir"])
@pytest.mark.parametrize(
    ("job", "truth", "bounds"),
    [
        (
            reporting.approx_category_counts,
            EXACT_DISTINCT_COUNTS,
            {"rel": 0.05, "abs": 2},
        ),
        (reporting.approx_advertiser_reach, EXACT_REACH, {"rel": 0.1, "abs": 3}),
    ],
    ids=["ids", "reach"],
)
def test_estimates_are_within_tolerance_of_exact_counts(
    spark, request, tables, job, truth, bounds
):
    data_dir = request.getfixturevalue(tables)
    exact_counts = [tuple(row.values()) for row in run_sql(truth, data_dir).to_pylist()]
    assert {row[:2]: row[2:] for row in job(spark, data_dir).collect()} == {
        row[:2]: pytest.approx(row[2:], **bounds) for row in exact_counts
    }


def test_large_distinct_counts_are_within_five_percent(spark):
    log_df = spark.range(200_000).selectExpr(
        *(f"concat('{name}', id) AS {name}" for name in ID_FIELDS)
    )
    estimates = [
        row.approx_distinct for row in estimate_distinct_counts(log_df).collect()
    ]
    assert estimates == pytest.approx([200_000] * 9, rel=0.05)


def test_reach_ignores_duplicates_partitioning_and_unknown_users(spark):
    log_df = spark.range(0, 60_000, numPartitions=1).selectExpr(
        "CASE WHEN id < 5 THEN 'unknown' WHEN id < 10000 THEN 'medium' END AS advertiser_id",
        "if(id < 5, '0', string(id)) AS user_id",
        "if(id < 5, NULL, string(id % 100)) AS query_id",
    )

    def collect_reach(df):
        return {
            row.advertiser_id: row[2:]
            for row in estimate_advertiser_reach(df).collect()
        }

    reach = collect_reach(log_df)
    assert reach == collect_reach(log_df.union(log_df).repartition(7))
    assert reach["unknown"] == (0, 0)
    assert reach[None] == (pytest.approx(50_000, rel=0.1), 100)


def test_heavy_hitters_are_found_among_many_rare_pairs(spark):
    log_df = spark.range(20_000).selectExpr(
        "CASE WHEN id < 7000 THEN NULL WHEN id < 7201 THEN 'over' WHEN id < 7401 THEN 'at'"
        " ELSE string(id) END AS ad_id",
        "'q' AS query_id",
    )
    heavy_hitters = (
        find_heavy_hitter_pairs(log_df, one_in=100).orderBy("ad_id").collect()
    )
    assert heavy_hitters == [(None, "q", 7_000, 20_000), ("over", "q", 201, 20_000)]
