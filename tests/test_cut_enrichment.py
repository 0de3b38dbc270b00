"""Tests that top-pair rows are materialized once and used to prefilter every lookup table."""

from adclick.operators.enrichment import Lookups, enrich_top_pairs
from adclick.session import BROADCAST_BYTES_SETTING
from adclick.sources.scratch import materialize
from tests.comparing import get_physical_plan, settings


def test_large_title_lookup_is_filtered_to_top_pair_titles(spark):
    id_exprs = (f"string(greatest(id, 4)) AS {name}" for name in ("ad_id", "query_id"))
    log_df = materialize(
        spark.range(500).selectExpr(*id_exprs, "string(id) AS title_id"), "log"
    )
    titles_df = spark.range(1, 500).selectExpr(
        "string(id) AS title_id", "string(-id) AS title_tokens"
    )
    with settings(spark, {BROADCAST_BYTES_SETTING: "2000"}):
        enriched_df = enrich_top_pairs(
            log_df, Lookups({"title_dim": titles_df}), n_pairs=1
        )

    assert "hashpartitioning" not in get_physical_plan(enriched_df)
    assert not set(enriched_df.inputFiles()) & set(log_df.inputFiles())
    assert sorted(enriched_df.collect()) == [
        ("4", "4", str(i), 5, str(-i)) for i in range(1, 5)
    ]
