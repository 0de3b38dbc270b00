"""Sizing reports: data retained by the top-pairs filter and lookup joins, and feature vector size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, expr, get, lit

from adclick.functions.rates import (
    TOTAL_COLUMNS,
    sum_columns,
    conditional_sum,
    total_aggs,
    weighted_total_aggs,
)
from adclick.operators.enrichment import Lookups
from adclick.operators.joins import (
    attach,
    measure_join_sides,
    union_all,
    with_every_group,
)
from adclick.operators.pairs import TOP_PAIRS, rank_pairs
from adclick.operators.rates import with_rate
from adclick.schema import (
    COUNT_FIELDS,
    FEATURE_BLOCKS,
    ID_FIELDS,
    LOOKUP_KEYS,
    PAIR_KEY,
)
from adclick.sources.scratch import materialize

PAIR_CUTOFFS = (100, 1_000, 25_000, 100_000, 1_000_000)


def compute_funnel(
    log: DataFrame, lookups: Lookups, n_pairs: int = TOP_PAIRS
) -> DataFrame:
    """Count rows, pairs and clicks in the full log, after the top-pairs filter and after each join.

    The pipeline steps themselves are not run. Instead, each row is weighted by the product of
    its lookup match counts up to that step.
    """
    steps = ["typed", "top_pairs", *lookups.tables]
    pair_totals = materialize(log.groupBy(*PAIR_KEY).agg(*total_aggs()), "pairs")
    top_pairs = materialize(
        rank_pairs(pair_totals, n_pairs, "n_rows").select(*PAIR_KEY), "top-pairs"
    )

    join_keys = [LOOKUP_KEYS[name] for name in lookups.tables]
    match_counts = [
        (lookup.groupBy(key).agg(count("*").alias(name)), [key])
        for (name, lookup), key in zip(lookups.tables.items(), join_keys, strict=True)
    ]
    top_side, *match_sides = measure_join_sides([(top_pairs, PAIR_KEY), *match_counts])
    filtered_log = attach(
        log.select(*dict.fromkeys([*COUNT_FIELDS, *PAIR_KEY, *join_keys])),
        [top_side],
        "inner",
    )

    weight_exprs = (
        " * ".join(["1L", *steps[2:end]]) for end in range(2, len(steps) + 1)
    )
    step_totals = (
        attach(filtered_log, match_sides)
        .selectExpr(
            *PAIR_KEY,
            *COUNT_FIELDS,
            f"posexplode(array({', '.join(weight_exprs)})) AS (place, times)",
        )
        .filter("times IS NOT NULL")
        .groupBy(expr("place + 1 AS step_no"), *PAIR_KEY)
        .agg(*weighted_total_aggs("times"))
    )
    all_totals = union_all([pair_totals.withColumn("step_no", lit(0)), step_totals])
    by_step = (
        with_every_group(all_totals, "step_no", range(len(steps)))
        .groupBy("step_no", get(lit(steps), "step_no").alias("step_name"))
        .agg(
            conditional_sum("n_rows", "n_rows"),
            count("n_rows").alias("n_pairs"),
            *sum_columns("click_sum", "impression_sum"),
        )
    )
    return with_rate(by_step).orderBy("step_no")


def compute_cutoff_stats(
    log: DataFrame, cutoffs: Sequence[int] = PAIR_CUTOFFS
) -> DataFrame:
    """Compute the row count, click rate and number of one-hot id slots for each top-N pair cutoff.

    The cutoffs are nested, so a single pass covers them all: an id is included in every cutoff
    that includes its highest-ranked pair.
    """
    id_columns = [name for name in FEATURE_BLOCKS if name in ID_FIELDS]
    ranked_pairs = rank_pairs(
        log.groupBy(*PAIR_KEY).agg(*total_aggs()), max(cutoffs), "n_rows"
    )
    rank_sides = measure_join_sides(
        [(ranked_pairs.select(*PAIR_KEY, "pair_rank"), PAIR_KEY)]
    )

    def explode_by_cutoff(df: DataFrame) -> DataFrame:
        exploded = df.withColumn("cut_size", explode(lit(list(cutoffs))))
        return exploded.filter("pair_rank <= cut_size")

    slot_counts = (
        attach(log.select(*id_columns), rank_sides, "inner")
        .unpivot("pair_rank", id_columns, "column_name", "value")
        .filter("value IS NOT NULL")
        .groupBy("column_name", "value")
        .agg(F.min("pair_rank").alias("pair_rank"))
        .transform(explode_by_cutoff)
        .groupBy("cut_size", "column_name")
        .agg(expr("count(*) - 1 AS id_slots"))
    )
    by_cutoff = (
        with_every_group(
            union_all([explode_by_cutoff(ranked_pairs), slot_counts]),
            "cut_size",
            cutoffs,
        )
        .groupBy("cut_size")
        .agg(
            count("n_rows").alias("n_pairs"),
            conditional_sum("n_rows", "n_rows"),
            *sum_columns("click_sum", "impression_sum"),
            conditional_sum("id_slots", "id_slots"),
        )
        .orderBy("cut_size")
    )
    return with_rate(by_cutoff).select(
        "cut_size", "n_pairs", *TOTAL_COLUMNS, "rate", "id_slots"
    )
