"""Mix sources into a single training order, with mixture weights that change during training.

A source's schedule gives its weight at evenly spaced points from the start of training to the
end, with linear interpolation. Its integral determines the source's share of the word budget, and
its running integral is the source's cumulative demand in words. A source's documents are put in a
seeded random order, repeated each epoch. Inverting the demand curve at a document's word offset
gives its scheduled time, and the total demand of all sources at that time is its output position.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    get,
    greatest,
    least,
    lit,
    make_valid_utf8,
    sequence,
    size,
    sqrt,
    transform,
    try_divide,
    xxhash64,
)

from adclick.functions.literals import create_literal_df
from adclick.llm.documents import document_key, pack_rows, word_count
from adclick.operators.joins import null_safe_join
from adclick.operators.ordering import with_exclusive_prefix_sum
from adclick.sources.scratch import materialize

# Schedules are configuration held on the driver and broadcast, so more sources raise an error.
MAX_SOURCES = 100_000

_DEMAND_SCHEMA = (
    "source STRING, source_no INT, source_size BIGINT, target DOUBLE, "
    "rates ARRAY<DOUBLE>, demands ARRAY<DOUBLE>"
)


def source_names(docs: DataFrame) -> list[str | None]:
    """Return the distinct sources in code point order, with null last."""
    return list(
        _collect_source_sizes(docs.select(_source_column(), lit(0).alias("words")))
    )


def capped_targets(weights: np.ndarray, caps: np.ndarray, budget: float) -> np.ndarray:
    """Allocate a budget by weight, redistributing any excess until no target exceeds its cap."""
    targets = np.zeros(len(weights))
    active = weights > 0
    while active.any():
        targets[active] = (
            (budget - targets[~active].sum()) * weights[active] / weights[active].sum()
        )
        exceeds_cap = targets > caps
        if not exceeds_cap.any():
            break
        targets[exceeds_cap] = caps[exceeds_cap]
        active &= ~exceeds_cap
    return targets


@dataclass(frozen=True)
class Curriculum:
    """Samples `budget_share` times the corpus word count, with at most `max_epochs` per source.

    Null is a valid source, and sources without a schedule are excluded. Each source's sampled word
    count is within half a document of its target. Texts that are null or have no words have size 0
    and are never sampled. Ids may be null or duplicated: rows with the same doc_id, source and text
    all count and are sampled together. The mix is deterministic for the same rows and seed, and
    empty input gives empty output.
    """

    schedules: Mapping[str | None, Sequence[float]]
    budget_share: float = 1.0
    max_epochs: int = 3
    seed: int = 42

    def __post_init__(self):
        lengths = {len(schedule) for schedule in self.schedules.values()}
        if len(lengths) > 1 or min(lengths, default=2) < 2:
            raise ValueError(
                "all schedules must have the same number of weights, at least two"
            )
        if not all(
            0 <= w < np.inf for schedule in self.schedules.values() for w in schedule
        ):
            raise ValueError("weights must be finite and not negative")
        if self.max_epochs < 1 or self.budget_share < 0:
            raise ValueError(
                "max_epochs must be at least 1, and budget_share not negative"
            )

    def plan(self, docs: DataFrame) -> DataFrame:
        """Return the sampling plan: one row per distinct document, ordered by first occurrence.

        The columns are doc_id, size, source_size, target, taken (sampled words, including repeats),
        source, n_rows (count of identical rows) and positions (word offset of each occurrence).
        """
        sampled_words = size("positions") * col("words")
        columns = [
            "key.doc_id",
            "size",
            "source_size",
            "target",
            sampled_words.alias("taken"),
        ]
        sorted_df = self._plan(docs).orderBy(
            get("positions", 0).asc_nulls_last(), "key"
        )
        return sorted_df.select(*columns, "source", "n_rows", "positions")

    def mix(self, docs: DataFrame) -> DataFrame:
        """Return the sampled rows of `docs` unchanged, once per occurrence, sorted by position.

        Ties are broken by doc_id. The output is range-partitioned, so written files preserve the
        order by file name and then by row.
        """
        occurrences = self._plan(docs).select(
            "key", explode("positions").alias("position")
        )
        sampled_df = pack_rows(docs, document_key(_source_column())).join(
            occurrences, "key"
        )
        return sampled_df.orderBy("position", "key").select("row.*")

    def _plan(self, docs: DataFrame) -> DataFrame:
        """Build the plan, scanning texts once for word counts and sorting only keys and sizes."""
        sizes = docs.select(
            document_key(_source_column()), _source_column(), word_count().alias("size")
        )
        aggs = [count("*").alias("n_rows"), F.sum("size").alias("words")]
        doc_stats = materialize(sizes.groupBy(*sizes.columns).agg(*aggs), "sizes")
        demand_rows, total_rates = self._demands(_collect_source_sizes(doc_stats))

        demand_df = broadcast(
            create_literal_df(docs.sparkSession, demand_rows, _DEMAND_SCHEMA)
        )
        hashed_df = doc_stats.withColumn("draw", xxhash64("key", lit(self.seed)))
        joined = null_safe_join(
            hashed_df, demand_df.select("source", "source_no"), ["source"]
        )
        offsets = with_exclusive_prefix_sum(
            joined, "source_no", ["draw", "key"], "words", "before"
        )

        def get_midpoint(epoch: Column) -> Column:
            return epoch * col("source_size") + col("before") + col("words") / 2

        midpoints = transform(sequence(lit(0), lit(self.max_epochs - 1)), get_midpoint)
        sampled_midpoints = F.filter(
            midpoints, lambda x: (x < col("target")) & (col("size") > 0)
        )
        positions = transform(sampled_midpoints, lambda x: _position(x, total_rates))
        plan_df = offsets.join(demand_df.drop("source"), "source_no")
        output_cols = [
            *doc_stats.columns,
            "source_size",
            "target",
            positions.alias("positions"),
        ]
        return materialize(plan_df.select(*output_cols), "mix-plan")

    def _demands(
        self, sizes: Mapping[str | None, int]
    ) -> tuple[list[tuple], np.ndarray]:
        """Return one `_DEMAND_SCHEMA` row per source, and the rates summed across all sources."""
        zeros = [0.0] * len(next(iter(self.schedules.values()), (0, 0)))
        weights = np.array(
            [self.schedules.get(source, zeros) for source in sizes], dtype=float
        )
        weights = weights.reshape(len(sizes), len(zeros))
        areas = _cumulative_integral(weights)[:, -1]
        words = np.array(list(sizes.values()), dtype=float)
        targets = capped_targets(
            areas, self.max_epochs * words, self.budget_share * words.sum()
        )
        rates = weights * (targets / np.where(areas > 0, areas, 1))[:, None]
        curves = (
            targets.tolist(),
            rates.tolist(),
            _cumulative_integral(rates).tolist(),
        )
        rows = zip(sizes, range(len(sizes)), sizes.values(), *curves, strict=True)
        return list(rows), rates.sum(axis=0)


def _source_column() -> Column:
    return make_valid_utf8(col("source").cast("string")).alias("source")


def _collect_source_sizes(df: DataFrame) -> dict[str | None, int]:
    totals = df.groupBy("source").sum("words").orderBy(asc_nulls_last("source"))
    rows = totals.take(MAX_SOURCES + 1)
    if len(rows) > MAX_SOURCES:
        raise ValueError(
            f"there are over {MAX_SOURCES} sources; group them before mixing"
        )
    return dict(rows)


def _cumulative_integral(rates: np.ndarray) -> np.ndarray:
    """Return the cumulative trapezoidal integral of piecewise-linear rates at unit time steps."""
    return np.cumsum(rates, axis=-1) - (rates + rates[..., :1]) / 2


def _position(offset: Column, total_rates: np.ndarray) -> Column:
    """Return the total word demand of all sources when this row's source reaches `offset` words."""
    n_points_reached = size(F.filter("demands", lambda demand: demand <= offset))
    step = least(n_points_reached - 1, lit(len(total_rates) - 2))
    remainder = offset - col("demands")[step]
    r0 = col("rates")[step]
    r1 = col("rates")[step + 1]
    # Solve r0 * t + (r1 - r0) * t^2 / 2 = remainder, in a form that also handles constant rates.
    sqrt_discriminant = sqrt(greatest(r0 * r0 + 2 * (r1 - r0) * remainder, lit(0.0)))
    t = coalesce(try_divide(2 * remainder, r0 + sqrt_discriminant), lit(0.0))

    rates = lit(total_rates.tolist())
    demands = lit(_cumulative_integral(total_rates).tolist())
    return demands[step] + rates[step] * t + (rates[step + 1] - rates[step]) * t * t / 2
