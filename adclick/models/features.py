"""Candidate binary split conditions for decision trees.

Each condition is identified by a slot. A category slot tests whether a column equals a value, and a
threshold slot tests whether a numeric column exceeds one. Training rows are arrays with one element
per categorical column and one per threshold, so evaluating a condition is a single array lookup.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_distinct, col, expr, percentile_approx

from adclick.functions.literals import collection_literal, sql_string_literal
from adclick.operators.encoding import Vocabulary
from adclick.schema import FEATURE_BLOCKS

NO_SLOT = -1
DEFAULT_MAX_BINS = 32


@dataclass(frozen=True)
class FeatureSpace:
    """The slots of a vocabulary, followed by one slot per (column, threshold)."""

    vocabulary: Vocabulary
    thresholds: Sequence[tuple[str, float]] = ()

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        categorical_cols: Sequence[str] = FEATURE_BLOCKS,
        numeric_cols: Sequence[str] = (),
        max_bins: int = DEFAULT_MAX_BINS,
    ) -> "FeatureSpace":
        """Find the categories and thresholds of the given columns, treating numeric nulls as 0.

        Each numeric column is discretized into at most `max_bins` bins: one per distinct value if
        its cardinality allows, and otherwise at approximate quantiles of all rows.
        """
        thresholds = (
            _find_thresholds(df, numeric_cols, max_bins) if numeric_cols else ()
        )
        return cls(Vocabulary.fit(df, categorical_cols), thresholds)

    @property
    def n_slots(self) -> int:
        """The number of category and threshold slots."""
        return self.vocabulary.n_slots + len(self.thresholds)

    @property
    def n_features(self) -> int:
        """The number of category slots plus the number of numeric columns with a threshold."""
        return self.vocabulary.n_slots + len(dict(self.thresholds))

    def position_of(self, slot: int) -> int:
        """Return the index in `slot_array` that corresponds to a slot."""
        columns = list(self.vocabulary.blocks)
        layout = self.vocabulary.layout
        if slot >= self.vocabulary.n_slots:
            return len(columns) + slot - self.vocabulary.n_slots
        return next(columns.index(name) for name, block in layout if slot in block)

    def slot_array(self) -> Column:
        """Build an array of each position's active slot, or NO_SLOT, for vocabulary-encoded rows."""
        category_exprs = [
            f"coalesce({name}, {NO_SLOT})" for name in self.vocabulary.slot_columns
        ]
        threshold_exprs = [
            f"if({_is_above(*threshold)}, {slot}, {NO_SLOT})"
            for slot, threshold in self._threshold_slots().items()
        ]
        return expr(f"array({', '.join(category_exprs + threshold_exprs)})")

    @property
    def threshold_features(self) -> list[int]:
        """Each threshold slot's feature index, so a column's thresholds are evaluated together."""
        columns = list(dict(self.thresholds))
        return [
            self.vocabulary.n_slots + columns.index(name) for name, _ in self.thresholds
        ]

    def describe(self, slots: Collection[int]) -> dict[int, tuple[str, str]]:
        """Collect the (column, category) pairs for the small set of slots a model splits on."""
        slots_sql = ", ".join(map(str, [NO_SLOT, *slots]))
        vocabulary_rows = self.vocabulary.table.filter(
            f"slot IN ({slots_sql})"
        ).collect()
        names = {row.slot: (row.column_name, row.category) for row in vocabulary_rows}
        for slot, (column, value) in self._threshold_slots().items():
            names[slot] = (column, f"> {value!r}")
        return {slot: names[slot] for slot in sorted(slots)}

    def condition(self, slot: int, column: str, category: str) -> str:
        """Return a slot's SQL predicate for unencoded rows, given its column and category."""
        if slot < self.vocabulary.n_slots:
            return f"{column} <=> {sql_string_literal(category)}"
        return _is_above(*self._threshold_slots()[slot])

    def _threshold_slots(self) -> dict[int, tuple[str, float]]:
        return dict(enumerate(self.thresholds, start=self.vocabulary.n_slots))


def _is_above(column: str, threshold: float) -> str:
    return f"coalesce({column}, 0) > {threshold!r}D"


def _find_thresholds(
    df: DataFrame, columns: Sequence[str], max_bins: int
) -> list[tuple[str, float]]:
    """Return split thresholds at distinct values, or at quantiles if there are over `max_bins`."""
    numeric_df = df.selectExpr(
        *(f"double(coalesce({name}, 0)) AS {name}" for name in columns)
    )
    values_df = numeric_df.unpivot([], list(columns), "name", "value")

    def compute_quantiles(
        input_df: DataFrame, n_quantiles: int
    ) -> dict[str, list[float]]:
        probabilities = collection_literal(
            [i / n_quantiles for i in range(1, n_quantiles + 1)], "ARRAY<DOUBLE>"
        )
        quantiles = array_distinct(percentile_approx("value", probabilities))
        return dict(input_df.groupBy("name").agg(quantiles).collect())

    # At this resolution, the quantiles cover every distinct value of a low-cardinality column.
    bin_edges = compute_quantiles(values_df.distinct(), 2 * max_bins)
    high_cardinality_cols = [
        name for name, edges in bin_edges.items() if len(edges) > max_bins
    ]
    if high_cardinality_cols:
        bin_edges.update(
            compute_quantiles(
                values_df.filter(col("name").isin(high_cardinality_cols)), max_bins
            )
        )
    return [(name, value) for name in columns for value in bin_edges.get(name, [])[:-1]]
