"""Prepare labelled data for tree training."""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from adclick.models.features import DEFAULT_MAX_BINS, FeatureSpace
from adclick.operators.encoding import Vocabulary
from adclick.schema import FEATURE_BLOCKS
from adclick.session import get_shuffle_partitions

# Larger groups of duplicate rows are split into chunks of this size and numbered across tasks.
_COPIES_PER_PART = 10_000

# Sized so that each partition fits in memory and task start-up overhead stays low.
_MIN_ROW_TREES_PER_TASK = 100_000
_MAX_ROWS_PER_TASK = 200_000
_MAX_TASKS = 200_000


@dataclass(frozen=True)
class LabelSummary:
    """The count, mean, population standard deviation and range of the non-null labels."""

    n_rows: int
    mean: float | None
    stddev: float | None
    lowest: float | None
    highest: float | None

    @classmethod
    def of(cls, df: DataFrame) -> "LabelSummary":
        """Compute summary statistics for the `label` column."""
        agg_funcs = ("count", "avg", "stddev_pop", "min", "max")
        return cls(*df.selectExpr(*(f"{func}(label)" for func in agg_funcs)).first())


@dataclass(frozen=True)
class TrainingData:
    """A feature space, the rows encoded with it, and their label statistics.

    Rows with a null label contribute to the vocabulary but are excluded from training.
    """

    features: FeatureSpace
    encoded: DataFrame
    labels: LabelSummary

    @classmethod
    def from_rows(
        cls,
        df: DataFrame,
        categorical_cols: Sequence[str] = FEATURE_BLOCKS,
        numeric_cols: Sequence[str] = (),
        max_bins: int = DEFAULT_MAX_BINS,
    ) -> "TrainingData":
        """Fit a feature space to a DataFrame with the given feature columns and `label`.

        The input is scanned several times, so materialize it first if it requires a shuffle.
        """
        features = FeatureSpace.fit(df, categorical_cols, numeric_cols, max_bins)
        return cls(features, features.vocabulary.with_slots(df), LabelSummary.of(df))

    @classmethod
    def from_slots(
        cls, encoded_df: DataFrame, vocabulary: Vocabulary
    ) -> "TrainingData":
        """Build training data from a DataFrame with `label` and the vocabulary's slot columns."""
        return cls(FeatureSpace(vocabulary), encoded_df, LabelSummary.of(encoded_df))

    @classmethod
    def from_vectors(
        cls, training_df: DataFrame, vocabulary: Vocabulary
    ) -> "TrainingData":
        """Build training data from `label` and `features` vectors encoded with the vocabulary."""
        return cls.from_slots(vocabulary.describe_features(training_df), vocabulary)

    def require_labels(self) -> None:
        """Raise ValueError if there are no labelled rows to train on."""
        if not self.labels.n_rows:
            raise ValueError("no row has a label to learn from")

    @contextmanager
    def examples(
        self, n_trees: int, seed: int, n_folds: int = 1, group_cols: Sequence[str] = ()
    ) -> Iterator[DataFrame]:
        """Cache the labelled rows, partitioned for training `n_trees` trees at once.

        The columns are `group_cols`, slots, label, row_key (a pseudorandom key) and fold. Rows
        with the same `group_cols` values are assigned to the same fold.

        Each row key is a hash of the row's values and its index among its duplicates, so keys are
        reproducible after executor loss and independent of row order and partitioning.
        """
        labelled_df = self.encoded.filter("label IS NOT NULL")
        slots = self.features.slot_array().alias("slots")
        numbered_df = _explode_counts(
            labelled_df.groupBy(*group_cols, slots, "label").count()
        )
        data_cols = [*group_cols, "slots", "label"]
        keyed_df = numbered_df.select(
            *data_cols, xxhash64(lit(seed), *data_cols, "copy").alias("row_key")
        )
        fold = pmod(xxhash64(lit(seed), *(group_cols or ["row_key"])), n_folds).cast(
            "int"
        )

        # Give each task a random sample so that the top slots are similar across tasks.
        partitioned_df = keyed_df.repartition(self._n_tasks(n_trees), "row_key")
        examples_df = (
            partitioned_df.sortWithinPartitions("row_key")
            .withColumn("fold", fold)
            .persist()
        )
        try:
            yield examples_df
        finally:
            examples_df.unpersist()

    def _n_tasks(self, n_trees: int) -> int:
        n_row_trees = self.labels.n_rows * n_trees
        n_cores = self.encoded.sparkSession.sparkContext.defaultParallelism
        parallelism = min(n_cores, math.ceil(n_row_trees / _MIN_ROW_TREES_PER_TASK))
        return min(
            max(1, parallelism, math.ceil(self.labels.n_rows / _MAX_ROWS_PER_TASK)),
            _MAX_TASKS,
        )


def _explode_counts(counts_df: DataFrame) -> DataFrame:
    """Repeat each row `count` times, numbered by `copy`. Large groups are chunked to avoid skew."""
    chunk_start_sql = f"explode(sequence(1L, count, {_COPIES_PER_PART})) AS first"
    small_df = counts_df.filter(f"count <= {_COPIES_PER_PART}").selectExpr(
        "*", "1L AS first"
    )
    large_df = counts_df.filter(f"count > {_COPIES_PER_PART}").selectExpr(
        "*", chunk_start_sql
    )
    copy_index_sql = f"explode(sequence(first, least(count, first + {_COPIES_PER_PART - 1}))) AS copy"
    # Set the partition count explicitly, or AQE would coalesce these few small rows into one task.
    partitioned_df = large_df.repartition(
        get_shuffle_partitions(counts_df.sparkSession), *large_df.columns
    )
    return small_df.union(partitioned_df).selectExpr("*", copy_index_sql)
