"""Shared inputs for all analyses, derived from a directory of raw Parquet tables."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from adclick.models.click_model import ClickModel
from adclick.models.features import FeatureSpace
from adclick.models.training_data import LabelSummary, TrainingData
from adclick.operators.encoding import Vocabulary
from adclick.operators.enrichment import Lookups, enrich, enrich_filtered_log
from adclick.operators.pairs import TOP_PAIRS, get_top_pairs, filter_by_pairs
from adclick.operators.parsing import (
    parse_lines,
    cast_log,
    cast_lookup,
    cast_unlabelled_log,
)
from adclick.operators.rates import with_label
from adclick.plans.stages import write_feature_table
from adclick.schema import LOOKUP_FIELDS
from adclick.session import run_concurrently
from adclick.sources.delimited import COMMA, output_file_pattern, write_delimited
from adclick.sources.scratch import materialize, scratch_folder
from adclick.sources.tables import read_table, spread


@dataclass(frozen=True)
class Warehouse:
    """Access to the logs and lookup tables in `data_dir`. Expensive steps are cached per instance.

    `compact_files` compresses intermediate text files, which saves disk space but takes longer.
    """

    spark: SparkSession
    data_dir: str
    n_pairs: int = TOP_PAIRS
    compact_files: bool = False

    def raw(self, name: str) -> DataFrame:
        """Read a raw table, leaving all log and lookup fields as strings."""
        return read_table(self.spark, self.data_dir, name)

    def raw_lookups(
        self, names: Sequence[str] = tuple(LOOKUP_FIELDS)
    ) -> dict[str, DataFrame]:
        """Read the given raw lookup tables, keyed by name."""
        return {name: self.raw(name) for name in names}

    def lookup(self, name: str) -> DataFrame:
        """Read a lookup table and cast its columns."""
        return cast_lookup(self.raw(name))

    def lookups(self, names: Sequence[str] = tuple(LOOKUP_FIELDS)) -> Lookups:
        """Read the given lookup tables and cast their columns."""
        return Lookups.from_raw(self.raw_lookups(names))

    @cached_property
    def lean_lookups(self) -> Lookups:
        """All five lookup tables without their token columns."""
        return self.lookups().without_tokens()

    @cached_property
    def log(self) -> DataFrame:
        """The typed training log."""
        return cast_log(self.raw("ad_log"))

    @cached_property
    def unlabelled_log(self) -> DataFrame:
        """The typed log of unlabelled placements to score."""
        return cast_unlabelled_log(self.raw("unlabelled_log"))

    @cached_property
    def later_log(self) -> DataFrame:
        """The log lines delivered after the training log, parsed and deduplicated."""
        return parse_lines(self.raw("log_lines"))

    def prepared(self, lookups: Lookups) -> DataFrame:
        """Filter the training log to the top pairs and enrich it, without materializing it."""
        # Selecting the top pairs and measuring the lookup sizes are independent.
        top_pairs, _ = run_concurrently(
            self.spark, lambda: get_top_pairs(self.log, self.n_pairs), lookups.measured
        )
        return enrich_filtered_log(
            spread(filter_by_pairs(self.log, top_pairs), scan=self.log), lookups
        )

    @cached_property
    def training_rows(self) -> DataFrame:
        """The enriched training log for the top pairs, materialized without token columns."""
        return materialize(self.prepared(self.lean_lookups), "training-rows")

    @cached_property
    def labelled_rows(self) -> DataFrame:
        """The training rows with the label column added."""
        return materialize(with_label(self.training_rows), "labelled-rows")

    @cached_property
    def rows_to_score(self) -> DataFrame:
        """The enriched unlabelled log, without token columns."""
        return enrich(self.unlabelled_log, self.lean_lookups)

    @cached_property
    def later_rows(self) -> DataFrame:
        """The enriched later log for all pairs, without token columns."""
        return materialize(enrich(self.later_log, self.lean_lookups), "later-rows")

    @cached_property
    def feature_files(self) -> str:
        """The glob pattern for the feature table files, built from the enriched log files."""
        scratch_dir = scratch_folder(self.spark, "features")
        enriched_dir = f"{scratch_dir}/enriched_log"
        features_dir = f"{scratch_dir}/feature_table"
        write_delimited(
            self.prepared(self.lookups()),
            enriched_dir,
            COMMA,
            compact=self.compact_files,
        )
        write_feature_table(
            self.spark,
            output_file_pattern(enriched_dir),
            features_dir,
            self.compact_files,
        )
        return output_file_pattern(features_dir)

    @cached_property
    def training_data(self) -> TrainingData:
        """The labelled rows, encoded with the default feature blocks."""
        # The vocabulary does not depend on the labels, so compute both concurrently.
        fit_vocabulary = partial(Vocabulary.fit, self.training_rows)
        vocabulary, label_summary = run_concurrently(
            self.spark, fit_vocabulary, lambda: LabelSummary.of(self.labelled_rows)
        )
        encoded_df = vocabulary.with_slots(self.labelled_rows)
        return TrainingData(FeatureSpace(vocabulary), encoded_df, label_summary)

    @cached_property
    def model(self) -> ClickModel:
        """The default random forest, fitted on all labelled rows."""
        return ClickModel.fit(self.training_data)

    @cached_property
    def model_folder(self) -> str:
        """The directory containing the saved default model and its vocabulary."""
        model_dir = scratch_folder(self.spark, "model")
        self.model.save(model_dir)
        return model_dir
