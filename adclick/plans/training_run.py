"""Restartable training pipeline from raw files to predictions."""

import hashlib
import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from adclick.models.click_model import ClickModel
from adclick.models.growing import DEFAULT_FOREST, ForestSettings
from adclick.models.training_data import TrainingData
from adclick.models.validation import cross_validate
from adclick.operators.encoding import Vocabulary
from adclick.operators.joins import union_all
from adclick.operators.pairs import TOP_PAIRS
from adclick.operators.rates import with_label
from adclick.plans import stages
from adclick.schema import LOG_FIELDS
from adclick.sources import folders
from adclick.sources.delimited import RawFiles, output_file_pattern
from adclick.sources.versioned import VersionedFolder

logger = logging.getLogger(__name__)


def score_labelled_rows(
    labelled_df: DataFrame, model: ClickModel, cv_rmse: float | None
) -> DataFrame:
    """Return each row's log fields, gender, label and prediction, with the cross-validation RMSE."""
    scored_df = model.score(labelled_df.select(*LOG_FIELDS, "gender", "label"))
    return scored_df.withColumn("cv_rmse", lit(cv_rmse).cast("double"))


@dataclass(frozen=True)
class StageOutput:
    """A completed stage's output folder, and whether it was reused from an earlier attempt."""

    folder: str
    reused: bool


class TrainingRun:
    """Pipeline of enrichment, rate feature, encoding, training and scoring stages.

    Each stage reads persisted upstream output, and each attempt gets its own folder under
    `<folder>/<stage>`. A rerun reuses stages completed with the same input files and settings,
    and recomputes the rest. Partial output is never read. Of the `candidates`, the one with the
    lowest cross-validation error is refitted.
    """

    def __init__(
        self,
        spark: SparkSession,
        raw_files: RawFiles,
        folder: str,
        n_pairs: int = TOP_PAIRS,
        candidates: Sequence[ForestSettings] = (DEFAULT_FOREST,),
    ):
        self.spark = spark
        self.raw = raw_files
        self.folder = folder
        self.n_pairs = n_pairs
        self.candidates = tuple(candidates)
        self.outputs: dict[str, StageOutput] = {}

    def run(self, until: str = "predictions") -> dict[str, StageOutput]:
        """Run the stages up to and including `until`, reusing any that are already complete."""
        inputs = (self.raw, self.raw.fingerprint(self.spark))
        plan = {
            "enriched_log": (self.write_enriched_log, (inputs, self.n_pairs)),
            "feature_table": (self.write_feature_table, None),
            "training_set": (self.write_training_set, None),
            "model": (self.write_model, self.candidates),
            "predictions": (self.write_predictions, None),
        }
        if until not in plan:
            raise ValueError(f"no stage {until!r}; the stages are {', '.join(plan)}")

        self.outputs = {}
        upstream_version = None
        for stage, (write_stage, options) in plan.items():
            fingerprint = hashlib.sha256(
                repr((upstream_version, options)).encode()
            ).hexdigest()[:12]
            attempts = VersionedFolder(self.spark, f"{self.folder}/{stage}")
            reused = not attempts.commit(fingerprint, write_stage)
            folder = attempts.versions()[fingerprint]
            self.outputs[stage] = StageOutput(folder, reused)
            logger.info("%s %s", "reused" if reused else "wrote", folder)
            if stage == until:
                break
            upstream_version = folder.rpartition("/")[2]
        return self.outputs

    def enriched_log(self) -> DataFrame:
        """Read this run's enriched log."""
        return stages.read_enriched_log(self.spark, self._files("enriched_log"))

    def feature_table(self) -> DataFrame:
        """Read this run's feature table."""
        return stages.read_feature_table(self.spark, self._files("feature_table"))

    def vocabulary(self) -> Vocabulary:
        """Load this run's vocabulary."""
        return stages.read_vocabulary(self.spark, self.outputs["training_set"].folder)

    def training_set(self) -> DataFrame:
        """Read this run's training set."""
        return stages.read_training_set(self.spark, self.outputs["training_set"].folder)

    def model_folder(self) -> str:
        """Return the path of this run's model, for use with `ClickModel.load`."""
        return f"{self.outputs['model'].folder}/forest"

    def predictions(self) -> DataFrame:
        """Read this run's predictions."""
        return self.spark.read.parquet(self.outputs["predictions"].folder)

    def reconciliation(self) -> DataFrame:
        """Return the row count and label sum of each row-preserving stage, which must all match."""
        labelled_dfs = {
            "enriched_log": self.enriched_log().withColumn(
                "label", lit(None).cast("double")
            ),
            "feature_table": with_label(self.feature_table()),
            "training_set": self.training_set(),
        }
        return union_all(
            df.agg(
                lit(stage).alias("stage"),
                count("*").alias("n_rows"),
                F.sum("label").alias("label_sum"),
                lit(self.outputs[stage].reused).alias("reused"),
            )
            for stage, df in labelled_dfs.items()
        )

    def write_enriched_log(self, target: str) -> None:
        """Cast the raw log, filter it to the most frequent pairs and join the lookups."""
        stages.write_enriched_log(self.spark, self.raw, target, self.n_pairs)

    def write_feature_table(self, target: str) -> None:
        """Add the nine position-scaled rates to the enriched log."""
        stages.write_feature_table(self.spark, self._files("enriched_log"), target)

    def write_training_set(self, target: str) -> None:
        """Fit a vocabulary on the feature table and encode its rows as vectors and labels."""
        labelled_df = stages.read_labelled_rows(
            self.spark, self._files("feature_table")
        )
        vocabulary = Vocabulary.fit(labelled_df)
        stages.write_training_set(
            stages.encode_rows(labelled_df, vocabulary), vocabulary, target
        )

    def write_model(self, target: str) -> None:
        """Cross-validate the candidates and refit the best one on the full training set."""
        training_data = TrainingData.from_vectors(
            self.training_set(), self.vocabulary()
        )
        cv_result = cross_validate(training_data, self.candidates)
        cv_result.model.save(f"{target}/forest")
        report = {
            "cv_rmse": cv_result.mean_rmse(cv_result.best),
            "settings": asdict(cv_result.best),
        }
        folders.write_json(self.spark, f"{target}/validation.json", report)

    def write_predictions(self, target: str) -> None:
        """Score every row of the feature table with the saved model."""
        model = ClickModel.load(self.spark, self.model_folder())
        report = folders.read_json(
            self.spark, f"{self.outputs['model'].folder}/validation.json"
        )
        labelled_df = with_label(self.feature_table())
        score_labelled_rows(labelled_df, model, report["cv_rmse"]).write.parquet(target)

    def _files(self, stage: str) -> str:
        return output_file_pattern(self.outputs[stage].folder)
