"""Fit, apply, persist and inspect a regression forest together with its feature space."""

from collections import Counter, defaultdict
from collections.abc import Mapping
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession

from adclick.functions.literals import create_literal_df
from adclick.models.features import FeatureSpace
from adclick.models.growing import DEFAULT_FOREST, ForestSettings, grow_forests
from adclick.models.training_data import TrainingData
from adclick.models.trees import Forest, Node, Split, mean_leaf, iter_nodes
from adclick.operators.encoding import Vocabulary
from adclick.sources import folders


@dataclass(frozen=True)
class ClickModel:
    """Predicts the position-scaled click rate of a row.

    `tested` maps each slot used in a split to its (column, category). No other value can affect
    a prediction, so scoring does not require a join with the vocabulary.
    """

    features: FeatureSpace
    forest: Forest
    tested: Mapping[int, tuple[str, str]]

    @classmethod
    def fit(
        cls, data: TrainingData, settings: ForestSettings = DEFAULT_FOREST
    ) -> "ClickModel":
        """Train a single forest on all labelled rows."""
        data.require_labels()
        with data.examples(settings.n_trees, settings.seed) as examples:
            (forest,) = grow_forests(data, examples, settings)
        return cls.from_forest(data.features, forest)

    @classmethod
    def from_forest(cls, features: FeatureSpace, forest: Forest) -> "ClickModel":
        """Create a model from a forest trained on the given feature space."""
        slots = {node.split.slot for _, _, node in iter_nodes(forest) if node.split}
        return cls(features, forest, features.describe(slots))

    def score(self, df: DataFrame) -> DataFrame:
        """Add a non-null `prediction` column. This is a projection, so it supports streaming."""
        conditions = {
            slot: self.features.condition(slot, *names)
            for slot, names in self.tested.items()
        }
        return df.withColumn("prediction", mean_leaf(self.forest, conditions))

    def nodes(self) -> DataFrame:
        """Return one row per node, using original column names and ids. Leaves have null splits."""
        rows = [
            (tree_index, node_id, node.n_rows, node.mean)
            + (self.tested[node.split.slot] if node.split else (None, None))
            for tree_index, node_id, node in iter_nodes(self.forest)
        ]
        return create_literal_df(
            self._spark,
            rows,
            "tree_no INT, node_id INT, n_rows BIGINT, mean_label DOUBLE,"
            " split_column STRING, split_category STRING",
        )

    def importances(self) -> DataFrame:
        """Return the split count and feature importance of each category used in a split.

        Importance is the category's share of a tree's squared error reduction, averaged over
        trees with at least one split, so importances sum to 1.
        """
        gains_by_tree = defaultdict(Counter)
        n_splits = Counter()
        for tree_index, _, node in iter_nodes(self.forest):
            if node.split:
                gains_by_tree[tree_index][node.split.slot] += (
                    node.n_rows * node.split.gain
                )
                n_splits[node.split.slot] += 1

        def compute_importance(slot: int) -> float:
            return sum(
                gains[slot] / gains.total() for gains in gains_by_tree.values()
            ) / len(gains_by_tree)

        return create_literal_df(
            self._spark,
            [
                (*names, n_splits[slot], compute_importance(slot))
                for slot, names in self.tested.items()
            ],
            "column_name STRING, category STRING, n_splits BIGINT, importance DOUBLE",
        )

    def save(self, folder: str) -> None:
        """Save the forest and its vocabulary to a new folder."""
        folders.require_absent(self._spark, folder)
        self.features.vocabulary.save(f"{folder}/vocabulary")
        model_data = {
            "thresholds": self.features.thresholds,
            "tested": [(slot, *names) for slot, names in self.tested.items()],
            "trees": [
                [(node_id, *astuple(node)) for node_id, node in tree.items()]
                for tree in self.forest
            ],
        }
        folders.write_json(self._spark, f"{folder}/forest.json", model_data)
        folders.mark_complete(self._spark, folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "ClickModel":
        """Load a model written by `save`."""
        if not folders.is_complete(spark, folder):
            raise FileNotFoundError(f"no completely saved model in {folder}")
        model_data = folders.read_json(spark, f"{folder}/forest.json")
        vocabulary = Vocabulary.load(spark, f"{folder}/vocabulary")
        features = FeatureSpace(
            vocabulary, [tuple(pair) for pair in model_data["thresholds"]]
        )
        forest = [
            {
                node_id: Node(n, mean, split and Split(*split))
                for node_id, n, mean, split in tree
            }
            for tree in model_data["trees"]
        ]
        split_slots = {
            slot: (column, category) for slot, column, category in model_data["tested"]
        }
        return cls(features, forest, split_slots)

    @property
    def _spark(self) -> SparkSession:
        return self.features.vocabulary.table.sparkSession
