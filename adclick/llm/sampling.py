"""Size-limited sampling of labelled texts for classifier training."""

import math
import pickle
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from adclick.llm.documents import sanitize_text
from adclick.llm.tasks import ship_library
from adclick.operators.ordering import top_n
from adclick.sources.scratch import materialize

_SHARD_ROWS = 1_000


@dataclass(frozen=True)
class Shard:
    """About 1,000 labelled texts in deterministic order, with a per-shard random generator."""

    texts: list[str]
    labels: list
    random: np.random.Generator


@dataclass(frozen=True)
class LabelledSample:
    """A materialized table of distinct (text, label) rows, with row counts sorted by label."""

    table: DataFrame
    counts: dict

    @classmethod
    def draw(
        cls, docs: DataFrame, labels: DataFrame, max_rows: int, seed: int
    ) -> "LabelledSample":
        """Sample the full texts of at most `max_rows` ids from `labels`, balanced across labels.

        `labels` has columns doc_id and label; rows with a null in either are skipped. A rare
        label's unused quota goes to the other labels. Texts are deduplicated, so a large group of
        duplicates cannot dominate the sample. Sampling is based on a hash of the id.
        """
        labelled = labels.select("doc_id", "label").dropna()
        label_counts = materialize(labelled.groupBy("label").count(), "label-sizes")
        # A uniform value times the label's row count approximates a random rank within the label.
        rank = (
            shiftrightunsigned(xxhash64("doc_id", lit(seed)), 11) / 2**53 * col("count")
        )
        sort_keys = [rank, "doc_id", "label"]
        sampled_ids = top_n(
            labelled.join(label_counts, "label"), sort_keys, max_rows, "rank"
        )

        texts = docs.select("doc_id", "text").join(broadcast(sampled_ids), "doc_id")
        table = materialize(
            texts.select(sanitize_text().alias("text"), "label").distinct(), "sample"
        )
        return cls(table, dict(sorted(table.groupBy("label").count().collect())))

    @property
    def n_shards(self) -> int:
        """The shard count, based only on sample size so models do not depend on cluster size."""
        return math.ceil(sum(self.counts.values()) / _SHARD_ROWS)

    def map_shards(self, function: Callable[[Shard], object], seed: int) -> list:
        """Apply `function` to every shard in parallel and collect the (small) results in order."""

        def process_shard(rows: pa.Table) -> pa.Table:
            rows = rows.sort_by([("text", "ascending"), ("label", "ascending")])
            shard_id = rows["shard"][0].as_py()
            rng = np.random.default_rng([seed, shard_id])
            result = function(
                Shard(rows["text"].to_pylist(), rows["label"].to_pylist(), rng)
            )
            return pa.table({"shard": [shard_id], "result": [pickle.dumps(result)]})

        ship_library(self.table.sparkSession)
        sharded = self.table.withColumn(
            "shard", pmod(xxhash64("text"), max(self.n_shards, 1))
        )
        by_shard = sharded.repartitionByRange(2 * self.n_shards + 1, "shard").groupBy(
            "shard"
        )
        results = by_shard.applyInArrow(
            process_shard, "shard BIGINT, result BINARY"
        ).collect()
        return [pickle.loads(row.result) for row in sorted(results)]
