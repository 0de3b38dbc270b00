"""Versioned tables with atomic, idempotent loads.

Data is never overwritten. Each load writes a new numbered folder and marks it complete as the
final step, and readers only see complete folders. A failed load therefore has no effect, and a
replayed load is detected by its id. Each table supports a single writer at a time.
"""

import re
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, max_by, when
from pyspark.sql.types import StructType

from adclick.functions.literals import create_literal_df
from adclick.session import get_shuffle_partitions
from adclick.sources import folders
from adclick.sources.scratch import materialize, scratch_scope

_VERSION = re.compile(r"version=(?P<number>\d+)_(?P<load_id>[\w.-]+)")
# Files of this size hold a few hundred thousand keys, which one task can merge in memory.
_MERGED_BYTES_PER_TASK = 4 * 2**20


def append_batch_idempotently(
    df: DataFrame, folder: str, batch_id: int, partition_by: str | None = None
) -> None:
    """Append a batch to a plain Parquet table, skipping it if it was already written.

    The rows are written to a hidden staging folder and published with a single rename, so batch
    and streaming readers never see a partial batch.
    """
    spark = df.sparkSession
    target_path = f"{folder}/batch={batch_id}"
    if not folders.exists(spark, target_path):
        staging_path = f"{folder}/_attempt-{uuid.uuid4().hex}"
        df.write.parquet(staging_path, partitionBy=partition_by)
        folders.rename(spark, staging_path, target_path)


def read_appended_batches(
    spark: SparkSession, folder: str, schema: StructType
) -> DataFrame:
    """Read all batches written to a folder by `append_batch_idempotently`."""
    return spark.read.schema(schema).parquet(folder).select(*schema.names)


class VersionedFolder:
    """A folder with one `version=<number>_<load id>` subfolder per load."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def versions(self) -> dict[str, str]:
        """Return the path of each committed version, keyed by load id, oldest first."""
        matches = map(
            _VERSION.fullmatch,
            folders.list_complete_subfolders(self.spark, self.folder),
        )
        return {
            match["load_id"]: f"{self.folder}/{match[0]}" for match in matches if match
        }

    def commit(self, load_id: str, write: Callable[[str], object]) -> bool:
        """Call `write` with a new version path and commit it. Return False for a replayed load."""
        if load_id in self.versions():
            return False
        matches = map(
            _VERSION.fullmatch, folders.find(self.spark, self.folder, "version=*")
        )
        next_version = 1 + max(
            (int(match["number"]) for match in matches if match), default=0
        )
        version_name = f"version={next_version:08d}_{load_id}"
        if not _VERSION.fullmatch(version_name):
            raise ValueError(
                f"a load id is letters, digits, '.', '-' and '_', not {load_id!r}"
            )
        with scratch_scope(self.spark):
            write(f"{self.folder}/{version_name}")
        folders.mark_complete(self.spark, f"{self.folder}/{version_name}")
        return True


class _KeyedTable(VersionedFolder):
    """A versioned Parquet table with one row per key."""

    def __init__(
        self, spark: SparkSession, folder: str, schema: str, keys: Sequence[str]
    ):
        super().__init__(spark, folder)
        self.keys = list(keys)
        self._empty = create_literal_df(spark, [], f"{schema}, version STRING")
        self.columns = self._empty.columns[:-1]
        self.values = [name for name in self.columns if name not in keys]

    def _read(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return self._empty
        reader = self.spark.read.schema(self._empty.schema).option(
            "basePath", self.folder
        )
        return reader.parquet(*paths)


class _LayeredTable(_KeyedTable, ABC):
    """A merge-on-read table in which each load writes only its own rows as a delta layer.

    To bound read cost, a load compacts the table into a full snapshot once `max_layers` exist.
    """

    _FULL_COPY_MARK = "_FULL_COPY"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str],
        max_layers: int = 48,
    ):
        super().__init__(spark, folder, schema, keys)
        self.max_layers = max_layers

    def layers(self) -> list[str]:
        """Return the version paths that make up the current table, oldest first."""
        layers = []
        for version_path in reversed(self.versions().values()):
            layers.insert(0, version_path)
            if folders.exists(self.spark, f"{version_path}/{self._FULL_COPY_MARK}"):
                break
        return layers

    def replaced(self) -> list[str]:
        """Return the version paths superseded by a snapshot, for a retention job to expire.

        The snapshot records their load ids, so replaying an expired load is still a no-op.
        """
        versions = list(self.versions().values())
        return versions[: len(versions) - len(self.layers())]

    def read(self) -> DataFrame:
        """Read the table as of the latest committed load."""
        layers = self.layers()
        return self._merged(
            self._read(layers), _parse_version(layers[-1]) if layers else ""
        )

    def _add_layer(self, df: DataFrame, load_id: str) -> bool:
        layers = self.layers()
        committed_ids = set(self.versions())
        if layers and folders.exists(
            self.spark, marker := f"{layers[0]}/{self._FULL_COPY_MARK}"
        ):
            committed_ids.update(folders.read_json(self.spark, marker)["loads"])

        def write_layer(target_path: str) -> None:
            if len(layers) < self.max_layers:
                df.write.parquet(target_path)
                return
            version = _parse_version(target_path)
            combined_df = self._read(layers).unionByName(
                df.withColumn("version", lit(version))
            )
            self._merged(combined_df, version).write.parquet(target_path)
            metadata = {"loads": sorted(committed_ids)}
            folders.write_json(
                self.spark, f"{target_path}/{self._FULL_COPY_MARK}", metadata
            )

        return load_id not in committed_ids and self.commit(load_id, write_layer)

    @abstractmethod
    def _merged(self, layers_df: DataFrame, latest_version: str) -> DataFrame:
        """Merge rows tagged with their layer's `version` into one row per key."""


class TotalsTable(_LayeredTable):
    """Running sums by key. `added_rows` is the latest load's contribution to `n_rows`."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str],
        **options,
    ):
        super().__init__(spark, folder, f"{schema}, added_rows BIGINT", keys, **options)

    def add(self, totals_df: DataFrame, load_id: str) -> bool:
        """Add a load's sums to the stored totals. Return False for a replayed load."""
        return self._add_layer(
            totals_df.withColumn("added_rows", col("n_rows")), load_id
        )

    def _merged(self, layers_df: DataFrame, latest_version: str) -> DataFrame:
        added_rows = when(
            col("version") == latest_version, col("added_rows")
        ).otherwise(0)
        agg_exprs = [F.sum(name).alias(name) for name in self.values]
        df = layers_df.withColumn("added_rows", added_rows).select(*self.columns)
        if n_tasks := folders.estimate_file_bytes(layers_df) // _MERGED_BYTES_PER_TASK:
            # Keys are unique within a layer, so map-side aggregation would only waste memory.
            df = df.repartition(
                max(n_tasks, get_shuffle_partitions(self.spark)), *self.keys
            )
        return df.groupBy(*self.keys).agg(*agg_exprs)


class UpsertTable(_LayeredTable):
    """A table that keeps the latest row for each key."""

    def upsert(self, updates_df: DataFrame, load_id: str) -> bool:
        """Upsert rows, which must be unique by key. Return False for a replayed load."""
        return self._add_layer(updates_df, load_id)

    def _merged(self, layers_df: DataFrame, latest_version: str) -> DataFrame:
        agg_exprs = [max_by(name, "version").alias(name) for name in self.values]
        return layers_df.groupBy(*self.keys).agg(*agg_exprs).select(*self.columns)


class DailyTotalsTable(_KeyedTable):
    """Running totals partitioned by the `log_date` key. Loads rewrite only affected partitions.

    Value columns are aggregated with `sum`, unless `combine` maps them to another function.
    """

    # Each version has a manifest of all partition paths, so loads never scan earlier versions.
    _DATES_FILE = "_dates.json"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str],
        combine: Mapping[str, str] | None = None,
    ):
        super().__init__(spark, folder, schema, keys)
        self._combine = {**dict.fromkeys(self.values, "sum"), **(combine or {})}

    def partitions(self) -> dict[str, str]:
        """Return the current path of each partition, keyed by ISO date."""
        latest = next(reversed(self.versions().values()), None)
        manifest = (
            folders.read_json(self.spark, f"{latest}/{self._DATES_FILE}")
            if latest
            else {}
        )
        return {date: f"{self.folder}/{path}" for date, path in manifest.items()}

    def read(self, dates: Collection[str] | None = None) -> DataFrame:
        """Read the current rows for the given ISO dates, or for all dates by default."""
        paths = [
            path
            for date, path in self.partitions().items()
            if dates is None or date in dates
        ]
        return self._read(paths).select(*self.columns)

    def add(self, totals_df: DataFrame, load_id: str) -> bool:
        """Merge a load's totals into the stored totals. Return False for a replayed load."""

        def write_partitions(target_path: str) -> None:
            load_df = materialize(totals_df, "load")
            dates = {
                str(date) for (date,) in load_df.select("log_date").distinct().collect()
            }
            combined_df = load_df.unionByName(self.read(dates))
            agg_exprs = [
                expr(f"{agg}({name}) AS {name}") for name, agg in self._combine.items()
            ]
            combined_df.groupBy(*self.keys).agg(*agg_exprs).write.parquet(
                target_path, partitionBy="log_date"
            )
            paths = self.partitions() | {
                date: f"{target_path}/log_date={date}" for date in dates
            }
            manifest = {
                date: path.removeprefix(f"{self.folder}/")
                for date, path in paths.items()
            }
            folders.write_json(
                self.spark, f"{target_path}/{self._DATES_FILE}", manifest
            )

        return self.commit(load_id, write_partitions)


def _parse_version(folder: str) -> str:
    return folder.rpartition("version=")[2]
