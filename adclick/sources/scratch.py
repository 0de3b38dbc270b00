"""Materialize intermediate tables to shared storage, where they survive executor loss."""

import atexit
import functools
import shutil
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from adclick.functions.literals import sql_name
from adclick.sources.folders import qualify_path, temporary_folder

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


@functools.cache
def _get_local_temp_folder() -> str:
    temp_folder = tempfile.mkdtemp(prefix="adclick-")
    atexit.register(shutil.rmtree, temp_folder, ignore_errors=True)
    return temp_folder


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return _get_local_temp_folder()


def application_folder(spark: SparkSession) -> str:
    """The folder under `spark.checkpoint.dir` that holds all of this application's scratch."""
    return f"{_get_scratch_root(spark)}/adclick-{spark.sparkContext.applicationId}"


def scratch_folder(spark: SparkSession, label: str) -> str:
    """An unused path under `spark.checkpoint.dir`, grouped by application for easy expiry."""
    return f"{_scope.get() or application_folder(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch folders created in this context on exit. Results must be saved elsewhere."""
    with temporary_folder(spark, application_folder(spark)) as folder:
        token = _scope.set(folder)
        try:
            yield
        finally:
            _scope.reset(token)


def materialize(
    table: DataFrame, label: str, partition_by: str | None = None, compact: bool = False
) -> DataFrame:
    """Write a table to scratch storage as Parquet and read it back, so it is computed only once.

    This truncates the lineage like a checkpoint, and lets later scans prune columns and
    partitions. `compact` uses zstd, trading write time for smaller files, which suits a full log.
    """
    spark = table.sparkSession
    folder = scratch_folder(spark, label)
    table.write.parquet(
        folder, partitionBy=partition_by, compression="zstd" if compact else None
    )
    return (
        spark.read.schema(table.schema)
        .parquet(folder)
        .select(*map(sql_name, table.columns))
    )


def materialize_buckets(
    table: DataFrame,
    keys: Sequence[str],
    n_buckets: int,
    read_session: SparkSession | None = None,
) -> DataFrame:
    """Materialize a compressed, bucketed table, so joining or grouping by `keys` needs no shuffle.

    Spark only supports bucketed writes through the catalog. The table is external, so dropping it
    removes the catalog entry but keeps the files. The result is read in `read_session`, which
    defaults to the table's own session.
    """
    spark = table.sparkSession
    table_name = f"adclick_buckets_{uuid.uuid4().hex}"
    folder = qualify_path(spark, scratch_folder(spark, f"by-{keys[0]}"))
    # Dictionary encoding is slow and saves little space for high-cardinality ids.
    writer = table.write.bucketBy(n_buckets, *keys).option(
        "parquet.enable.dictionary", False
    )
    writer.saveAsTable(table_name, "parquet", path=folder, compression="zstd")
    try:
        return (read_session or spark).table(
            f"{sql_name(spark.catalog.currentDatabase())}.{table_name}"
        )
    finally:
        spark.sql(f"DROP TABLE {table_name}")
