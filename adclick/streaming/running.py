"""Helpers for reading file streams and starting checkpointed streaming queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

# Prevents a large backlog from being processed as one oversized micro-batch.
MAX_FILES_PER_BATCH = 10_000


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    max_files: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Read the Parquet files in a folder and its subfolders as a stream."""
    reader = spark.readStream.schema(schema)
    return reader.options(
        recursiveFileLookup=True, maxFilesPerTrigger=max_files
    ).parquet(folder)


def start(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], object],
    folder: str,
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a `foreachBatch` query. `write_batch` must skip batch ids it has already written.

    The checkpoint is stored inside the output folder to keep batch ids in sync with the output.
    If `every` sets a trigger interval, such as "5 minutes", the query runs until stopped.
    Otherwise it processes the available data and exits; the next run resumes from the checkpoint.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(write_batch)
        .option("checkpointLocation", f"{folder}/_progress")
        .trigger(**trigger)
        .start()
    )
