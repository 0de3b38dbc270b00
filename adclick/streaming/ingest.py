"""Exactly-once ingestion of raw log lines into a typed table.

A file can be redelivered arbitrarily late, so no watermark can safely expire deduplication state,
and keeping every line in the state store would grow without bound. Lines are deduplicated against
the target table instead. A redelivered line keeps its original log_hour, so each batch is compared
only with the stored lines for the hours it covers. Each batch also writes an index marker for
every date it contains, so finding those lines never requires listing the whole table.

Downstream log streams read this table, so they never see duplicates.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr
from pyspark.sql.streaming import StreamingQuery

from adclick.functions.utc import utc_date
from adclick.operators.parsing import parse_lines
from adclick.schema import (
    DELIVERED_LINES_SCHEMA,
    LINE_KEY,
    PARSED_LINES_SCHEMA,
    typed_schema,
)
from adclick.sources import folders
from adclick.sources.versioned import append_batch_idempotently, read_appended_batches
from adclick.streaming.running import start, read_parquet_stream

_BATCH_INDEX_FOLDER = "_batches_by_date"
# Also store the hour as an integer: Spark's Parquet timestamps lack statistics for data skipping.
_EPOCH_HOUR_EXPR = "unix_seconds(log_hour) DIV 3600"


def start_ingest(
    spark: SparkSession, landing_dir: str, table_path: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream that parses lines from `landing_dir` and appends new ones to `table_path`."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        ingest_batch(batch_df, table_path, batch_id)

    return start(
        read_parquet_stream(spark, landing_dir, DELIVERED_LINES_SCHEMA),
        write_batch,
        table_path,
        every,
    )


def ingest_batch(batch_df: DataFrame, table_path: str, batch_id: int) -> None:
    """Parse a batch, deduplicate it against the table and append the new lines."""
    spark = batch_df.sparkSession
    parsed_df = parse_lines(batch_df)
    time_cols = {
        "log_date": utc_date("log_hour"),
        "log_hour_no": expr(_EPOCH_HOUR_EXPR),
    }
    date_hours = batch_df.select(*time_cols.values()).distinct().collect()
    dates = {day.isoformat() for day, _ in date_hours}
    hours = {hour for _, hour in date_hours}
    existing_df = stored_lines(spark, table_path, dates, hours)
    new_df = (
        parsed_df
        if existing_df is None
        else parsed_df.join(existing_df, list(LINE_KEY), "left_anti")
    )
    # Write markers first: a dangling marker is harmless, but an unindexed batch allows duplicates.
    for marker in (
        f"{table_path}/{_BATCH_INDEX_FOLDER}/{day}/batch={batch_id}" for day in dates
    ):
        if not folders.exists(spark, marker):
            folders.write_bytes(spark, marker, b"")
    append_batch_idempotently(
        new_df.withColumns(time_cols).sortWithinPartitions(*time_cols),
        table_path,
        batch_id,
        "log_date",
    )


def stored_lines(
    spark: SparkSession, table_path: str, dates: Collection[str], hours: Collection[int]
) -> DataFrame | None:
    """Return stored line keys for the ISO dates and epoch hours, or None if no partitions exist."""
    indexed_paths = (
        f"{table_path}/{batch}/log_date={day}"
        for day in dates
        for batch in folders.find(
            spark, f"{table_path}/{_BATCH_INDEX_FOLDER}/{day}", "batch=*"
        )
    )
    paths = [path for path in indexed_paths if folders.exists(spark, path)]
    if not paths:
        return None
    keys_df = spark.read.schema(
        typed_schema(LINE_KEY).add("log_hour_no", "long")
    ).parquet(*paths)
    return keys_df.filter(col("log_hour_no").isin(*hours)).select(*LINE_KEY)


def read_lines(spark: SparkSession, table_path: str) -> DataFrame:
    """Read all lines ingested so far."""
    return read_appended_batches(spark, table_path, PARSED_LINES_SCHEMA)


def read_lines_stream(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the ingested lines as a stream."""
    return read_parquet_stream(spark, table_path, PARSED_LINES_SCHEMA)


def build_file_ledger(lines: DataFrame) -> DataFrame:
    """Compute per-file control totals for reconciliation with the source servers."""
    return lines.groupBy("file_id", "log_hour").agg(
        count("*").alias("n_rows"),
        F.max("line_no").alias("last_line_no"),
        F.sum("click").alias("click_sum"),
        F.sum("impression").alias("impression_sum"),
    )
