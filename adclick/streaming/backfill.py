"""Replay a stored table as streaming input, so backfills use the same code path as live data."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, pmod, unix_seconds, xxhash64

from adclick.sources import folders

N_DELIVERIES = 3


def deliver_lines(
    lines: DataFrame, landing_dir: str, n_batches: int = N_DELIVERIES
) -> Iterator[int]:
    """Publish log lines to `landing_dir` in consecutive arrival windows, yielding after each."""
    arrival_seconds = unix_seconds("arrived_at")
    min_ts, max_ts = (
        lines.agg(F.min(arrival_seconds), F.max(arrival_seconds)).fillna(0).first()
    )
    batch_col = expr(
        f"(unix_seconds(arrived_at) - {min_ts}) * {n_batches} DIV {max_ts - min_ts + 1}"
    )
    return _deliver_batches(lines, batch_col, landing_dir, n_batches)


def deliver_rows(
    df: DataFrame, landing_dir: str, n_batches: int = N_DELIVERIES
) -> Iterator[int]:
    """Publish rows without timestamps to `landing_dir` in hash buckets, yielding after each."""
    return _deliver_batches(
        df, pmod(xxhash64(*df.columns), n_batches), landing_dir, n_batches
    )


def _deliver_batches(
    df: DataFrame, batch_col: Column, landing_dir: str, n_batches: int
) -> Iterator[int]:
    spark = df.sparkSession
    staging_path = f"{landing_dir}/_held"
    df.withColumn("delivery", batch_col).write.parquet(
        staging_path, partitionBy="delivery"
    )
    for batch_id in range(n_batches):
        if folders.exists(spark, f"{staging_path}/delivery={batch_id}"):
            folders.rename(
                spark,
                f"{staging_path}/delivery={batch_id}",
                f"{landing_dir}/delivery-{batch_id}",
            )
        yield batch_id
