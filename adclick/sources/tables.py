"""Read the raw logs and lookups from Parquet tables stored in one folder as `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from adclick.schema import (
    DELIVERED_LINES_SCHEMA,
    LOG_FIELDS,
    LOOKUP_FIELDS,
    RAW_UNLABELLED_LOG_SCHEMA,
    raw_schema,
)

TABLE_SCHEMAS = {
    "ad_log": raw_schema(LOG_FIELDS),
    "unlabelled_log": RAW_UNLABELLED_LOG_SCHEMA,
    "log_lines": DELIVERED_LINES_SCHEMA,
    **{name: raw_schema(fields) for name, fields in LOOKUP_FIELDS.items()},
}

_MAX_TASKS_PER_SPLIT = 4


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table, leaving all log and lookup fields as strings."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def spread(df: DataFrame, scan: DataFrame | None = None) -> DataFrame:
    """Repartition a scan with few input splits to increase parallelism before a write.

    A row group is read by one task, which would write one file and limit downstream stages to one
    task too. Single-split inputs are too small to benefit, and large tables are also left unchanged.
    If `df` is not the scan itself, pass the `scan` that it was derived from.
    """
    n_splits = (df if scan is None else scan).rdd.getNumPartitions()
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    if 1 < n_splits < n_cores:
        return df.repartition(min(n_cores, _MAX_TASKS_PER_SPLIT * n_splits))
    return df
