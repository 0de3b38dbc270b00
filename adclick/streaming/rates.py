"""Click-through rate tables updated incrementally from a stream of ingested lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from adclick.operators.rates import rate_table
from adclick.plans.incremental import TOTALS_SCHEMA, HourlyAdvertiserRates
from adclick.schema import PAIR_KEY
from adclick.session import clone_session_with_defaults
from adclick.sources.versioned import UpsertTable
from adclick.streaming.running import start

# Per-pair state never expires, so keep it on disk in RocksDB rather than on the executor heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def create_stateful_session(spark: SparkSession) -> SparkSession:
    """Create a separate session with RocksDB state for reading the input of `start_pair_rates`.

    State partitions are never coalesced, so they default to one per core unless configured.
    """
    partition_conf = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    return clone_session_with_defaults(spark, _ROCKSDB_STATE_SETTINGS | partition_conf)


def pair_rate_table(spark: SparkSession, folder: str) -> UpsertTable:
    """Return the table maintained by `start_pair_rates`."""
    schema = f"ad_id STRING, query_id STRING, {TOTALS_SCHEMA}, rate DOUBLE"
    return UpsertTable(spark, folder, schema, PAIR_KEY)


def start_pair_rates(
    lines: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Start a stateful aggregation by ad-query pair that upserts the rows each batch updates.

    The cost of a batch scales with the batch size, not the table size.
    """
    table = pair_rate_table(lines.sparkSession, folder)

    def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
        if not table.upsert(updates_df, f"batch-{batch_id}"):
            # A replayed batch is already written, but must be evaluated to advance the state store.
            updates_df.write.format("noop").mode("append").save()

    return start(
        rate_table(lines, PAIR_KEY), upsert_batch, folder, every, output_mode="update"
    )


def start_hourly_rates(
    lines: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream that merges each batch into an `HourlyAdvertiserRates` table.

    A watermark would drop late-arriving files, and without one a windowed aggregation would keep
    every hour in state. Rewriting the affected date partitions avoids both problems.
    """
    rates = HourlyAdvertiserRates(lines.sparkSession, folder)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        rates.add(batch_df, f"batch-{batch_id}")

    return start(lines, write_batch, folder, every)
