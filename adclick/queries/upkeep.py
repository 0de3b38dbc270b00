"""Jobs that incrementally maintain stored tables, through nightly loads or streaming.

The streaming jobs backfill a table in several batches. Their queries stop after each batch and
restart from a checkpoint, as they would under a scheduler.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from adclick.operators.enrichment import BatchEnricher
from adclick.operators.pairs import get_top_pairs
from adclick.plans.incremental import (
    DailyAdRates,
    HourlyAdvertiserRates,
    KeyRates,
    PairCounts,
)
from adclick.plans.warehouse import Warehouse
from adclick.schema import RAW_UNLABELLED_LOG_SCHEMA
from adclick.session import run_concurrently
from adclick.sources.scratch import materialize, scratch_folder
from adclick.sources.versioned import read_appended_batches
from adclick.streaming import backfill, ingest, rates, rows
from adclick.streaming.running import read_parquet_stream


def merge_key_rate_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the later log into the stored rates of all eight ID columns and return the result.

    The merge is idempotent: the batch is submitted twice to simulate a retry, and counts once.
    """
    warehouse = Warehouse(spark, data_dir)
    key_rates = KeyRates(spark, scratch_folder(spark, "key-rates"))
    key_rates.add(warehouse.log, "training-log", stored=True)
    later_log = materialize(warehouse.later_log, "lines")
    for _ in range(2):
        key_rates.add(later_log, "later-lines", stored=True)
    return key_rates.read()


def refresh_top_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which pairs enter, leave or stay in the top training pairs after adding the later log."""
    warehouse = Warehouse(spark, data_dir)
    pair_counts = PairCounts(spark, scratch_folder(spark, "pair-counts"))
    pair_counts.add(warehouse.log, "training-log")
    pair_counts.add(warehouse.later_log, "later-lines")
    return pair_counts.top_pair_changes()


def restate_daily_ad_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily ad rates with one load per arrival date, restating days with late files."""
    daily_rates = DailyAdRates(spark, scratch_folder(spark, "daily-rates"))
    daily_rates.catch_up(Warehouse(spark, data_dir).later_log)
    return daily_rates.read()


def stream_ingest_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw log lines into a typed table and return a per-file ingestion summary."""
    return ingest.build_file_ledger(
        ingest.read_lines(spark, _backfill_log_lines(spark, data_dir))
    )


def stream_prepare_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter streaming log lines to the training log's top pairs and enrich them."""
    warehouse = Warehouse(spark, data_dir)
    top_pairs = get_top_pairs(warehouse.log)
    enricher = BatchEnricher(warehouse.lookups(), ids_within=top_pairs.table)
    output_dir = scratch_folder(spark, "prepared-lines")
    _backfill_log_lines(
        spark,
        data_dir,
        lambda lines: rows.start_preparing(lines, top_pairs, enricher, output_dir),
    )
    return read_appended_batches(spark, output_dir, rows.PREPARED_LINES_SCHEMA)


def stream_pair_click_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running totals and click rates per pair as log lines arrive."""
    output_dir = scratch_folder(spark, "pair-rates")
    session = rates.create_stateful_session(spark)
    _backfill_log_lines(
        session, data_dir, lambda lines: rates.start_pair_rates(lines, output_dir)
    )
    return rates.pair_rate_table(spark, output_dir).read()


def stream_hourly_advertiser_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly click rates per advertiser, restating past hours as late files arrive."""
    output_dir = scratch_folder(spark, "hourly-rates")
    _backfill_log_lines(
        spark, data_dir, lambda lines: rates.start_hourly_rates(lines, output_dir)
    )
    return HourlyAdvertiserRates(spark, output_dir).read()


def stream_score_unlabelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score unlabelled rows as they arrive, using a model saved before the stream starts."""
    warehouse = Warehouse(spark, data_dir)
    lookups = warehouse.lean_lookups.measured()
    model_dir, enricher = run_concurrently(
        spark, lambda: warehouse.model_folder, lambda: BatchEnricher(lookups)
    )
    landing_dir = scratch_folder(spark, "inbox")
    output_dir = scratch_folder(spark, "predictions")
    for _ in backfill.deliver_rows(warehouse.raw("unlabelled_log"), landing_dir):
        stream_df = read_parquet_stream(spark, landing_dir, RAW_UNLABELLED_LOG_SCHEMA)
        rows.start_scoring(
            stream_df, model_dir, enricher, output_dir
        ).awaitTermination()
    return read_appended_batches(spark, output_dir, rows.SCORED_ROWS_SCHEMA)


def _backfill_log_lines(
    spark: SparkSession,
    data_dir: str,
    start_follower: Callable[[DataFrame], StreamingQuery] | None = None,
) -> str:
    """Ingest log_lines in batches, run any downstream query after each, and return the table path."""
    landing_dir = scratch_folder(spark, "inbox")
    table_dir = scratch_folder(spark, "lines")
    for _ in backfill.deliver_lines(
        Warehouse(spark, data_dir).raw("log_lines"), landing_dir
    ):
        ingest.start_ingest(spark, landing_dir, table_dir).awaitTermination()
        if start_follower:
            start_follower(
                ingest.read_lines_stream(spark, table_dir)
            ).awaitTermination()
    return table_dir
