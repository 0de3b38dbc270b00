"""Test exactly-once stream processing across redelivered files, failures and restarts."""

import re
from datetime import timedelta
from itertools import count

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.pandas.types import to_arrow_schema

from adclick.plans.incremental import HourlyAdvertiserRates
from adclick.schema import DELIVERED_LINES_SCHEMA
from adclick.sources import folders
from adclick.streaming import ingest, rates
from tests.comparing import get_physical_plan
from tests.tables import WEEK_START, make_log_line

FIRST_HOUR = int(WEEK_START.timestamp()) // 3600


class IngestionHarness:
    """Test harness that writes files to a landing directory and ingests them into a table."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.inbox = folder / "inbox"
        self.inbox.mkdir()
        self.table = str(folder / "lines")
        self.output = str(folder / "output")
        self._deliveries = count()

    def send(self, file_id, line_nos, hour=0, delay=1):
        log_hour = WEEK_START + timedelta(hours=hour)
        arrived_at = log_hour + timedelta(hours=delay)
        metadata = {"file_id": file_id, "log_hour": log_hour, "arrived_at": arrived_at}
        text = make_log_line(ad_id=file_id % 2 or "", impression=2)
        rows = [
            {**metadata, "line_no": line_no, "line_text": text} for line_no in line_nos
        ]
        table = pa.Table.from_pylist(rows, to_arrow_schema(DELIVERED_LINES_SCHEMA))
        pq.write_table(table, self.inbox / "_sending")
        (self.inbox / "_sending").rename(
            self.inbox / f"{next(self._deliveries)}.parquet"
        )

    def ingest(self):
        ingest.start_ingest(self.spark, str(self.inbox), self.table).awaitTermination()

    def follow(self, start_query):
        self.ingest()
        start_query(
            ingest.read_lines_stream(self.spark, self.table), self.output
        ).awaitTermination()

    def stored_lines(self):
        return sorted(
            row[:2] for row in ingest.read_lines(self.spark, self.table).collect()
        )


@pytest.fixture
def site(spark, tmp_path):
    return IngestionHarness(spark, tmp_path)


def run_with_failure_after(monkeypatch, function_name, action):
    """Run an action, injecting a failure after a batch is written but before it is checkpointed."""
    original = getattr(folders, function_name)

    def call_then_fail(*args):
        original(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(folders, function_name, call_then_fail)
        action()


def test_redelivered_lines_are_deduplicated_regardless_of_lateness(site, monkeypatch):
    site.send(1, [1, 2, 2])
    site.ingest()
    site.send(2, [1], hour=24 * 400)
    run_with_failure_after(monkeypatch, "rename", site.ingest)
    site.send(1, [1, 2, 3])
    site.send(3, [1])
    site.ingest()
    site.send(1, [3])
    site.ingest()
    assert site.stored_lines() == [(1, 1), (1, 2), (1, 3), (2, 1), (3, 1)]


def test_deduplication_lookup_prunes_partitions_and_pushes_down_hour_filter(
    spark, site
):
    for file_id, hour in enumerate([0, 1, 24]):
        site.send(file_id, [1], hour)
    site.ingest()
    stored_df = ingest.stored_lines(spark, site.table, ["2025-03-03"], [FIRST_HOUR + 1])
    assert stored_df.collect() == [(1, 1)]
    assert all("log_date=2025-03-03" in path for path in stored_df.inputFiles())
    assert re.search(r"PushedFilters: \[[^]]*log_hour_no", get_physical_plan(stored_df))


def test_stateful_session_does_not_modify_caller_config(spark):
    original_conf = spark.conf.getAll
    session = rates.create_stateful_session(spark)
    assert "RocksDB" in session.conf.get("spark.sql.streaming.stateStore.providerClass")
    assert session.conf.get("spark.sql.shuffle.partitions") == "8"
    assert spark.conf.getAll == original_conf


def test_running_stream_picks_up_new_files(spark, site):
    query = ingest.start_ingest(
        spark, str(site.inbox), site.table, every="100 milliseconds"
    )
    try:
        for line_nos in ([1], [1, 2]):
            site.send(1, line_nos)
            query.processAllAvailable()
    finally:
        query.stop()
    assert site.stored_lines() == [(1, 1), (1, 2)]


def test_pair_totals_recover_after_failure(spark, site, monkeypatch):
    site.send(1, [1, 2])
    site.send(2, [1])
    site.follow(rates.start_pair_rates)
    site.send(4, [1, 2])
    run_with_failure_after(
        monkeypatch, "mark_complete", lambda: site.follow(rates.start_pair_rates)
    )
    site.send(4, [2, 3])
    site.follow(rates.start_pair_rates)

    table = rates.pair_rate_table(spark, site.output)
    assert set(table.read().collect()) == {
        ("1", "1", 2, 2, 4, 0.5),
        (None, "1", 4, 4, 8, 0.5),
    }
    assert [spark.read.parquet(layer).count() for layer in table.layers()] == [2, 1, 1]


def test_very_late_file_updates_its_hourly_aggregate(spark, site, monkeypatch):
    site.send(1, [1], delay=2)
    site.send(2, [1], hour=24 * 30)
    run_with_failure_after(
        monkeypatch, "mark_complete", lambda: site.follow(rates.start_hourly_rates)
    )
    site.send(3, [1, 2], delay=24 * 31)
    site.follow(rates.start_hourly_rates)

    hourly_rates = (
        HourlyAdvertiserRates(spark, site.output).read().orderBy("hour_start").collect()
    )
    assert [(row.n_rows, row.late_rows) for row in hourly_rates] == [(3, 2), (1, 0)]
