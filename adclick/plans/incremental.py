"""Rate tables that are updated incrementally with each load, without rereading earlier logs."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, when

from adclick.functions.rates import TOTAL_COLUMNS, click_rate, total_aggs
from adclick.functions.utc import utc_date, utc_hour
from adclick.operators.pairs import TOP_PAIRS, compare_top_pairs, count_pairs
from adclick.operators.rates import key_totals, with_rate
from adclick.schema import PAIR_KEY
from adclick.sources.scratch import materialize
from adclick.sources.versioned import DailyTotalsTable, TotalsTable

TOTALS_SCHEMA = ", ".join(f"{name} BIGINT" for name in TOTAL_COLUMNS)
LATE_AFTER_HOURS = 2


class KeyRates:
    """Click totals for every value of the eight id columns."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = f"key_name STRING, key_value STRING, {TOTALS_SCHEMA}"
        self.table = TotalsTable(spark, folder, schema, ["key_name", "key_value"])

    def add(self, log: DataFrame, load_id: str, stored: bool = False) -> bool:
        """Merge typed log rows into the totals. Return False if the load was already applied.

        `stored` means the rows are read directly from Parquet, which lets tasks use less memory.
        """
        return self.table.add(key_totals(log, stored=stored), load_id)

    def read(self) -> DataFrame:
        """Return the rates, with each key's upsert `outcome` from the latest load."""
        outcome = (
            when(col("added_rows") == 0, "unchanged")
            .when(col("added_rows") == col("n_rows"), "inserted")
            .otherwise("updated")
        )
        return (
            with_rate(self.table.read())
            .withColumn("outcome", outcome)
            .drop("added_rows")
        )


class PairCounts:
    """Row counts for all ad-query pairs, since any may enter the top pairs used for training."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = "ad_id STRING, query_id STRING, n_rows BIGINT"
        self.table = TotalsTable(spark, folder, schema, PAIR_KEY)

    def add(self, log: DataFrame, load_id: str) -> bool:
        """Merge typed log rows into the counts. Return False if the load was already applied."""
        return self.table.add(
            count_pairs(log).withColumnRenamed("pair_rows", "n_rows"), load_id
        )

    def top_pair_changes(self, n: int = TOP_PAIRS) -> DataFrame:
        """Compare the `n` most frequent pairs before and after the latest load."""
        counts_df = self.table.read().selectExpr(
            *PAIR_KEY, "n_rows - added_rows AS old_rows", "n_rows AS new_rows"
        )
        return compare_top_pairs(counts_df, n)


class DailyAdRates:
    """Totals per ad and UTC day. Late-arriving lines update the day on which they were logged."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = f"log_date DATE, ad_id STRING, {TOTALS_SCHEMA}, last_load DATE"
        self.table = DailyTotalsTable(
            spark, folder, schema, ["log_date", "ad_id"], combine={"last_load": "max"}
        )

    def add(self, lines_df: DataFrame, load_id: str) -> bool:
        """Merge parsed lines into the totals. Return False if the load was already applied."""
        return self.table.add(self._totals(lines_df), load_id)

    def catch_up(self, lines_df: DataFrame, before: date | None = None) -> list[str]:
        """Backfill one load per UTC arrival date, oldest first, and return the newly loaded dates.

        Each date is loaded only once, so set `before` to the first date that may be incomplete.
        Raises ValueError before applying any load if an already loaded date is resubmitted with a
        different line count.
        """
        if before:
            lines_df = lines_df.filter(utc_date("arrived_at") < before)
        # Aggregate all loads in a single pass, then apply them one at a time.
        arrival_date = utc_date("arrived_at").cast("string").alias("arrival")
        loads_df = materialize(
            self._totals(lines_df, arrival_date), "loads", partition_by="arrival"
        )
        line_counts = sorted(loads_df.groupBy("arrival").sum("n_rows").collect())
        load_ids = {day: f"{day}_{n_lines}-lines" for day, n_lines in line_counts}
        for existing_id in self.table.versions():
            if (
                incoming_id := load_ids.get(existing_id.partition("_")[0], existing_id)
            ) != existing_id:
                raise ValueError(
                    f"the load {existing_id} is stored, but is now offered as {incoming_id}"
                )
        return [
            day
            for day, load_id in load_ids.items()
            if self.table.add(
                loads_df.filter(col("arrival") == day).drop("arrival"), load_id
            )
        ]

    def read(self) -> DataFrame:
        """Return the rates, with the latest arrival date of the lines aggregated into each row."""
        return self.table.read().select(
            "log_date", "ad_id", *TOTAL_COLUMNS, click_rate(), "last_load"
        )

    @staticmethod
    def _totals(lines_df: DataFrame, *extra_keys: Column) -> DataFrame:
        grouped_lines = lines_df.groupBy(
            *extra_keys, utc_date("log_hour").alias("log_date"), "ad_id"
        )
        return grouped_lines.agg(
            *total_aggs(), F.max(utc_date("arrived_at")).alias("last_load")
        )


class HourlyAdvertiserRates:
    """Totals per advertiser and UTC hour. Late-arriving lines update their hour with no cutoff."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = (
            "log_date DATE, hour_start TIMESTAMP, advertiser_id STRING,"
            " n_rows BIGINT, late_rows BIGINT, click_sum BIGINT, impression_sum BIGINT"
        )
        self.table = DailyTotalsTable(
            spark, folder, schema, ["log_date", "hour_start", "advertiser_id"]
        )

    def add(self, lines_df: DataFrame, load_id: str) -> bool:
        """Merge parsed lines into the totals. Return False if the load was already applied."""
        timestamped_df = lines_df.withColumns(
            {"log_date": utc_date("log_hour"), "hour_start": utc_hour("log_hour")}
        )
        late_count = count_if(
            expr(f"arrived_at > hour_start + INTERVAL {LATE_AFTER_HOURS} HOURS")
        )
        hourly_totals_df = timestamped_df.groupBy(*self.table.keys).agg(
            *total_aggs(), late_count.alias("late_rows")
        )
        return self.table.add(hourly_totals_df, load_id)

    def read(self) -> DataFrame:
        """Return the rates, with a count of lines arriving over LATE_AFTER_HOURS after hour_start."""
        return with_rate(self.table.read().drop("log_date"))
