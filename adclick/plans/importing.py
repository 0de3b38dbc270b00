"""Ingest a batch of plain tab-separated files into typed tables and report control totals."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if, size

from adclick.functions.fields import named_fields, typed_field
from adclick.operators.joins import union_all
from adclick.schema import FILLER_FIELDS, NUMERIC_FIELDS
from adclick.session import run_concurrently
from adclick.sources.delimited import split_plain_lines
from adclick.sources.folders import require_absent
from adclick.sources.tables import TABLE_SCHEMAS


def import_raw_tables(
    spark: SparkSession, patterns: Mapping[str, str], folder: str
) -> DataFrame:
    """Parse each named log or lookup and write it to `<folder>/<name>.parquet`.

    Lines are split on every tab, and extra and filler fields are dropped. Returns one row per
    output column for reconciliation with the source: the table's n_rows and long_lines, and the
    column's n_null and control_total (the sum of its numeric values or string lengths).
    """
    targets = {name: f"{folder}/{name}.parquet" for name in patterns}
    require_absent(spark, *targets.values())
    import_jobs = (
        partial(_import_table, spark, name, patterns[name], targets[name])
        for name in patterns
    )
    return union_all(run_concurrently(spark, *import_jobs))


def _import_table(
    spark: SparkSession, name: str, pattern: str, target: str
) -> DataFrame:
    fields = TABLE_SCHEMAS[name].names
    observation = Observation()
    lines_df = split_plain_lines(spark, pattern, len(fields) + 1)
    lines_df = lines_df.observe(
        observation, count_if(size("pieces") > len(fields)).alias("long_lines")
    )
    output_columns = [
        typed_field(field) for field in fields if field not in FILLER_FIELDS
    ]
    typed_df = lines_df.select(*named_fields("pieces", fields)).select(*output_columns)
    typed_df.write.parquet(target)

    def build_stats_expr(column: str) -> str:
        value_expr = column if column in NUMERIC_FIELDS else f"length({column})"
        return (
            f"struct('{name}' AS table_name, '{column}' AS column_name, count(*) AS n_rows,"
            f" {observation.get['long_lines']}L AS long_lines, count_if({column} IS NULL) AS n_null,"
            f" coalesce(sum({value_expr}), 0) AS control_total)"
        )

    written_df = spark.read.schema(typed_df.schema).parquet(target)
    return written_df.selectExpr(
        f"inline(array({', '.join(map(build_stats_expr, written_df.columns))}))"
    )
