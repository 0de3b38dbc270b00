"""Data quality checks to run on logs and lookups before relying on a model trained on them."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, lit, when

from adclick.functions.fields import integer, text
from adclick.functions.rates import conditional_sum
from adclick.operators.enrichment import Lookups
from adclick.operators.joins import null_safe_join, union_all, with_every_group
from adclick.operators.rates import lookup_id_totals
from adclick.schema import ENCODED_COLUMNS, LOOKUP_KEYS, NUMERIC_FIELDS


def profile_fields(raw_log: DataFrame) -> DataFrame:
    """Profile each raw field: missing, unparseable and distinct counts, skew and range.

    `top_rows` is the row count of the most frequent value. Numeric fields are compared after
    parsing, so "02" and "+2" count as the same value.
    """
    unpivoted = raw_log.unpivot([], raw_log.columns, "field_name", "value")
    is_numeric = col("field_name").isin(*NUMERIC_FIELDS)
    value_counts = (
        unpivoted.groupBy(
            "field_name",
            text("value").isNull().alias("missing"),
            when(is_numeric, integer("value")).alias("number"),
            when(~is_numeric, text("value")).alias("id"),
        )
        .count()
        .withColumn("usable", expr("number IS NOT NULL OR id IS NOT NULL"))
    )
    return (
        with_every_group(value_counts, "field_name", raw_log.columns)
        .groupBy("field_name")
        .agg(
            conditional_sum("count", "n_rows"),
            conditional_sum("count", "n_missing", "missing"),
            conditional_sum("count", "n_unreadable", "NOT missing AND NOT usable"),
            conditional_sum("1", "n_distinct", "usable"),
            expr("max(if(usable, count, 0)) AS top_rows"),
            F.min("number").alias("min_number"),
            F.max("number").alias("max_number"),
        )
    )


def audit_lookups(log: DataFrame, raw_lookups: Mapping[str, DataFrame]) -> DataFrame:
    """Report duplicate, conflicting and unused ids, unmatched log rows and join size per lookup.

    The join size is derived from per-id counts, which avoids running a join that could explode.
    """

    def normalize_lookup(name: str, raw_lookup: DataFrame) -> DataFrame:
        content = array(
            *(text(field) for field in raw_lookup.columns if field != LOOKUP_KEYS[name])
        )
        key = text(LOOKUP_KEYS[name]).alias("id")
        return raw_lookup.select(
            lit(name).alias("lookup_name"), key, content.alias("content")
        )

    variant_counts = (
        union_all(
            normalize_lookup(name, raw_lookup)
            for name, raw_lookup in raw_lookups.items()
        )
        .groupBy("lookup_name", "id", "content")
        .agg(expr("count(*) AS copies"))
        .drop("content")
    )
    id_counts = (
        union_all([variant_counts, lookup_id_totals(log, list(raw_lookups))])
        .groupBy("lookup_name", "id")
        .agg(
            conditional_sum("copies", "in_lookup"),
            conditional_sum("n_rows", "in_log"),
            count("copies").alias("variants"),
        )
    )
    return (
        with_every_group(id_counts, "lookup_name", raw_lookups)
        .groupBy("lookup_name")
        .agg(
            conditional_sum("in_lookup", "lookup_rows"),
            conditional_sum("1", "n_ids", "in_lookup > 0"),
            conditional_sum("1", "repeated_ids", "in_lookup > 1"),
            conditional_sum("1", "conflicting_ids", "variants > 1"),
            conditional_sum("1", "unused_ids", "in_log = 0"),
            conditional_sum("in_log", "unmatched_log_rows", "in_lookup = 0"),
            conditional_sum("in_log * in_lookup", "joined_rows"),
        )
    )


def find_unmatched_ids(log: DataFrame, lookups: Lookups) -> DataFrame:
    """Return the log ids missing from each lookup, with the traffic that enrichment drops per id."""
    lookup_ids = union_all(
        lookup.selectExpr(f"'{name}' AS lookup_name", f"{LOOKUP_KEYS[name]} AS id")
        for name, lookup in lookups.tables.items()
    )
    id_totals = lookup_id_totals(log, list(lookups.tables))
    unmatched = null_safe_join(
        id_totals, lookup_ids.distinct(), lookup_ids.columns, "left_anti"
    )
    return unmatched.withColumnRenamed("id", "missing_id")


def count_unseen_categories(
    training_df: DataFrame, new_df: DataFrame, columns: Sequence[str] = ENCODED_COLUMNS
) -> DataFrame:
    """Count, per column, the categories not seen in training and the new rows that contain them."""
    combined = union_all(
        df.select(*columns, lit(is_new).alias("is_new"))
        for df, is_new in ((training_df, False), (new_df, True))
    )
    value_counts = (
        combined.unpivot("is_new", list(columns), "column_name", "value")
        .groupBy("column_name", "value")
        .agg(expr("count_if(is_new) AS new_rows"), expr("bool_or(NOT is_new) AS known"))
    )
    is_unseen = "value IS NOT NULL AND NOT known"
    return (
        with_every_group(value_counts, "column_name", columns)
        .groupBy("column_name")
        .agg(
            conditional_sum("1", "known_values", "value IS NOT NULL AND known"),
            conditional_sum("new_rows", "n_rows"),
            conditional_sum("new_rows", "null_rows", "value IS NULL"),
            conditional_sum("new_rows", "unseen_rows", is_unseen),
            conditional_sum("1", "unseen_values", is_unseen),
        )
    )
