"""Parse raw text fields and ingested lines into typed rows. Malformed input never raises."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, size, split, when

from adclick.functions.fields import is_non_blank, named_fields, typed_field
from adclick.functions.rates import has_valid_counts, has_valid_position
from adclick.schema import (
    COUNT_FIELDS,
    ID_FIELDS,
    LINE_KEY,
    LINE_METADATA_FIELDS,
    LOG_FIELDS,
    PLACEMENT_FIELDS,
    UNLABELLED_FIELDS,
)


def cast_log(raw_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the `keep` columns, followed by the twelve click log fields cast to their types."""
    return raw_df.select(*keep, *map(typed_field, LOG_FIELDS))


def cast_unlabelled_log(raw_df: DataFrame) -> DataFrame:
    """Cast the ten fields of an unlabelled log, which has no click or impression counts."""
    return raw_df.select(*map(typed_field, UNLABELLED_FIELDS))


def cast_lookup(raw_df: DataFrame) -> DataFrame:
    """Convert a lookup table's empty strings to null and cast age to a number."""
    return raw_df.select(*map(typed_field, raw_df.columns))


def split_lines(lines_df: DataFrame) -> DataFrame:
    """Split non-blank lines into the twelve raw fields and deduplicate resent lines."""
    fields_df = _split_fields(lines_df.filter(is_non_blank("line_text"))).select(
        *LINE_METADATA_FIELDS, *LOG_FIELDS
    )
    return deduplicate_lines(fields_df)


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse non-blank lines into typed rows and deduplicate resent lines."""
    return cast_log(split_lines(lines_df), keep=LINE_METADATA_FIELDS)


def deduplicate_lines(lines_df: DataFrame) -> DataFrame:
    """Deduplicate by file and position. Resent lines are exact copies, so any one can be kept."""
    return lines_df.dropDuplicates(list(LINE_KEY))


def validate_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each line and add `reason`: the first failed check, or null if the line is valid."""
    reason = (
        when(~is_non_blank("line_text"), "blank")
        .when(col("n_fields") != len(LOG_FIELDS), "field_count")
        .when(_any_null((*COUNT_FIELDS, *PLACEMENT_FIELDS)), "bad_number")
        .when(_any_null(ID_FIELDS), "missing_id")
        .when(~has_valid_counts(), "bad_counts")
        .when(~has_valid_position(), "bad_placement")
    )
    typed_df = cast_log(
        _split_fields(lines_df), keep=(*LINE_METADATA_FIELDS, "line_text", "n_fields")
    )
    return typed_df.withColumn("reason", reason).drop("n_fields")


def _split_fields(lines_df: DataFrame) -> DataFrame:
    """Split each line on every tab, with no quote handling. Missing fields are null."""
    split_df = lines_df.withColumn("fields", split("line_text", "\t"))
    n_fields = size("fields").alias("n_fields")
    return split_df.select(
        *lines_df.columns, n_fields, *named_fields("fields", LOG_FIELDS)
    )


def _any_null(columns: Sequence[str]) -> Column:
    return expr(" OR ".join(f"{column} IS NULL" for column in columns))
