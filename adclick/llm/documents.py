"""Column expressions for DataFrames with `doc_id` and `text` columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_count,
    struct,
    xxhash64,
)


def sanitize_text(col_name: str = "text") -> Column:
    """Cast a column to string, fill nulls with empty strings and replace invalid UTF-8 bytes."""
    return make_valid_utf8(coalesce(col(col_name).cast("string"), lit("")))


def word_count() -> Column:
    """Count the words in `text`, delimited by ASCII whitespace."""
    return regexp_count(sanitize_text(), lit(r"[^\x20\x09-\x0D]+")).cast("long")


def document_key(*extra_cols: Column) -> Column:
    """Build the join key for per-document results from doc_id and a content hash.

    The key is never null, and it distinguishes different texts with null or duplicate ids.
    """
    content_hash = xxhash64(sanitize_text(), *extra_cols)
    return struct("doc_id", content_hash.alias("content")).alias("key")


def pack_rows(docs: DataFrame, key: Column) -> DataFrame:
    """Select the key and nest all input columns in a `row` struct to avoid name collisions."""
    return docs.select(key, struct("*").alias("row"))
