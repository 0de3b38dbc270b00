"""Field names and schemas of the logs, the lookups and the tables derived from them."""

from collections.abc import Iterable

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The twelve fields of a click-log line, in file order.
LOG_FIELDS = (
    "click",
    "impression",
    "display_url",
    "ad_id",
    "advertiser_id",
    "ad_depth",
    "ad_position",
    "query_id",
    "keyword_id",
    "title_id",
    "description_id",
    "user_id",
)
COUNT_FIELDS = ("click", "impression")
PLACEMENT_FIELDS = ("ad_depth", "ad_position")
PAIR_KEY = ("ad_id", "query_id")
NUMERIC_FIELDS = (*COUNT_FIELDS, *PLACEMENT_FIELDS, "age")
ID_FIELDS = tuple(name for name in LOG_FIELDS if name not in NUMERIC_FIELDS)
# Ad-level ids. They are highly correlated, so their combined cardinality in a log is low.
AD_ID_FIELDS = tuple(name for name in ID_FIELDS if name not in ("query_id", "user_id"))

# An unlabelled log for scoring has no counts. Its files may have two filler fields instead.
UNLABELLED_FIELDS = tuple(name for name in LOG_FIELDS if name not in COUNT_FIELDS)
FILLER_FIELDS = ("unused_0", "unused_1")

# Ingestion metadata: source file, line number, the hour the file covers and its first arrival time.
LINE_KEY = ("file_id", "line_no")
LINE_METADATA_FIELDS = (*LINE_KEY, "log_hour", "arrived_at")

# The fields of each lookup, in file order. The first is the join key to the log.
LOOKUP_FIELDS = {
    "query_dim": ("query_id", "query_tokens"),
    "keyword_dim": ("keyword_id", "keyword_tokens"),
    "title_dim": ("title_id", "title_tokens"),
    "description_dim": ("description_id", "description_tokens"),
    "user_dim": ("user_id", "gender", "age"),
}
LOOKUP_KEYS = {name: fields[0] for name, fields in LOOKUP_FIELDS.items()}
LOOKUP_VALUE_FIELDS = tuple(
    name for fields in LOOKUP_FIELDS.values() for name in fields[1:]
)
TOKEN_LOOKUPS = ("query_dim", "keyword_dim", "title_dim", "description_dim")
TOKEN_FIELDS = tuple(LOOKUP_FIELDS[name][1] for name in TOKEN_LOOKUPS)

# The grouping keys for each of the nine click rates.
ID_RATE_KEYS = {name: (name,) for name in ID_FIELDS}
PAIR_RATE_KEYS = {"pair": PAIR_KEY}
RATE_KEYS = {**ID_RATE_KEYS, **PAIR_RATE_KEYS}
SCALED_RATE_COLUMNS = tuple(f"{name}_rate_norm" for name in RATE_KEYS)
TARGET_COLUMN = "pair_rate_norm"

# The one-hot blocks of a feature vector, in slot order.
FEATURE_BLOCKS = (
    "user_id",
    "gender",
    "title_id",
    "query_id",
    "description_id",
    "keyword_id",
    "advertiser_id",
    "ad_id",
)
ENCODED_COLUMNS = (*FEATURE_BLOCKS, "display_url")

_NON_STRING_TYPES = {
    **dict.fromkeys(NUMERIC_FIELDS, IntegerType()),
    **dict.fromkeys((*LINE_KEY, "pair_rows"), LongType()),
    **dict.fromkeys(("log_hour", "arrived_at"), TimestampType()),
    **dict.fromkeys(SCALED_RATE_COLUMNS, DoubleType()),
}


def raw_schema(fields: Iterable[str]) -> StructType:
    """Build an all-string schema for the unparsed fields of a text file."""
    return StructType([StructField(name, StringType()) for name in fields])


def typed_schema(fields: Iterable[str]) -> StructType:
    """Build the typed schema for the given fields. Ids stay strings to preserve leading zeros."""
    return StructType(
        [
            StructField(name, _NON_STRING_TYPES.get(name, StringType()))
            for name in fields
        ]
    )


DELIVERED_LINES_SCHEMA = typed_schema((*LINE_METADATA_FIELDS, "line_text"))
PARSED_LINES_SCHEMA = typed_schema((*LINE_METADATA_FIELDS, *LOG_FIELDS))
RAW_UNLABELLED_LOG_SCHEMA = raw_schema((*FILLER_FIELDS, *UNLABELLED_FIELDS))
ENRICHED_LOG_SCHEMA = typed_schema((*LOG_FIELDS, "pair_rows", *LOOKUP_VALUE_FIELDS))
FEATURE_TABLE_SCHEMA = typed_schema((*ENRICHED_LOG_SCHEMA.names, *SCALED_RATE_COLUMNS))
