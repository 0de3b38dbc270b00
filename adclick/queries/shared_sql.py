"""Shared DuckDB SQL fragments for building the jobs' reference queries.

The SQL is kept as simple as possible, using window functions and plain joins, so that it is
independent of the Spark implementation it validates.
"""

from collections.abc import Iterable, Mapping, Sequence

from adclick.schema import (
    FEATURE_BLOCKS,
    LINE_METADATA_FIELDS,
    LOG_FIELDS,
    LOOKUP_FIELDS,
    NUMERIC_FIELDS,
    PAIR_RATE_KEYS,
    UNLABELLED_FIELDS,
)


def format_each(
    names: Iterable[str], template: str = "{0}", separator: str = ", "
) -> str:
    """Format `template` with each name and join the results with `separator`."""
    return separator.join(template.format(name) for name in names)


def cast_field_sql(name: str) -> str:
    """Build an expression that casts a raw field to its type, or to null if empty or invalid."""
    if name not in NUMERIC_FIELDS:
        return f"nullif({name}, '')"
    is_integer = f"regexp_full_match({name}, ' *[+-]?[0-9]+ *')"
    return f"CASE WHEN {is_integer} THEN try_cast(trim({name}) AS INT) END"


def cast_table_sql(source: str, fields: Sequence[str], keep: Sequence[str] = ()) -> str:
    """Build a query that casts a raw table's `fields` and passes the `keep` columns through."""
    columns = [*keep, *(f"{cast_field_sql(name)} AS {name}" for name in fields)]
    return f"SELECT {format_each(columns)} FROM {source}"


def lookup(name: str) -> str:
    """Build a query that reads a lookup table with typed columns."""
    return cast_table_sql(name, LOOKUP_FIELDS[name])


def null_safe_equal_sql(left: str, right: str, keys: Iterable[str]) -> str:
    """Build a null-safe join condition on `keys`."""
    return format_each(
        keys, f"{left}.{{0}} IS NOT DISTINCT FROM {right}.{{0}}", " AND "
    )


def enrich_sql(log_sql: str, lookup_names: Iterable[str] = tuple(LOOKUP_FIELDS)) -> str:
    """Build a query that inner joins a log to the named lookup tables."""
    value_columns = [
        field for name in lookup_names for field in LOOKUP_FIELDS[name][1:]
    ]
    joins = [
        f"JOIN ({lookup(name)}) AS {name} ON {null_safe_equal_sql('l', name, LOOKUP_FIELDS[name][:1])}"
        for name in lookup_names
    ]
    return f"SELECT {format_each(['l.*', *value_columns])} FROM ({log_sql}) AS l {' '.join(joins)}"


def with_rates_sql(
    log_sql: str, rate_keys: Mapping[str, Sequence[str]], scaled: bool = True
) -> str:
    """Build a query that adds per-key click rates to a log, computed over that same log."""
    scaling, suffix = (f" * {POSITION_FACTOR}", "_norm") if scaled else ("", "")
    rates = [
        f"sum(click) OVER (PARTITION BY {format_each(fields)})"
        f" / nullif(sum(impression) OVER (PARTITION BY {format_each(fields)}), 0)"
        f"{scaling} AS {name}_rate{suffix}"
        for name, fields in rate_keys.items()
    ]
    return f"SELECT *, {format_each(rates)} FROM ({log_sql})"


def with_label_sql(log_sql: str) -> str:
    """Build a query that adds the position-scaled pair rate to a log as `label`."""
    return f"SELECT * RENAME (pair_rate_norm AS label) FROM ({with_rates_sql(log_sql, PAIR_RATE_KEYS)})"


def unpivot_sql(
    source_sql: str, columns: Sequence[str], name_column: str, value_column: str
) -> str:
    """Build a query that unpivots `columns` into name/value rows, keeping the original columns."""
    names = format_each(columns, "'{0}'")
    values = format_each(columns)
    return f"SELECT *, unnest([{names}]) AS {name_column}, unnest([{values}]) AS {value_column} FROM ({source_sql})"


def vocabulary(
    source_sql: str, columns: Sequence[str], features: Sequence[str] = FEATURE_BLOCKS
) -> str:
    """Build a query for the frequency rank and feature slot of each category in `columns`."""
    return f"""
    SELECT * EXCLUDE (block), CASE WHEN block IS NOT NULL THEN
               row_number() OVER (ORDER BY block NULLS LAST, category_index) - 1 END AS slot
    FROM (
        SELECT column_name, category, count(*) AS n_rows,
               row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category) - 1
                   AS category_index,
               CASE WHEN category_index < count(*) OVER (PARTITION BY column_name) - 1
                    THEN list_position([{format_each(features, "'{0}'")}], column_name) END AS block
        FROM ({unpivot_sql(source_sql, columns, "column_name", "category")})
        WHERE category IS NOT NULL
        GROUP BY column_name, category)"""


def join_vocabulary_sql(
    source_sql: str,
    keep: str,
    vocabulary_sql: str,
    columns: Sequence[str],
    template: str,
) -> str:
    """Build a query selecting `keep` and `template` per column; v_{0} is its vocabulary entry."""
    join_template = "LEFT JOIN codes AS v_{0} ON v_{0}.column_name = '{0}' AND v_{0}.category = r.{0}"
    return f"""
    WITH codes AS MATERIALIZED ({vocabulary_sql})
    SELECT {keep}, {format_each(columns, template)} FROM ({source_sql}) AS r {format_each(columns, join_template, " ")}"""


def training_slots_sql(source_sql: str, keep: str) -> str:
    """Build a query for `keep`, n_slots and each row's active slot per training vector block."""
    n_slots_sql = "(SELECT count(slot) FROM codes) AS n_slots"
    vocabulary_sql = vocabulary(PREPARED_LOG, FEATURE_BLOCKS)
    return join_vocabulary_sql(
        source_sql,
        f"{keep}, {n_slots_sql}",
        vocabulary_sql,
        FEATURE_BLOCKS,
        "v_{0}.slot AS {0}_slot",
    )


POSITION_FACTOR = "(ad_position / nullif(ad_depth, 0))"
RATE = "sum(click) / nullif(sum(impression), 0)"
SUMS = "sum(click)::BIGINT AS click_sum, sum(impression)::BIGINT AS impression_sum"
TOTALS = f"count(*) AS n_rows, {SUMS}, {RATE} AS rate"
PAIR_ORDER = "ad_id NULLS FIRST, query_id NULLS FIRST"

LOG = cast_table_sql("ad_log", LOG_FIELDS)
UNLABELLED_LOG = cast_table_sql("unlabelled_log", UNLABELLED_FIELDS)

_FIELDS = [
    f"fields[{index}] AS {name}" for index, name in enumerate(LOG_FIELDS, start=1)
]
SPLIT_LINES = f"""
SELECT *, string_split(line_text, chr(9)) AS fields, {format_each(_FIELDS)},
       trim(coalesce(line_text, ''), ' ' || chr(9)) = '' AS blank
FROM (SELECT DISTINCT * FROM log_lines)"""
PARSED_LINES = cast_table_sql(
    f"({SPLIT_LINES}) WHERE NOT blank", LOG_FIELDS, LINE_METADATA_FIELDS
)
LATER_LOG = f"SELECT {format_each(LOG_FIELDS)} FROM ({PARSED_LINES})"

PAIR_COUNTS = f"SELECT ad_id, query_id, count(*) AS pair_rows FROM ({LOG}) GROUP BY ALL"
RANKED_PAIRS = f"""
SELECT row_number() OVER (ORDER BY pair_rows DESC, {PAIR_ORDER})::INT AS pair_rank, *
FROM ({PAIR_COUNTS})"""
TOP_PAIRS = f"SELECT * FROM ({RANKED_PAIRS}) WHERE pair_rank <= 25000"
TOP_PAIR_ROWS = f"""
SELECT l.*, pair_rows
FROM ({LOG}) AS l JOIN ({TOP_PAIRS}) AS t ON {null_safe_equal_sql("l", "t", ["ad_id", "query_id"])}"""
PREPARED_LOG = enrich_sql(TOP_PAIR_ROWS)
LABELLED_ROWS = with_label_sql(PREPARED_LOG)
