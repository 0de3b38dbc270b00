"""DuckDB reference queries for the jobs in `quality`."""

from adclick.queries.preparation_sql import PREPARED_UNLABELLED_LOG
from adclick.queries.shared_sql import (
    LOG,
    PREPARED_LOG,
    RANKED_PAIRS,
    RATE,
    SPLIT_LINES,
    SUMS,
    TOP_PAIR_ROWS,
    TOTALS,
    enrich_sql,
    format_each,
    lookup,
    null_safe_equal_sql,
    cast_field_sql,
    cast_table_sql,
)
from adclick.schema import (
    COUNT_FIELDS,
    ENCODED_COLUMNS,
    FEATURE_BLOCKS,
    ID_FIELDS,
    LINE_KEY,
    LOG_FIELDS,
    LOOKUP_FIELDS,
    LOOKUP_KEYS,
    PAIR_KEY,
    PLACEMENT_FIELDS,
)

_TYPED_LINES = cast_table_sql(
    f"({SPLIT_LINES})", LOG_FIELDS, keep=(*LINE_KEY, "line_text", "fields", "blank")
)
QUARANTINED_LINES = f"""
SELECT file_id, line_no,
       CASE WHEN blank THEN 'blank'
            WHEN len(fields) <> 12 THEN 'field_count'
            WHEN {format_each((*COUNT_FIELDS, *PLACEMENT_FIELDS), "{0} IS NULL", " OR ")} THEN 'bad_number'
            WHEN {format_each(ID_FIELDS, "{0} IS NULL", " OR ")} THEN 'missing_id'
            WHEN impression < 1 OR click < 0 OR click > impression THEN 'bad_counts'
            WHEN ad_position < 1 OR ad_position > ad_depth THEN 'bad_placement'
       END AS reason,
       line_text
FROM ({_TYPED_LINES})
WHERE reason IS NOT NULL"""

FIELD_PROFILE = " UNION ALL ".join(f"""
    SELECT '{name}' AS field_name, count(*) AS n_rows, count(*) - count(raw) AS n_missing,
           count(raw) - count(value) AS n_unreadable, count(DISTINCT value) AS n_distinct,
           coalesce(max(copies), 0) AS top_rows,
           min(number) AS min_number, max(number) AS max_number
    FROM (SELECT nullif({name}, '') AS raw, {cast_field_sql(name)} AS value,
                 {"NULL::INT" if name in ID_FIELDS else "value"} AS number,
                 count(value) OVER (PARTITION BY value) AS copies
          FROM ad_log)""" for name in LOG_FIELDS)

LOOKUP_AUDIT = " UNION ALL ".join(
    f"""(
    WITH l AS ({LOG}),
    d AS (SELECT {format_each(fields, "nullif({0}, '') AS {0}")} FROM {name})
    SELECT '{name}' AS lookup_name,
           (SELECT count(*) FROM d) AS lookup_rows,
           (SELECT count(*) FROM (SELECT DISTINCT {fields[0]} FROM d)) AS n_ids,
           (SELECT count(*) FROM (SELECT 1 FROM d GROUP BY {fields[0]} HAVING count(*) > 1))
               AS repeated_ids,
           (SELECT count(*) FROM (
               SELECT 1 FROM (SELECT DISTINCT * FROM d) GROUP BY {fields[0]} HAVING count(*) > 1))
               AS conflicting_ids,
           (SELECT count(*) FROM (
               SELECT DISTINCT {fields[0]} FROM d ANTI JOIN l ON {null_safe_equal_sql("d", "l", fields[:1])}))
               AS unused_ids,
           (SELECT count(*) FROM l ANTI JOIN d ON {null_safe_equal_sql("d", "l", fields[:1])})
               AS unmatched_log_rows,
           (SELECT count(*) FROM l JOIN d ON {null_safe_equal_sql("d", "l", fields[:1])}) AS joined_rows)"""
    for name, fields in LOOKUP_FIELDS.items()
)

MISSING_IDS = " UNION ALL ".join(f"""
    SELECT '{name}' AS lookup_name, {key} AS missing_id, count(*) AS n_rows, {SUMS}
    FROM ({LOG}) AS l ANTI JOIN ({lookup(name)}) AS d ON {null_safe_equal_sql("l", "d", [key])}
    GROUP BY {key}""" for name, key in LOOKUP_KEYS.items())

_UNSEEN_TEMPLATE = """
SELECT '{0}' AS column_name, (SELECT count(DISTINCT {0}) FROM training) AS known_values,
       count(*) AS n_rows, count(*) - count({0}) AS null_rows,
       count({0}) FILTER (known IS NULL) AS unseen_rows,
       count(DISTINCT {0}) FILTER (known IS NULL) AS unseen_values
FROM unlabelled LEFT JOIN (SELECT DISTINCT {0} AS known FROM training) ON known = {0}"""
UNSEEN_CATEGORIES = f"""
WITH training AS MATERIALIZED ({PREPARED_LOG}),
unlabelled AS MATERIALIZED ({PREPARED_UNLABELLED_LOG})
{format_each(ENCODED_COLUMNS, _UNSEEN_TEMPLATE, " UNION ALL ")}"""

_N_PAIRS = "count(DISTINCT [ad_id, query_id]) AS n_pairs"
_FUNNEL_STEPS = {
    "typed": LOG,
    "top_pairs": TOP_PAIR_ROWS,
    **{
        name: enrich_sql(TOP_PAIR_ROWS, list(LOOKUP_FIELDS)[:n_lookups])
        for n_lookups, name in enumerate(LOOKUP_FIELDS, start=1)
    },
}
FUNNEL = " UNION ALL ".join(
    f"""
    SELECT {step_no} AS step_no, '{name}' AS step_name, count(*) AS n_rows, {_N_PAIRS},
           {SUMS}, {RATE} AS rate
    FROM ({step_sql})"""
    for step_no, (name, step_sql) in enumerate(_FUNNEL_STEPS.items())
)

_ID_SLOTS = format_each(
    (name for name in FEATURE_BLOCKS if name in ID_FIELDS),
    "greatest(count(DISTINCT {0}) - 1, 0)",
    " + ",
)
_CUTOFF_TEMPLATE = f"""
SELECT {{0}} AS cut_size, {_N_PAIRS}, {TOTALS}, {_ID_SLOTS} AS id_slots
FROM ranked WHERE pair_rank <= {{0}}"""
CUTOFF_STATS = f"""
WITH ranked AS MATERIALIZED (
    SELECT l.*, pair_rank FROM ({LOG}) AS l JOIN ({RANKED_PAIRS}) AS r ON {null_safe_equal_sql("l", "r", PAIR_KEY)})
{format_each(["100", "1000", "25000", "100000", "1000000"], _CUTOFF_TEMPLATE, " UNION ALL ")}"""
