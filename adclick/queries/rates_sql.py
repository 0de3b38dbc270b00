"""DuckDB reference queries for the jobs in `rates`."""

from adclick.queries.shared_sql import (
    LOG,
    PARSED_LINES,
    POSITION_FACTOR,
    PREPARED_LOG,
    TOTALS,
    UNLABELLED_LOG,
    format_each,
    null_safe_equal_sql,
    unpivot_sql,
    with_rates_sql,
)
from adclick.schema import (
    COUNT_FIELDS,
    ID_RATE_KEYS,
    ID_FIELDS,
    PAIR_KEY,
    PAIR_RATE_KEYS,
    PLACEMENT_FIELDS,
    RATE_KEYS,
)


def _key_rates_sql(log_sql: str) -> str:
    unpivoted_sql = unpivot_sql(log_sql, ID_FIELDS, "key_name", "key_value")
    return f"SELECT key_name, key_value, {TOTALS} FROM ({unpivoted_sql}) GROUP BY ALL"


def _point_in_time_rate_sql(name: str) -> str:
    return f"""(
    SELECT sum(h.click) / nullif(sum(h.impression), 0) FROM history AS h
    WHERE {null_safe_equal_sql("h", "l", RATE_KEYS[name])}
      AND (h.log_hour IS NULL OR h.log_hour < l.log_hour AND h.arrived_at < l.log_hour)
    ) * {POSITION_FACTOR} AS {name}_rate_norm"""


POINT_IN_TIME_RATES = f"""
WITH lines AS MATERIALIZED ({PARSED_LINES}),
     history AS MATERIALIZED (FROM lines UNION ALL BY NAME {LOG})
SELECT file_id, line_no, log_hour, click, impression, {format_each(map(_point_in_time_rate_sql, RATE_KEYS))}
FROM lines AS l"""

KEY_RATES = _key_rates_sql(LOG)
TRAINING_KEY_RATES = _key_rates_sql(PREPARED_LOG)
PAIR_RATES = f"SELECT ad_id, query_id, {TOTALS} FROM ({LOG}) GROUP BY ALL"
TRAINING_PAIR_RATES = (
    f"SELECT ad_id, query_id, {TOTALS} FROM ({PREPARED_LOG}) GROUP BY ALL"
)

LOG_WITH_KEY_RATES = with_rates_sql(LOG, ID_RATE_KEYS, scaled=False)
LOG_WITH_PAIR_RATE = with_rates_sql(LOG, PAIR_RATE_KEYS, scaled=False)
LOG_WITH_SCALED_KEY_RATES = with_rates_sql(LOG, ID_RATE_KEYS)
LOG_WITH_SCALED_PAIR_RATE = with_rates_sql(LOG, PAIR_RATE_KEYS)
FULL_LOG_FEATURES = with_rates_sql(LOG, RATE_KEYS)
FEATURE_TABLE = with_rates_sql(PREPARED_LOG, RATE_KEYS)

# Unlabelled rows have null counts, so unioning them with the log does not affect any rate.
_BOTH_LOGS = f"SELECT *, true AS is_new FROM ({UNLABELLED_LOG}) UNION ALL BY NAME {LOG}"
UNLABELLED_FEATURES = f"""
SELECT * EXCLUDE (is_new, click, impression) FROM ({with_rates_sql(_BOTH_LOGS, RATE_KEYS)})
WHERE is_new"""

_DISPLAY_COLUMNS = (*PAIR_KEY, "user_id", *PLACEMENT_FIELDS, *COUNT_FIELDS)
HIGHEST_TARGETS = f"""
SELECT row_number() OVER (
           ORDER BY round(pair_rate_norm, 9) DESC NULLS LAST, {format_each(_DISPLAY_COLUMNS, "{0} NULLS FIRST")}
       )::INT AS row_no,
       {format_each(_DISPLAY_COLUMNS)}, pair_rate_norm
FROM ({FEATURE_TABLE})
QUALIFY row_no <= 20"""
