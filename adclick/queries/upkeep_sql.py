"""DuckDB reference queries for the jobs in `upkeep`, whose results must match a full recompute."""

from adclick.queries.shared_sql import (
    LATER_LOG,
    LOG,
    PAIR_ORDER,
    PARSED_LINES,
    RATE,
    SUMS,
    TOP_PAIRS,
    TOTALS,
    enrich_sql,
    null_safe_equal_sql,
    unpivot_sql,
)
from adclick.schema import ID_FIELDS, PAIR_KEY

_BOTH_LOGS = f"SELECT *, true AS is_old FROM ({LOG}) UNION ALL SELECT *, false FROM ({LATER_LOG})"

MERGED_KEY_RATES = f"""
SELECT key_name, key_value, {TOTALS},
       CASE WHEN bool_and(is_old) THEN 'unchanged'
            WHEN bool_or(is_old) THEN 'updated' ELSE 'inserted' END AS outcome
FROM ({unpivot_sql(_BOTH_LOGS, ID_FIELDS, "key_name", "key_value")})
GROUP BY ALL"""

TOP_PAIR_CHANGES = f"""
WITH counts AS (
    SELECT ad_id, query_id, count(*) FILTER (is_old) AS old_rows, count(*) AS new_rows
    FROM ({_BOTH_LOGS}) GROUP BY ALL),
places AS (
    SELECT *, row_number() OVER (ORDER BY old_rows DESC, {PAIR_ORDER})::INT AS old_place,
              row_number() OVER (ORDER BY new_rows DESC, {PAIR_ORDER})::INT AS new_place
    FROM counts)
SELECT ad_id, query_id, old_rows, new_rows,
       CASE WHEN old_rows > 0 AND old_place <= 25000 THEN old_place END AS old_rank,
       CASE WHEN new_place <= 25000 THEN new_place END AS new_rank,
       CASE WHEN old_rank IS NULL THEN 'entered'
            WHEN new_rank IS NULL THEN 'left' ELSE 'stayed' END AS movement
FROM places
WHERE old_rank IS NOT NULL OR new_rank IS NOT NULL"""

DAILY_AD_RATES = f"""
SELECT make_timestamp(epoch_us(log_hour))::DATE AS log_date, ad_id, {TOTALS},
       max(make_timestamp(epoch_us(arrived_at))::DATE) AS last_load
FROM ({PARSED_LINES}) GROUP BY ALL"""

FILE_LEDGER = f"""
SELECT file_id, log_hour, count(*) AS n_rows, max(line_no) AS last_line_no, {SUMS}
FROM ({PARSED_LINES}) GROUP BY ALL"""

PREPARED_LINES = enrich_sql(
    f"""
SELECT * EXCLUDE (log_hour, arrived_at)
FROM ({PARSED_LINES}) AS l SEMI JOIN ({TOP_PAIRS}) AS t ON {null_safe_equal_sql("l", "t", PAIR_KEY)}"""
)

LATER_PAIR_RATES = f"SELECT ad_id, query_id, {TOTALS} FROM ({LATER_LOG}) GROUP BY ALL"

HOURLY_ADVERTISER_RATES = f"""
SELECT to_timestamp(hour_no * 3600) AS hour_start, advertiser_id, count(*) AS n_rows,
       count(*) FILTER (epoch_us(arrived_at) > (hour_no + 2) * 3600000000) AS late_rows,
       {SUMS}, {RATE} AS rate
FROM (SELECT *, floor(epoch(log_hour) / 3600)::BIGINT AS hour_no FROM ({PARSED_LINES}))
GROUP BY ALL"""
