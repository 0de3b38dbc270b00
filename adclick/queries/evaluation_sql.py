"""DuckDB reference queries for the deterministic jobs in `evaluation`."""

from adclick.queries.rates_sql import FEATURE_TABLE
from adclick.queries.shared_sql import (
    LATER_LOG,
    LOG,
    RATE,
    format_each,
    null_safe_equal_sql,
)
from adclick.schema import ID_FIELDS, RATE_KEYS

_ERROR_TEMPLATE = """
SELECT '{0}' AS predictor, count(pair_rate_norm - {0}_rate_norm) AS n_rows,
       sqrt(avg(pow(pair_rate_norm - {0}_rate_norm, 2))) AS rmse
FROM features"""
RATE_ERRORS = f"""
WITH features AS MATERIALIZED (
    SELECT *, avg(pair_rate_norm) OVER () AS mean_rate_norm FROM ({FEATURE_TABLE}))
{format_each((*ID_FIELDS, "mean"), _ERROR_TEMPLATE, " UNION ALL ")}"""

RANKING_AUC = " UNION ALL ".join(f"""(
    WITH scores AS (
        SELECT coalesce(past.rate, (SELECT {RATE} FROM ({LOG})), 0) AS score,
               sum(click) AS hits, sum(impression - click) AS misses
        FROM ({LATER_LOG}) AS later
        LEFT JOIN (SELECT {format_each(fields)}, {RATE} AS rate FROM ({LOG}) GROUP BY ALL) AS past
            ON {null_safe_equal_sql("later", "past", fields)}
        WHERE impression > 0 AND click BETWEEN 0 AND impression
        GROUP BY score)
    SELECT '{name}' AS predictor,
           coalesce(sum(hits), 0)::BIGINT AS positives,
           coalesce(sum(misses), 0)::BIGINT AS negatives,
           (SELECT sum(a.hits * b.misses * if(a.score > b.score, 2, 1)) / 2
            FROM scores AS a JOIN scores AS b ON a.score >= b.score)
               / nullif(sum(hits) * sum(misses), 0) AS auc
    FROM scores)""" for name, fields in RATE_KEYS.items())
