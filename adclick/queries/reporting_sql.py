"""DuckDB reference queries for the jobs in `reporting`, with exact values for approximate jobs."""

from adclick.queries.rates_sql import FULL_LOG_FEATURES
from adclick.queries.shared_sql import (
    LATER_LOG,
    LOG,
    PAIR_COUNTS,
    POSITION_FACTOR,
    RATE,
    SUMS,
    TOTALS,
    enrich_sql,
    format_each,
    unpivot_sql,
)
from adclick.schema import LOOKUP_FIELDS, RATE_KEYS, SCALED_RATE_COLUMNS, TOKEN_LOOKUPS


def _distinct_tokens_sql(column: str) -> str:
    tokens_sql = f"string_split(coalesce({column}, ''), '|')"
    return f"list_distinct(list_filter({tokens_sql}, lambda piece: piece <> ''))"


def _group_rate_sql(key: str) -> str:
    over_clause = f"OVER (PARTITION BY {key})"
    return (
        f"sum(click_sum) {over_clause} / nullif(sum(impression_sum) {over_clause}, 0)"
    )


PLACEMENT_RATES = f"""
WITH places AS (SELECT ad_depth, ad_position, {TOTALS} FROM ({LOG}) GROUP BY ALL)
SELECT *, {POSITION_FACTOR} AS position_factor,
       rate / (SELECT nullif(top.rate, 0) FROM places AS top
               WHERE top.ad_position = 1 AND top.ad_depth IS NOT DISTINCT FROM places.ad_depth)
           AS rate_vs_first
FROM places"""

_ITERATION_CTES = ", ".join(
    f"""
    appeals_{iteration} AS MATERIALIZED (
        SELECT pair, coalesce(sum(click) / nullif(sum(impression * effect), 0), 0) AS appeal
        FROM usable JOIN effects_{iteration - 1} USING (ad_depth, ad_position) GROUP BY ALL),
    effects_{iteration} AS MATERIALIZED (
        SELECT ad_depth, ad_position, count(*) AS n_rows,
               coalesce(sum(click) / nullif(sum(impression * appeal), 0), 0) AS effect
        FROM usable JOIN appeals_{iteration} USING (pair) GROUP BY ALL)"""
    for iteration in range(1, 11)
)
POSITION_EFFECTS = f"""
WITH usable AS MATERIALIZED (
    SELECT *, dense_rank() OVER (ORDER BY ad_id, query_id) AS pair FROM ({LOG})
    WHERE impression > 0 AND click BETWEEN 0 AND impression AND ad_position BETWEEN 1 AND ad_depth),
effects_0 AS (SELECT DISTINCT ad_depth, ad_position, 1::DOUBLE AS effect FROM usable),
{_ITERATION_CTES}
SELECT * EXCLUDE (effect), effect / nullif(max(effect) OVER (), 0) AS relative_effect
FROM effects_10"""

AUDIENCE_RATES = f"""
SELECT *, {_group_rate_sql("advertiser_id")} AS advertiser_rate
FROM (SELECT advertiser_id, gender, age, {TOTALS}
      FROM ({enrich_sql(LOG, ["user_dim"])}) GROUP BY ALL)"""

ACCOUNT_TOTALS = f"""
WITH l AS ({LOG})
SELECT 'keyword' AS grain, advertiser_id, ad_id, keyword_id, {TOTALS} FROM l GROUP BY ALL
UNION ALL SELECT 'ad', advertiser_id, ad_id, NULL, {TOTALS} FROM l GROUP BY advertiser_id, ad_id
UNION ALL SELECT 'advertiser', advertiser_id, NULL, NULL, {TOTALS} FROM l GROUP BY advertiser_id
UNION ALL SELECT 'all', NULL, NULL, NULL, {TOTALS} FROM l"""

BEST_ADS = f"""
SELECT query_id,
       row_number() OVER (PARTITION BY query_id ORDER BY rate DESC, impression_sum DESC, ad_id)::INT
           AS ad_rank,
       * EXCLUDE (query_id)
FROM (SELECT query_id, ad_id, {SUMS}, {RATE} AS rate FROM ({LOG}) GROUP BY ALL)
WHERE ad_id IS NOT NULL AND query_id IS NOT NULL AND click_sum IS NOT NULL AND impression_sum >= 10
QUALIFY ad_rank <= 3"""

CREATIVE_LIFT = f"""
SELECT *, {_group_rate_sql("ad_id")} AS ad_rate, rate / nullif(ad_rate, 0) AS lift
FROM (SELECT ad_id, title_id, description_id, {TOTALS} FROM ({LOG}) GROUP BY ALL)
WHERE ad_id IS NOT NULL AND title_id IS NOT NULL AND description_id IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY ad_id) > 1"""

_PERIOD_COLUMNS = (
    f"ad_id, true AS present, sum(impression)::BIGINT AS impressions, {RATE} AS rate"
)
RATE_DRIFT = f"""
SELECT coalesce(o.ad_id, n.ad_id) AS ad_id,
       CASE WHEN o.present AND n.present THEN 'both'
            WHEN o.present THEN 'old_only' ELSE 'new_only' END AS presence,
       o.impressions AS old_impressions, n.impressions AS new_impressions,
       o.rate AS old_rate, n.rate AS new_rate, n.rate / nullif(o.rate, 0) AS rate_ratio
FROM (SELECT {_PERIOD_COLUMNS} FROM ({LOG}) GROUP BY ad_id) AS o
FULL JOIN (SELECT {_PERIOD_COLUMNS} FROM ({LATER_LOG}) GROUP BY ad_id) AS n
    ON o.ad_id IS NOT DISTINCT FROM n.ad_id"""

TOKEN_RATES = " UNION ALL ".join(f"""
    SELECT '{name}' AS lookup_name, token, {TOTALS}
    FROM (SELECT *, unnest({_distinct_tokens_sql(LOOKUP_FIELDS[name][1])}) AS token
          FROM ({enrich_sql(LOG, [name])}))
    GROUP BY token""" for name in TOKEN_LOOKUPS)

WORD_OVERLAP_RATES = f"""
SELECT len({_distinct_tokens_sql("query_tokens")})::INT AS query_words,
       len(list_intersect({_distinct_tokens_sql("query_tokens")}, {_distinct_tokens_sql("title_tokens")}))::INT AS shared_words,
       {TOTALS}
FROM ({enrich_sql(LOG, ["query_dim", "title_dim"])})
GROUP BY ALL"""

HEAVY_PAIRS = f"""
SELECT ad_id, query_id, pair_rows AS approx_rows, (sum(pair_rows) OVER ())::BIGINT AS log_rows
FROM ({PAIR_COUNTS})
QUALIFY pair_rows * 5000 > log_rows"""

RATE_QUANTILES = f"""
WITH sorted AS (
    SELECT rate_name, list(value ORDER BY value) AS ascending
    FROM ({unpivot_sql(FULL_LOG_FEATURES, SCALED_RATE_COLUMNS, "rate_name", "value")})
    WHERE value IS NOT NULL GROUP BY ALL)
SELECT rate_name, pct, coalesce(len(ascending), 0) AS n_values,
       ascending[ceil(n_values * pct / 100)::BIGINT] AS approx_value
FROM unnest([{format_each(SCALED_RATE_COLUMNS, "'{0}'")}]) AS names(rate_name)
LEFT JOIN sorted USING (rate_name), unnest([1, 10, 25, 50, 75, 90, 99]) AS percents(pct)"""

EXACT_DISTINCT_COUNTS = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS key_name, count(*) AS n_rows, count(DISTINCT [{format_each(fields)}]) AS n_values
    FROM ({LOG}) WHERE {format_each(fields, "{0} IS NOT NULL", " AND ")}"""
    for name, fields in RATE_KEYS.items()
)

EXACT_REACH = f"""
SELECT advertiser_id, count(*) AS n_rows, count(DISTINCT nullif(user_id, '0')) AS n_users,
       count(DISTINCT query_id) AS n_queries
FROM ({LOG}) GROUP BY ALL"""
