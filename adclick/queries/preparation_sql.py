"""DuckDB reference queries for the jobs in `preparation` not covered by `shared_sql`."""

from adclick.queries.shared_sql import (
    LOG,
    PARSED_LINES,
    PREPARED_LOG,
    UNLABELLED_LOG,
    enrich_sql,
    format_each,
    lookup,
)
from adclick.schema import LOG_FIELDS, TOKEN_LOOKUPS

TYPED_PROFILES = lookup("user_dim")
LOG_WITH_QUERIES = enrich_sql(LOG, ["query_dim"])
LOG_WITH_KEYWORDS = enrich_sql(LOG, ["keyword_dim"])
LOG_WITH_TITLES = enrich_sql(LOG, ["title_dim"])
LOG_WITH_DESCRIPTIONS = enrich_sql(LOG, ["description_dim"])
LOG_WITH_PROFILES = enrich_sql(LOG, ["user_dim"])
ENRICHED_FULL_LOG = enrich_sql(LOG)
ENRICHED_LATER_LOG = enrich_sql(PARSED_LINES)
PREPARED_ROW_COUNT = f"SELECT count(*) AS n_rows FROM ({PREPARED_LOG})"
PREPARED_UNLABELLED_LOG = enrich_sql(UNLABELLED_LOG)

_COSINE_TEMPLATE = """
coalesce((SELECT sum(q.unit * t.unit) FROM units AS q JOIN units AS t USING (token)
          WHERE q.text = query_tokens AND t.text = {0}_tokens), 0) AS {0}_similarity"""
TEXT_SIMILARITIES = f"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS text_no, text
    FROM ({format_each(TOKEN_LOOKUPS, "FROM {0}", " UNION ALL ")}) AS entries(id, text)
), counts AS (
    SELECT text_no, text, token, count(*) AS times
    FROM (SELECT *, unnest(string_split(text, '|')) AS token FROM texts)
    WHERE token != '' GROUP BY ALL
), weights AS (
    SELECT DISTINCT text, token, count(*) OVER (PARTITION BY token) AS holders,
           times * ln((SELECT count(*) + 1 FROM texts) / (holders + 1)) AS w
    FROM counts
), units AS MATERIALIZED (
    SELECT text, token, w / sqrt(sum(w * w) OVER (PARTITION BY text)) AS unit
    FROM weights WHERE w > 0
)
SELECT {format_each(LOG_FIELDS)}, {format_each(("keyword", "title", "description"), _COSINE_TEMPLATE)}
FROM ({ENRICHED_FULL_LOG})"""
