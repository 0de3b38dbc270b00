"""DuckDB reference queries for the jobs in `files`. File round trips preserve values."""

from adclick.queries.shared_sql import (
    LATER_LOG,
    LOG,
    enrich_sql,
    training_slots_sql,
    with_label_sql,
    format_each,
    lookup,
    with_rates_sql,
)
from adclick.schema import (
    LOG_FIELDS,
    LOOKUP_FIELDS,
    PAIR_RATE_KEYS,
    RATE_KEYS,
    TOKEN_LOOKUPS,
)

_EMPTY_TO_NULL_TEMPLATE = "nullif({0}, '') AS {0}"

RAW_LOG = f"SELECT {format_each(LOG_FIELDS, _EMPTY_TO_NULL_TEMPLATE)} FROM ad_log"
RAW_PROFILES = f"SELECT {format_each(LOOKUP_FIELDS['user_dim'], _EMPTY_TO_NULL_TEMPLATE)} FROM user_dim"
RAW_TOKENS = " UNION ALL ".join(
    f"SELECT '{name}' AS lookup_name, * FROM ({lookup(name)}) AS entries(lookup_id, tokens)"
    for name in TOKEN_LOOKUPS
)
ENRICHED_LINES = enrich_sql(LATER_LOG)
LINE_FEATURES = with_rates_sql(LATER_LOG, RATE_KEYS)
BOTH_LOGS = f"{LOG} UNION ALL {LATER_LOG}"
BOTH_TARGETS = f"{with_rates_sql(LOG, PAIR_RATE_KEYS)} UNION ALL {with_rates_sql(LATER_LOG, PAIR_RATE_KEYS)}"
LATER_TRAINING_SET = training_slots_sql(with_label_sql(ENRICHED_LINES), "label")
