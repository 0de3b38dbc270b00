"""DuckDB reference queries for the jobs in `encoding`."""

from adclick.queries.files_sql import ENRICHED_LINES
from adclick.queries.preparation_sql import ENRICHED_FULL_LOG, PREPARED_UNLABELLED_LOG
from adclick.queries.shared_sql import (
    LABELLED_ROWS,
    LOG,
    PREPARED_LOG,
    join_vocabulary_sql,
    training_slots_sql,
    with_label_sql,
    format_each,
    unpivot_sql,
    vocabulary,
)
from adclick.schema import ENCODED_COLUMNS, FEATURE_BLOCKS, ID_FIELDS, LOG_FIELDS

_CATEGORY_COLUMNS = format_each(ENCODED_COLUMNS)
_INDEX_TEMPLATE = "v_{0}.category_index AS {0}_index"
_BLOCK_TEMPLATE = """
(SELECT greatest(count(*) - 1, 0) FROM codes WHERE column_name = '{0}')::INT AS {0}_width,
nullif(v_{0}.category_index, (SELECT max(category_index) FROM codes WHERE column_name = '{0}'))::INT
    AS {0}_hot"""

VOCABULARIES = vocabulary(PREPARED_LOG, ENCODED_COLUMNS)
UNCUT_VOCABULARIES = vocabulary(ENRICHED_FULL_LOG, ENCODED_COLUMNS)
INDEXED_CATEGORIES = join_vocabulary_sql(
    PREPARED_LOG, _CATEGORY_COLUMNS, VOCABULARIES, ENCODED_COLUMNS, _INDEX_TEMPLATE
)
INDEXED_FULL_LOG = join_vocabulary_sql(
    LOG, "r.*", vocabulary(LOG, ID_FIELDS), ID_FIELDS, _INDEX_TEMPLATE
)
ONE_HOT_BLOCKS = join_vocabulary_sql(
    PREPARED_LOG, _CATEGORY_COLUMNS, VOCABULARIES, ENCODED_COLUMNS, _BLOCK_TEMPLATE
)
ENCODED_TRAINING_ROWS = training_slots_sql(PREPARED_LOG, format_each(FEATURE_BLOCKS))
ENCODED_UNLABELLED_ROWS = training_slots_sql(
    PREPARED_UNLABELLED_LOG, format_each(FEATURE_BLOCKS)
)
LABELS = f"SELECT {format_each(LOG_FIELDS)}, label FROM ({LABELLED_ROWS})"
TRAINING_SET = f"SELECT * EXCLUDE (label), label FROM ({training_slots_sql(LABELLED_ROWS, 'label')})"
TRAINING_SLOT_LISTS = f"""
SELECT label, n_slots::INT AS n_slots,
       concat_ws(' ', {format_each(FEATURE_BLOCKS, "{0}_slot")}) AS set_slots
FROM ({TRAINING_SET})"""

_EXTENDED_VOCABULARY = f"""
WITH old AS MATERIALIZED ({vocabulary(PREPARED_LOG, FEATURE_BLOCKS)})
SELECT column_name, category, slot FROM old WHERE slot IS NOT NULL
UNION ALL
SELECT column_name, category, (SELECT count(slot) FROM old) - 1 + row_number() OVER (
           ORDER BY list_position([{format_each(FEATURE_BLOCKS, "'{0}'")}], column_name),
                    count(*) DESC, category)
FROM ({unpivot_sql(ENRICHED_LINES, FEATURE_BLOCKS, "column_name", "category")})
ANTI JOIN old USING (column_name, category)
WHERE category IS NOT NULL
GROUP BY column_name, category"""
_OLD_AND_NEW_ROWS = f"""
SELECT 'old' AS origin, * FROM ({LABELLED_ROWS})
UNION ALL BY NAME SELECT 'new' AS origin, * FROM ({with_label_sql(ENRICHED_LINES)})"""
_SLOT_COLUMNS = f"""
origin, label, (SELECT count(*) FROM codes) AS n_slots,
{format_each(FEATURE_BLOCKS, "v_{0}.slot AS {0}_slot")}"""
EXTENDED_TRAINING_SET = f"""
SELECT * EXCLUDE (label), label
FROM ({join_vocabulary_sql(_OLD_AND_NEW_ROWS, _SLOT_COLUMNS, _EXTENDED_VOCABULARY, FEATURE_BLOCKS, "v_{0}.category {0}")})"""
