"""DuckDB reference queries for the deterministic jobs in `learning`."""

from adclick.queries.encoding_sql import TRAINING_SET, VOCABULARIES
from adclick.queries.shared_sql import format_each
from adclick.schema import FEATURE_BLOCKS

_ROOT_ROWS = f"""
SELECT 1 AS node_id, [{format_each(FEATURE_BLOCKS, "{0}_slot")}] AS slots, label
FROM ({TRAINING_SET}) WHERE label IS NOT NULL"""


def _split_gains_sql(table_name: str) -> str:
    return f"""
    SELECT node_id, slot, n_set, sum_set / n_set AS mean_set,
           (sum_all - sum_set) / (n_all - n_set) AS mean_rest,
           n_set / n_all * (1 - n_set / n_all) * pow(mean_set - mean_rest, 2) AS gain
    FROM (SELECT node_id, slot, count(*) AS n_set, fsum(label) AS sum_set
          FROM (SELECT *, unnest(slots) AS slot FROM {table_name}) GROUP BY ALL)
    JOIN (SELECT node_id, count(*) AS n_all, fsum(label) AS sum_all FROM {table_name} GROUP BY ALL)
        USING (node_id)
    WHERE slot IS NOT NULL AND n_set < n_all"""


SLOT_GAINS = f"""
WITH root AS MATERIALIZED ({_ROOT_ROWS})
SELECT slot, column_name, category, n_set, mean_set, mean_rest, gain
FROM ({_split_gains_sql("root")}) JOIN ({VOCABULARIES}) USING (slot)"""

_TREE_LEVEL_CTES = ", ".join(f"""
    splits_{depth} AS MATERIALIZED (
        SELECT node_id, min(slot) AS slot
        FROM (SELECT *, max(gain) OVER (PARTITION BY node_id) AS best
              FROM ({_split_gains_sql(f"rows_{depth}")}))
        WHERE best > 1e-12 AND best - gain <= 1e-9 * best
        GROUP BY ALL),
    rows_{depth + 1} AS MATERIALIZED (
        SELECT 2 * node_id + list_contains(slots, slot)::INT AS node_id, slots, label
        FROM rows_{depth} JOIN splits_{depth} USING (node_id))""" for depth in range(5))
REGRESSION_TREE = f"""
WITH rows_0 AS MATERIALIZED ({_ROOT_ROWS}), {_TREE_LEVEL_CTES}
SELECT nodes.*, column_name AS split_column, category AS split_category
FROM (SELECT node_id, count(*) AS n_rows, favg(label) AS mean_label
      FROM ({format_each(range(6), "FROM rows_{0}", " UNION ALL ")}) GROUP BY ALL) AS nodes
LEFT JOIN ({format_each(range(5), "FROM splits_{0}", " UNION ALL ")}) USING (node_id)
LEFT JOIN ({VOCABULARIES}) USING (slot)"""
