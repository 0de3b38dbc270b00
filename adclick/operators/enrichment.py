"""Adding token texts and user profiles to log rows."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from adclick.operators.buckets import BucketedSide
from adclick.operators.joins import (
    JoinSide,
    attach,
    measure_join_sides,
    measure_sizes_by_group,
    narrowed,
    store_side,
    union_all,
)
from adclick.operators.pairs import TOP_PAIRS, get_top_pairs, filter_by_pairs
from adclick.operators.parsing import cast_lookup
from adclick.schema import LOOKUP_KEYS, PAIR_KEY, TOKEN_FIELDS
from adclick.session import get_broadcast_threshold, run_concurrently
from adclick.sources.folders import estimate_file_bytes
from adclick.sources.scratch import materialize

# When a lookup's files exceed this multiple of the broadcast threshold, even its id column
# alone is too large to broadcast.
_LARGE_LOOKUP_FACTOR = 32


@dataclass(frozen=True)
class Lookups:
    """Typed lookup tables by name. Sizes are measured once and reused across logs and batches."""

    tables: Mapping[str, DataFrame]
    stored_sides: Sequence[JoinSide] = ()

    @classmethod
    def from_raw(cls, raw: Mapping[str, DataFrame]) -> "Lookups":
        """Cast raw lookups to their column types and put them in canonical order."""
        names = sorted(raw, key=list(LOOKUP_KEYS).index)
        return cls({name: cast_lookup(raw[name]) for name in names})

    def without_tokens(self) -> "Lookups":
        """Drop the token text columns, preserving join cardinality.

        Token text makes up most of an enriched row, and no model reads it.
        """
        return Lookups(
            {name: table.drop(*TOKEN_FIELDS) for name, table in self.tables.items()}
        )

    def stored(self, spark: SparkSession) -> "Lookups":
        """Materialize the lookups to Parquet concurrently, measuring their sizes on write."""
        write_tasks = (
            partial(store_side, table, [LOOKUP_KEYS[name]], name, unique=False)
            for name, table in self.tables.items()
        )
        sides = dict(
            zip(self.tables, run_concurrently(spark, *write_tasks), strict=True)
        )
        return Lookups(
            {name: side.table for name, side in sides.items()}, list(sides.values())
        )

    def measured(self) -> "Lookups":
        """Measure lookup sizes eagerly instead of on first use, and return self."""
        _ = self.sides
        return self

    @cached_property
    def sides(self) -> list[JoinSide]:
        """The lookups as join sides. Very large ones use their file size to avoid a scan."""
        if self.stored_sides:
            return list(self.stored_sides)
        sides, to_measure = {}, {}
        for name, table in self.tables.items():
            keys = (LOOKUP_KEYS[name],)
            n_bytes = estimate_file_bytes(table)
            if n_bytes > max(
                _LARGE_LOOKUP_FACTOR * get_broadcast_threshold(table.sparkSession), 0
            ):
                sides[name] = JoinSide(table, keys, n_bytes, unique=False)
            else:
                to_measure[name] = (table, keys)
        sides.update(
            zip(
                to_measure,
                measure_join_sides(list(to_measure.values()), unique=False),
                strict=True,
            )
        )
        return [sides[name] for name in self.tables]


class BatchEnricher:
    """Enriches successive batches at a cost that scales with batch size, not lookup size.

    Create it once, before the stream starts. Large lookups are filtered to the ids in
    `ids_within` if it has their join key, and any that remain large are bucketed by key.
    """

    def __init__(self, lookups: Lookups, ids_within: DataFrame | None = None):
        self.sides = (
            lookups.sides if ids_within is None else narrowed(lookups.sides, ids_within)
        )
        self.bucketed = {
            index: BucketedSide.store(side)
            for index, side in enumerate(self.sides)
            if side.n_bytes > get_broadcast_threshold(side.table.sparkSession)
        }

    def enrich(self, batch: DataFrame) -> DataFrame:
        """Enrich one batch, returning the same rows as the module-level `enrich`."""
        if not self.bucketed:
            return attach(batch, self.sides, "inner")
        df = materialize(batch, "batch")
        # Pruning a lookup takes several jobs with few tasks each, so prune them concurrently.
        prune_tasks = (partial(side.for_rows, df) for side in self.bucketed.values())
        pruned = dict(
            zip(
                self.bucketed,
                run_concurrently(df.sparkSession, *prune_tasks),
                strict=True,
            )
        )
        return attach(
            df,
            [pruned.get(*indexed_side) for indexed_side in enumerate(self.sides)],
            "inner",
        )


def enrich(
    log: DataFrame, lookups: Lookups, ids_within: DataFrame | None = None
) -> DataFrame:
    """Inner join the log to every lookup, returning one row per combination of matches.

    An id missing from a lookup drops the log row, and a duplicated id fans it out.
    `ids_within` is a materialized table known to contain all of the log's values for some id
    columns. It avoids shuffling a large lookup when only a few of its ids are needed.
    """
    sides = lookups.sides if ids_within is None else narrowed(lookups.sides, ids_within)
    threshold = get_broadcast_threshold(log.sparkSession)
    key_only_sides = [
        side for side in sides if not side.values and side.n_bytes > threshold >= 0
    ]
    exception_sides = [
        side
        for side in _find_missing_and_duplicate_ids(log, key_only_sides)
        if side.n_bytes <= threshold
    ]
    for side in exception_sides:
        log = attach(log, [side]).filter("_is_missing IS NOT TRUE").drop("_is_missing")
    joined_keys = {side.keys for side in exception_sides}
    return attach(
        log, [side for side in sides if side.keys not in joined_keys], "inner"
    )


def enrich_top_pairs(
    log: DataFrame, lookups: Lookups, n_pairs: int = TOP_PAIRS
) -> DataFrame:
    """Enrich the rows of the most frequent pairs. Pairs are counted before any lookup join."""
    return enrich_filtered_log(
        filter_by_pairs(log, get_top_pairs(log, n_pairs)), lookups
    )


def enrich_filtered_log(filtered_log: DataFrame, lookups: Lookups) -> DataFrame:
    """Enrich a log filtered to a subset of pairs, scanning the source log only once.

    Large lookups need multiple passes, so in that case the rows are materialized first. A small
    set of pairs references few queries and texts, so those lookups usually shrink enough to
    broadcast.
    """
    if all(
        side.n_bytes <= get_broadcast_threshold(filtered_log.sparkSession)
        for side in lookups.sides
    ):
        return enrich(filtered_log, lookups)
    materialized = materialize(filtered_log, "kept-rows")
    # Rows of the same pair share ids and text, so sorting improves downstream compression.
    return enrich(materialized, lookups, ids_within=materialized).sortWithinPartitions(
        *PAIR_KEY
    )


def _find_missing_and_duplicate_ids(
    log: DataFrame, sides: Sequence[JoinSide]
) -> list[JoinSide]:
    """Find the log ids that are missing from or duplicated in each key-only lookup.

    A duplicated id is returned once per occurrence in the lookup. Only these ids change the log
    when joined. They are usually few enough to broadcast, and finding them shuffles distinct ids
    instead of full rows.
    """
    if not sides:
        return []
    tables = {side.keys[0]: side.table for side in sides}
    log_ids = log.unpivot([], list(tables), "key_name", "id").withColumn(
        "is_used", lit(True)
    )
    lookup_ids = (
        table.selectExpr(f"'{key}' AS key_name", f"{key} AS id", "false AS is_used")
        for key, table in tables.items()
    )
    exception_ids = (
        union_all([log_ids, *lookup_ids])
        .groupBy("key_name", "id")
        .agg(expr("max(is_used) AS is_used"), expr("count_if(NOT is_used) AS copies"))
        .filter("is_used AND copies != 1")
        .selectExpr("*", "explode(sequence(1, greatest(copies, 1)))")
        .selectExpr("key_name", "id", "copies = 0 AS _is_missing")
    )
    materialized = materialize(exception_ids, "lookup-exceptions")
    n_bytes = measure_sizes_by_group(materialized, "key_name")

    def build_side(key: str) -> JoinSide:
        key_exceptions = materialized.filter(f"key_name = '{key}'").selectExpr(
            f"id AS {key}", "_is_missing"
        )
        return JoinSide(key_exceptions, (key,), n_bytes[key], unique=False)

    return [build_side(key) for key in tables]
