"""Click rates by token for queries, keywords, titles and descriptions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_intersect, explode, lit, size

from adclick.functions.fields import distinct_tokens
from adclick.functions.rates import TOTAL_COLUMNS, sum_columns, weighted_total_aggs
from adclick.operators.enrichment import Lookups
from adclick.operators.joins import (
    attach,
    count_row_occurrences,
    measure_join_sides,
    union_all,
)
from adclick.operators.rates import lookup_id_totals, with_rate
from adclick.schema import COUNT_FIELDS, LOOKUP_FIELDS
from adclick.sources.scratch import materialize


def rates_by_token(log: DataFrame, token_lookups: Lookups) -> DataFrame:
    """Compute totals and click rate per lookup and token, over log rows whose text contains it.

    The log is pre-aggregated by id, so each text is tokenized once however often it was shown.
    """
    id_totals = materialize(
        lookup_id_totals(log, list(token_lookups.tables)), "id-totals"
    )
    texts = union_all(
        lookup.select(lit(name), *LOOKUP_FIELDS[name]).toDF(
            "lookup_name", "id", "tokens"
        )
        for name, lookup in token_lookups.tables.items()
    )
    text_totals = attach(
        texts, measure_join_sides([(id_totals, ["lookup_name", "id"])]), "inner"
    )
    tokens = text_totals.withColumn("token", explode(distinct_tokens("tokens")))
    return with_rate(
        tokens.groupBy("lookup_name", "token").agg(*sum_columns(*TOTAL_COLUMNS))
    )


def rates_by_word_overlap(
    log: DataFrame, queries: DataFrame, titles: DataFrame
) -> DataFrame:
    """Compute totals and click rate by distinct query word count and overlap with the ad title."""

    def tokenize_lookup(lookup: DataFrame, prefix: str) -> tuple[DataFrame, list[str]]:
        texts = count_row_occurrences(lookup, f"{prefix}_copies")
        return texts.withColumn(
            f"{prefix}_tokens", distinct_tokens(f"{prefix}_tokens")
        ), [f"{prefix}_id"]

    sides = measure_join_sides(
        [tokenize_lookup(queries, "query"), tokenize_lookup(titles, "title")],
        unique=False,
    )
    by_overlap = attach(
        log.select(*COUNT_FIELDS, "query_id", "title_id"), sides, "inner"
    ).groupBy(
        size("query_tokens").alias("query_words"),
        size(array_intersect("title_tokens", "query_tokens")).alias("shared_words"),
    )
    return with_rate(
        by_overlap.agg(*weighted_total_aggs("query_copies * title_copies"))
    )
