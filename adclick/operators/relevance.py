"""Relevance features: TF-IDF cosine similarity between the search query and an ad's texts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    lit,
    map_from_entries,
    row_number,
    sort_array,
    sqrt,
    struct,
    when,
)

from adclick.operators.enrichment import Lookups, enrich
from adclick.operators.joins import (
    attach,
    bucket_count,
    count_row_occurrences,
    store_side,
    union_all,
)
from adclick.schema import LOOKUP_FIELDS, TOKEN_LOOKUPS
from adclick.sources.folders import estimate_file_bytes
from adclick.sources.scratch import materialize, materialize_buckets

_AD_TEXTS = ("keyword", "title", "description")
_TEXT_KEY = ("lookup", "id", "variant", "copies")
# Exploding to one row per token needs roughly this multiple of the bucket count for the file size.
_TOKEN_EXPANSION_FACTOR = 4


def with_text_similarities(log: DataFrame, lookups: Lookups) -> DataFrame:
    """Return the rows from `enrich`, with `<text>_similarity` instead of the lookup columns.

    The similarity is 0 if the texts share no tokens or either vector has zero norm.
    """

    def build_cosine_expr(text_name: str) -> str:
        query_column = "query_tokens"
        ad_column = f"{text_name}_tokens"
        weight_product = f"entry.value * coalesce({ad_column}.weights[entry.key], 0)"
        dot_product = f"aggregate(map_entries({query_column}.weights), 0D, (total, entry) -> total + {weight_product})"
        norm_product = f"{query_column}.length * {ad_column}.length"
        return f"if({norm_product} > 0, {dot_product} / ({norm_product}), 0D) AS {text_name}_similarity"

    key_only_tables = {
        name: table.select(table.columns[0]) for name, table in lookups.tables.items()
    }
    enriched_df = enrich(
        log, Lookups({**key_only_tables, **compute_tfidf_weights(lookups)})
    )
    return enriched_df.selectExpr(*log.columns, *map(build_cosine_expr, _AD_TEXTS))


def compute_tfidf_weights(lookups: Lookups) -> dict[str, DataFrame]:
    """Replace each text in the token lookups with its TF-IDF `weights` and L2 norm (`length`).

    A token's weight is its term frequency times ln((N + 1) / (d + 1)), where N is the row count of
    all four lookups and d is the number of rows containing the token. Weights are computed once
    per lookup row, never per log row. They are not normalized, which keeps their cardinality low
    so they compress well.
    """
    texts_df = union_all(
        lookups.tables[name].select(lit(name), "*").toDF("lookup", "id", "text")
        for name in TOKEN_LOOKUPS
    )
    n_buckets = bucket_count(
        _TOKEN_EXPANSION_FACTOR * _estimate_token_lookup_bytes(lookups),
        texts_df.sparkSession,
    )

    def bucket_if_needed(df: DataFrame, *keys: str) -> DataFrame:
        return materialize_buckets(df, keys, n_buckets) if n_buckets else df

    tokens_expr = r"array_remove(split(text, r'\|'), '')"
    docs_by_token = texts_df.selectExpr(
        f"explode(array_distinct({tokens_expr})) AS token"
    ).groupBy("token")
    idf = F.log((texts_df.count() + 1) / (count("*") + 1)).alias("rarity")
    idf_side = store_side(docs_by_token.agg(idf), ["token"], "rarities")

    # Nearly every id has a single text, so the variant number takes almost no storage.
    variant = row_number().over(Window.partitionBy("lookup", "id").orderBy("text"))
    distinct_texts_df = count_row_occurrences(
        bucket_if_needed(texts_df, "id"), "copies"
    ).withColumn("variant", variant)
    tokens_df = distinct_texts_df.selectExpr(
        *_TEXT_KEY, f"explode_outer({tokens_expr}) AS token"
    )
    token_idf_df = bucket_if_needed(
        attach(tokens_df, [idf_side], n_buckets=n_buckets), "id", "variant"
    )

    weight = col("times") * col("rarity")
    entries = sort_array(collect_list(when(weight > 0, struct("token", weight))))
    norm = sqrt(F.sum(weight * weight)).alias("length")
    vector = struct(map_from_entries(entries).alias("weights"), norm).alias("vector")
    vectors_df = (
        count_row_occurrences(token_idf_df, "times").groupBy(*_TEXT_KEY).agg(vector)
    )
    expanded_df = vectors_df.selectExpr(
        "lookup", "id", "vector", "explode(sequence(1, copies))"
    )
    materialized_df = materialize(
        expanded_df, "token-weights", partition_by="lookup", compact=True
    )
    return {
        name: materialized_df.filter(f"lookup = '{name}'")
        .select("id", "vector")
        .toDF(*LOOKUP_FIELDS[name])
        for name in TOKEN_LOOKUPS
    }


def _estimate_token_lookup_bytes(lookups: Lookups) -> int:
    return sum(estimate_file_bytes(lookups.tables[name]) for name in TOKEN_LOOKUPS)
