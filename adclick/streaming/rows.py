"""Streams that enrich or score rows and append them to a Parquet table exactly once."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from adclick.models.click_model import ClickModel
from adclick.operators.enrichment import BatchEnricher
from adclick.operators.joins import JoinSide
from adclick.operators.pairs import filter_by_pairs
from adclick.operators.parsing import cast_unlabelled_log
from adclick.schema import (
    LINE_KEY,
    LOG_FIELDS,
    LOOKUP_VALUE_FIELDS,
    UNLABELLED_FIELDS,
    typed_schema,
)
from adclick.sources.scratch import scratch_scope
from adclick.sources.versioned import append_batch_idempotently
from adclick.streaming.running import start

PREPARED_LINES_SCHEMA = typed_schema((*LINE_KEY, *LOG_FIELDS, *LOOKUP_VALUE_FIELDS))
SCORED_ROWS_SCHEMA = typed_schema((*UNLABELLED_FIELDS, "gender")).add(
    "prediction", "double"
)


def start_preparing(
    lines: DataFrame,
    pairs: JoinSide,
    enricher: BatchEnricher,
    folder: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that filters ingested lines to fixed ad-query pairs and enriches them."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            enriched_df = enricher.enrich(filter_by_pairs(batch_df, pairs))
            append_batch_idempotently(
                enriched_df.select(*PREPARED_LINES_SCHEMA.names), folder, batch_id
            )

    return start(lines, write_batch, folder, every)


def start_scoring(
    raw_df: DataFrame,
    model_folder: str,
    enricher: BatchEnricher,
    folder: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that casts and enriches unlabelled rows and scores them with a saved model."""
    model = ClickModel.load(raw_df.sparkSession, model_folder)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        typed_df = cast_unlabelled_log(batch_df)
        with scratch_scope(batch_df.sparkSession):
            scored_df = model.score(enricher.enrich(typed_df))
            append_batch_idempotently(
                scored_df.select(*SCORED_ROWS_SCHEMA.names), folder, batch_id
            )

    return start(raw_df, write_batch, folder, every)
