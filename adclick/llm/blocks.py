"""Search a large table for an arbitrarily large query set, one broadcast block at a time."""

import math
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from adclick.llm.tasks import broadcast_value
from adclick.operators.ordering import with_exclusive_prefix_sum
from adclick.sources.scratch import materialize, scratch_folder


def search_in_blocks(
    queries: DataFrame,
    row_bytes: Column,
    block_bytes: int,
    prepare: Callable[[pa.Table], object],
    search: Callable[[Broadcast], DataFrame],
) -> DataFrame:
    """Run `search` on each prepared block of deduplicated queries and combine the results.

    Queries are sized by `row_bytes`, and a block exceeds `block_bytes` by at most one row. Results
    are written before the next block is broadcast, so only one block is in memory at a time.
    """
    spark = queries.sparkSession
    results_dir = scratch_folder(spark, "found")
    for block_id, block in enumerate(
        _split_into_blocks(queries, row_bytes, block_bytes)
    ):
        broadcast_block = broadcast_value(
            spark, prepare(block.select(*queries.columns).toArrow())
        )
        results = search(broadcast_block)
        results.write.parquet(f"{results_dir}/block={block_id}")
        broadcast_block.destroy()
    return (
        spark.read.schema(results.schema).parquet(results_dir).select(*results.columns)
    )


def _split_into_blocks(
    queries: DataFrame, row_bytes: Column, block_bytes: int
) -> Iterator[DataFrame]:
    sized_df = materialize(
        queries.distinct().withColumn("n_bytes", row_bytes), "queries"
    )
    n_blocks = math.ceil((sized_df.agg(F.sum("n_bytes")).first()[0] or 1) / block_bytes)
    if n_blocks == 1:
        yield sized_df
        return
    keyed_df = sized_df.withColumn("all", lit(0))
    offsets = with_exclusive_prefix_sum(
        keyed_df, "all", queries.columns, "n_bytes", "bytes_before"
    )
    blocks_df = offsets.withColumn("block", expr(f"bytes_before DIV {block_bytes}"))
    partitioned_df = materialize(blocks_df, "query-blocks", partition_by="block")
    for block_id in range(n_blocks):
        yield partitioned_df.filter(col("block") == block_id)
