"""Helpers for running NumPy code on size-limited batches inside Spark tasks."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from adclick.llm.arrays import bounded_slices
from adclick.llm.documents import sanitize_text
from adclick.shipping import Batches, ship_library

_TEXT_BYTES_PER_BATCH = 2 * 2**20
_GROUPED_ROWS_AT_ONCE = 100_000


def broadcast_value(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size. Python workers reuse it and its caches across tasks."""
    ship_library(spark)
    return spark.sparkContext.broadcast(value)


def map_batches(
    table: DataFrame, function: Callable[[Batches], Batches], ddl: str
) -> DataFrame:
    """Ship this package to the executors and apply `function` with `mapInArrow`."""
    ship_library(table.sparkSession)
    return table.mapInArrow(function, ddl)


def apply_text_udf(
    spark: SparkSession,
    function: Callable[[list[str]], Sequence],
    ddl: str,
    max_bytes: int = _TEXT_BYTES_PER_BATCH,
) -> Column:
    """Apply a picklable function to the `text` column, in chunks of about `max_bytes`."""
    func_bc = broadcast_value(spark, function)
    dtype = to_arrow_type(DataType.fromDDL(ddl))

    @arrow_udf(ddl)
    def from_text(texts: pa.Array) -> pa.Array:
        outputs = (
            func_bc.value(texts[part].to_pylist())
            for part in text_slices(texts, max_bytes)
        )
        return pa.concat_arrays(
            [pa.array([], dtype), *(pa.array(out, dtype) for out in outputs)]
        )

    return from_text(sanitize_text())


def text_slices(
    texts: pa.Array, max_bytes: int = _TEXT_BYTES_PER_BATCH
) -> Iterator[slice]:
    """Return slices of `texts` small enough to process in memory, without splitting any text."""
    return bounded_slices(pc.binary_length(texts).to_numpy(), max_bytes)


def rebatch_by_key(batches: Batches, key: str) -> Iterator[pa.RecordBatch]:
    """Rebatch so that consecutive rows with the same non-null key stay in the same batch."""
    buffer, n_buffered = [], 0
    for batch in batches:
        if n_buffered >= _GROUPED_ROWS_AT_ONCE:
            split_idx = pc.index(
                pc.not_equal(batch[key], buffer[-1][key][-1]), True
            ).as_py()
            if split_idx >= 0:
                yield pa.concat_batches([*buffer, batch[:split_idx]])
                buffer = []
                n_buffered = 0
                batch = batch[split_idx:]
        if len(batch):
            buffer.append(batch)
            n_buffered += len(batch)
    if buffer:
        yield pa.concat_batches(buffer)
