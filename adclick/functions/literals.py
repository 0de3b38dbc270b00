"""Helpers for converting small Python collections to Spark literals."""

import json
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def collection_literal(value: Sequence | Mapping, data_type: str) -> Column:
    """Convert a list or dict to a single literal. `F.lit` would make a JVM call per element."""
    return from_json(lit(json.dumps(value)), data_type)


def sql_number_array(values: Sequence, data_type: str) -> str:
    """Return SQL for a numeric array whose values parse as one token, regardless of length."""
    return f"from_json('{json.dumps(values)}', 'ARRAY<{data_type}>')"


def sql_string_literal(value: str) -> str:
    """Return SQL for a string literal, hex-encoded so it needs no escaping in any parser mode."""
    return f"CAST(X'{value.encode().hex()}' AS STRING)"


def sql_name(column: str) -> str:
    """Quote a column name with backticks so that it can contain dots and spaces."""
    return f"`{column.replace('`', '``')}`"


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], ddl: str
) -> DataFrame:
    """Create a small DataFrame inlined in the query plan, so reading it starts no Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
