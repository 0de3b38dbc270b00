"""Conversions between MLlib vectors and arrays of feature indices.

MLlib's encoder and assembler add a schema metadata entry for every feature, which does not scale
to millions of features. The cost of these expressions is independent of the vector size.
"""

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_repeat,
    coalesce,
    from_json,
    get,
    lit,
    struct,
    to_json,
    transform,
    unwrap_udt,
    when,
)
from pyspark.sql.types import StructField, StructType

_SPARSE = 0
_VECTOR_SCHEMA = StructType([StructField("vector", VectorUDT())])


def one_hot_vector(indices: Column, size: int) -> Column:
    """Build a sparse vector of length `size` with ones at `indices`, which must be ascending."""
    if size >= 2**31:
        raise ValueError(f"an MLlib vector cannot hold {size} slots")
    fields = struct(
        lit(_SPARSE).alias("type"),
        lit(size).alias("size"),
        indices.alias("indices"),
        array_repeat(lit(1.0), F.size(indices)).alias("values"),
    )
    # A struct cannot be cast to a vector, but from_json builds one without leaving the JVM.
    return from_json(to_json(struct(fields.alias("vector"))), _VECTOR_SCHEMA)["vector"]


def vector_length(name: str) -> Column:
    """Return the size of a sparse or dense vector."""
    fields = unwrap_udt(name)
    return when(fields["type"] == _SPARSE, fields["size"]).otherwise(
        F.size(fields["values"])
    )


def nonzero_indices(name: str) -> Column:
    """Return the indices of a sparse or dense vector's non-zero values, in ascending order."""
    fields = unwrap_udt(name)

    def index_if_nonzero(value: Column, position: Column) -> Column:
        return when(value != 0, coalesce(get(fields["indices"], position), position))

    return array_compact(transform(fields["values"], index_if_nonzero))
