"""Distributed connected components for graphs too large for a single machine.

Each edge points from a node to a smaller one, its current root. Each iteration redirects every
edge to its root's own root, then repartitions by node and contracts each task's edges into stars.
These are the large-star and small-star steps of Kiveris et al. (2014), so long chains shrink
geometrically. No step groups by root, so a giant component stays distributed across all tasks.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from adclick.llm.tasks import Batches, map_batches, rebatch_by_key
from adclick.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its component.

    `edges` must have two columns of the same type, without nulls. Every iteration is materialized,
    so losing an executor costs at most the current iteration.
    """
    stars = _contract_edges(edges.toDF("node", "root"))
    while not (unconverged := _find_unconverged_nodes(stars)).isEmpty():
        # Both join sides are materialized, which lets AQE split the skewed partition of a hot root.
        updated_edges = stars.join(unconverged.toDF("root", "lowest"), "root", "left")
        updated_edges = updated_edges.select(
            "node", coalesce("lowest", "root").alias("root")
        )
        stars = _contract_edges(
            updated_edges.repartition("node").sortWithinPartitions("node")
        )
    return stars


def to_star_edges(left: pa.Array, right: pa.Array) -> pa.RecordBatch:
    """Return one edge from each non-root node to the smallest node in its component."""
    nodes = pa.concat_arrays([left, right]).unique().sort()
    src, dst = (pc.index_in(endpoints, nodes).to_numpy() for endpoints in (left, right))
    parent = np.arange(len(nodes))
    while (is_unmerged := parent[src] != parent[dst]).any():
        src = parent[src[is_unmerged]]
        dst = parent[dst[is_unmerged]]
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
    non_roots = np.flatnonzero(parent != np.arange(len(nodes)))
    return pa.record_batch(
        {"node": nodes.take(non_roots), "root": nodes.take(parent[non_roots])}
    )


def _contract_edges(edges: DataFrame) -> DataFrame:
    def contract_batches(batches: Batches) -> Batches:
        for batch in rebatch_by_key(batches, "node"):
            yield to_star_edges(batch["node"], batch["root"])

    dtype = edges.schema["node"].dataType.simpleString()
    return materialize(
        map_batches(edges, contract_batches, f"node {dtype}, root {dtype}"), "stars"
    )


def _find_unconverged_nodes(stars: DataFrame) -> DataFrame:
    """Return nodes that have multiple roots or are both child and root, with their lowest root."""
    endpoints = stars.selectExpr("stack(2, node, root, root, NULL) AS (node, root)")
    df = endpoints.groupBy("node").agg(
        F.min("root").alias("lowest"), count("*").alias("n_ends")
    )
    unconverged = df.filter("lowest IS NOT NULL AND n_ends > 1")
    return materialize(unconverged.select("node", "lowest"), "unsettled")
