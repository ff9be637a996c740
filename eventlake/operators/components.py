"""Compute connected components by iterative graph contraction.

In each iteration, tasks contract the components of their local edges with NumPy, then every node
merges into its lowest-ranked neighbour (Łącki et al., "Connected Components at Scale via Local
Contractions", 2018). Ranks are hashed ids, so the graph shrinks by a constant factor per iteration
regardless of node numbering. Merging uses an aggregation and two joins, so the neighbours of a
high-degree node are never collected in a single task.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.operators.blocks import BLOCK_ROWS, repartition_into_blocks, map_blocks
from eventlake.operators.joins import join_lookup
from eventlake.session import materialize

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# 2**64 divided by the golden ratio. It is odd, so multiplying by it permutes the 64-bit integers.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def connected_components(edges: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Map each ``node`` to its ``component``, given edges as two columns of 64-bit ids.

    A component is identified by a representative node, which may be absent from the ``node`` column.
    """
    mappings = []
    while True:
        schema = "node bigint, centre bigint, rank bigint"
        star_edges = materialize(
            map_blocks(edges, _contract_block, schema, block_rows), "stars"
        )
        edge_count = star_edges.count()
        if edge_count == 0:
            break
        mapping = star_edges.groupBy("node").agg(
            F.min_by("centre", "rank").alias("component")
        )
        mappings.append(materialize(mapping, "merges"))
        contracted = _relabel_nodes(
            _relabel_nodes(star_edges, "node", mappings[-1]), "centre", mappings[-1]
        )
        edges = contracted.filter(F.col("node") != F.col("centre")).select(
            "node", "centre"
        )
        edges = repartition_into_blocks(edges.distinct(), edge_count, block_rows)

    components = (
        mappings.pop()
        if mappings
        else star_edges.drop("rank").toDF("node", "component")
    )
    for mapping in reversed(mappings):
        resolved = _relabel_nodes(mapping, "component", components)
        components = materialize(
            resolved.unionByName(components).distinct(), "components"
        )
    return components


def _relabel_nodes(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace node ids in ``column`` with their component ids, leaving unmatched nodes unchanged."""
    joined = join_lookup(df, components.toDF(column, "renamed"), [column], "left")
    return joined.withColumn(column, F.coalesce("renamed", column)).select(*df.columns)


def _contract_block(block: pa.RecordBatch) -> pa.RecordBatch:
    """Replace the block's edges with one from each node to its component's lowest-ranked node."""
    endpoints = np.concatenate([column.to_numpy() for column in block.columns])
    hashes = (endpoints.view(np.uint64) * _HASH_MULTIPLIER).view(np.int64)
    ranks, first_indices, node_indices = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    nodes = endpoints[first_indices]

    left, right = np.split(node_indices, 2)
    parent = np.arange(len(nodes))
    while (is_unmerged := left != right).any():
        left = left[is_unmerged]
        right = right[is_unmerged]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while (parent != (grandparent := parent[parent])).any():
            parent = grandparent
        left, right = parent[left], parent[right]

    is_non_root = parent != np.arange(len(nodes))
    columns = [
        nodes[is_non_root],
        nodes[parent[is_non_root]],
        ranks[parent[is_non_root]],
    ]
    return pa.record_batch(columns, names=["node", "centre", "rank"])
