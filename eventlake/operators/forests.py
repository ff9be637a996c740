"""Resolve each node's root from parent links, for trees of any depth.

Each task first runs local path compression with NumPy. Distributed pointer doubling then runs only
on the boundary nodes (those reached by a path from another block), and a final join propagates
their roots to all other rows. When related nodes share a block, this takes a few passes over the
data, regardless of depth.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.operators.blocks import BLOCK_ROWS, repartition_into_blocks, map_blocks
from eventlake.operators.joins import join_lookup
from eventlake.session import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Larger than any real depth. Caps the depth of cyclic paths to prevent overflow.
_CYCLE_DEPTH = 1 << 41


def resolve_roots(edges: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Return ``node``, ``root`` and ``depth``, given one ``parent`` per distinct ``node``.

    Traversal ends at a node whose parent is null, or at a parent that is not itself a node. If it
    reaches a cycle, root and depth are null. The result does not depend on how ``edges`` is
    partitioned or ordered, but co-locating children with their parents is fastest.
    """
    is_root = F.col("parent").isNull()
    paths = edges.select(
        "node",
        F.coalesce("parent", "node").alias("ancestor"),
        (~is_root).cast("bigint").alias("depth"),
        is_root.alias("settled"),
    )
    paths = _compress_paths(paths, block_rows)

    if not _filter_unresolved(paths).isEmpty():
        ancestors = (
            _filter_unresolved(paths).select(F.col("ancestor").alias("node")).distinct()
        )
        boundary = materialize(paths.join(ancestors, "node", "left_semi"), "junctions")
        # Each iteration resolves at least the unresolved path closest to a root, so once an
        # iteration makes no progress, all remaining paths lead into cycles.
        total = boundary.count()
        prev_pending = None
        pending = _filter_unresolved(boundary).count()
        while pending not in (0, prev_pending):
            doubled = repartition_into_blocks(
                _extend_paths(boundary, boundary), total, block_rows
            )
            boundary = _compress_paths(doubled, block_rows)
            prev_pending = pending
            pending = _filter_unresolved(boundary).count()
        paths = _extend_paths(paths, boundary)

    has_root = F.col("settled") & F.col("ancestor").isNotNull()
    return paths.select(
        "node",
        F.when(has_root, F.col("ancestor")).alias("root"),
        F.when(has_root, F.col("depth")).alias("depth"),
    )


def _filter_unresolved(paths: DataFrame) -> DataFrame:
    return paths.filter(~F.col("settled"))


def _extend_paths(paths: DataFrame, boundary: DataFrame) -> DataFrame:
    """Extend each unresolved path with the path of its current ancestor."""
    ancestor_paths = boundary.toDF("ancestor", "further", "steps", "ends")
    extended = join_lookup(
        _filter_unresolved(paths), ancestor_paths, ["ancestor"], "left"
    )
    is_root = F.col("ends").isNull()
    return paths.filter("settled").unionByName(
        extended.select(
            "node",
            F.when(is_root, F.col("ancestor"))
            .otherwise(F.col("further"))
            .alias("ancestor"),
            F.least(F.col("depth") + F.zeroifnull("steps"), F.lit(_CYCLE_DEPTH)).alias(
                "depth"
            ),
            (is_root | F.col("ends")).alias("settled"),
        )
    )


def _compress_paths(paths: DataFrame, block_rows: int) -> DataFrame:
    schema = paths.schema.simpleString()
    return materialize(
        map_blocks(paths, _compress_block_paths, schema, block_rows), "paths"
    )


def _compress_block_paths(block: pa.RecordBatch) -> pa.RecordBatch:
    """Compress each path until it is resolved or its ancestor is outside the block."""
    node, ancestor, depth, is_resolved = block.columns
    depth = depth.to_numpy()
    is_resolved = is_resolved.to_numpy(zero_copy_only=False)
    ancestor_idx = pc.index_in(ancestor, node).fill_null(-1).to_numpy()
    is_terminal = is_resolved | (ancestor_idx < 0)

    end_idx = np.where(is_terminal, np.arange(len(node)), ancestor_idx)
    distance = np.where(is_terminal, 0, depth)
    for _ in range(len(node).bit_length()):
        if is_terminal[end_idx].all():
            break
        distance = distance + distance[end_idx]
        end_idx = end_idx[end_idx]

    reaches_cycle = ~is_terminal[end_idx]
    columns = [
        node,
        ancestor.take(pa.array(end_idx, mask=reaches_cycle)),
        np.where(reaches_cycle, 0, np.minimum(distance + depth[end_idx], _CYCLE_DEPTH)),
        reaches_cycle | is_resolved[end_idx],
    ]
    return pa.record_batch(columns, names=block.schema.names)
