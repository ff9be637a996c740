"""Process partitions in bounded blocks that are large enough for efficient NumPy operations."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

BLOCK_ROWS = 1_000_000


def map_blocks(
    df: DataFrame,
    transform: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    block_rows: int,
) -> DataFrame:
    """Apply ``transform`` to non-empty blocks of fewer than ``2 * block_rows`` rows."""

    def transform_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, row_count = [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, block_rows):
                buffer.append(batch.slice(start, block_rows))
                row_count += buffer[-1].num_rows
                if row_count >= block_rows:
                    yield transform(pa.concat_batches(buffer))
                    buffer, row_count = [], 0
        if buffer:
            yield transform(pa.concat_batches(buffer))

    return df.mapInArrow(transform_partition, schema)


def repartition_into_blocks(df: DataFrame, max_rows: int, block_rows: int) -> DataFrame:
    """Hash-partition up to ``max_rows`` distinct rows into about one block per partition.

    With fewer blocks, more of a graph's edges fall within the same block.
    """
    max_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(
        min(math.ceil(max_rows / block_rows), max_partitions), *df.columns
    )
