"""Run NumPy and Arrow code on texts inside Spark tasks, a few megabytes at a time.

The JVM and Python each hold off-heap copies of a whole Arrow batch, so these helpers lower the
session's maximum batch size in bytes unless the user has already set it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from eventlake.llm.columns import valid_utf8_text

BLOCK_BYTES = 1 << 20
# Fixed overhead added to each text's size, which also caps the number of texts per block.
_BYTES_PER_TEXT = 256
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 << 20

Built = TypeVar("Built")


def iter_text_blocks(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[slice]:
    """Yield slices that split ``texts`` into blocks of at most ``block_bytes`` plus one text.

    Unused memory is released to the OS after the last block. Workers are reused across tasks, and
    the allocators would otherwise retain the peak memory used by any task.
    """
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + _BYTES_PER_TEXT
    block_ids = (np.cumsum(sizes) - sizes) // block_bytes
    block_starts = np.flatnonzero(np.diff(block_ids, prepend=-1)).tolist()
    yield from (slice(*bounds) for bounds in pairwise([*block_starts, len(texts)]))
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_texts(kernel: Callable[[pa.Array], pa.Array], return_type: str) -> Column:
    """Apply ``kernel`` to blocks of ``text`` as an Arrow UDF. It must return one value per text."""

    def run(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [kernel(texts[block]) for block in iter_text_blocks(texts)]
        )

    _limit_batch_size(SparkSession.active())
    # Mark the UDF nondeterministic so Spark does not duplicate it in every filter on its result.
    return F.arrow_udf(run, return_type).asNondeterministic()(valid_utf8_text())


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., Built], *args
) -> Callable[[], Built]:
    """Return a getter for tasks that builds and caches ``factory(*args)`` once per Python worker.

    The arguments are broadcast, so they must be plain data and the caller must bound their size.
    """
    _limit_batch_size(spark)
    broadcast_cache = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> Built:
        cache = broadcast_cache.value
        if "built" not in cache:
            cache["built"] = factory(*cache["arguments"])
        return cache["built"]

    return get_or_create


def _limit_batch_size(spark: SparkSession) -> None:
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
