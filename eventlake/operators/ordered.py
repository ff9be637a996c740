"""Window functions for groups too large for one task.

``Window.partitionBy(key)`` sends all rows of a key to one task. This module range-partitions rows
by ``(key, order)`` into evenly sized slices, so a hot key spans many tasks. Windows run within each
slice, and one aggregate row per key and slice propagates values across slice boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from eventlake.session import materialize


@dataclass(frozen=True)
class SlicedOrder:
    """A window partitioned by a non-null ``key`` and sorted ascending by the ``order`` columns."""

    key: str
    order: Sequence[str]

    @property
    def within_slice(self) -> WindowSpec:
        return Window.partitionBy(self.key, "slice").orderBy(*self.order)

    def cut(self, df: DataFrame) -> DataFrame:
        """Add ``slice``, a partition ID increasing in sort order. The other methods require it.

        Range boundaries are sampled, so the result is materialized: every reader, and every retry
        after an executor loss, must see the same boundaries.
        """
        # The partition ID is a tiebreaker that lets identical rows span several slices.
        partitioned = df.repartitionByRange(
            self.key, *self.order, F.spark_partition_id()
        )
        return materialize(
            partitioned.withColumn("slice", F.spark_partition_id()), "slices"
        )

    def with_previous(self, sliced: DataFrame) -> DataFrame:
        """Add ``previous``: the order columns of the preceding row with the same key, or null."""
        sort_key = F.struct(*self.order)
        carryover = self._carry(
            sliced, F.max(sort_key), F.lag("summary").over(self._over_slices)
        )
        df = sliced.withColumn("previous", F.lag(sort_key).over(self.within_slice))
        df = df.join(carryover, [self.key, "slice"], "left")
        return df.withColumn("previous", F.coalesce("previous", "carried")).drop(
            "carried"
        )

    def with_position(self, sliced: DataFrame) -> DataFrame:
        """Add ``position``, the 1-based row number within each key."""
        df = sliced.withColumn("position", F.row_number().over(self.within_slice))
        return self.continue_count(df, "position", sliced, F.count("*"))

    def continue_count(
        self, df: DataFrame, counter_column: str, sliced: DataFrame, slice_total: Column
    ) -> DataFrame:
        """Convert a per-slice ``counter_column`` into a running count across each key's slices.

        ``slice_total`` is an aggregate over ``sliced`` that gives each slice's final count.
        """
        preceding_slices = self._over_slices.rowsBetween(Window.unboundedPreceding, -1)
        offsets = self._carry(
            sliced, slice_total, F.sum("summary").over(preceding_slices)
        )
        running_count = F.col(counter_column) + F.coalesce("carried", F.lit(0))
        df = df.join(offsets, [self.key, "slice"], "left")
        return df.withColumn(counter_column, running_count).drop("carried")

    @property
    def _over_slices(self) -> WindowSpec:
        return Window.partitionBy(self.key).orderBy("slice")

    def _carry(
        self, sliced: DataFrame, agg_expr: Column, window_expr: Column
    ) -> DataFrame:
        summaries = sliced.groupBy(self.key, "slice").agg(agg_expr.alias("summary"))
        carryover = summaries.select(self.key, "slice", window_expr.alias("carried"))
        # At most one row per slice is broadcast: only its first key can start in an earlier slice.
        return F.broadcast(carryover.filter(F.col("carried").isNotNull()))
