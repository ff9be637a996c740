"""Table layouts: partitioning, sort order and encoding."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.functions import times

MONTH_KEYS = ("partition_name", "index_name", "month_key", "created_at_month")


@dataclass(frozen=True)
class Layout:
    """A physical table layout. It affects the data a query scans, never the query's results.

    ``partition_by`` and ``sort_by`` refer to table columns or to keys derived by ``key``.
    ``months`` is the inclusive range (``YYYY-MM``) that imports accept; empty means all months.
    """

    name: str
    partition_by: str | None = None
    sort_by: Sequence[str] = ()
    codec: str = "snappy"
    parquet_options: dict[str, str] = field(default_factory=dict)
    chunk_seconds: int = 7 * times.DAY_SECONDS
    months: Sequence[str] = ()

    def __post_init__(self) -> None:
        if self.chunk_seconds <= 0:
            raise ValueError("chunk_seconds must be positive")
        # Normalize lists to tuples so that a layout compares equal after a JSON round trip.
        for name in ("sort_by", "months"):
            object.__setattr__(self, name, tuple(getattr(self, name)))

    @property
    def partition_columns(self) -> list[str]:
        return [self.partition_by] if self.partition_by else []

    def key(self, name: str) -> Column:
        """Return the column expression for a partition or sort key."""
        if name == "repo_initial":
            return F.substring("repo_name", 1, 1)
        time_key = self._time_key(name, F.col("created_at"))
        return F.col(name) if time_key is None else time_key

    def with_partition(self, df: DataFrame) -> DataFrame:
        """Add the partition column."""
        return df.withColumns({name: self.key(name) for name in self.partition_columns})

    def time_range(self, start: Column, end: Column) -> Column:
        """Build a ``start <= created_at < end`` predicate that enables partition pruning."""
        in_range = (F.col("created_at") >= start) & (F.col("created_at") < end)
        first_partition = self._time_key(self.partition_by, start)
        if first_partition is None:
            return in_range
        last_partition = self._time_key(
            self.partition_by, F.timestamp_micros(F.unix_micros(end) - 1)
        )
        return in_range & F.col(self.partition_by).between(
            first_partition, last_partition
        )

    def distribute(self, df: DataFrame, num_partitions: int | None = None) -> DataFrame:
        """Repartition rows for writing, avoiding small files and skew from hot keys.

        Without ``num_partitions``, adaptive query execution sizes partitions from the shuffle size.
        """
        count_args = [num_partitions] if num_partitions else []
        if self.sort_by or (num_partitions and self.partition_by):
            # The partition ID acts as a salt, letting identical rows span several tasks.
            return df.repartitionByRange(
                *count_args, *self._order(), F.spark_partition_id()
            )
        if self.partition_by:
            return df.hint("rebalance", self.partition_by)
        return df.repartition(num_partitions) if num_partitions else df

    def sort(self, df: DataFrame) -> DataFrame:
        """Sort rows within each partition into the layout's storage order."""
        return df.sortWithinPartitions(*self._order()) if self.sort_by else df

    def _order(self) -> list[Column]:
        return [*map(F.col, self.partition_columns), *map(self.key, self.sort_by)]

    def _time_key(self, name: str | None, timestamp: Column) -> Column | None:
        """Derive a key that is monotonic in event time, or return None if it is not time-based."""
        match name:
            case "partition_name":
                return times.partition_name(times.utc_day(timestamp))
            case "index_name":
                return times.index_name(times.utc_day(timestamp))
            case "month_key":
                return times.month_key(times.utc_day(timestamp))
            case "created_at_month":
                return F.last_day(times.utc_day(timestamp))
            case "chunk":
                return times.time_bucket(timestamp, self.chunk_seconds)
        return None


_CLUSTER_KEYS = ["repo_name", "actor_login", "before"]

# Hashes are nearly unique, so dictionary encoding only adds overhead.
_HASH_NO_DICTIONARY_OPTIONS = {
    f"parquet.enable.dictionary#{name}": "false" for name in ("head", "before")
}

PLAIN = Layout("plain")
MONTHLY = Layout("monthly", "partition_name")
COLUMNAR = Layout("columnar", codec="zstd", parquet_options=_HASH_NO_DICTIONARY_OPTIONS)
# The partition is derived from the source file name, so time filters cannot prune partitions.
FILE_MONTH = Layout(
    "file_month",
    "file_partition",
    codec="zstd",
    parquet_options=_HASH_NO_DICTIONARY_OPTIONS,
)
CLUSTERED = Layout(
    "clustered", "month_key", _CLUSTER_KEYS, "zstd", _HASH_NO_DICTIONARY_OPTIONS
)
MONTH_END = Layout(
    "month_end", "created_at_month", _CLUSTER_KEYS, "zstd", _HASH_NO_DICTIONARY_OPTIONS
)
TIME_CHUNKS = Layout("time_chunks", "chunk")
# Sorting by one column tightens row group min/max statistics for that column only. Clustering by
# month, then repository initial, then actor tightens all three. Bloom filters skip most row groups
# whose min/max range covers a name they do not contain.
RANGE_SKIPPING = Layout(
    "range_skipping",
    sort_by=["month_key", "repo_initial", "actor_login", "repo_name", "created_at"],
    parquet_options={
        **_HASH_NO_DICTIONARY_OPTIONS,
        "parquet.block.size": str(32 << 20),
        "parquet.bloom.filter.enabled#repo_name": "true",
        "parquet.bloom.filter.enabled#actor_login": "true",
        "parquet.bloom.filter.adaptive.enabled": "true",
    },
)

LAYOUTS = {
    layout.name: layout
    for layout in (
        PLAIN,
        MONTHLY,
        COLUMNAR,
        FILE_MONTH,
        CLUSTERED,
        MONTH_END,
        TIME_CHUNKS,
        RANGE_SKIPPING,
    )
}


def find_layout(layout: Layout | str, **overrides) -> Layout:
    """Look up a layout by name, optionally overriding ``codec``, ``chunk_seconds`` or ``months``."""
    if isinstance(layout, str):
        if layout not in LAYOUTS:
            raise ValueError(
                f"unknown layout {layout!r}; choose from {', '.join(LAYOUTS)}"
            )
        layout = LAYOUTS[layout]
    return replace(layout, **overrides)
