"""Post-load table maintenance: compact small files and collect column statistics."""

from __future__ import annotations

import math
from collections.abc import Collection
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.functions.text import hash_text
from eventlake.functions.times import instant, utc_text
from eventlake.session import get_parallelism
from eventlake.storage.store import TARGET_FILE_BYTES
from eventlake.storage.table import ROWS, STATISTICS, TIME_QUANTILES, Table

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8 percent.
_SKETCH_BITS = 14
_MERGE_BUCKETS = 512
# Limits the estimation error at each end of a time range to about 0.1 percent of the rows.
_QUANTILES = 1000


def optimize_table(table: Table, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Compact the table, then analyze it. Returns the column statistics."""
    compact_table(table, target_bytes)
    return analyze_table(table)


def file_counts(table: Table) -> DataFrame:
    """Return ``files`` and ``bytes`` per ``partition`` (an empty string if unpartitioned)."""
    columns = table.layout.partition_columns
    partition = F.concat_ws("", *columns).alias("partition")
    by_partition = table.listing(ROWS, columns).groupBy(partition)
    return by_partition.agg(F.count("*").alias("files"), F.sum("length").alias("bytes"))


def compact_table(
    table: Table,
    target_bytes: int = TARGET_FILE_BYTES,
    partitions: Collection[str] | None = None,
) -> None:
    """Rewrite fragmented partitions into files near ``target_bytes``, in the layout's sort order.

    A multi-file partition is fragmented if its mean file size is at most half the target, or if it
    should be sorted but comes from several writes. Other partitions, and any not in ``partitions``,
    are not read. The data is unchanged, and readers see the old files until all new ones are
    complete.
    """
    layout = table.layout
    write_counts = table.writes_per_partition()

    def is_fragmented(partition: str, num_files: int, total_bytes: int) -> bool:
        needs_sort = (
            bool(layout.partition_by and layout.sort_by) and write_counts[partition] > 1
        )
        return num_files > 1 and (
            needs_sort or 2 * total_bytes <= num_files * target_bytes
        )

    # Safe to collect: one row per partition.
    fragmented = {
        row.partition: row.bytes
        for row in file_counts(table).collect()
        if is_fragmented(*row) and (partitions is None or row.partition in partitions)
    }
    small = {
        p
        for p, size in fragmented.items()
        if size <= target_bytes and layout.partition_by
    }
    large = fragmented.keys() - small

    def get_num_files(selected: Collection[str]) -> int:
        return math.ceil(
            sum(fragmented[partition] for partition in selected) / target_bytes
        )

    with table.change():
        if small:
            # Each small partition fits in one file, so a single task writes it.
            num_tasks = max(get_num_files(small), get_parallelism(table.spark))
            _rewrite_partitions(
                table,
                small,
                table.read(small).repartition(num_tasks, layout.partition_by),
            )
        if large:
            _rewrite_partitions(
                table, large, layout.distribute(table.read(large), get_num_files(large))
            )


def analyze_table(table: Table) -> DataFrame:
    """Compute and return ``column_statistics``; also compute ``created_at`` quantiles if present.

    Both are stored with the table, for the optimizer and for row estimates, until its data changes.
    """
    with table.change():
        table.retire_statistics()
        df = table.read().select(*table.columns)
        table.add(STATISTICS, column_statistics(df))
        if "created_at" in table.columns:
            table.add(TIME_QUANTILES, _time_quantiles(df))
    return table.section(STATISTICS)


def estimate_rows_between(
    table: Table, start: datetime | str, end: datetime | str
) -> DataFrame:
    """Return a single-row ``estimate`` of an analyzed table's row count in ``[start, end)``.

    Reads only the stored quantiles, which account for skew in the event times.
    """
    in_range = (F.col("time") >= instant(start)) & (F.col("time") < instant(end))
    estimate = F.round(F.zeroifnull(F.sum("rows"))).cast("bigint").alias("estimate")
    return table.section(TIME_QUANTILES).filter(in_range).agg(estimate)


def column_statistics(df: DataFrame) -> DataFrame:
    """Compute one row of statistics per column in a single scan.

    ``row_count``, ``null_count``, ``min_value`` and ``max_value`` (both as strings) are exact, and
    ``distinct_count`` is approximate.
    """
    # Aggregate in two stages so that no single task receives sketches from every other task.
    bucket = F.pmod(F.spark_partition_id(), _MERGE_BUCKETS).alias("_lane")
    partials = (
        df.select("*", bucket)
        .groupBy("_lane")
        .agg(*map(_partial_column_stats, df.columns))
    )
    summaries = [_merge_column_stats(name, data_type) for name, data_type in df.dtypes]
    return partials.agg(F.array(*summaries).alias("summaries")).select(
        F.inline("summaries")
    )


def _time_quantiles(df: DataFrame) -> DataFrame:
    """Compute a fixed number of event-time quantiles per bucket of tasks, weighted by ``rows``."""
    midpoints = ", ".join(f"{(n + 0.5) / _QUANTILES}D" for n in range(_QUANTILES))
    quantiles = F.percentile_approx(
        F.unix_micros("created_at"), F.expr(f"array({midpoints})")
    )
    bucketed = df.select(
        "created_at", F.pmod(F.spark_partition_id(), _MERGE_BUCKETS).alias("lane")
    )
    bucket_quantiles = bucketed.groupBy("lane").agg(
        quantiles.alias("times"), (F.count("created_at") / _QUANTILES).alias("rows")
    )
    points = bucket_quantiles.select(F.explode("times").alias("time"), "rows")
    return points.withColumn("time", F.timestamp_micros("time"))


def _rewrite_partitions(
    table: Table, partitions: Collection[str], df: DataFrame
) -> None:
    table.retire_partitions(partitions)
    table.append_distributed(df)


def _partial_column_stats(name: str) -> Column:
    value_hash = F.when(F.col(name).isNotNull(), F.xxhash64(name))
    return F.struct(
        F.count("*").alias("rows"),
        (F.count("*") - F.count(name)).alias("nulls"),
        F.min(name).alias("least"),
        F.max(name).alias("greatest"),
        F.hll_sketch_agg(value_hash, _SKETCH_BITS).alias("sketch"),
    ).alias(name)


def _merge_column_stats(name: str, data_type: str) -> Column:
    format_value = {"binary": hash_text, "timestamp": utc_text}.get(
        data_type, _format_as_string
    )
    return F.struct(
        F.lit(name).alias("column_name"),
        F.zeroifnull(F.sum(f"{name}.rows")).alias("row_count"),
        F.zeroifnull(F.sum(f"{name}.nulls")).alias("null_count"),
        format_value(F.min(f"{name}.least")).alias("min_value"),
        format_value(F.max(f"{name}.greatest")).alias("max_value"),
        F.hll_sketch_estimate(F.hll_union_agg(f"{name}.sketch")).alias(
            "distinct_count"
        ),
    )


def _format_as_string(value: Column) -> Column:
    return value.cast("string")
