"""Limit the size of a month-partitioned push table by rolling up old months into daily totals."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventlake.functions.times import instant, month_text, utc_day
from eventlake.session import staged
from eventlake.storage.layouts import MONTH_KEYS, Layout
from eventlake.storage.store import parse_partition_path
from eventlake.storage.table import ROWS, Table

SUMMARY_LAYOUT = Layout("daily_totals", "month")
SUMMARY_SCHEMA = "day date, repo_id bigint, pushes bigint, commits bigint, month string"

# Summary metadata key that lists the source folders included in the latest rollup.
_ROLLED_UP = "absorbed"


def daily_totals(pushes: DataFrame) -> DataFrame:
    """Count ``pushes`` and new ``commits`` per ``day`` and ``repo_id``."""
    return pushes.groupBy(utc_day("created_at").alias("day"), "repo_id").agg(
        F.count("*").alias("pushes"),
        F.zeroifnull(F.sum("distinct_size")).alias("commits"),
    )


def expire_old_months(
    table: Table, summary_path: str, cutoff: str, free: bool = False
) -> Table:
    """Move the rows before ``cutoff``, the first day of a month, into a ``daily_totals`` rollup.

    The summary is committed first, recording the source folders it covers, and those are then
    dropped from the table. Rerunning after an interruption therefore neither loses nor duplicates
    data. Late-arriving rows for an expired month are added to its totals by the next run. Later
    months are not read.

    If ``free`` is set, calls ``free_unused`` on the table afterwards. Returns the summary table.
    """
    column = table.layout.partition_by
    if column not in MONTH_KEYS:
        raise ValueError(f"{table.path} is not partitioned by the month of its events")
    if date.fromisoformat(cutoff).day != 1:
        raise ValueError(f"the horizon {cutoff} is not the first day of a month")
    schema = StructType.fromDDL(SUMMARY_SCHEMA)
    summary = Table.create(table.spark, summary_path, SUMMARY_LAYOUT, schema)
    _drop_rolled_up_partitions(table, summary)

    # All month keys sort chronologically, even when compared as equal-length strings.
    cutoff_df = table.spark.range(1).select(instant(cutoff).alias("created_at"))
    (bound,) = table.partitions_of(cutoff_df)
    if expired := table.folders(
        ROWS, lambda partition: partition[column].zfill(len(bound)) < bound
    ):
        rollup = daily_totals(
            table.read({parse_partition_path(path)[column] for path in expired})
        )
        with staged(rollup.withColumn("month", month_text("day")), "totals") as totals:
            months = summary.partitions_of(totals)
            sums = [F.sum(name).alias(name) for name in ("pushes", "commits")]
            merged = (
                summary.read(months)
                .unionByName(totals)
                .groupBy("month", "day", "repo_id")
            )
            with summary.change():
                summary.replace(merged.agg(*sums), months)
                summary.notes[_ROLLED_UP] = expired
        _drop_rolled_up_partitions(table, summary)
    if free:
        table.free_unused()
    return summary


def _drop_rolled_up_partitions(table: Table, summary: Table) -> None:
    folders_to_drop = set(table.folders(ROWS)).intersection(
        summary.notes.get(_ROLLED_UP, ())
    )
    if partitions_to_drop := [
        parse_partition_path(folder) for folder in folders_to_drop
    ]:
        with table.change():
            table.retire(ROWS, lambda partition: partition in partitions_to_drop)
            table.retire_statistics()
