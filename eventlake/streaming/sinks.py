"""Exactly-once streaming sinks that append files or update a table per micro-batch.

Checkpoints are stored under ``_progress`` in the output directory, so a restart with the same
directory resumes where it stopped. With a trigger interval, such as ``"1 minute"``, a query runs
until stopped. Without one, it terminates after processing all input available at startup.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from eventlake.session import settings
from eventlake.storage.files import escape_glob
from eventlake.storage.store import SPARSE_WRITE_SETTINGS, WRITE_SETTINGS
from eventlake.storage.table import Table

# Keep state on executor disks and upload only the changelog with each batch.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def append_files(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append to partitioned Parquet, writing one file per partition unless it would be too large.

    All partitions of a batch are committed atomically. Large partitions are split across tasks,
    so that no task has to hold an entire one in memory.
    """
    if escape_glob(path) != path:
        raise ValueError(
            f"Spark's readers would take {path} for a wildcard and miss its commits"
        )
    writer = df.hint("rebalance", *partition_by).writeStream.format("parquet")
    writer = writer.partitionBy(*partition_by).option("path", path)
    return _start_query(df, writer, path, trigger_interval, SPARSE_WRITE_SETTINGS)


def update_table(
    df: DataFrame,
    path: str,
    update_fn: Callable[[Table, DataFrame], None],
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``update_fn(table, batch_df)`` for each micro-batch and commit its changes atomically.

    The batch ID is stored in the same commit, so replaying a batch after a restart is idempotent.
    """
    table: Table | None = None

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal table
        table = table or Table.open(batch_df.sparkSession, path)
        table.refresh()
        committed_id = table.notes.get("batch", -1)
        if batch_id < committed_id:
            raise RuntimeError(
                f"{path} holds batch {committed_id}, but its progress is at {batch_id}"
            )
        if batch_id == committed_id:
            # A stateful batch must still run for Spark to save its state.
            batch_df.write.format("noop").mode("append").save()
            return
        with table.change():
            table.notes["batch"] = batch_id
            update_fn(table, batch_df)

    return _start_query(
        df,
        df.writeStream.outputMode(output_mode).foreachBatch(process_batch),
        path,
        trigger_interval,
    )


def quarantine_rejects(table: Table, parsed_df: DataFrame) -> DataFrame:
    """Append lines with a non-null ``reason`` to the table's ``rejects`` and return valid ones."""
    table.quarantine(parsed_df)
    return parsed_df.filter(F.col("reason").isNull())


def _start_query(
    df: DataFrame,
    writer: DataStreamWriter,
    path: str,
    trigger_interval: str | None,
    write_settings: Mapping[str, str] = WRITE_SETTINGS,
) -> StreamingQuery:
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = writer.trigger(**trigger).option("checkpointLocation", f"{path}/_progress")
    # A streaming query captures the session configuration when it starts.
    with settings(df.sparkSession, {**write_settings, **STATE_SETTINGS}):
        return writer.start()
