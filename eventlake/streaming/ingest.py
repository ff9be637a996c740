"""Streaming ingestion of push lines into indexes or a table, and of archives into flat tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlake.functions.times import DAY_SECONDS, index_name, utc_day
from eventlake.operators.flatten import DROPPED, route
from eventlake.operators.records import nullify_valid_lines, parse_records
from eventlake.plans.route import ROUTED_PARTITIONS, ROUTED_SCHEMA, with_event_month
from eventlake.plans.upkeep import compact_table
from eventlake.schemas import DEFAULT_KINDS, PUSH, Kind
from eventlake.session import cached
from eventlake.sources.calendar import archive_day
from eventlake.storage.indexes import QUARANTINE
from eventlake.storage.layouts import TIME_CHUNKS, find_layout
from eventlake.storage.table import Table
from eventlake.streaming.sinks import append_files, quarantine_rejects, update_table


def stream_to_monthly(
    lines: DataFrame, root: str, every: str | None = None
) -> StreamingQuery:
    """Append each line of a live feed to the monthly index for its event time, however late.

    Invalid lines are also stored, with their raw text, a ``reason`` and null push columns, in the
    index for their ``received_at``. Read the result with ``read_indexes``.
    """
    index_df = _build_index_rows(lines)
    index_col = index_name(utc_day(F.coalesce("created_at", "received_at")))
    return append_files(
        index_df.withColumn("index_name", index_col), root, ["index_name"], every
    )


def stream_backfill(lines: DataFrame, root: str) -> StreamingQuery:
    """Backfill the monthly indexes from existing push files, stopping once all are processed.

    Invalid lines are quarantined individually; see ``read_quarantine``.
    """
    index_col = F.coalesce(index_name(utc_day("created_at")), F.lit(QUARANTINE))
    return append_files(
        _build_index_rows(lines).withColumn("index_name", index_col),
        root,
        ["index_name"],
    )


def stream_convert_archives(
    lines: DataFrame,
    out: str,
    every: str | None = None,
    kinds: Sequence[Kind] = DEFAULT_KINDS,
) -> StreamingQuery:
    """Flatten hourly archives as they arrive, into one directory per kind and one for rejects.

    All directories share one sink, so they stay consistent if the query stops. Files that are not
    named like hourly archives are ignored.
    """
    hourly_df = lines.filter(archive_day(F.col("file_name")).isNotNull())
    routed_df = with_event_month(route(hourly_df, kinds)).filter(
        F.col("kind") != DROPPED
    )
    return append_files(routed_df, out, ROUTED_PARTITIONS, every)


def read_converted(spark: SparkSession, out: str) -> DataFrame:
    """Read the output of ``stream_convert_archives``; select one kind with ``routed_table``."""
    return spark.read.schema(ROUTED_SCHEMA).parquet(out)


def stream_dedup(
    lines: DataFrame,
    path: str,
    every: str | None = None,
    chunk_seconds: int = DAY_SECONDS,
    max_appends: int = 32,
) -> StreamingQuery:
    """Deduplicate pushes into a table, regardless of how far apart duplicates arrive.

    Duplicates share an event time, so each batch is compared only with existing rows in the time
    partitions it affects. The table is the only state, so no watermark drops late data. A
    partition is compacted once ``max_appends`` batches have appended to it.
    """
    Table.create(
        lines.sparkSession, path, find_layout(TIME_CHUNKS, chunk_seconds=chunk_seconds)
    )

    def append_new_pushes(table: Table, batch_df: DataFrame) -> None:
        with cached(batch_df):
            pushes_df = quarantine_rejects(table, batch_df).select(*PUSH.columns)
            existing_df = table.read(table.partitions_of(pushes_df))
            # Spark can broadcast a small batch's hashes and shuffle only matching existing rows.
            # Existing rows are distinct, so the hash key has no skew even if an id does.
            digest = F.xxhash64(*PUSH.columns).alias("digest")
            digests_df = pushes_df.select(digest).distinct()
            candidates_df = existing_df.select("*", digest).join(
                digests_df, "digest", "left_semi"
            )
            table.append(
                pushes_df.distinct().join(candidates_df, PUSH.columns, "left_anti")
            )
        write_counts = table.writes_per_partition()
        if to_compact := {
            partition
            for partition, count in write_counts.items()
            if count >= max_appends
        }:
            compact_table(table, partitions=to_compact)

    return update_table(
        nullify_valid_lines(parse_records(lines)), path, append_new_pushes, every
    )


def _build_index_rows(lines: DataFrame) -> DataFrame:
    is_valid = F.col("reason").isNull()
    push_columns = {name: F.when(is_valid, F.col(name)) for name in PUSH.columns}
    return nullify_valid_lines(parse_records(lines).withColumns(push_columns))
