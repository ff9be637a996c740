"""Queries that run each streaming job over all available input and report what was written."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlake.operators.frames import with_hex_hashes
from eventlake.queries.measures import row_count
from eventlake.schemas import PUSH
from eventlake.session import scratch_path
from eventlake.sources.dataset import Dataset
from eventlake.storage.indexes import read_indexes
from eventlake.storage.table import Table
from eventlake.streaming import ingest, summaries


def stream_to_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every feed line as stored in its monthly index."""
    stored_df = read_indexes(spark, _run(spark, data_dir, ingest.stream_to_monthly))
    is_parsed = F.col("reason").isNull().alias("parsed")
    return with_hex_hashes(
        stored_df.select("line_id", "index_name", is_parsed, *PUSH.columns)
    )


def stream_convert_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the converted rows per archive and kind."""
    output_path = _run(spark, data_dir, ingest.stream_convert_archives, "archive_lines")
    return (
        ingest.read_converted(spark, output_path)
        .groupBy("file_name", "kind")
        .agg(row_count())
    )


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated pushes from the feed."""
    table = Table.open(spark, _run(spark, data_dir, ingest.stream_dedup))
    return with_hex_hashes(table.read().select(*PUSH.columns))


def stream_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return push and commit counts per hour of event time."""
    table = Table.open(spark, _run(spark, data_dir, summaries.stream_hourly_counts))
    return table.read().drop("month")


def stream_top_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five repositories by push count for each month."""
    return Table.open(spark, _run(spark, data_dir, summaries.stream_top_repos)).read()


def stream_repo_heads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest name and head commit for each repository."""
    output_path = _run(spark, data_dir, summaries.stream_repo_heads)
    return with_hex_hashes(summaries.read_repo_heads(spark, output_path))


def stream_actor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the activity sessions for each actor."""
    table = Table.open(spark, _run(spark, data_dir, summaries.stream_actor_sessions))
    return table.read().drop("end_day")


def _run(
    spark: SparkSession,
    data_dir: str,
    job: Callable[[DataFrame, str], StreamingQuery],
    source: str = "push_feed",
) -> str:
    output_path = scratch_path(spark, job.__name__)
    job(Dataset(spark, data_dir).stream(source), output_path).awaitTermination()
    return output_path
