"""Read JSON event archives from a folder, a remote host or a table of lines."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.functions.text import base_name
from eventlake.sources import remote
from eventlake.sources.calendar import Period
from eventlake.sources.line_files import LineFiles, LineFolder, LineTable
from eventlake.storage.files import has_entries

ArchiveSource = str | list[str] | LineFiles


def open_archives(
    spark: SparkSession, source: ArchiveSource, period: Period | None = None
) -> LineFiles:
    """Open the hourly archives in ``period``, or all files (even non-archives) if it is omitted.

    ``source`` is a folder, a list of paths, a base URL, or an existing ``LineFiles``. With a
    period, copies of an archive in different subfolders are deduplicated by file name.
    """
    if isinstance(source, str) and remote.is_remote(source):
        return _download_period(spark, source, period)
    if isinstance(source, str | list):
        source = LineFolder.open(spark, source, "file_name")
    if period is None:
        return source
    if isinstance(source, LineTable) and period.month and period.day:
        # Repartition, since a single day spans only a few input splits regardless of table size.
        source = replace(source, deal_out=True)
    in_period = period.selects(F.col("file_name"))
    period_files = source.narrow(lambda df: df.filter(in_period))
    return (
        period_files.one_per_name()
        if isinstance(period_files, LineFolder)
        else period_files
    )


def resolve_source(spark: SparkSession, folder: str | None, host: str) -> str:
    """Return the local folder if it is non-empty, otherwise fall back to the host."""
    return folder if folder and has_entries(spark, folder) else host


def scan_calendar(
    spark: SparkSession, source: ArchiveSource, period: Period
) -> DataFrame:
    """List each expected archive in the period with its ``present`` flag and ``line_count``."""
    line_counts = open_archives(spark, source, period).derive(
        lambda files: files.line_counts()
    )
    expected_df = period.archives(spark).join(line_counts, "file_name", "left")
    return expected_df.select(
        "file_name",
        "hour_start",
        F.col("line_count").isNotNull().alias("present"),
        F.zeroifnull("line_count").alias("line_count"),
    )


def _download_period(
    spark: SparkSession, host: str, period: Period | None
) -> LineTable:
    """Download archives, treating failed requests as missing and corrupt bodies as unreadable."""
    if period is None:
        raise ValueError("a host cannot be listed; give the period to download")
    url = F.concat(F.lit(f"{host.rstrip('/')}/"), "file_name").alias("url")
    chunks = remote.download(period.archives(spark).select(url))
    fetched_chunks = chunks.filter(F.col("status") != remote.HTTP_ERROR)
    lines = remote.explode_chunk_lines(fetched_chunks).filter(
        F.col("line").isNotNull() | (F.col("status") == remote.BAD_BODY)
    )
    file_names = fetched_chunks.select(
        base_name("file_name").alias("file_name")
    ).distinct()
    listing = file_names.withColumn("modified_at", F.current_timestamp())
    return LineTable(
        "file_name", lines.withColumn("file_name", base_name("file_name")), listing
    )
