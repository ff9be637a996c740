"""Convert JSON archives to flat CSV files.

Each job parses its input and writes both records and rejects in a single pass, so nothing is cached
on the executors, regardless of the period's length.
"""

from __future__ import annotations

import posixpath
import re
from collections import defaultdict
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.operators.events import InvalidInput, raise_on_rejects
from eventlake.operators.flatten import REJECTED, csv_records
from eventlake.schemas import COMMIT, DEFAULT_KINDS, PUSH, Kind
from eventlake.session import staged
from eventlake.sources import remote
from eventlake.sources.archives import ArchiveSource, open_archives
from eventlake.sources.calendar import Period
from eventlake.sources.line_files import LineFiles
from eventlake.storage.files import has_entries
from eventlake.storage.flat_output import FlatOutput, NamedOutputs
from eventlake.storage.store import Partition, PartitionFilter

DAY_KEYS = ("month", "day")
ADDRESSES = "addresses"

_ARCHIVE_SUFFIX = r"(\.json)?(\.gz)?\z"


def convert_day(
    spark: SparkSession, day: str, source: ArchiveSource, out: str, **options
) -> FlatOutput:
    """Convert the 24 hourly archives of ``YYYY-MM-DD``. See ``convert_period`` for the options."""
    start = date.fromisoformat(day)
    period = Period.of(start.year, start.month, start.day)
    return convert_period(spark, period, source, out, **options)


def convert_month(
    spark: SparkSession, month: str, source: ArchiveSource, out: str, **options
) -> FlatOutput:
    """Convert every day of ``YYYY-MM`` in one job. See ``convert_period`` for the options."""
    start = datetime.strptime(month, "%Y-%m")
    return convert_period(
        spark, Period.of(start.year, start.month), source, out, **options
    )


def convert_period(
    spark: SparkSession,
    period: Period,
    source: ArchiveSource,
    out: str,
    *,
    kinds: Sequence[Kind] = DEFAULT_KINDS,
    gzip: bool = True,
    strict: bool = False,
) -> FlatOutput:
    """Write one CSV table per day and kind, overwriting only the partitions within ``period``.

    A line's day comes from its file name. Invalid lines are quarantined and missing hours are
    skipped; with ``strict``, either raises ``InvalidInput`` and nothing is published.
    """
    archives = open_archives(spark, source, period)
    if strict:
        missing_archives = period.archives(spark).join(
            archives.files(), "file_name", "left_anti"
        )
        if first_missing := missing_archives.orderBy("hour_start").first():
            raise InvalidInput(f"missing archive {first_missing.file_name}")

    def in_period(partition: Partition) -> bool:
        return date.fromisoformat(partition["day"]) in period

    output = FlatOutput(spark, out)

    def convert(files: LineFiles) -> None:
        with output.draft(daily_records(files.lines(), kinds), DAY_KEYS, gzip) as draft:
            if strict:
                raise_on_rejects(draft.rejects())
            output.replace_rejects(draft, in_period)
            output.publish(draft, in_period)

    archives.read(convert)
    return output


def daily_records(lines: DataFrame, kinds: Sequence[Kind]) -> DataFrame:
    """Return CSV records with ``month`` and ``day`` derived from the hourly archive's file name."""
    return csv_records(lines, kinds).withColumns(
        {
            "month": F.substring("file_name", 1, len("YYYY-MM")),
            "day": F.substring("file_name", 1, len("YYYY-MM-DD")),
        }
    )


def convert_files(
    spark: SparkSession,
    source: ArchiveSource,
    out: str,
    batch: str,
    *,
    kinds: Sequence[Kind] = DEFAULT_KINDS,
    gzip: bool = True,
) -> FlatOutput:
    """Convert a file, directory or glob, with any file names, into CSV files named ``batch``.

    Overwrites any batch of the same name. Batch and daily outputs need separate directories.
    """
    in_batch = _batch_filter(batch)
    output = FlatOutput(spark, out)

    def convert(files: LineFiles) -> None:
        records = csv_records(files.lines(), kinds).withColumn("batch", F.lit(batch))
        with output.draft(records, ["batch"], gzip) as draft:
            output.replace_rejects(draft, in_batch)
            output.publish(draft, in_batch)

    open_archives(spark, source).read(convert)
    return output


def convert_each_file(
    spark: SparkSession,
    source: ArchiveSource,
    out: str | None = None,
    *,
    kinds: Sequence[Kind] = DEFAULT_KINDS,
    gzip: bool = True,
) -> list[NamedOutputs]:
    """Convert ``<stem>.json.gz`` into ``<stem>_<kind>.csv.gz``, for files of any name.

    Outputs are written to ``out``, which for a list of paths defaults to each input's directory.
    Files with the same stem share their outputs. A rerun overwrites only the outputs of the given
    files. Returns one ``NamedOutputs`` per output directory.
    """
    if out is None:
        if not isinstance(source, list):
            raise ValueError(
                "give an output folder, or a list of files to write beside"
            )
        paths_by_directory = defaultdict(list)
        for path in source:
            paths_by_directory[posixpath.dirname(path) or "."].append(path)
        return [
            convert_each_file(spark, paths, directory, kinds=kinds, gzip=gzip)[0]
            for directory, paths in paths_by_directory.items()
        ]

    archives = open_archives(spark, source)
    output = NamedOutputs(spark, out)
    stem = F.regexp_replace("file_name", _ARCHIVE_SUFFIX, "")
    # Collects one row per input file. The stem is hashed to get a safe partition directory name.
    stems_by_hash = dict(archives.files().select(F.sha2(stem, 256), stem).collect())

    def convert(files: LineFiles) -> None:
        records = csv_records(files.lines(), kinds).withColumn(
            "input", F.sha2(stem, 256)
        )
        with output.draft(records, ["input"], gzip) as draft:
            output.replace_rejects(
                draft, lambda partition: partition["input"] in stems_by_hash
            )
            output.publish_stems(
                draft, {f"input={k}": name for k, name in stems_by_hash.items()}
            )

    archives.read(convert)
    return [output]


def convert_addresses(
    spark: SparkSession,
    urls: Sequence[str] | DataFrame,
    out: str,
    *,
    local_folder: str | None = None,
    attempts: int = 3,
    **options,
) -> DataFrame:
    """Download and convert archives from a list of URLs or a DataFrame with a ``url`` column.

    If ``local_folder`` is non-empty, its files are read instead and nothing is downloaded. See
    ``convert_chunks`` for the options and the report.
    """
    if not isinstance(urls, DataFrame):
        urls = spark.createDataFrame([(url,) for url in urls], "url string")
    if local_folder and has_entries(spark, local_folder):
        chunks = remote.read_local_chunks(urls, local_folder)
    else:
        chunks = remote.download(urls, attempts)
    return convert_chunks(chunks, out, **options)


def convert_responses(responses: DataFrame, out: str, **options) -> DataFrame:
    """Convert one recorded response per URL. See ``convert_chunks`` for the options and report."""
    return convert_chunks(remote.read_response_chunks(responses), out, **options)


def convert_chunks(
    chunks: DataFrame,
    out: str,
    *,
    batch: str = "download",
    kinds: Sequence[Kind] = (PUSH,),
    gzip: bool = True,
) -> DataFrame:
    """Convert ``sources.remote`` chunks into CSV files named ``batch``, overwriting existing ones.

    A failed response writes no records and does not affect the others. Stores and returns a report
    with each ``url`` and its ``status``, ``line_count``, ``invalid_lines`` and ``pushes_written``.
    """
    in_batch = _batch_filter(batch)
    # Each response has one placeholder row with a null line, so its status appears in the report.
    is_content = ~F.col("reason").eqNullSafe("unreadable_file")
    is_input_line = is_content & (F.col("kind") != COMMIT.name)
    converted = csv_records(remote.explode_chunk_lines(chunks), kinds).withColumn(
        "batch", F.lit(batch)
    )
    output = FlatOutput(chunks.sparkSession, out)
    with (
        staged(converted, "records") as records,
        output.draft(records.filter(is_content), ["batch"], gzip) as draft,
    ):
        report = records.groupBy(
            F.col("file_name").alias("url"), "status", "batch"
        ).agg(
            F.count_if(is_input_line).alias("line_count"),
            F.count_if(is_input_line & (F.col("kind") == REJECTED)).alias(
                "invalid_lines"
            ),
            F.count_if(F.col("kind") == PUSH.name).alias("pushes_written"),
        )
        output.add(ADDRESSES, report, ["batch"], replacing=in_batch)
        output.replace_rejects(draft, in_batch)
        output.publish(draft, in_batch)
    return output.section(ADDRESSES, in_batch).drop("batch")


def _batch_filter(batch: str) -> PartitionFilter:
    if not re.fullmatch(r"[\w.-]+", batch, re.ASCII):
        raise ValueError(
            f"batch name {batch!r} may hold only letters, digits, '_', '.' and '-'"
        )
    return lambda partition: partition["batch"] == batch
