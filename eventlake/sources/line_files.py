"""Collections of text files, backed by either a directory or a table of lines.

Jobs filter files by name before reading them, so the same job works with both sources.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from functools import partial
from typing import TypeVar
from urllib.parse import unquote, urlsplit

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlake.operators.joins import join_lookup
from eventlake.session import get_parallelism, materialize, settings
from eventlake.storage.files import (
    FileEntry,
    exists,
    iter_hidden_entries,
    escape_glob,
    qualified_uri,
)
from eventlake.storage.store import listing_settings

Result = TypeVar("Result")

_log = logging.getLogger(__name__)

_DATA_FILE = re.compile(r"\.(csv|json|gz)\Z", re.IGNORECASE)
# Staging and commit log directories used by Spark and this library; never treated as input.
_WORK_FOLDER = re.compile(
    r"/(_temporary|_spark_metadata|_current|_draft-[0-9a-f]+)(/|\Z)"
)
_FAILED_READ = re.compile(r"Encountered error while reading file (\S+)\.\s")
# JVM gzip decoder messages that indicate corrupt input rather than an inaccessible file.
_CORRUPTION_ERROR = re.compile(
    "Unexpected end of input stream|not a gzip file|gzip (stream|header|data)"
    "|incorrect (header|data|length) check|stored gzip size doesn't match"
    "|invalid (block|stored|code|distance|literal|bit)|too many length or distance"
)
_FILES_PER_CHECK = 256
_MAX_CONCURRENT_CHECKS = 16


@dataclass(frozen=True)
class LineTable:
    """Text files stored as rows of ``line_id``, ``line`` and the file name in column ``key``.

    ``listing`` has one row per file. If omitted, the file list is derived from ``rows``.

    Parsing a line costs several times more than shuffling it. When ``rows`` has too few partitions
    to use the whole cluster, set ``deal_out`` to make ``lines`` repartition across all cores.
    """

    key: str
    rows: DataFrame
    listing: DataFrame | None = None
    deal_out: bool = False

    def narrow(self, filter_fn: Callable[[DataFrame], DataFrame]) -> LineTable:
        """Filter files with ``filter_fn``, a filter, semi join or anti join on ``key``."""
        listing = None if self.listing is None else filter_fn(self.listing)
        return replace(self, rows=filter_fn(self.rows), listing=listing)

    def listed(self, condition: Column | None = None) -> LineTable:
        """Keep only files in the listing, optionally filtered by a condition on its columns."""
        if self.listing is None and condition is None:
            return self
        listing = self.files() if condition is None else self.files().filter(condition)
        lines_df = join_lookup(self.rows, listing, [self.key], "left_semi")
        return replace(self, rows=lines_df, listing=listing)

    def read(self, job: Callable[[LineFiles], Result]) -> Result:
        """Run a job that reads these files. The job must have no side effects on failure."""
        return job(self)

    def derive(self, query: Callable[[LineFiles], DataFrame]) -> DataFrame:
        """Query these files and return a result that is safe to use outside ``read``."""
        return query(self)

    def files(self) -> DataFrame:
        """Return one row per file."""
        return (
            self.rows.select(self.key).distinct()
            if self.listing is None
            else self.listing
        )

    def lines(self) -> DataFrame:
        """Return ``line_id``, the file name and ``line``, generating ``line_id`` if absent."""
        lines_df = self.rows
        if "line_id" not in lines_df.columns:
            lines_df = lines_df.withColumn("line_id", F.monotonically_increasing_id())
        if self.deal_out:
            lines_df = lines_df.repartition(
                get_parallelism(lines_df.sparkSession), "line_id"
            )
        return lines_df.select("line_id", self.key, "line")

    def line_counts(self) -> DataFrame:
        """Return the name and ``line_count`` of each file in ``files``."""
        counts = self.rows.groupBy(self.key).agg(F.count("*").alias("line_count"))
        if self.listing is None:
            return counts
        return (
            self.listing.select(self.key)
            .distinct()
            .join(counts, self.key, "left")
            .fillna(0)
        )


@dataclass(frozen=True)
class LineFolder:
    """Files in a directory tree, gzipped or plain by extension, with the ``LineTable`` interface.

    Files are assumed valid, so clean input is decompressed only once. If a job hits a corrupt file,
    the files are validated and the job is retried. An unreadable file of any size yields a single
    row with a null ``line`` instead of failing the job or loading partially.
    """

    key: str
    name: Column
    listing: DataFrame
    damaged: frozenset[str] = frozenset()

    @classmethod
    def open(cls, spark: SparkSession, root: str | list[str], key: str) -> LineFolder:
        """List files keyed by ``file_name`` or, for any other ``key``, by path relative to ``root``.

        Keying by ``file_name`` allows multiple roots, each a file, directory or glob pattern.
        Spark cannot open files whose names start with ``_`` or a dot, so they count as unreadable.
        """
        roots = [root] if isinstance(root, str) else root
        name_col = decode_uri_path(F.col("_metadata.file_name"))
        if key != "file_name":
            name_col = relative_file_path(spark, *roots)
        patterns = [
            escape_glob(path) if exists(spark, path) else path for path in roots
        ]
        hidden_entries = [
            entry
            for pattern in patterns
            for entry in list_hidden_inputs(spark, pattern)
        ]
        patterns += [
            escape_glob(entry.path) for entry in hidden_entries if entry.is_folder
        ]
        with settings(spark, listing_settings(spark)):
            files_df = spark.read.format("binaryFile").load(
                patterns, recursiveFileLookup=True
            )
        modified_at = F.col("modificationTime").alias("modified_at")
        listing = files_df.select(name_col.alias(key), modified_at, "path", "length")

        hidden_files = [
            entry
            for entry in hidden_entries
            if not entry.is_folder and _DATA_FILE.search(entry.path)
        ]
        if hidden_files:
            root_length = len(unquote(qualified_uri(spark, roots[0])).rstrip("/"))
            hidden_df = spark.createDataFrame(
                hidden_files, "path string, _ boolean, length long, time long"
            )
            key_col = F.substring_index("path", "/", -1)
            key_col = (
                key_col
                if key == "file_name"
                else F.substr("path", F.lit(root_length + 2))
            )
            listing = listing.union(
                hidden_df.select(key_col, F.timestamp_millis("time"), "path", "length")
            )
        return cls(
            key, name_col, listing, frozenset(entry.path for entry in hidden_files)
        )

    def one_per_name(self) -> LineFolder:
        """Deduplicate files by name, keeping the shallowest path and warning about the rest."""
        depth = F.regexp_count("path", F.lit("/"))
        row_number = F.row_number().over(
            Window.partitionBy(self.key).orderBy(depth, "path")
        )
        ranked_df = self.listing.withColumn("place", row_number)
        duplicates = ranked_df.filter("place > 1").select("path").collect()
        for (path,) in duplicates:
            _log.warning("%s is ignored: another file has the same name", path)
        return (
            replace(self, listing=ranked_df.filter("place = 1").drop("place"))
            if duplicates
            else self
        )

    def read(self, job: Callable[[LineFiles], Result]) -> Result:
        try:
            return job(self)
        except (Py4JJavaError, PySparkException) as error:
            if not _extract_corrupt_path(error):
                raise
        paths = sorted(self._sizes().keys() - self.damaged)
        batches = [
            paths[i : i + _FILES_PER_CHECK]
            for i in range(0, len(paths), _FILES_PER_CHECK)
        ]
        spark = self.listing.sparkSession
        with settings(spark, listing_settings(spark)), ThreadPoolExecutor(
            _MAX_CONCURRENT_CHECKS
        ) as pool:
            unreadable_paths = self.damaged.union(
                *pool.map(partial(_find_damaged, spark), batches)
            )
        return job(replace(self, damaged=unreadable_paths))

    def derive(self, query: Callable[[LineFiles], DataFrame]) -> DataFrame:
        return self.read(lambda files: materialize(query(files), "derived"))

    def narrow(self, filter_fn: Callable[[DataFrame], DataFrame]) -> LineFolder:
        return replace(self, listing=filter_fn(self.listing))

    def listed(self, condition: Column | None = None) -> LineFolder:
        return (
            self if condition is None else self.narrow(lambda df: df.filter(condition))
        )

    def files(self) -> DataFrame:
        return self.listing.select(self.key, "modified_at")

    def lines(self) -> DataFrame:
        return self._as_table().lines()

    def line_counts(self) -> DataFrame:
        return self._as_table().line_counts()

    def _as_table(self) -> LineTable:
        spark = self.listing.sparkSession
        sizes = self._sizes()
        text_df = _scan(spark, "text", sizes.keys() - self.damaged, lineSep="\n")
        lines_df = text_df.select(
            self.name.alias(self.key), strip_trailing_cr(F.col("value")).alias("line")
        )
        if unreadable_paths := sizes.keys() & self.damaged:
            unreadable_df = self.listing.filter(
                F.col("path").isin(*unreadable_paths)
            ).select(self.key)
            lines_df = lines_df.unionByName(unreadable_df, allowMissingColumns=True)
        # Gzip is not splittable: a single task decompresses each file, however large it is.
        is_skewed = max(sizes.values(), default=0) * get_parallelism(spark) > 2 * sum(
            sizes.values()
        )
        return LineTable(self.key, lines_df, self.files(), deal_out=is_skewed)

    def _sizes(self) -> dict[str, int]:
        """Collect sizes by path: one entry per file, like Spark's own in-memory file index."""
        return dict(self.listing.select("path", "length").collect())


LineFiles = LineTable | LineFolder


def list_hidden_inputs(spark: SparkSession, pattern: str) -> list[FileEntry]:
    """List hidden entries that Spark skips, excluding staging and commit log directories."""
    return [
        entry
        for entry in iter_hidden_entries(spark, pattern)
        if not _WORK_FOLDER.search(entry.path)
    ]


def decode_uri_path(encoded_path: Column) -> Column:
    """Decode a percent-encoded path."""
    return F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))


def relative_file_path(spark: SparkSession, root: str) -> Column:
    """Return the path of each row's source file, relative to ``root``."""
    prefix = qualified_uri(spark, root).rstrip("/") + "/"
    return decode_uri_path(
        F.substr(F.col("_metadata.file_path"), F.lit(len(prefix) + 1))
    )


def strip_trailing_cr(line: Column) -> Column:
    """Strip the trailing CR left by splitting CRLF-terminated text on LF."""
    # Slice by bytes to preserve lines that are not valid UTF-8.
    stripped = F.substr(line.cast("binary"), F.lit(1), F.octet_length(line) - 1).cast(
        "string"
    )
    return F.when(line.endswith("\r"), stripped).otherwise(line)


def _scan(
    spark: SparkSession, file_format: str, paths: Iterable[str], **options: str
) -> DataFrame:
    base_options = {"recursiveFileLookup": True, "ignoreCorruptFiles": False}
    reader = spark.read.format(file_format).options(**base_options, **options)
    with settings(spark, listing_settings(spark)):
        return reader.load([escape_glob(path) for path in sorted(paths)])


def _extract_corrupt_path(error: Exception) -> str | None:
    """Return the path, without scheme or host, of the corrupt file that caused an error, if any."""
    match = _FAILED_READ.search(message := str(error))
    return (
        unquote(urlsplit(match[1]).path)
        if match and _CORRUPTION_ERROR.search(message)
        else None
    )


def _find_damaged(spark: SparkSession, paths: list[str]) -> set[str]:
    """Find corrupt files by streaming decompression, bisecting the rest after each failure."""
    if not paths:
        return set()
    try:
        _scan(spark, "text", paths, lineSep="\n").count()
        return set()
    except (Py4JJavaError, PySparkException) as error:
        reported_path = _extract_corrupt_path(error)
        if not (
            candidates := [
                path for path in paths if reported_path and path.endswith(reported_path)
            ]
        ):
            raise
    corrupt_path = min(candidates, key=len)
    remaining = [path for path in paths if path != corrupt_path]
    return (
        {corrupt_path}
        | _find_damaged(spark, remaining[::2])
        | _find_damaged(spark, remaining[1::2])
    )
