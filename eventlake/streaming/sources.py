"""Streaming sources that read new files in a directory as numbered lines, in size-limited batches.

Spark tracks which files are new. Tasks read them in chunks through ``pyarrow.fs``, because Spark's
text source cannot number lines and can only skip corrupt files silently. Here a corrupt file yields
one row with a null ``line``, which the jobs quarantine as ``unreadable_file``.

The jobs accept any stream with the same columns, so a message queue also works as a source.
"""

from __future__ import annotations

import logging
import sys
import zlib
from collections import deque
from collections.abc import Iterator
from fnmatch import fnmatchcase

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.schemas import PUSH
from eventlake.session import get_parallelism
from eventlake.sources.bodies import content, open_file, split_lines
from eventlake.sources.line_files import (
    decode_uri_path,
    list_hidden_inputs,
    relative_file_path,
    strip_trailing_cr,
)
from eventlake.storage.files import escape_glob
from eventlake.storage.store import FILE_COLUMNS

# Serialize these functions with the task closure, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_log = logging.getLogger(__name__)

# Maximum on-disk bytes per micro-batch. A batch always includes at least one file.
BATCH_BYTES = 1 << 30

_CHUNK_SCHEMA = (
    "name string, received_at timestamp, lines_before bigint, lines array<binary>"
)


def stream_push_files(
    spark: SparkSession,
    root: str,
    pattern: str = f"*{PUSH.file_suffix}",
    max_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream lines from files whose name matches the glob ``pattern``, searching recursively.

    Returns ``line_id`` (line number in the file), ``file_path``, ``received_at`` (file modification
    time) and ``line``. ``root`` may be the output directory of a conversion.
    """
    lines_df = _stream_lines(
        spark, root, pattern, relative_file_path(spark, root), max_bytes
    )
    return lines_df.withColumnRenamed("name", "file_path")


def stream_archives(
    spark: SparkSession, root: str, max_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream lines from gzipped JSON archives as ``line_id``, ``file_name`` and ``line``."""
    lines_df = _stream_lines(
        spark,
        root,
        "*.json.gz",
        decode_uri_path(F.col("_metadata.file_name")),
        max_bytes,
    )
    return lines_df.drop("received_at").withColumnRenamed("name", "file_name")


def _stream_lines(
    spark: SparkSession, root: str, pattern: str, name_col: Column, max_bytes: int
) -> DataFrame:
    reader = spark.readStream.format("binaryFile").schema(FILE_COLUMNS)
    # The default maxFileAge would ignore files over a week older than the newest one seen.
    reader = reader.options(maxBytesPerTrigger=max_bytes, maxFileAge="36500d")
    files_df = reader.load(
        escape_glob(root), pathGlobFilter=pattern, recursiveFileLookup=True
    )
    _warn_of_hidden_files(spark, root, pattern)
    files_df = files_df.select(
        name_col.alias("name"),
        F.col("modificationTime").alias("received_at"),
        "_metadata.file_path",
    )
    # A file must be decompressed by one task, so repartition its chunks to parse them in parallel.
    chunks_df = files_df.mapInArrow(_read_files, _CHUNK_SCHEMA)
    chunks_df = chunks_df.repartition(get_parallelism(spark), "name", "lines_before")
    return chunks_df.select(
        "*", F.posexplode_outer("lines").alias("place", "line")
    ).select(
        (F.col("lines_before") + F.col("place") + 1).alias("line_id"),
        "name",
        "received_at",
        strip_trailing_cr(F.col("line").cast("string")).alias("line"),
    )


def _warn_of_hidden_files(spark: SparkSession, root: str, pattern: str) -> None:
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter=pattern, recursiveFileLookup=True
    )
    for entry in list_hidden_inputs(spark, escape_glob(root)):
        if entry.is_folder:
            has_match = not reader.load(escape_glob(entry.path)).isEmpty()
        else:
            has_match = fnmatchcase(entry.path.rpartition("/")[2], pattern)
        if has_match:
            _log.warning(
                "%s is not streamed: its name begins with _ or a dot", entry.path
            )


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_index, uri in enumerate(batch["file_path"].to_pylist()):
            file_metadata = batch.select(["name", "received_at"]).take([row_index])
            line_offset = 0
            for lines in _pieces(uri):
                chunk = file_metadata.append_column(
                    "lines_before", pa.array([line_offset])
                )
                yield chunk.append_column(
                    "lines", pa.array([lines], pa.list_(pa.binary()))
                )
                line_offset += len(lines)


def _pieces(uri: str) -> Iterator[list[bytes]]:
    """Yield a file's lines in chunks, or one empty chunk if corrupt, to avoid a partial load."""
    with open_file(uri) as file:
        try:
            deque(content(uri, file), maxlen=0)
        except zlib.error:
            yield []
            return
        file.seek(0)
        yield from filter(None, split_lines(content(uri, file)))
