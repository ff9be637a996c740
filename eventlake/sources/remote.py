"""Read archives by URL on the executors, in chunks of a few megabytes.

A chunk has ``file_name`` (the URL), ``status``, ``lines_before`` and ``lines``. The status is
``http_error`` unless the response is a 200, ``bad_body`` if the body is missing, corrupt gzip or
invalid UTF-8, and ``ok`` otherwise. Only ``ok`` URLs produce lines. Every URL also produces one
empty chunk, so its status is always reported.
"""

from __future__ import annotations

import http.client
import io
import sys
import time
import urllib.error
import urllib.request
import zlib
from collections.abc import Callable, Iterator
from functools import partial
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from eventlake.functions.text import base_name
from eventlake.operators.joins import join_lookup
from eventlake.session import get_parallelism, materialize
from eventlake.sources.bodies import (
    PIECE_BYTES,
    content,
    is_readable,
    open_file,
    split_lines,
)
from eventlake.sources.line_files import LineFolder

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

OK = "ok"
BAD_BODY = "bad_body"
HTTP_ERROR = "http_error"

_HTTP_OK = 200
_RETRYABLE_STATUS_CODES = (408, 429, 500, 502, 503, 504)

# By default Parquet checks page size only every 100 rows, too rarely for chunk-sized values.
_LARGE_VALUE_WRITE_OPTIONS = {
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.block.size": str(PIECE_BYTES),
    "parquet.enable.dictionary": "false",
}

_CHUNK_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "status": pa.string(),
        "lines_before": pa.int64(),
        "lines": pa.list_(pa.string()),
    }
)
_ATTEMPT_CHUNK_SCHEMA = _CHUNK_SCHEMA.append(pa.field("attempt", pa.int32()))


def is_remote(location: str) -> bool:
    """Return whether a location is an HTTP or HTTPS URL rather than a path."""
    return location.lower().startswith(("http://", "https://"))


def request(url: str, attempts: int, timeout: float) -> Iterator[tuple]:
    """Stream a URL's chunks, tagged with their attempt number, retrying transient errors.

    The outcome is known only at the end, so only the last chunk has a status. Its attempt number
    identifies the final attempt.
    """
    status, attempt = HTTP_ERROR, 0
    for attempt in range(attempts):
        time.sleep(2**attempt - 1)
        try:
            with urllib.request.urlopen(url, timeout=timeout) as response:
                if (response.status or _HTTP_OK) == _HTTP_OK:
                    for line_batch in _iter_line_batches(
                        url, _LengthCheckedResponse(response)
                    ):
                        yield url, None, *line_batch, attempt
                    status = OK
        except (zlib.error, UnicodeDecodeError):
            status = BAD_BODY
        except urllib.error.HTTPError as error:
            if error.code in _RETRYABLE_STATUS_CODES:
                continue
        except (OSError, ValueError, http.client.HTTPException):
            continue
        break
    yield url, status, 0, [], attempt


def download(addresses: DataFrame, attempts: int = 3, timeout: float = 60) -> DataFrame:
    """Download each distinct ``url`` as chunks, materialized so later steps never refetch it."""
    urls = _repartition_urls(addresses.select("url")).distinct()
    chunks_df = _map_rows_to_chunks(
        urls,
        partial(request, attempts=attempts, timeout=timeout),
        _ATTEMPT_CHUNK_SCHEMA,
    )
    return filter_completed_chunks(
        materialize(chunks_df, "downloads", _LARGE_VALUE_WRITE_OPTIONS)
    )


def filter_completed_chunks(chunks_df: DataFrame) -> DataFrame:
    """Drop the lines of interrupted or corrupt download attempts from the output of ``request``."""
    status_df = materialize(chunks_df.where(F.col("status").isNotNull()), "outcomes")
    data_df = chunks_df.where(F.col("status").isNull()).withColumn("status", F.lit(OK))
    succeeded_df = status_df.where(F.col("status") == OK)
    valid_df = join_lookup(data_df, succeeded_df, ["file_name", "attempt"], "left_semi")
    return status_df.unionByName(valid_df).drop("attempt")


def read_local_chunks(addresses: DataFrame, folder: str) -> DataFrame:
    """Read each distinct ``url`` from the same-named file in ``folder``, or report an error."""
    urls = addresses.select("url", base_name("url").alias("file_name")).distinct()
    listing = LineFolder.open(addresses.sparkSession, folder, "file_name").listing
    # If a file name appears in several subdirectories, use the first path in sort order.
    paths_df = listing.groupBy("file_name").agg(F.min("path").alias("path"))
    resolved_df = urls.join(paths_df, "file_name", "left").select("url", "path")
    return _map_rows_to_chunks(
        _repartition_urls(resolved_df), _iter_file_chunks, _CHUNK_SCHEMA
    )


def get_latest_responses(responses_df: DataFrame) -> DataFrame:
    """Return the latest response per URL, selected without reading or shuffling the bodies."""
    latest_df = responses_df.groupBy("url").agg(
        F.max(F.struct("fetched_at", "reply_id")).alias("last")
    )
    return responses_df.join(latest_df.select("last.reply_id"), "reply_id", "left_semi")


def read_response_chunks(responses_df: DataFrame) -> DataFrame:
    """Split recorded responses (``url``, ``http_status`` and ``body``) into chunks."""
    return _map_rows_to_chunks(
        responses_df.select("url", "http_status", "body"),
        _iter_response_chunks,
        _CHUNK_SCHEMA,
    )


def explode_chunk_lines(chunks_df: DataFrame) -> DataFrame:
    """Explode chunks into ``file_name``, ``status``, ``line_id`` (the line number) and ``line``.

    Each URL's empty chunk becomes one row with a null ``line``.
    """
    # A single task decompresses each body; repartition to parse its chunks in parallel.
    chunks_df = chunks_df.repartition("file_name", "lines_before")
    lines_df = chunks_df.select("*", F.posexplode_outer("lines").alias("place", "line"))
    line_id = F.col("lines_before") + F.col("place") + 1
    return lines_df.select("file_name", "status", line_id.alias("line_id"), "line")


class _LengthCheckedResponse:
    """Raises if the connection closes before Content-Length, which partial reads would hide."""

    def __init__(self, response: BinaryIO):
        self._reply = response

    def read(self, size: int) -> bytes:
        data = self._reply.read(size)
        if not data and getattr(self._reply, "length", None):
            raise http.client.IncompleteRead(data)
        return data


def _repartition_urls(urls: DataFrame) -> DataFrame:
    """Set the partition count explicitly, since URL rows are tiny but slow to fetch."""
    return urls.repartition(4 * get_parallelism(urls.sparkSession), "url")


def _iter_line_batches(url: str, body: BinaryIO) -> Iterator[tuple[int, list[str]]]:
    lines_before = 0
    for lines in filter(None, split_lines(content(url, body))):
        yield lines_before, [line.decode() for line in lines]
        lines_before += len(lines)


def _iter_body_chunks(url: str, body: BinaryIO) -> Iterator[tuple]:
    status = OK if is_readable(url, body) else BAD_BODY
    yield url, status, 0, []
    if status == OK:
        body.seek(0)
        yield from (
            (url, OK, *line_batch) for line_batch in _iter_line_batches(url, body)
        )


def _iter_file_chunks(url: str, path: str | None) -> Iterator[tuple]:
    if path is None:
        yield url, HTTP_ERROR, 0, []
        return
    with open_file(quote(path, safe="/:@")) as file:
        yield from _iter_body_chunks(url, file)


def _iter_response_chunks(
    url: str, http_status: int | None, body: bytes | None
) -> Iterator[tuple]:
    if http_status != _HTTP_OK:
        yield url, HTTP_ERROR, 0, []
    elif body is None:
        yield url, BAD_BODY, 0, []
    else:
        yield from _iter_body_chunks(url, io.BytesIO(body))


def _map_rows_to_chunks(
    rows: DataFrame, chunk_fn: Callable[..., Iterator[tuple]], schema: pa.Schema
) -> DataFrame:
    """Apply ``chunk_fn`` to each row, emitting Arrow batches of about ``PIECE_BYTES`` each."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for row in (row for batch in batches for row in zip(*batch.columns)):
            for chunk in chunk_fn(*(value.as_py() for value in row)):
                url, _, _, lines, *_ = chunk
                buffer.append(chunk)
                buffered_bytes += len(url) + len(lines) + sum(map(len, lines))
                if buffered_bytes >= PIECE_BYTES:
                    yield pa.record_batch(list(zip(*buffer)), schema=schema)
                    buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.record_batch(list(zip(*buffer)), schema=schema)

    return rows.mapInArrow(process_batches, from_arrow_schema(schema))
