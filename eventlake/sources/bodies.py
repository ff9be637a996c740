"""Decompress a file and split it into lines within a task, using bounded-size chunks."""

from __future__ import annotations

import codecs
import io
import sys
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO

from pyarrow import fs
from pyspark import cloudpickle

# Pickle these functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PIECE_BYTES = 4 << 20
_GZIP_WINDOW = 16 + zlib.MAX_WBITS


def open_file(uri: str) -> BinaryIO:
    """Open a file from the encoded URI reported by Spark."""
    filesystem, path = fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
    return filesystem.open_input_file(path)


def content(name: str, body: bytes | BinaryIO) -> Iterator[bytes]:
    """Yield the body in chunks, decompressing it if ``name`` ends in ``.gz`` (case-insensitive).

    Raises ``zlib.error`` unless a gzipped body has one or more complete members and no extra data.
    """
    stream = io.BytesIO(body) if isinstance(body, bytes) else body
    chunks = iter(lambda: stream.read(PIECE_BYTES), b"")
    if not name.lower().endswith(".gz"):
        yield from chunks
        return
    decompressor = zlib.decompressobj(_GZIP_WINDOW)
    for pending in chunks:
        while pending:
            if decompressor.eof:
                decompressor = zlib.decompressobj(_GZIP_WINDOW)
            yield decompressor.decompress(pending, PIECE_BYTES)
            pending = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
    if not decompressor.eof:
        raise zlib.error("gzip data is cut off")


def is_readable(name: str, body: bytes | BinaryIO) -> bool:
    """Return whether the body decompresses fully and is valid UTF-8."""
    decoder = codecs.getincrementaldecoder("utf-8")()
    try:
        for chunk in content(name, body):
            decoder.decode(chunk)
        decoder.decode(b"", final=True)
    except (zlib.error, UnicodeDecodeError):
        return False
    return True


def split_lines(chunks: Iterable[bytes]) -> Iterator[list[bytes]]:
    """Yield each chunk's completed lines, split on LF only. A trailing LF adds no empty line."""
    # Buffer a line that spans chunks and join it once, to avoid repeated copying and rescanning.
    line_buffer: list[bytes] = []
    for chunk in chunks:
        *lines, remainder = chunk.split(b"\n")
        if lines:
            lines[0] = b"".join([*line_buffer, lines[0]])
            line_buffer.clear()
        line_buffer.append(remainder)
        yield lines
    if last_line := b"".join(line_buffer):
        yield [last_line]
