"""Encode texts to token ids on executors using a ``tokenizers`` or ``sentencepiece`` file."""

from __future__ import annotations

import hashlib
import os
import string
from array import array
from collections.abc import Callable
from dataclasses import dataclass
from importlib.metadata import version
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import SparkSession

from eventlake.llm.tasks import cache_per_worker
from eventlake.llm.words import split_bytes, flatten_to_bytes, sizes_to_offsets

_LIBRARIES = {".json": "tokenizers", ".model": "sentencepiece"}
_MAX_FILE_BYTES = 256 << 20
# Per-worker memory budget for cached chunks and their token ids.
_MEMO_BYTES = 48 << 20
_CHUNKS_PER_CALL = 2048

_PUNCTUATION = ".,!?;:"
_IS_PUNCTUATION = np.isin(np.arange(256), list(_PUNCTUATION.encode()))
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
# Covers every type of chunk boundary, across the character classes that tokenizers distinguish.
_PROBE_TEXT = (
    "It's one of the 1 234 best,  isn't it?\n\n In a café, (x) y: z; 'em!! www.example.com  \t"
    "file.txt,and e.g. I 'll ΟΔΟΣ. ́a 日本 語   end.\n "
)


@dataclass(frozen=True)
class TokenizerFile:
    """A serialised tokenizer, read on the driver and sent to the executors."""

    library: str
    content: bytes

    @classmethod
    def read(cls, path: str) -> TokenizerFile:
        """Read a ``.json`` or ``.model`` file. Relative paths resolve against ``TOKENIZER_DIR``."""
        file = Path(os.environ.get("TOKENIZER_DIR", ""), path)
        if file.suffix not in _LIBRARIES:
            raise ValueError(f"{file} is neither a .json nor a .model file")
        if file.stat().st_size > _MAX_FILE_BYTES:
            raise ValueError(f"{file} is too large to be a tokenizer")
        return cls(_LIBRARIES[file.suffix], file.read_bytes())

    def version_digest(self) -> str:
        """Return a digest of the library name, library version and file content."""
        library_version = f"{self.library} {version(self.library)}\n".encode()
        return hashlib.sha256(library_version + self.content).hexdigest()

    def on_workers(self, spark: SparkSession) -> Callable[[], Encoder]:
        """Return a function that tasks call to get their worker's cached encoder."""
        return cache_per_worker(spark, Encoder, self.library, self.content)


class Encoder:
    """Encodes texts to the library's token ids, with no added special tokens, truncation or padding.

    Most tokenizers never emit a token that spans a word boundary. For those, texts are split into
    chunks at word boundaries, and only chunks missing from the worker's cache are encoded. Support
    for chunking is probed at load time; other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, library: str, content: bytes):
        self._memo = _ChunkCache()
        self._pieces = self._tokenizer = None
        self.cuts_words = False
        if library == "sentencepiece":
            self._pieces = sentencepiece.SentencePieceProcessor(model_proto=content)
            return
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizers.Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.cuts_words = self._may_cut_words()

    def encode(self, texts: pa.Array) -> pa.LargeListArray:
        """Return the token ids of each text as unsigned 32-bit integers."""
        return (
            self._encode_chunks(texts) if self.cuts_words else self._encode_whole(texts)
        )

    def _may_cut_words(self) -> bool:
        for token in self._tokenizer.get_added_tokens_decoder().values():
            if (
                token.rstrip
                or token.single_word
                or set(token.content) & set(f" {_PUNCTUATION}")
            ):
                return False
        probe = pa.array([_PROBE_TEXT])
        has_pre_tokenizer = self._tokenizer.pre_tokenizer is not None
        return has_pre_tokenizer and self._encode_chunks(probe).equals(
            self._encode_whole(probe)
        )

    def _encode_whole(self, texts: pa.Array) -> pa.LargeListArray:
        strings = texts.cast(pa.large_string()).to_numpy(zero_copy_only=False)
        ids = []
        for start in range(0, len(strings), _CHUNKS_PER_CALL):
            batch = strings[start : start + _CHUNKS_PER_CALL].tolist()
            if self._pieces is not None:
                ids += self._pieces.encode(batch, num_threads=1)
            else:
                encodings = self._tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
                ids += [encoding.ids for encoding in encodings]
        offsets = sizes_to_offsets(np.fromiter(map(len, ids), np.int64, len(ids)))
        flat_ids = np.fromiter(chain.from_iterable(ids), np.uint32, offsets[-1])
        return pa.LargeListArray.from_arrays(offsets, flat_ids)

    def _encode_chunks(self, texts: pa.Array) -> pa.LargeListArray:
        data, text_starts = flatten_to_bytes(texts)
        chunk_offsets = _chunk_offsets(data, text_starts)
        chunks = split_bytes(data, chunk_offsets).dictionary_encode()
        ids = self._memo.look_up(chunks.dictionary, self._encode_whole).take(
            chunks.indices
        )
        token_offsets = ids.offsets.to_numpy()[
            np.searchsorted(chunk_offsets, text_starts)
        ]
        return pa.LargeListArray.from_arrays(token_offsets, ids.values)


class _ChunkCache:
    """A direct-mapped cache from chunks to token ids, backed by flat arrays."""

    _SLOTS = 1 << 23

    def __init__(self):
        self._forget()

    def look_up(
        self, chunks: pa.Array, encode: Callable[[pa.Array], pa.LargeListArray]
    ) -> pa.LargeListArray:
        """Return the token ids of distinct chunks, encoding and caching any misses."""
        if self._chunks.size() + self._ids.size() > _MEMO_BYTES:
            self._forget()
        hashes = map(hash, chunks.to_numpy(zero_copy_only=False))
        slots = np.fromiter(hashes, np.int64, len(chunks)) % self._SLOTS
        entries = self._entries[slots]
        is_miss = pc.not_equal(self._chunks.take(entries), chunks)
        miss_indices = np.flatnonzero(is_miss.to_numpy(zero_copy_only=False))

        new_chunks = chunks.take(miss_indices)
        new_ids = encode(new_chunks)
        entries[miss_indices] = len(self._chunks) + np.arange(len(new_chunks))
        self._chunks.extend(*flatten_to_bytes(new_chunks))
        self._ids.extend(new_ids.values.to_numpy(), new_ids.offsets.to_numpy())
        self._entries[slots[miss_indices]] = entries[miss_indices]
        ids, offsets = flatten_to_bytes(self._ids.take(entries))
        return pa.LargeListArray.from_arrays(offsets // 4, ids.view(np.uint32))

    def _forget(self) -> None:
        self._entries = np.zeros(self._SLOTS, np.int32)
        self._chunks, self._ids = _ByteStrings(), _ByteStrings()


class _ByteStrings:
    """An append-only list of byte strings that grows in place. Index 0 is the empty string."""

    def __init__(self):
        self._data = bytearray()
        self._offsets = array("q", [0, 0])

    def __len__(self) -> int:
        return len(self._offsets) - 1

    def size(self) -> int:
        return len(self._data) + self._offsets.itemsize * len(self)

    def extend(self, values: np.ndarray, offsets: np.ndarray) -> None:
        self._offsets.frombytes(
            (len(self._data) + offsets[1:] * values.itemsize).tobytes()
        )
        self._data += values.tobytes()

    def take(self, indices: np.ndarray) -> pa.LargeBinaryArray:
        return split_bytes(self._data, np.frombuffer(self._offsets, np.int64)).take(
            indices
        )


def _chunk_offsets(data: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Return split offsets at text boundaries, spaces after words and punctuation after letters."""
    prev_bytes, next_bytes = data[:-1], data[1:]
    # Printable ASCII above the space and two-byte characters from U+00C0 up are never whitespace.
    ends_word = (prev_bytes > 0x20) & (prev_bytes < 0x7F)
    ends_word[1:] |= (prev_bytes[:-1] >= 0xC3) & (prev_bytes[:-1] <= 0xDF)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ends_word & (next_bytes == 0x20)
    punctuation_indices = np.flatnonzero(_IS_PUNCTUATION[next_bytes])
    is_boundary[punctuation_indices + 1] = _IS_LETTER[prev_bytes[punctuation_indices]]
    is_boundary[text_starts] = True
    return np.flatnonzero(is_boundary)
