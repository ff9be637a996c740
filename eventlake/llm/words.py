"""Split batches of texts into words without allocating a Python object per word."""

from __future__ import annotations

import string
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Alternative sets of word separator bytes.
WHITE_SPACE = string.whitespace.encode()
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# Matches the seed of Spark's built-in xxhash64.
HASH_SEED = 42
# 2**64 divided by the golden ratio.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class WordBatch:
    """The words of a batch of texts, stored in flat arrays.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` starts at byte ``text_starts[t]`` and spans
    words ``bounds[t]:bounds[t + 1]``. ``lowered`` holds the words with ASCII letters lowercased.
    """

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    lowered: pa.LargeBinaryArray

    @classmethod
    def split(cls, texts: pa.Array, separators: bytes = WHITE_SPACE) -> WordBatch:
        """Split non-null texts on ASCII ``separators``, which must include the space."""
        data, text_starts = flatten_to_bytes(
            join_with_spaces(texts.cast(pa.large_binary()), b"")
        )
        raw = data.tobytes()
        in_word = raw.translate(bytes(byte not in separators for byte in range(256)))
        boundaries = np.flatnonzero(
            np.diff(np.frombuffer(in_word, bool), prepend=False)
        )
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        lowered = split_bytes(
            raw.lower().translate(None, separators), sizes_to_offsets(ends - starts)
        )
        return cls(
            data,
            text_starts,
            starts,
            ends,
            np.searchsorted(starts, text_starts),
            lowered,
        )

    def counts(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def vocabulary(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of the distinct words and each word's index into them."""
        encoded = self.lowered.dictionary_encode()
        return hash_strings(encoded.dictionary), encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        vocab_hashes, indices = self.vocabulary()
        return vocab_hashes[indices]

    def code_points(
        self, text_index: int, spans: list[tuple[int, int]]
    ) -> list[list[int]]:
        """Convert half-open word ranges within one text to code point ranges in that text."""
        text_start, text_end = self.text_starts[text_index : text_index + 2]
        code_point_offsets = sizes_to_offsets(
            (self.data[text_start:text_end] & 0xC0) != 0x80
        )
        byte_spans = np.array(
            [(self.starts[start], self.ends[end - 1]) for start, end in spans]
        )
        return code_point_offsets[byte_spans - text_start].tolist()


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets, including the end offset."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_bytes(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Split ``data`` at 64-bit offsets into a zero-copy binary array."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def join_with_spaces(*parts: pa.LargeBinaryArray | bytes) -> pa.LargeBinaryArray:
    """Concatenate equal-length arrays or constants element-wise, separated by spaces."""
    arrow_parts = (
        pa.scalar(part, pa.large_binary()) if isinstance(part, bytes) else part
        for part in (*parts, b" ")
    )
    return pc.binary_join_element_wise(*arrow_parts)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``sizes`` with a leading zero."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def hash_strings(strings: pa.LargeBinaryArray) -> np.ndarray:
    """Return the XXH64 hash of each string."""
    values = strings.to_numpy(zero_copy_only=False)
    hashes = map(xxhash.xxh64_intdigest, values, repeat(HASH_SEED))
    return np.fromiter(hashes, np.uint64, len(values))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a fixed, bijective 64-bit mixing function that maps nearby values far apart."""
    mixed = values.view(np.uint64) * _GOLDEN_RATIO_64
    return mixed ^ (mixed >> np.uint64(32))


def hash_ngrams(
    keys: np.ndarray, text_indices: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and start index of each n-gram of ``keys`` that lies within a single text."""
    count = max(len(keys) - n + 1, 0)
    hashes = mix64(keys[:count])
    for offset in range(1, n):
        hashes = mix64(hashes + keys[offset : offset + count])
    starts = np.flatnonzero(text_indices[:count] == text_indices[n - 1 : n - 1 + count])
    return hashes[starts], starts
