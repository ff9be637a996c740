"""A Bloom filter of benchmark word n-grams, used to skip texts that match no benchmark item."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from eventlake.llm.words import NOT_ALPHANUMERIC, WordBatch, hash_ngrams, mix64

# Maximum filter size per worker. Larger benchmarks get a higher false positive rate.
MAX_BYTES = 128 << 20
# Serialised filter: 64 bits per slot, with each window length encoded as a negative slot.
PART_SCHEMA = "slot bigint, bits bigint"
_PART_SLOTS = 1 << 18
_NUM_PROBES = 8


@dataclass
class WindowFilter:
    """Tests whether a text may contain a window of any added item, with no false negatives.

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter.
    ``lengths`` holds the window lengths in words. This is only a prefilter; matches need verifying.
    """

    window_words: int
    lengths: set[int]
    bits: np.ndarray

    @classmethod
    def sized_for(cls, item_bytes: int, window_words: int) -> WindowFilter:
        """Create an empty filter with one byte per byte of item text, about 50 bits per window."""
        num_slots = (min(max(item_bytes, 1), MAX_BYTES) + 7) // 8
        return cls(window_words, set(), np.zeros(8 * num_slots, np.uint8))

    def add(self, items: pa.Array) -> None:
        """Add the windows of each item to the filter. ``items`` must not contain nulls."""
        words = WordBatch.split(items, NOT_ALPHANUMERIC)
        word_hashes = words.hashes()
        text_indices = words.owners()
        window_lengths = np.minimum(words.counts(), self.window_words)
        for length in set(window_lengths.tolist()) - {0}:
            self.lengths.add(length)
            hashes, starts = hash_ngrams(word_hashes, text_indices, length)
            hashes = hashes[window_lengths[text_indices[starts]] == length]
            for _ in range(_NUM_PROBES):
                np.bitwise_or.at(self.bits, *self._places(hashes))
                hashes = mix64(hashes)

    def parts(self) -> Iterator[pa.RecordBatch]:
        """Serialise to ``PART_SCHEMA`` batches. Equal-sized filters merge by bitwise OR per slot."""
        names = ["slot", "bits"]
        slot_bits = self.bits.view("<i8")
        lengths = np.array(sorted(self.lengths), np.int64)
        yield pa.record_batch([-lengths, np.zeros_like(lengths)], names)
        for start in range(0, len(slot_bits), _PART_SLOTS):
            slots = start + np.flatnonzero(slot_bits[start : start + _PART_SLOTS])
            yield pa.record_batch([slots, slot_bits[slots]], names)

    def merge(self, part: pa.RecordBatch) -> None:
        """Merge in a batch from the ``parts`` of a filter of the same size."""
        slots = part["slot"].to_numpy()
        bits = part["bits"].to_numpy()
        self.lengths.update((-slots[slots < 0]).tolist())
        np.bitwise_or.at(self.bits.view("<i8"), slots[slots >= 0], bits[slots >= 0])

    def may_match(self, texts: pa.Array) -> pa.BooleanArray:
        """Return True for every text that contains a window. False positives are possible."""
        words = WordBatch.split(texts, NOT_ALPHANUMERIC)
        word_hashes = words.hashes()
        text_indices = words.owners()
        is_candidate = np.zeros(len(texts), bool)
        for length in self.lengths:
            hashes, starts = hash_ngrams(word_hashes, text_indices, length)
            for _ in range(_NUM_PROBES):
                byte_indices, bit_masks = self._places(hashes)
                is_set = self.bits[byte_indices] & bit_masks != 0
                hashes = mix64(hashes[is_set])
                starts = starts[is_set]
            is_candidate[text_indices[starts]] = True
        return pa.array(is_candidate)

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        bit_indices = (hashes % np.uint64(8 * len(self.bits))).view(np.int64)
        return bit_indices >> 3, (1 << (bit_indices & 7)).astype(np.uint8)
