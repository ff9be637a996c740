"""Compressed integer sequences that support vectorized queries without decompression.

Each sequence is stored as a single array of 64-bit words and read in place, so the array can be a
view of a memory-mapped file.
"""

from __future__ import annotations

import numpy as np

_ONE = np.uint64(1)
# Select lookup table: row b starts with the positions of the set bits in byte b.
_SET_BITS_OF_BYTE = np.argsort(
    ~np.arange(256)[:, None] >> np.arange(8) & 1, axis=1, stable=True
)


class PackedInts:
    """Integers bit-packed to the width their range needs. Layout: count, width, minimum, bits."""

    def __init__(self, words: np.ndarray):
        self._count, self.width, self._least = words[:3].view(np.int64).tolist()
        self.word_count = 3 + self._count * self.width // 64 + 2
        self._bits = words[3 : self.word_count]

    @staticmethod
    def encode(values: np.ndarray, width: int | None = None) -> np.ndarray:
        """Pack 64-bit integers into words. If ``width`` is given, keep only that many low bits."""
        base = int(values.min()) if width is None and len(values) else 0
        residuals = (values - base).view(np.uint64)
        if width is None:
            width = int(residuals.max(initial=0)).bit_length()
        residuals = residuals & np.uint64((1 << width) - 1)
        word_idx, shift = _locate_bits(np.arange(len(values)) * width)
        bits = np.zeros(len(values) * width // 64 + 2, np.uint64)
        np.add.at(bits, word_idx, residuals << shift)
        np.add.at(bits, word_idx + 1, residuals >> _ONE >> (np.uint64(63) - shift))
        return np.concatenate(
            [np.array([len(values), width, base]).view(np.uint64), bits]
        )

    def __len__(self) -> int:
        return self._count

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        word_idx, shift = _locate_bits(indices * self.width)
        bits = self._bits[word_idx] >> shift | self._bits[word_idx + 1] << _ONE << (
            np.uint64(63) - shift
        )
        return (bits & np.uint64((1 << self.width) - 1)).view(np.int64) + self._least


class EliasFano:
    """A sorted sequence of ``n`` integers from 0 to ``u``, in about ``2 + log2(u / n)`` bits each.

    The low bits of each value are bit-packed and the high bits are unary-coded: value ``i`` sets
    bit ``high + i``, so the ``h``-th zero bit terminates the bucket of values with high part ``h``.
    """

    def __init__(self, words: np.ndarray):
        self._low = PackedInts(words)
        self._high = words[self._low.word_count :]
        popcounts = np.bitwise_count(self._high).astype(np.int64)
        self._ones_before = np.cumsum(popcounts) - popcounts
        self._zeros_before = 64 * np.arange(len(popcounts)) - self._ones_before
        self._buckets = 64 * len(popcounts) - len(self._low)

    @staticmethod
    def encode(values: np.ndarray) -> np.ndarray:
        """Encode sorted, non-negative 64-bit integers as an array of words."""
        max_value = int(values.max(initial=0))
        width = max((max_value // max(len(values), 1)).bit_length() - 1, 0)
        high = np.zeros(((max_value >> width) + len(values)) // 64 * 64 + 64, bool)
        high[(values >> width) + np.arange(len(values))] = True
        unary = np.packbits(high, bitorder="little").view("<u8")
        return np.concatenate([PackedInts.encode(values, width), unary])

    def __len__(self) -> int:
        return len(self._low)

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        return (self._select(indices, True) - indices) << self._low.width | self._low[
            indices
        ]

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether it is an exact match."""
        high = targets >> self._low.width
        low = targets & (1 << self._low.width) - 1
        left = self._values_below(high)
        bucket_end = self._values_below(high + 1)
        right = bucket_end.copy()
        active = np.flatnonzero(left < right)
        while len(active):
            mid = (left[active] + right[active]) >> 1
            too_low = self._low[mid] < low[active]
            left[active[too_low]] = mid[too_low] + 1
            right[active[~too_low]] = mid[~too_low]
            active = active[left[active] < right[active]]
        return left, (left < bucket_end) & (self._low[left] == low)

    def _values_below(self, buckets: np.ndarray) -> np.ndarray:
        prev_buckets = np.clip(buckets, 1, self._buckets) - 1
        return np.where(
            buckets > 0, self._select(prev_buckets, False) - prev_buckets, 0
        )

    def _select(self, ranks: np.ndarray, is_set: bool) -> np.ndarray:
        """Return the high-bit positions for ``ranks``: select1 if ``is_set``, else select0."""
        prefix_counts = self._ones_before if is_set else self._zeros_before
        word_idx = np.searchsorted(prefix_counts, ranks, "right") - 1
        bits = self._high[word_idx] if is_set else ~self._high[word_idx]
        remaining_rank = (ranks - prefix_counts[word_idx]).astype(np.uint8)
        bit_offset = np.zeros(len(ranks), np.uint8)
        for half_width in (32, 16, 8):
            lower_popcount = np.bitwise_count(bits & np.uint64((1 << half_width) - 1))
            in_upper_half = (remaining_rank >= lower_popcount).view(np.uint8)
            remaining_rank -= lower_popcount * in_upper_half
            bit_offset += in_upper_half * half_width
            bits >>= in_upper_half * half_width
        return (
            64 * word_idx
            + bit_offset
            + _SET_BITS_OF_BYTE[bits.astype(np.uint8), remaining_rank]
        )


def _locate_bits(positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return positions >> 6, (positions & 63).view(np.uint64)
