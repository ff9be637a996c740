"""A fixed-size, single-hash Bloom filter that prunes rows before a shuffle join."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.session import materialize

# Number of 64-bit words in the bitmap, which caps the number of broadcast rows.
_BITMAP_WORDS = 1 << 20


@dataclass(frozen=True)
class KeyFilter:
    """Approximate membership filter with false positives but no false negatives.

    The false positive rate grows with the number of keys: about one in seven at ten million keys,
    and nearly 100% beyond a few hundred million. Use it only as a prefilter for an exact check.
    """

    key: str
    bitmap: DataFrame

    @classmethod
    def of(cls, df: DataFrame, key: str) -> KeyFilter:
        """Build a filter from the values in the ``key`` column."""
        word_index, bit_mask = _locate_bit(key)
        bitmap = df.groupBy(word_index.alias("_word")).agg(
            F.bit_or(bit_mask).alias("_bits")
        )
        return cls(key, materialize(bitmap, "bitmap"))

    def possible(self, df: DataFrame) -> DataFrame:
        """Return all rows whose key is in the set, plus any false positives."""
        return self._select(df, True)

    def absent(self, df: DataFrame) -> DataFrame:
        """Return rows whose key is definitely not in the set, the complement of ``possible``."""
        return self._select(df, False)

    def _select(self, df: DataFrame, keep_matches: bool) -> DataFrame:
        word_index, bit_mask = _locate_bit(self.key)
        joined = df.join(F.broadcast(self.bitmap), word_index == F.col("_word"), "left")
        is_match = F.zeroifnull("_bits").bitwiseAND(bit_mask) != 0
        return joined.filter(is_match == keep_matches).drop("_word", "_bits")


def _locate_bit(key: str) -> tuple[Column, Column]:
    key_hash = F.xxhash64(key)
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.pmod(key_hash, 64).cast("int")
    )
    return F.pmod(F.shiftright(key_hash, 6), _BITMAP_WORDS), bit_mask
