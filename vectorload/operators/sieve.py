"""Pre-filter a wide table by a set of keys before any shuffle.

The keys are hashed into a blocked Bloom filter: a table of 64-bit words, where each key sets four
bits in one word. Its size is bounded, so it can be broadcast regardless of the number of keys.
There are no false negatives, but false positives occur, so an exact join or grouping must follow.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# At this size the false positive rate is 0.1% for 4 million keys, and 3% for 16 million.
MAX_WORDS = 1 << 21
_KEYS_PER_WORD = 2


class BloomFilter:
    """A null-safe Bloom filter over all columns of ``keys``. Counts ``keys`` eagerly."""

    def __init__(self, keys: DataFrame, max_words: int = MAX_WORDS):
        n_words = min(keys.count() // _KEYS_PER_WORD + 1, max_words)
        key_hash = F.xxhash64(*keys.columns)
        one = F.lit(1).cast("long")
        bit_offsets = [
            F.shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int") for n in range(4)
        ]
        bits = [F.call_function("shiftleft", one, offset) for offset in bit_offsets]
        word_index = F.shiftrightunsigned(key_hash, 24) % n_words
        mask = functools.reduce(_bitwise_or, bits)
        words = keys.groupBy(word_index.alias("_word")).agg(
            F.bit_or(mask).alias("_bits")
        )
        self._words = F.broadcast(words)
        self._passes = (word_index == F.col("_word")) & (
            F.col("_bits").bitwiseAND(mask) == mask
        )

    def passed(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` that may match a key, including false positives."""
        return df.join(self._words, self._passes, "left_semi")

    def held_back(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` that definitely match no key."""
        return df.join(self._words, self._passes, "left_anti")


def _bitwise_or(one: Column, other: Column) -> Column:
    return one.bitwiseOR(other)
