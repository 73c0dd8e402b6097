"""A Bloom filter of fixed size, built by Spark and tested on NumPy arrays.

It thins out a large table before a shuffle.  Its size does not depend on the
data; when it holds too many keys it only lets more rows through, and the join
that follows stays exact.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, functions as F

BITS = 26
PROBES = 2


class BloomFilter:
    def __init__(self, keys: DataFrame):
        """``keys`` has one column of 64-bit hashes, which may repeat."""
        key = F.col(keys.columns[0])
        slots = [F.shiftrightunsigned(key, 64 - BITS), F.shiftrightunsigned(key, 64 - 2 * BITS).bitwiseAND((1 << BITS) - 1)]
        parts = (keys.select(F.explode(F.array(*slots)).alias("slot"))
                 .groupBy(F.shiftright("slot", 6).alias("word"))
                 .agg(F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("bits")).toArrow())
        self.words = np.zeros(1 << (BITS - 6), dtype=np.uint64)
        self.words[np.asarray(parts["word"], dtype=np.int64)] = np.asarray(parts["bits"], dtype=np.int64).view(np.uint64)

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """False for every absent key but a few; never false for a key that is there."""
        found = np.ones(len(keys), dtype=bool)
        for probe in range(1, PROBES + 1):
            slot = (keys >> np.uint64(64 - probe * BITS)) & np.uint64((1 << BITS) - 1)
            found &= (self.words[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) == 1
        return found
