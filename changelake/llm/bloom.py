"""A Bloom filter of 64-bit hashes, built with Spark and probed with vectorized lookups in tasks."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

# Caps the filter at 32 MB. Beyond its capacity the false positive rate rises, but there are no false negatives.
MAX_BITS = 2**28

_BITS_PER_HASH = 64
# Right shifts that derive a hash's bit positions in the filter.
_SHIFTS = (0, 18, 36)


@dataclass(frozen=True)
class BloomFilter:
    words: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, hash_col: str) -> "BloomFilter":
        num_bits = min(2 ** (_BITS_PER_HASH * (df.count() + 1)).bit_length(), MAX_BITS)
        bit_exprs = ", ".join(
            f"shiftright({hash_col}, {shift}) & {num_bits - 1}" for shift in _SHIFTS
        )
        nonzero_words = (
            df.selectExpr(f"explode(array({bit_exprs})) AS bit")
            .groupBy(expr("bit DIV 64").alias("word"))
            .agg(expr("bit_or(shiftleft(1L, int(bit % 64)))").alias("bits"))
            .toArrow()
        )
        words = np.zeros(num_bits // 64, np.int64)
        words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
        return cls(words)

    def hits(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that may be in the filter."""
        candidates = np.arange(len(hashes))
        for shift in _SHIFTS:
            bit_positions = hashes[candidates] >> shift & (64 * len(self.words) - 1)
            candidates = candidates[
                self.words[bit_positions >> 6] >> (bit_positions & 63) & 1 == 1
            ]
        return candidates
