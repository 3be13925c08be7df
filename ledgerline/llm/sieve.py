"""Sets of codes in a fixed number of bits, to leave out rows before they travel.

A member is never refused. What else gets through is work in vain, so a fuller
sieve costs time and changes no result.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of a sieve, whatever the size of the data: 16 MB.
SIEVE_BITS = 1 << 27


def build_sieve(codes: DataFrame) -> np.ndarray:
    """One byte per eight bits, set at every value of the column ``code``, modulo the number of bits."""
    at = F.col("code") % SIEVE_BITS + 1
    blocks = codes.groupBy(F.bitmap_bucket_number(at).alias("block")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("bits"))
    sieve = np.zeros((SIEVE_BITS >> 15, 1 << 12), np.uint8)
    for row in blocks.toLocalIterator():
        sieve[row["block"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return sieve.ravel()


def has(sieve: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Which codes may be members."""
    spots = codes % SIEVE_BITS
    return (sieve[spots >> 3] >> (spots & 7) & 1).astype(bool)
