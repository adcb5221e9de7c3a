"""A fixed-size filter of hashed keys that every task can hold, whatever the number of keys.

It lets a scan skip rows that an exact join would drop anyway. It never drops a key it was built
from, and when it fills up at very large key sets it only lets more rows through to that join.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 22
# Bits in one of Spark's bitmaps, as a power of two.
PART = 15


def build(keys: DataFrame, key: Column, bits: int = BITS) -> np.ndarray:
    """Filter of the 64-bit hashes ``key`` in ``keys``, with 2**bits bits: 512 KB by default."""
    slot = F.shiftrightunsigned(key, 64 - bits)
    rows = (
        keys.filter(key.isNotNull())
        .select(F.shiftright(slot, PART).cast("int").alias("part"), slot.bitwiseAND(F.lit((1 << PART) - 1).cast("long")).alias("bit"))
        .groupBy("part")
        .agg(F.bitmap_construct_agg("bit").alias("flags"))
        .collect()
    )
    packed = np.zeros((1 << (bits - PART), 1 << (PART - 3)), np.uint8)
    for row in rows:
        packed[row["part"]] = np.frombuffer(row["flags"], np.uint8)
    return packed.ravel()


def passes(packed: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of the unsigned 64-bit ``hashes`` may be among the filter's keys."""
    bits = (8 * len(packed)).bit_length() - 1
    slots = (hashes >> np.uint64(64 - bits)).astype(np.int64)
    return (packed[slots >> 3] >> (slots & 7).astype(np.uint8)) & 1 == 1
