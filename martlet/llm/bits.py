"""Sets of 64-bit hashes as bit tables of a fixed size.

A table never misses a hash that it was built from, and passes others the more often
the fuller it is.  It can therefore spare work that would find nothing, but decides no
result, and its size does not depend on the data.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Tables have 2^BITS bits (16 MB).
BITS = 27
_PART = 1 << 15


def bit_table(hashes: DataFrame, column: str, bits: int = BITS) -> np.ndarray:
    """The table of a long column, put together by Spark in parts of 4 KB."""
    place = F.shiftrightunsigned(column, 64 - bits)
    parts = (
        hashes.groupBy(F.floor(place / _PART).cast("int").alias("part"))
        .agg(F.bitmap_construct_agg(place % _PART).alias("bits"))
        .collect()
    )
    table = np.zeros((1 << bits) // 8, np.uint8).reshape(-1, _PART // 8)
    for x in parts:
        table[x.part] = np.frombuffer(x.bits, np.uint8)
    return table.ravel()


def may_hold(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash (int64 or uint64) may be in the table."""
    bits = len(table).bit_length() + 2
    place = (hashes.view(np.uint64) >> np.uint64(64 - bits)).astype(np.int64)
    return (table[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1
