"""A bitmap of fixed size that says which hashes may be in a table.

It is small enough to send to every task whatever the table's size. A hash that
isn't in the table may pass by chance, more often the larger the table is, so
whoever filters with it must give the same result without it.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: 2 ** 24 bits are 2 MB.
BITS = 24


def taken(table: DataFrame, column: str) -> np.ndarray:
    """The bitmap of a column of 64-bit hashes. At most one row per 64 bits comes to the driver."""
    slot = F.shiftrightunsigned(column, 64 - BITS)
    bit = F.expr(f"shiftleft(1L, cast(shiftrightunsigned(`{column}`, {64 - BITS}) & 63 as int))")
    rows = table.groupBy(F.shiftright(slot, 6).alias("word")).agg(F.bit_or(bit).alias("bits")).toPandas()
    bitmap = np.zeros(1 << (BITS - 6), np.int64)
    bitmap[rows["word"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64)
    return bitmap.view(np.uint8)


def holds(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash may be in the table."""
    slot = hashes.astype(np.uint64, copy=False) >> np.uint64(64 - BITS)
    return (bitmap[(slot >> np.uint64(3)).astype(np.int64)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1
