"""A bit table of fixed size that tells which of many hashes are worth a closer look."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 28


def bit_table(hashes: DataFrame, column: str) -> np.ndarray:
    """A bit for each of these 64-bit hashes, at the place its leading ``BITS`` bits name.

    Its size is fixed (32 MB), so it can travel to every task. Hashes that fall on a set bit by chance are sorted out later.
    """
    cell = F.shiftrightunsigned(column, 64 - BITS)
    words = hashes.select(F.shiftright(cell, 6).alias("word"), F.lit(1).cast("long").alias("one"), (cell % 64).cast("int").alias("bit"))
    words = words.groupBy("word").agg(F.bit_or(F.expr("shiftleft(one, bit)")).alias("bits")).toArrow()
    out = np.zeros(1 << (BITS - 6), dtype=np.uint64)
    out[words["word"].to_numpy()] = words["bits"].to_numpy().astype(np.uint64)
    return out


def passes(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    cells = hashes >> np.uint64(64 - BITS)
    return (bits[(cells >> np.uint64(6)).astype(np.int64)] >> (cells & np.uint64(63)) & np.uint64(1)) == 1
