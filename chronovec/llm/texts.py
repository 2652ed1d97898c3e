"""Texts as Arrow batches: UTF-8 bytes, words and word-shingle hashes computed for many rows at once.

A word is a run of bytes other than space and ``0x09``-``0x0D``. Hashes are 64 bits wide, do not depend on the
process, and treat ``A``-``Z`` as ``a``-``z`` when asked to. Rows are worked on in blocks of a few megabytes, so memory
follows the block (or the longest single text), not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BLOCK_BYTES = 500_000
_STEP = np.uint64(0x9E3779B97F4A7C13)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def fold(id_col: str, folds: int) -> Column:
    """The fold of a row: CRC-32 of its id as text, modulo ``folds``. A null id counts as an empty text."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")) % folds


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others (a one-to-one mapping)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _byte_codes(fold_case: bool) -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64) * _STEP)
    if fold_case:
        codes[65:91] = codes[97:123]
    return codes


_POWERS: dict[str, np.ndarray] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """``g**i`` and ``g**-i`` modulo 2**64 for ``i < n``."""
    if len(_POWERS.get("up", ())) < n:
        g = 0x5851F42D4C957F2F
        size = max(n, BLOCK_BYTES)
        for name, base in (("up", g), ("down", pow(g, -1, 1 << 64))):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _POWERS[name] = np.cumprod(steps, dtype=np.uint64)
    return _POWERS["up"], _POWERS["down"]


_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all rows one after another, and the offsets at which rows begin (and the last one ends)."""
    column = column.cast(pa.large_string()) if column.null_count == 0 else column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offs = np.frombuffer(offsets, dtype=np.int64, count=len(column) + 1 + column.offset)[column.offset :]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    return raw[offs[0] : offs[-1]], offs - offs[0]


def blocks(offsets: np.ndarray, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Cut rows into runs ``[first, last)`` of at most ``limit`` bytes, or one row."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1)
        yield first, min(last, n)
        first = last


def words(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where words begin and end in ``raw``, and for each row the number of words before it (and in all)."""
    solid = ~_SPACE[raw]
    cuts = np.zeros(len(raw) + 1, dtype=bool)
    cuts[offsets] = True
    before = np.concatenate(([False], solid[:-1])) if len(raw) else solid
    after = np.concatenate((solid[1:], [False])) if len(raw) else solid
    begin = np.flatnonzero(solid & (~before | cuts[:-1]))
    end = np.flatnonzero(solid & (~after | cuts[1:])) + 1
    return begin, end, np.searchsorted(begin, offsets)


class PartHashes:
    """Hashes of any parts of some bytes."""

    def __init__(self, raw: np.ndarray, fold_case: bool = False):
        up, self.down = _powers(len(raw) + 1)
        self.sums = np.zeros(len(raw) + 1, dtype=np.uint64)
        np.cumsum(_byte_codes(fold_case)[raw] * up[: len(raw)], out=self.sums[1:])

    def __call__(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[begin]) * self.down[begin] + (end - begin).astype(np.uint64))

    def all_of(self, width: int) -> np.ndarray:
        """The hashes of all parts of ``width`` bytes, in order."""
        count = max(0, len(self.sums) - width)
        return mix((self.sums[width:] - self.sums[:count]) * self.down[:count] + np.uint64(width))


def word_hashes(raw: np.ndarray, begin: np.ndarray, end: np.ndarray, fold_case: bool = False) -> np.ndarray:
    return PartHashes(raw, fold_case)(begin, end)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash for every ``width`` consecutive words; the caller drops windows that cross rows."""
    n = max(0, len(hashes) - width + 1)
    out = np.full(n, width, dtype=np.uint64)
    for k in range(width):
        out = out * np.uint64(0xD6E8FEB86659FD93) + hashes[k : k + n]
    return mix(out)


def shingle_sets(column: pa.Array, width: int = 5) -> Iterator[np.ndarray]:
    """For each row the sorted distinct hashes of its ``width``-word shingles, letters ``A``-``Z`` in lower case.

    A row with fewer words has one shingle, its whole sequence; a row without words has none.
    """
    raw, offsets = text_bytes(column)
    for first, last in blocks(offsets):
        offs = offsets[first : last + 1] - offsets[first]
        part = raw[offsets[first] : offsets[last]]
        begin, end, rows = words(part, offs)
        hashes = word_hashes(part, begin, end, fold_case=True)
        full = window_hashes(hashes, width)
        for a, b in zip(rows[:-1], rows[1:], strict=True):
            if b - a >= width:
                yield np.unique(full[a : b - width + 1])
            else:
                yield window_hashes(hashes[a:b], int(b - a)) if b > a else hashes[:0]
