"""Sharding by histogram sort: near-equal bytes per shard, with one exchange of the rows.

Rows are ordered by a key of two hashes, of the text and of the row's id, so equal texts lie side by side. The shards
are ranges of that order. Their boundaries are found by probing: exact bytes are counted below evenly spaced candidate
keys, and each boundary that isn't close enough yet is probed again between the two candidates around it. Only a
few thousand counts per boundary and round reach the driver. A boundary cuts through a group of equal texts only
if no boundary beside it is close enough.

Defined cases: a null text has no bytes and counts as 1; repeated rows share a key and a shard; an empty table
gives no rows; with fewer rows than shards some shards stay empty.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chronovec.llm.texts import read_documents
from chronovec.session import materialize, new_work_dir

SHARDS = 16
TOLERANCE = 0.002
ROWS_PER_SORT = 100_000
_KEY_BITS, _PROBE_BITS = 60, 12
_STEPS = _KEY_BITS // _PROBE_BITS


@dataclass
class _Boundary:
    """A boundary's goal in bytes, the range it is sought in (leading key bits) and the best candidate so far."""

    goal: float
    inside: tuple[int, int] = (0, 0)
    below: int = 0
    best: tuple[int, int] = (0, 0)
    miss: float = float("inf")
    done: bool = False


def _probe(keyed: DataFrame, level: int, open_ones: list[_Boundary]) -> dict[tuple[int, int], list[tuple[int, int]]]:
    """For every range that is still searched, the bytes in each of its probe intervals, in key order."""
    shift = _KEY_BITS - _PROBE_BITS * (level % _STEPS + 1)
    first, second = F.col("text_key"), F.col("row_key")
    if level < _STEPS:
        ranges = sorted({b.inside[0] for b in open_ones})
        digits = F.shiftright(first, shift)
        rows = keyed.where(F.shiftright(digits, _PROBE_BITS).isin(ranges)) if level else keyed
        parts = (F.shiftright(digits, _PROBE_BITS).alias("a"), F.lit(0).cast("long").alias("b"))
    else:
        ranges = sorted({b.inside for b in open_ones})
        digits = F.shiftright(second, shift)
        wanted = F.lit(False)
        for a, b in ranges:
            wanted = wanted | ((first == a) & (F.shiftright(digits, _PROBE_BITS) == b))
        rows = keyed.where(wanted)
        parts = (first.alias("a"), F.shiftright(digits, _PROBE_BITS).alias("b"))
    counts = rows.groupBy(*parts, digits.alias("digits")).agg(F.sum("size").alias("bytes")).collect()
    found: dict[tuple[int, int], list[tuple[int, int]]] = {}
    for a, b, at, size in sorted(counts):
        found.setdefault((a, b), []).append((at, size))
    return found


def boundaries(keyed: DataFrame, shards: int, tolerance: float = TOLERANCE) -> list[tuple[int, int]]:
    """Keys at which the second and later shards begin, from rows of ``text_key, row_key, size``."""
    total = keyed.agg(F.sum("size")).first()[0] or 0
    found = [_Boundary(total * k / shards) for k in range(1, shards)]
    for level in range(2 * _STEPS):
        open_ones = [b for b in found if not b.done]
        if not total or not open_ones:
            break
        shift = _KEY_BITS - _PROBE_BITS * (level % _STEPS + 1)
        counts = _probe(keyed, level, open_ones)
        for b in open_ones:
            below = b.below
            for digits, size in counts[b.inside]:
                for at, miss in ((digits, b.goal - below), (digits + 1, below + size - b.goal)):
                    if abs(miss) < b.miss:
                        key = (at << shift, 0) if level < _STEPS else (b.inside[0], at << shift)
                        b.best, b.miss = key, abs(miss)
                if below + size >= b.goal:
                    break
                below += size
            b.below = below
            b.inside = (digits, 0) if level < _STEPS else (b.inside[0], digits)
            b.done = b.miss <= tolerance * total / shards
    return sorted(b.best for b in found)


def _shard(cuts: list[tuple[int, int]]) -> Column:
    if not cuts:
        return F.lit(0)
    keys = F.array(*[F.struct(F.lit(a).cast("long").alias("a"), F.lit(b).cast("long").alias("b")) for a, b in cuts])
    own = F.struct(F.col("text_key").alias("a"), F.col("row_key").alias("b"))
    return F.size(F.filter(keys, lambda cut: cut <= own))


def assign_shards(docs: DataFrame, shards: int = SHARDS, tolerance: float = TOLERANCE) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot``: slots number a shard's rows from 0 without gaps.

    Slots come from many small sorts: each shard's rows are dealt into parts by hash, numbered within a part and
    shifted by the row counts of the parts before it, so no shard is sorted by one task.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    free = 64 - _KEY_BITS
    keyed = docs.select(
        "doc_id",
        (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.shiftrightunsigned(F.xxhash64(text), free).alias("text_key"),
        F.shiftrightunsigned(F.xxhash64(F.lit(1), "doc_id"), free).alias("row_key"),
    )
    keyed = materialize(keyed, new_work_dir(docs.sparkSession, "shard-keys"))
    parts = max(1, -(-keyed.count() // (shards * ROWS_PER_SORT)))
    dealt = keyed.withColumn("shard", _shard(boundaries(keyed, shards, tolerance))).withColumn(
        "part", F.col("row_key") % parts
    )
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        dealt.groupBy("shard", "part")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("shard", "part", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("start"))
    )
    within = Window.partitionBy("shard", "part").orderBy("text_key", "row_key", "doc_id")
    return (
        dealt.withColumn("place", F.row_number().over(within) - 1)
        .join(starts, ["shard", "part"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("place")).alias("slot"))
    )


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents dealt into 16 shards of near-equal bytes."""
    return assign_shards(read_documents(spark, data_dir)).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
