"""How filters act on each other: what every filter removes at every place of every order in which they can be applied.

A document is described by its mask, the set of filters that it fails. The mask decides what happens to the document at
each step of each order, so every mask has one wide integer whose 64-bit fields hold the outcomes of all steps of all
orders. Adding up the integers of a part's documents counts all steps at once. No field can overflow into the next one
before a part has ``2**64`` documents. Sums are taken per task, then over groups of tasks, then per part.

The filters, by letter, are failed by documents

- A: of fewer than 100 words,
- B: whose distinct words are under 80% of all words,
- C: with over 10% of characters in ``A``-``Z``,
- D: that hold any of ``#$%&*|``,
- E: whose text is also that of a smaller ``doc_id``, whether that document is removed or not.

Defined cases: a null text counts as an empty one, which fails A and, if repeated, E; rows that repeat a ``doc_id`` aren't
copies of each other, and a null ``doc_id`` is a copy of nothing; a null part is the empty string; documents without a
label are neither good nor toxic, and of several labels of a document any 1 counts; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chronovec.llm.texts import read_documents
from chronovec.session import materialize, new_work_dir, ship_package

FILTERS = "ABCDE"
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")
WORD = r"[^\x20\x09-\x0D]+"
SHARES = 64
_HELD_PARTS = 500  # a task passes its sums on when it has so many parts
_SUMS = "part string, total binary"


def failed_filters(text: Column) -> Column:
    """The filters that need nothing but the text, as a mask: bit 0 for A to bit 3 for D."""
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    fails = [
        F.size(words) < 100,
        100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
        100 * F.regexp_count(text, F.lit("[A-Z]")) > 10 * F.length(text),
        text.rlike(r"[#$%&*|]"),
    ]
    return sum((F.when(failed, 1 << i).otherwise(0) for i, failed in enumerate(fails)), F.lit(0))


def masks(docs: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """``part, mask, good, toxic`` of every document. Texts are read once and don't travel."""
    text = F.coalesce("text", F.lit(""))
    slim = docs.select(
        "doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), failed_filters(text).alias("mask"),
        F.unhex(F.md5(text.cast("binary"))).alias("content"),
    )
    slim = materialize(slim, new_work_dir(docs.sparkSession, "audit-masks"))
    copied = slim.groupBy("content").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most")).where("least < most")
    marks = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1)).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    is_copy = F.coalesce(F.col("doc_id") > F.col("least"), F.lit(False))
    return (
        slim.join(copied.select("content", "least"), "content", "left")
        .join(marks, "doc_id", "left")
        .select(
            "part", (F.col("mask") + F.when(is_copy, 1 << 4).otherwise(0)).alias("mask"),
            F.coalesce("good", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic"),
        )
    )


@lru_cache(maxsize=4)
def _orders(filters: int) -> np.ndarray:
    return np.array(list(permutations(range(filters))))


@lru_cache(maxsize=1 << 10)
def step_outcomes(mask: int, good: bool, toxic: bool, filters: int = len(FILTERS)) -> int:
    """The integer of a mask: for every order and step one field for each of ``COUNTS``, lowest first."""
    fails = (mask >> _orders(filters) & 1).astype(bool)
    before = np.cumsum(fails, axis=1) - fails
    removed = fails & (before == 0)
    outcomes = [~fails & (before == 0), removed, fails & (before > 0), fails & (fails.sum(axis=1) == 1)[:, None], removed & good, removed & toxic]
    return int.from_bytes(np.stack(outcomes, axis=-1).astype("<u8").tobytes(), "little")


def unpacked(total: int, filters: int = len(FILTERS)) -> np.ndarray:
    """The fields of a sum: orders, steps, ``COUNTS``."""
    shape = (*_orders(filters).shape, len(COUNTS))
    return np.frombuffer(total.to_bytes(8 * int(np.prod(shape)), "little"), dtype="<u8").reshape(shape).astype(np.int64)


def _sums(totals: dict[str, int]) -> pa.RecordBatch:
    packed = [n.to_bytes((n.bit_length() + 7) // 8, "little") for n in totals.values()]
    return pa.RecordBatch.from_arrays([pa.array(totals, pa.string()), pa.array(packed, pa.binary())], names=["part", "total"])


def _added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sum of the documents' integers for each part in a task; equal ones are added as a multiple."""
    totals: dict[str, int] = {}
    for batch in batches:
        counted = pa.Table.from_batches([batch]).group_by(["part", "mask", "good", "toxic"]).aggregate([([], "count_all")])
        for row in counted.to_pylist():
            outcomes = step_outcomes(row["mask"], row["good"], row["toxic"])
            totals[row["part"]] = totals.get(row["part"], 0) + row["count_all"] * outcomes
        if len(totals) > _HELD_PARTS:
            yield _sums(totals)
            totals = {}
    if totals:
        yield _sums(totals)


def _merged(rows: pa.Table) -> pa.Table:
    total = sum(int.from_bytes(packed.as_py(), "little") for packed in rows["total"])
    return pa.Table.from_batches([_sums({rows["part"][0].as_py(): total})])


def _report(rows: pa.Table) -> pa.Table:
    """A part's row for every order and step."""
    fields = unpacked(sum(int.from_bytes(packed.as_py(), "little") for packed in rows["total"]))
    orders = _orders(len(FILTERS))
    removed = np.zeros(len(FILTERS), dtype=np.int64)
    np.add.at(removed, orders, fields[:, :, COUNTS.index("removed")])
    columns = {
        "part": pa.array([rows["part"][0].as_py()] * orders.size, pa.string()),
        "filter_order": pa.array(["".join(FILTERS[i] for i in order) for order in orders for _ in order]),
        "step": pa.array(np.tile(np.arange(1, len(FILTERS) + 1, dtype=np.int32), len(orders))),
    }
    columns |= {name: pa.array(fields[:, :, i].ravel()) for i, name in enumerate(COUNTS)}
    return pa.table(columns | {"shapley": pa.array(removed[orders.ravel()])})


_REPORT = "part string, filter_order string, step int, " + ", ".join(f"{name} long" for name in (*COUNTS, "shapley"))


def audit(marked: DataFrame) -> DataFrame:
    """One row per part, order of the filters and step, from rows of ``part, mask, good, toxic``.

    ``kept`` counts the documents that are left after the step, ``removed`` those that it removes, ``redundant`` those that
    fail its filter but were removed earlier, ``unique_fails`` those that fail no other filter, ``good_lost`` and
    ``toxic_lost`` the removed ones with these labels. ``shapley`` adds up what the filter removes over all orders.
    """
    ship_package(marked.sparkSession)
    sums = marked.select("part", "mask", "good", "toxic").mapInArrow(_added, _SUMS)
    sums = sums.withColumn("share", F.spark_partition_id() % SHARES)
    return sums.groupBy("part", "share").applyInArrow(_merged, _SUMS).groupBy("part").applyInArrow(_report, _REPORT)


def audit_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit of five filters over all documents, for each language."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return audit(masks(read_documents(spark, data_dir), labels))
