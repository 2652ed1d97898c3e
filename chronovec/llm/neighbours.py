"""Approximate nearest neighbours by several shifted Hilbert orderings of projected vectors.

Vectors are turned to their principal axes, fitted on a bounded sample. Each ordering takes other axes, shifts them and
sorts all rows along a Hilbert curve through them. A query is compared with the rows near it in every ordering, by exact
distances; the nearest over all orderings are returned. How far to look is measured, not set: for ``PROBES`` sample
queries the true neighbours are found by comparing them with every row, and the window is made wide enough to hold
``COVERED`` of these neighbours in at least one ordering. Where distances hardly differ, windows grow wide by themselves.

Of equal vectors only as many as could be returned are indexed, those with the least ids, so copies don't fill a window.

Defined cases: vectors that are null, zero, of another length than most or that hold null or non-finite components take no
part; rows with one ``vec_id`` aren't neighbours of each other, and as a query such an id is taken once; ties go to the
lesser id; with fewer rows than asked for, all are returned; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chronovec.operators.ranking import global_rank
from chronovec.session import materialize, new_work_dir, ship_package

NEAREST = 10
CURVES, AXES, BITS = 8, 8, 7
SAMPLE, PROBES, COVERED = 4_096, 64, 0.97
BLOCK = 16_384
QUERY_STEP = 100


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places along a Hilbert curve of integer points (rows), by Skilling's transposition of their bits."""
    x = cells.T.astype(np.int64)
    for q in (1 << b for b in range(bits - 1, 0, -1)):
        for i in range(len(x)):
            high = (x[i] & q) > 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & (q - 1))
            x[0] ^= np.where(high, q - 1, swap)
            x[i] ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for q in (1 << b for b in range(bits - 1, 0, -1)):
        flip ^= np.where(x[-1] & q, q - 1, 0)
    x ^= flip
    keys = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for row in x:
            keys = keys << 1 | (row >> b & 1)
    return keys


@dataclass
class Orderings:
    """Projections, and the range and shift of every projected axis, of all orderings together."""

    axes: np.ndarray
    low: np.ndarray
    span: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, seed: int = 11) -> Orderings:
        centred = sample - sample.mean(axis=0)
        _, axes = np.linalg.eigh(centred.T @ centred)
        chosen = np.arange(CURVES * AXES) % axes.shape[1]
        axes = axes[:, ::-1][:, chosen]
        low, high = np.quantile(sample @ axes, [0.001, 0.999], axis=0)
        span = np.maximum(high - low, 1e-9) * 1.25
        return cls(axes, low - np.random.default_rng(seed).random(len(low)) * span * 0.2, span)

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        cells = np.clip((vectors @ self.axes - self.low) / self.span, 0, 1) * ((1 << BITS) - 1)
        return np.stack([hilbert_keys(cells[:, i : i + AXES], BITS) for i in range(0, CURVES * AXES, AXES)], axis=1)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)


def nearest(queries: np.ndarray, own: np.ndarray, rows: np.ndarray, ids: np.ndarray, count: int) -> Iterator[tuple]:
    """``query number, id, distance`` of each query's nearest rows other than its own, ties to the lesser id."""
    squares = (rows**2).sum(axis=1)
    for first in range(0, len(queries), 256):
        some = queries[first : first + 256]
        rough = squares - 2 * some @ rows.T + (some**2).sum(axis=1)[:, None]
        rough[own[first : first + 256, None] == ids] = np.inf
        # All within rounding of the last place are looked at exactly, so that ties are settled by id.
        bound = np.partition(rough, min(count, len(ids)) - 1, axis=1)[:, min(count, len(ids)) - 1] + 1e-9 * (1 + squares.max())
        for i, chosen in enumerate(rough <= bound[:, None]):
            at = np.flatnonzero(chosen & np.isfinite(rough[i]))
            exact = np.sqrt(((rows[at] - some[i]) ** 2).sum(axis=1))
            for j in np.lexsort((ids[at], exact))[:count]:
                yield first + i, int(ids[at[j]]), float(exact[j])


_FOUND = "query_id long, vec_id long, score double"


def _found(query_ids: np.ndarray, rows: Iterator[tuple]) -> pa.Table:
    rows = list(rows)
    numbers, ids, scores = zip(*rows, strict=True) if rows else ((), (), ())
    return pa.table(
        {
            "query_id": pa.array([int(query_ids[n]) for n in numbers], pa.int64()),
            "vec_id": pa.array(ids, pa.int64()),
            "score": pa.array(scores, pa.float64()),
        }
    )


def _best(found: DataFrame, count: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, vector`` of the rows that take part, vectors as doubles."""
    rows = vectors.where("vec_id IS NOT NULL").select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector")
    )
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False)))
    usual = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return rows.where(F.size("vector") == (usual.size if usual else 0))


def _exact(queries: DataFrame, rows: DataFrame, count: int) -> DataFrame:
    """The true neighbours of a few queries, which travel to all rows."""
    held = queries.toArrow()
    own, wanted = held["vec_id"].to_numpy(), _matrix(held["vector"].combine_chunks())

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = nearest(wanted, own, _matrix(batch["vector"]), batch["vec_id"].to_numpy(), count)
                yield from _found(own, found).to_batches()

    return _best(rows.mapInArrow(compare, _FOUND), count)


def _window(placed: DataFrame, truth: DataFrame) -> int:
    """The least distance along the orderings at which ``COVERED`` of the true neighbours are met in one of them."""
    places = placed.select("vec_id", "curve", "place")
    ends = truth.join(places.withColumnRenamed("vec_id", "query_id").withColumnRenamed("place", "from"), "query_id")
    apart = ends.join(places, ["vec_id", "curve"]).groupBy("query_id", "vec_id").agg(F.min(F.abs(F.col("place") - F.col("from"))).alias("apart"))
    return int(apart.agg(F.percentile("apart", F.lit(COVERED))).first()[0] or 0) + 1


def search(vectors: DataFrame, is_query: Callable[[], object], count: int = NEAREST) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the nearest rows found for each query, from rows of ``vec_id, embedding``."""
    spark = vectors.sparkSession
    ship_package(spark)
    rows = materialize(usable(vectors), new_work_dir(spark, "vectors"))
    queries = rows.where(is_query()).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toArrow()
    if not sample.num_rows:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sent = spark.sparkContext.broadcast(Orderings.fit(_matrix(sample["vector"].combine_chunks())))

    @F.arrow_udf("array<bigint>")
    def curve_keys(column: pa.Array) -> pa.Array:
        return pa.array(list(sent.value.keys(_matrix(column))) if len(column) else [], pa.list_(pa.int64()))

    alike = Window.partitionBy("vector").orderBy("vec_id")
    index = rows.distinct().withColumn("copy", F.row_number().over(alike)).where(F.col("copy") <= count + 1).drop("copy")
    points = index.withColumn("asks", F.lit(False)).unionByName(queries.withColumn("asks", F.lit(True)))
    points = points.select("vec_id", "vector", "asks", F.posexplode(curve_keys("vector")).alias("curve", "key"))
    placed = global_rank(points, ["curve", "key", "vec_id", "asks"], "place")
    placed = materialize(placed, new_work_dir(spark, "curves"))

    probes = queries.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PROBES)
    reach = _window(placed.where("NOT asks"), _exact(probes, index, count))
    block = F.floor(F.col("place") / BLOCK)
    near = F.sequence(F.floor((F.col("place") - reach) / BLOCK), F.floor((F.col("place") + reach) / BLOCK))
    asked = placed.where("asks").select("vec_id", "vector", "curve", F.explode(near).alias("block"))
    held = placed.where("NOT asks").select("vec_id", "vector", "curve", block.alias("block"))

    def compare(asking: pa.Table, rows: pa.Table) -> pa.Table:
        own = asking["vec_id"].to_numpy()
        if not len(own) or not rows.num_rows:
            return _found(own, iter(()))
        wanted, found = (_matrix(t["vector"].combine_chunks()) for t in (asking, rows))
        return _found(own, nearest(wanted, own, found, rows["vec_id"].to_numpy(), count))

    met = asked.groupBy("curve", "block").cogroup(held.groupBy("curve", "block")).applyInArrow(compare, _FOUND)
    return _best(met, count).select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest rows found for every hundredth embedding."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", "embedding")
    return search(vectors, lambda: F.col("vec_id") % QUERY_STEP == 0)
