"""Whitening of embeddings: principal components of unit variance, fitted on all vectors.

Entries are turned into whole numbers, ``floor(64 * entry) + 1000000``, so that counts and sums are exact. Three passes fit
the components:

1. Each partition keeps the spectrum of its rows up to date, one centred rank-one update per row (see ``spectra``).
2. Partitions' spectra are merged, again by rank-one updates, first in groups and then all together.
3. Rayleigh-Ritz refinement: the covariance is summed up in the coordinates of the merged eigenvectors. It is all but
   diagonal there, and its own small eigenproblem turns them into eigenvectors to double precision.

What is brought together are matrices of one vector's width squared, one per partition and then ``GROUPS`` of them.

Defined cases: vectors take no part if they are null, hold a null, non-finite or immense (``2**50``) entry, have no entry or
another length than most; zero vectors do take part. Directions in which the vectors don't vary can't be whitened and
give no component, so a single vector, or copies of one, give no rows. Repeated rows count and are returned each time; an
empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronovec.llm.spectra import Spectrum
from chronovec.session import materialize, new_work_dir, ship_package

COMPONENTS = 32
SCALE, SHIFT = 64, 1_000_000
LARGEST = 2.0**50
GROUPS = 64
ROWS = 4_096
LEAST_SHARE = 1e-12  # of the largest variance; what is below is rounding


def whole_numbers(vectors: DataFrame) -> DataFrame:
    """``vec_id, x`` for the rows of ``vec_id, embedding`` that take part."""
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("v"))
    fits = F.forall("v", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < LARGEST))
    rows = rows.where(F.coalesce(fits & (F.size("v") > 0), F.lit(False)))
    rows = materialize(
        rows.select("vec_id", F.transform("v", lambda c: F.floor(c * SCALE) + SHIFT).alias("x")),
        new_work_dir(vectors.sparkSession, "whole-numbers"),
    )
    usual = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return rows.where(F.size("x") == (usual["size"] if usual else 0))


@dataclass
class Centre:
    """The number of vectors and their exact sums."""

    count: int
    sums: np.ndarray

    def apart(self, column: pa.Array) -> np.ndarray:
        """``count * x - sums`` of every vector, exact."""
        x = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
        return x * self.count - self.sums

    def centred(self, column: pa.Array) -> np.ndarray:
        return self.apart(column) / self.count


def _matrices(rows: DataFrame, make: Callable, add: Callable) -> bytes | None:
    """Sum up rows in every partition by ``make`` and bring the results together by ``add``, in groups and then at once."""

    def made(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = make(batches)
        if found is not None:
            yield pa.RecordBatch.from_arrays([pa.array([found], pa.binary())], names=["sum"])

    def added(table: pa.Table) -> pa.Table:
        return pa.table({"sum": pa.array([add([row.as_py() for row in table["sum"]])], pa.binary())})

    parts = rows.select("x").mapInArrow(made, "sum binary").withColumn("share", F.spark_partition_id() % GROUPS)
    found = [row["sum"] for row in parts.groupBy("share").applyInArrow(added, "sum binary").collect()]
    return bytes(add(found)) if found else None


def merged_spectrum(rows: DataFrame, centre: Centre) -> Spectrum:
    """The spectrum of all rows, by rank-one updates within and between partitions."""
    size = len(centre.sums)

    def spectrum(batches: Iterator[pa.RecordBatch]) -> bytes | None:
        found = Spectrum.empty(size)
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS):
                for row in centre.centred(batch["x"].slice(first, ROWS)):
                    found.add(row)
        return found.packed() if found.count else None

    def merge(parts: list[bytes]) -> bytes:
        found = Spectrum.unpacked(parts[0], size)
        for part in parts[1:]:
            found.merge(Spectrum.unpacked(part, size))
        return found.packed()

    return Spectrum.unpacked(_matrices(rows, spectrum, merge), size)


def covariance(rows: DataFrame, centre: Centre, axes: np.ndarray) -> np.ndarray:
    """The covariance of the centred rows in the coordinates of ``axes``."""
    width = axes.shape[1]

    def products(batches: Iterator[pa.RecordBatch]) -> bytes | None:
        total, seen = np.zeros((width, width)), False
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS):
                turned = centre.centred(batch["x"].slice(first, ROWS)) @ axes
                total, seen = total + turned.T @ turned, True
        return total.tobytes() if seen else None

    def add(parts: list[bytes]) -> bytes:
        return np.sum([np.frombuffer(part) for part in parts], axis=0).tobytes()

    return np.frombuffer(_matrices(rows, products, add)).reshape(width, width) / centre.count


@dataclass
class Whitening:
    """``axes`` turn a centred vector into components of unit variance; ``explained`` is each one's share of the variance."""

    centre: Centre
    axes: np.ndarray
    explained: np.ndarray
    identity_error: float


def fit(rows: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit the whitening on all rows of ``x``; none if they don't vary."""
    ship_package(rows.sparkSession)
    totals = rows.select(F.posexplode("x").alias("at", "x")).groupBy("at").agg(F.count("x").alias("n"), F.sum("x").alias("sum"))
    totals = totals.orderBy("at").collect()  # one row for each entry of a vector
    if not totals:
        return None
    centre = Centre(int(totals[0]["n"]), np.array([row["sum"] for row in totals], dtype=np.int64))
    basis, _ = np.linalg.qr(merged_spectrum(rows, centre).vectors)
    values, turn = np.linalg.eigh(covariance(rows, centre, basis))
    values, axes = values[::-1], (basis @ turn)[:, ::-1]
    kept = int((values[:components] > LEAST_SHARE * values[0]).sum()) if values[0] > 0 else 0
    if not kept:
        return None
    whitened = axes[:, :kept] / np.sqrt(values[:kept])
    error = np.abs(covariance(rows, centre, whitened) - np.eye(kept)).max()
    return Whitening(centre, whitened, values[:kept] / values.sum(), float(error))


def whiten(rows: DataFrame, fitted: Whitening) -> DataFrame:
    """``vec_id, deviation, whitened``: the squared distance from the sums, exact, and the array of components."""

    def turned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS):
                part = batch.slice(first, ROWS)
                apart = fitted.centre.apart(part["x"])
                exact = [Decimal(sum(c * c for c in row)) for row in apart.tolist()]
                found = apart / fitted.centre.count @ fitted.axes
                yield pa.RecordBatch.from_arrays(
                    [part["vec_id"], pa.array(exact, pa.decimal128(38, 0)), pa.array(list(found), pa.list_(pa.float64()))],
                    names=["vec_id", "deviation", "whitened"],
                )

    kind = rows.schema["vec_id"].dataType.simpleString()
    return rows.select("vec_id", "x").mapInArrow(turned, f"vec_id {kind}, deviation decimal(38,0), whitened array<double>")


_OUTPUT = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def whiten_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leading 32 whitened components of every embedding, one row each, with figures of the fit."""
    rows = whole_numbers(spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", "embedding"))
    fitted = fit(rows)
    if fitted is None:
        return spark.createDataFrame([], _OUTPUT)
    shares = F.array(*[F.lit(float(share)) for share in fitted.explained])
    found = whiten(rows, fitted).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return found.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(fitted.centre.count).cast("long").alias("n"),
        F.col("deviation").cast("long").alias("deviation"), "whitened", F.get(shares, F.col("at")).alias("explained"),
        F.lit(fitted.identity_error).alias("identity_error"),
    )
