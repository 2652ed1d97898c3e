"""Stored model tables: embedding checkpoints, classifier checkpoints, fit history and stored training draws.

Checkpoints keep vectors as ``array<float>``; every reader widens them to ``array<double>`` before any arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def widen(vec) -> Column:
    """An array of floats as an array of doubles."""
    vec = F.col(vec) if isinstance(vec, str) else vec
    return F.transform(vec, lambda x: x.cast("double"))


def checkpoint_vectors(checkpoints: DataFrame, run_id: str, step: int, matrix: str | None = None) -> DataFrame:
    """``[matrix,] token_id, vector`` of one run and step; the filters reach the Parquet scan."""
    rows = checkpoints.where((F.col("run_id") == F.lit(run_id)) & (F.col("step") == F.lit(step)))
    if matrix is not None:
        return rows.where(F.col("matrix") == F.lit(matrix)).select("token_id", widen("vector").alias("vector"))
    return rows.select("matrix", "token_id", widen("vector").alias("vector"))


def checkpoint_layers(checkpoints: DataFrame, run_id: str, step: int) -> DataFrame:
    """``layer, unit, weights, bias`` of one classifier run and step, weights widened to double."""
    rows = checkpoints.where((F.col("run_id") == F.lit(run_id)) & (F.col("step") == F.lit(step)))
    return rows.select("layer", "unit", widen("weights").alias("weights"), F.col("bias").cast("double").alias("bias"))


def layers_to_numpy(layers: DataFrame) -> list[tuple]:
    """The classifier's dense layers as ``[(W, b), ...]`` NumPy pairs on the driver, in layer order.

    Layers are model-sized (hidden size squared at most), never data-sized.
    """
    import numpy as np

    rows = layers.orderBy("layer", "unit").collect()
    out: dict[int, list] = {}
    for r in rows:
        out.setdefault(int(r["layer"]), []).append(r)
    result = []
    for layer in sorted(out):
        units = out[layer]
        w = np.array([list(u["weights"]) for u in units], dtype=np.float64)
        b = np.array([float(u["bias"]) for u in units], dtype=np.float64)
        result.append((w, b))
    return result


def layers_from_numpy(spark, params: list[tuple]) -> DataFrame:
    """The inverse of :func:`layers_to_numpy`: one row per layer and output unit."""
    rows = []
    for i, (w, b) in enumerate(params, start=1):
        for u in range(w.shape[0]):
            rows.append((i, u, [float(x) for x in w[u]], float(b[u])))
    return spark.createDataFrame(rows, "layer int, unit int, weights array<double>, bias double")
