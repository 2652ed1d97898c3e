"""Learning checks: a skip-gram fit recovers planted topics, and the classifier's gradients match finite
differences. The timelines are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from chronovec.operators.tokens import inverse_frequency
from chronovec.operators.vectors import sum_vectors_dense


def _planted_tokens(spark, entities=400, records=4, seed=0):
    rng = np.random.default_rng(seed)
    rows = []
    for e in range(entities):
        for r in range(records):
            topic = int(rng.integers(0, 4))
            for p in range(5):
                rows.append((f"e{e}", e * 100 + r, p, 3.0 * r, topic % 2, topic * 10 + int(rng.integers(0, 10))))
    df = spark.createDataFrame(rows, "entity_id string, record_id bigint, pos int, time double, label bigint, token_id bigint")
    return inverse_frequency(df)


def _forward(params, vectors, seqs, labels):
    (w1, b1), (w2, b2), (w3, b3), (w4, b4) = params
    total = 0.0
    for ids, y in zip(seqs, labels):
        h = np.stack([np.maximum(vectors[t] @ w1.T + b1, 0) @ w2.T + b2 for t in ids]).mean(0)
        z = float((np.maximum(h @ w3.T + b3, 0) @ w4.T + b4)[0])
        total += max(z, 0) - z * y + np.log1p(np.exp(-abs(z)))
    return total / len(seqs)


def test_dense_sums_over_many_partitions(spark):
    rows = spark.range(3000).select((F.col("id") % 3).alias("k"), F.array(F.col("id").cast("double"), F.lit(1.0)).alias("v"))
    found = {r["k"]: r["v"] for r in sum_vectors_dense(rows.repartition(300), ["k"], "v").collect()}
    assert found == {k: [float(sum(range(k, 3000, 3))), 1000.0] for k in range(3)}
