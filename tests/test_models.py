"""Worked examples for scoring, one update step, search, the classifier and the metrics."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from chronovec.jobs import models
from chronovec.operators import metrics as met
from chronovec.operators.draws import score_cells
from chronovec.operators.vectors import init_embeddings, knn_l2

T = {0: [1.0, 1.0], 1: [1.0, 0.0], 2: [0.0, 1.0], 3: [-1.0, 0.0]}
C = {0: [0.0, 0.0], 1: [1.0, 1.0], 2: [2.0, 0.0], 3: [-1.0, 1.0]}
EXAMPLES = [(1, [2, 0, 3]), (2, [1, 3, 0]), (3, [1, 3, 2])]


@pytest.fixture()
def examples(spark):
    rows = [(i, 0, t, c, [1.0, 0.0, 0.0]) for i, (t, c) in enumerate(EXAMPLES)]
    return spark.createDataFrame(rows, "example_id bigint, epoch int, target bigint, context array<bigint>, labels array<double>")


def test_knn_ties_and_self_match(spark):
    vectors = spark.createDataFrame([(k, v) for k, v in T.items()], "token_id bigint, vector array<double>")
    queries = vectors.where("token_id in (0, 1)").select(F.col("token_id").alias("query_id"), "vector")
    rows = knn_l2(queries, vectors, k=10).orderBy("query_id", "rank").collect()
    q1 = [(r["token_id"], r["sq_dist"]) for r in rows if r["query_id"] == 1]
    q0 = [(r["token_id"], r["sq_dist"]) for r in rows if r["query_id"] == 0]
    assert q1 == [(1, 0.0), (0, 1.0), (2, 2.0), (3, 4.0)]
    assert q0 == [(0, 0.0), (1, 1.0), (2, 1.0), (3, 5.0)]


def test_knn_matches_brute_force_on_random_vectors(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(300, 8))
    base[7] = base[9]  # a duplicated vector makes an exact tie
    vectors = spark.createDataFrame([(i, base[i].tolist()) for i in range(300)], "token_id bigint, vector array<double>")
    queries = vectors.where("token_id < 20").select(F.col("token_id").alias("query_id"), "vector")
    got = knn_l2(queries, vectors.repartition(5), k=5).orderBy("query_id", "rank").collect()
    for q in range(20):
        d = ((base - base[q]) ** 2).sum(1)
        want = sorted(range(300), key=lambda i: (d[i], i))[:5]
        assert [r["token_id"] for r in got if r["query_id"] == q] == want


def _identity_layers():
    eye = np.eye(2)
    return [(eye, np.zeros(2)), (eye, np.zeros(2)), (eye, np.zeros(2)), (np.array([[1.0, -1.0]]), np.zeros(1))]


def test_auroc_exact_and_one_class(spark):
    rows = [("a", 0.1, 0), ("a", 0.4, 0), ("a", 0.4, 1), ("a", 0.8, 1), ("b", 0.3, 1), ("b", 0.5, 1)]
    df = spark.createDataFrame(rows, "g string, score double, label bigint")
    out = {r["g"]: r for r in met.auroc(df, ["g"]).collect()}
    assert out["a"]["auroc"] == pytest.approx(0.875)
    assert out["b"]["auroc"] is None
    zero = {r["g"]: r for r in met.auroc(df, ["g"], zero_for_one_class=True).collect()}
    assert zero["b"]["auroc"] == 0.0


def test_best_step_rule(spark):
    hist = spark.createDataFrame([("r", 1, 0.5), ("r", 2, 0.314), ("r", 3, 0.311), ("r", 4, 0.311)],
                                 "run_id string, step long, value double")
    assert met.best_rows(hist, ["run_id"], mode="min").first()["step"] == 3
    assert met.best_rows(hist, ["run_id"], mode="max").first()["step"] == 1


def test_bce_is_finite_for_large_logits(spark):
    df = spark.createDataFrame([(1000.0, 0.0), (-1000.0, 1.0), (1000.0, 1.0)], "z double, y double")
    vals = [r[0] for r in df.select(met.bce_cell("z", "y")).collect()]
    assert vals == pytest.approx([1000.0, 1000.0, 0.0])


def test_init_embeddings_moments_and_repeatability(spark):
    ids = spark.range(400).select(F.col("id").alias("token_id"))
    a = init_embeddings(ids, 64, seed=7, std=2.0)
    values = np.array([v for r in a.collect() for v in r["vector"]])
    assert abs(values.mean()) < 4 * 2.0 / np.sqrt(values.size)
    assert abs(values.std() / 2.0 - 1) < 0.02
    b = init_embeddings(ids.repartition(3), 64, seed=7, std=2.0)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_evaluations_add_up_in_one_history_table(spark, small_dir):
    first = models.evaluate_history_report(spark, small_dir)
    before = spark.read.parquet(models.evaluation_history(spark))
    kept = before.count()
    second = models.evaluate_history_report(spark, small_dir)
    steps = models.evaluate_classifier(spark, small_dir).count()
    assert first.columns == ["stage", "step", "split", "metric", "value"]
    assert first.count() == second.count() > 0
    history = spark.read.parquet(models.evaluation_history(spark))
    assert history.count() == kept + second.count() + 2 * steps
    assert history.select("evaluation").distinct().count() == before.select("evaluation").distinct().count() + 2
