"""Draw frequencies, split sizes and structural laws of the samplers, on small made-up timelines."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from chronovec.operators import sampling as smp
from chronovec.operators.split import split_by_entity, split_sizes

# The token rows of one author: (record_id, pos, time, token_id, inv_freq), weights summing to 6.2.
ANN = [
    (101, 0, 0.0, 2, 0.2), (101, 1, 0.0, 5, 0.5), (101, 2, 0.0, 7, 0.5), (101, 3, 0.0, 3, 0.2),
    (102, 0, 0.25, 2, 0.2), (102, 1, 0.25, 6, 0.5), (102, 2, 0.25, 7, 0.5), (102, 3, 0.25, 8, 1.0),
    (102, 4, 0.25, 10, 1.0), (102, 5, 0.25, 3, 0.2),
    (103, 0, 2.0, 2, 0.2), (103, 1, 2.0, 5, 0.5), (103, 2, 2.0, 9, 0.5), (103, 3, 2.0, 3, 0.2),
]


@pytest.fixture()
def tokens(spark):
    rows = [("ann", r, p, t, 1, tok, w) for r, p, t, tok, w in ANN] + [("bob", 201, 0, 0.5, 0, 4, 1.0)]
    return spark.createDataFrame(
        rows, "entity_id string, record_id bigint, pos int, time double, label bigint, token_id bigint, inv_freq double"
    )


def _within(observed: int, n: int, p: float) -> bool:
    return abs(observed - n * p) <= 4 * math.sqrt(n * p * (1 - p)) + 1e-9


def test_target_draws_follow_inverse_frequency(spark, tokens):
    n = 2000
    got = smp.sample_targets(tokens, n, seed=5).where("entity_id = 'ann'")
    counts = {r["token_id"]: r["c"] for r in got.groupBy("token_id").agg(F.count(F.lit(1)).alias("c")).collect()}
    total_w = sum(w for *_, w in ANN)
    for tok in {t for _, _, _, t, _ in ANN}:
        p = sum(w for _, _, _, t, w in ANN if t == tok) / total_w
        assert _within(counts.get(tok, 0), n, p), (tok, counts.get(tok), p)
    assert got.count() == n


def test_time_context_of_a_fixed_target(spark, tokens):
    n = 2000
    target = spark.createDataFrame([("ann", d, 101, 1, 0.0, 5) for d in range(1, n + 1)],
                                   "entity_id string, draw int, record_id bigint, pos int, time double, token_id bigint")
    pos = smp.sample_time_context(tokens, target, sigma=0.25, seed=9)
    w = pos.withColumn("rec", F.when(F.col("dt") == 0.0, 101).when(F.col("dt") == 0.25, 102).otherwise(103))
    counts = {r["rec"]: r["c"] for r in w.groupBy("rec").agg(F.count(F.lit(1)).alias("c")).collect()}
    assert _within(counts.get(101, 0), n, 0.523616)
    assert _within(counts.get(102, 0), n, 0.476384)
    assert counts.get(103, 0) == 0


def test_rows_too_far_away_to_be_drawn_get_no_number(spark, tokens, monkeypatch):
    seen = []
    uniform = smp.keyed.uniform
    monkeypatch.setattr(smp.keyed, "uniform", lambda *parts: F.when(F.assert_true(F.abs("dt") < 2.5).isNull(), uniform(*parts)))
    far = tokens.where("entity_id = 'ann'").withColumn("time", F.when(F.col("record_id") == 103, 50.0).otherwise(F.col("time")))
    for record, dt in ((101, {0.0, 0.25}), (103, {0.0})):
        target = far.where((F.col("record_id") == record) & (F.col("pos") == 0)).withColumn("draw", F.explode(F.sequence(F.lit(1), F.lit(50))))
        seen.append({r["dt"] for r in smp.sample_time_context(far, target, sigma=0.25, seed=9).collect()} == dt)
    assert seen == [True, True]


def test_time_context_can_exclude_the_target(spark, tokens):
    target = spark.createDataFrame([("bob", 1, 201, 0, 0.5, 4)],
                                   "entity_id string, draw int, record_id bigint, pos int, time double, token_id bigint")
    assert smp.sample_time_context(tokens, target, exclude_self=True).count() == 0
    assert smp.sample_time_context(tokens, target).count() == 1


def test_window_context_stays_in_the_window(spark, tokens):
    positioned = smp.timeline_positions(tokens)
    targets = smp.sample_targets(positioned, 500, seed=3, extra_fields=["tpos", "n_events"])
    pos = smp.sample_window_context(positioned, targets, window=2, seed=3)
    rows = pos.collect()
    assert {r["entity_id"] for r in rows} == {"ann"}
    assert all(1 <= abs(r["offset"]) <= 2 for r in rows)
    first = targets.where("entity_id = 'ann' and tpos = 1").select("draw")
    firsts = pos.join(first, "draw").where("entity_id = 'ann'").collect()
    assert {r["positive"] for r in firsts} <= {5, 7}


def test_window_context_by_places_is_that_by_positions(spark, tokens):
    positioned = smp.timeline_positions(tokens)
    targets = smp.sample_targets(positioned, 50, seed=3, extra_fields=["tpos", "n_events"])
    expected = smp.sample_window_context(positioned, targets, window=2, seed=3)
    found = smp.sample_window_context(*smp.placed_targets(tokens, 50, seed=3), window=2, seed=3)
    assert sorted(found.collect()) == sorted(expected.collect())
    assert found.count() == 50


def test_draws_among_all_rows_build_no_text(spark, tokens, capsys):
    targets = smp.sample_targets(tokens, 2)
    for drawn in (targets, smp.sample_time_context(tokens, targets)):
        drawn.explain()
        plan = capsys.readouterr().out
        assert "xxhash64" in plan and "md5" not in plan


def test_negatives_are_uniform_and_in_range(spark):
    ex = spark.range(3000).select(F.col("id").cast("string").alias("entity_id"), F.lit(1).alias("draw"))
    neg = smp.sample_negatives(ex, 20, k=10, seed=1)
    flat = neg.select(F.explode("negatives").alias("t"))
    counts = {r["t"]: r["c"] for r in flat.groupBy("t").agg(F.count(F.lit(1)).alias("c")).collect()}
    assert set(counts) <= set(range(20))
    assert all(_within(counts.get(t, 0), 30000, 1 / 20) for t in range(20))
    assert smp.sample_negatives(ex.limit(2), 20, k=0).first()["negatives"] == []


def test_examples_have_the_right_shape(spark, tokens):
    ex = smp.skipgram_examples(tokens, 11, draws=3, k=10, seed=2).collect()
    assert len(ex) == 6
    assert all(len(r["context"]) == 11 and r["labels"] == [1.0] + [0.0] * 10 for r in ex)


def test_draws_do_not_depend_on_partitioning(spark, tokens):
    a = smp.skipgram_examples(tokens, 11, draws=4, seed=8)
    b = smp.skipgram_examples(tokens.repartition(7), 11, draws=4, seed=8)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


@pytest.mark.parametrize("n,sizes", [(10, (8, 1, 1)), (15, (12, 1, 2)), (150, (120, 15, 15))])
def test_split_sizes(spark, n, sizes):
    assert split_sizes(n) == sizes
    ents = spark.range(n).select(F.col("id").cast("string").alias("entity_id"))
    out = split_by_entity(ents, 0.8, 42)
    got = {r["split"]: r["c"] for r in out.groupBy("split").agg(F.count(F.lit(1)).alias("c")).collect()}
    assert (got.get("train"), got.get("val"), got.get("test")) == sizes
    again = split_by_entity(ents.repartition(3), 0.8, 42)
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, again.collect()))


def test_too_few_entities_raise(spark):
    ents = spark.createDataFrame([("a",), ("b",), ("c",)], "entity_id string")
    with pytest.raises(ValueError):
        split_by_entity(ents)
