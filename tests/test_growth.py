"""Growing splits, closeness in time and neighbours among entities, on rows made up for the tests."""

from __future__ import annotations

import logging
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from chronovec.operators.affinity import affinity, close_pairs
from chronovec.plans.posts import prepare_post_tokens
from chronovec.plans.split_store import SplitStore
from chronovec.sources.posts import POST_SCHEMA, read_records

VOCAB = ["[PAD]", "[UNK]", "[CLS]", "[SEP]", "[MASK]", "happy", "sad", "dog", "game"]


def _posts(authors: range, day: int) -> list[tuple]:
    draw = random.Random(day)
    words = VOCAB[5:]
    return [
        (4 * (a % 2), 10 * a + i % 3, f"Mon Apr {day:02d} 0{i}:00:00 PDT 2009", "x", f"u{a}", " ".join(draw.choices(words, k=3)))
        for a in authors
        for i in range(3)
    ]


def test_splits_grow_without_moving_anyone(spark, tmp_path):
    vocab = spark.createDataFrame([(i, t, i < 5) for i, t in enumerate(VOCAB)], "token_id long, token string, is_special boolean")
    first, second = _posts(range(20), 6), _posts(range(15, 32), 13)
    store = SplitStore(spark, str(tmp_path))
    frames = [spark.createDataFrame(rows, POST_SCHEMA) for rows in (first, second, first + second)]
    assert store.add(read_records(frames[1]), vocab)
    before = {r.entity_id: r.split for r in store.read().collect()}
    assert store.add(read_records(frames[0]), vocab)
    got = store.read()
    after = {r.entity_id: r.split for r in got.collect()}
    assert before.items() <= after.items() and len(after) == 32
    assert Counter(after[a] for a in after.keys() - before.keys()) == {"train": 12, "val": 1, "test": 2}
    whole = prepare_post_tokens(frames[2], vocab)
    rows = lambda frame: Counter(tuple(r) for r in frame.select(whole.columns).collect())
    assert rows(got) == rows(whole)
    assert not store.add(read_records(frames[0]).repartition(3), vocab) and len(store.deliveries()) == 2
    assert {r.entity_id: r.split for r in store.read().collect()} == after


def test_affinity_equals_all_pairs(spark):
    draw = random.Random(1)
    day = 86400
    rows = [("hot", draw.choice("abcdef"), draw.randrange(90 * day)) for _ in range(400)]
    rows += [(draw.choice("pqr"), draw.choice("abcdef"), draw.randrange(9) * day // 2) for _ in range(90)]
    weight, entities = defaultdict(float), defaultdict(set)
    for i, (entity, token, at) in enumerate(rows):
        for other, token_b, at_b in rows[:i]:
            if entity == other and token != token_b and abs(at - at_b) <= 1.5 * day:
                pair = min(token, token_b), max(token, token_b)
                weight[pair] += math.exp(-(((at - at_b) / day) ** 2) / (2 * 0.25**2))
                entities[pair].add(entity)
    sums = Counter()
    for pair, w in weight.items():
        sums.update(dict.fromkeys(pair, w))
    events = spark.createDataFrame(rows, "entity_id string, token string, seconds long")
    got = {(r.token_a, r.token_b): r for r in affinity(events).collect()}
    assert got.keys() == weight.keys()
    for (a, b), r in got.items():
        assert (r.n_entities, r.weight) == (len(entities[a, b]), pytest.approx(weight[a, b]))
        assert r.lift == pytest.approx(weight[a, b] * sum(sums.values()) / (sums[a] * sums[b]))
    assert affinity(events.limit(0)).count() == 0


def test_pairs_of_one_patient_spread_over_tasks(spark):
    events = spark.range(20_000).select(F.lit("hot").alias("entity_id"), (F.col("id") % 7).cast("string").alias("token"),
                                        (F.col("id") * 40_000).alias("seconds"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        tasks = [r["count"] for r in close_pairs(events, 129_600).groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(tasks) >= 8 or max(tasks) <= 0.5 * sum(tasks)
