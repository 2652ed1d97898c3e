"""Vocabulary lookups of any size, and stores that are opened again."""

from __future__ import annotations

import pytest

from chronovec.operators.draws import decode_draws
from chronovec.operators.tokens import tokenize_words
from chronovec.plans.checkpoints import CheckpointStore
from chronovec.session import new_work_dir

VOCAB = [(0, "[PAD]"), (1, "[UNK]"), (2, "[CLS]"), (3, "[SEP]"), (5, "sun"), (6, "rain")]


def test_words_get_the_same_ids_from_a_shipped_and_a_joined_vocabulary(spark):
    vocab = spark.createDataFrame(VOCAB, "token_id long, token string")
    records = spark.createDataFrame([(1, "Sun, rain! sun snow"), (2, ""), (3, None), (3, None)], "id long, text string")
    expected = [(1, [2, 5, 6, 5, 1, 3]), (2, [2, 3]), (3, None), (3, None)]
    for limit in (100, 0):
        rows = tokenize_words(records, vocab, max_shipped=limit).orderBy("id").select("id", "token_ids").collect()
        assert [tuple(r) for r in rows] == expected


def test_ids_outside_the_vocabulary_decode_to_null(spark):
    vocab = spark.createDataFrame(VOCAB, "token_id long, token string")
    draws = spark.createDataFrame([(1, 5, [6, 4, 7, -1, 1 << 40]), (2, 1 << 32, None)], "example_id long, target long, context array<long>")
    rows = {r.example_id: r for r in decode_draws(draws, vocab).collect()}
    assert (rows[1].target_token, rows[1].context_tokens) == ("sun", ["rain", None, None, None, None])
    assert (rows[2].target_token, rows[2].context_tokens) == (None, None)


def test_a_reopened_store_refuses_a_worse_checkpoint(spark):
    path = new_work_dir(spark, "reopened")
    rows = spark.createDataFrame([(1,)], "a long")
    assert CheckpointStore(spark, path).offer(rows, 10, 0.5)
    store = CheckpointStore(spark, path)
    assert not store.offer(rows, 20, 0.6)
    assert store.offer(rows, 30, 0.4)
    assert CheckpointStore(spark, path).best_step == 30


def test_a_crash_before_the_record_keeps_the_old_checkpoint(spark, monkeypatch):
    path = new_work_dir(spark, "crashed-store")
    store = CheckpointStore(spark, path)
    assert store.offer(spark.range(2), 1, 0.5)
    monkeypatch.setattr(spark, "createDataFrame", lambda *_: 1 / 0)  # the step after writing the vectors
    with pytest.raises(ZeroDivisionError):
        store.offer(spark.range(3), 2, 0.4)
    monkeypatch.undo()
    reopened = CheckpointStore(spark, path)
    assert (reopened.best_step, reopened.read().count()) == (1, 2)
