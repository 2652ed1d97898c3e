"""Restarts and replays of the streaming and upsert stores neither lose nor double rows."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from chronovec.jobs import posts, streams
from chronovec.plans.records import merge_records, read_merged
from chronovec.session import new_work_dir
from chronovec.streaming import ingest


def _sorted(df):
    return sorted(map(tuple, df.collect()))


def test_upsert_is_idempotent_and_order_free(spark, small_dir):
    recs = posts.post_records(spark, small_dir)
    once = new_work_dir(spark, "upsert-once")
    merge_records(spark, recs, once)
    merge_records(spark, recs, once)
    # Later posts come first, so each batch has an earliest post of its own.
    late = F.col("time") > 30
    split = new_work_dir(spark, "upsert-split")
    merge_records(spark, recs.where(late), split)
    merge_records(spark, recs.where(~late), split)
    merged = _sorted(read_merged(spark, once))
    assert merged == _sorted(read_merged(spark, split))
    assert len(merged) == recs.select("entity_id", "record_id").distinct().count()


def test_feed_stopped_within_a_batch_neither_loses_nor_doubles_rows(spark, small_dir, monkeypatch):
    feed, store = new_work_dir(spark, "feed"), new_work_dir(spark, "stopped-stream")
    raw = spark.read.parquet(os.path.join(small_dir, "raw_posts.parquet"))
    for part in range(3):  # an author's posts, and repeats of one post, are spread over the files
        mine = F.pmod(F.xxhash64("date", "text"), F.lit(3)) == part
        raw.where(mine).unionByName(raw.limit(5)).coalesce(1).write.mode("append").parquet(feed)

    add = ingest.add_batch

    def stop_at_second(rows, path, batch):
        if batch == 1:
            raise RuntimeError("stopped after the quarantine was written")
        add(rows, path, batch)

    monkeypatch.setattr(ingest, "add_batch", stop_at_second)
    with pytest.raises(StreamingQueryException):
        ingest.ingest_post_records(spark, feed, store, files_per_trigger=1)
    table = f"{store}/table"
    before = read_merged(spark, table, ingest.POST_ORIGIN).count()
    monkeypatch.undo()
    ingest.ingest_post_records(spark, feed, store, files_per_trigger=1)
    merged = _sorted(read_merged(spark, table, ingest.POST_ORIGIN))
    assert before < len(merged)
    assert merged == _sorted(streams.stream_post_records(spark, small_dir))
    ingest.ingest_post_records(spark, feed, store, files_per_trigger=1)
    assert merged == _sorted(read_merged(spark, table, ingest.POST_ORIGIN))


def test_stream_counts_equal_batch_counts(spark, small_dir):
    counts = streams.stream_post_token_counts(spark, small_dir)
    batch = posts.token_counts(spark, small_dir)
    assert sorted(map(tuple, counts.collect())) == sorted(map(tuple, batch.collect()))


def test_visit_token_stream_restart(spark, small_dir):
    store = new_work_dir(spark, "visit-restart")
    source = os.path.join(small_dir, "visit_codes.parquet")
    streams.ingest_visit_tokens(spark, source, store)
    n1 = spark.read.parquet(f"{store}/tokens").count()
    streams.ingest_visit_tokens(spark, source, store)
    n2 = spark.read.parquet(f"{store}/tokens").count()
    assert n1 == n2
    assert spark.read.parquet(f"{store}/tokens").select("record_id", "pos").distinct().count() == n1
