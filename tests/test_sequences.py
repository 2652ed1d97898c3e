"""Orders, batches, padding and stored splits against hand-worked rows. All rows are made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from chronovec.plans.posts import prepare_post_splits
from chronovec.session import new_work_dir, path_exists
from chronovec.sources.splits import concat_splits, read_split

# entity_id, record_id, pos, time, label, token_id, inv_freq; upper case sorts before lower case
EVENTS = [
    ("bob", 7, 1, 2.0, 1, 12, 0.5), ("bob", 7, 0, 2.0, 1, 11, 0.5), ("bob", 3, 0, 2.0, 0, 10, 1.0),
    ("Bob", 9, 0, 5.0, None, 13, 1.0), ("bob", 8, 0, -1.0, 1, 12, 0.5), ("ann", 1, 0, 0.0, 0, 14, 1.0),
]


@pytest.fixture()
def events(spark):
    return spark.createDataFrame(EVENTS, "entity_id string, record_id bigint, pos int, time double, label bigint, "
                                         "token_id bigint, inv_freq double")


@pytest.fixture()
def sequences(spark):
    rows = [(f"e{i % 3}", i, [5] * (i + 1), i + 1, None if i == 4 else i % 2) for i in range(7)]
    return spark.createDataFrame(rows, "entity_id string, record_id bigint, token_ids array<bigint>, length int, label bigint")


def test_stored_splits_are_reused_and_a_dev_run_writes_nothing(spark, events):
    many = events.crossJoin(spark.range(10).withColumnRenamed("id", "copy")).withColumn(
        "entity_id", F.concat("entity_id", F.col("copy").cast("string"))).drop("copy")
    path = new_work_dir(spark, "splits-test")
    dev = prepare_post_splits(many, path, dev_run=True)
    assert dev.count() == 60 and not path_exists(spark, path)

    stored = prepare_post_splits(many, path)
    assert sorted(map(str, stored.collect())) == sorted(map(str, dev.collect()))
    again = prepare_post_splits(many.limit(0), path, regenerate=False)
    assert again.count() == 60

    parts = [read_split(spark, path, name) for name in ("train", "val", "test")]
    authors = [{r["entity_id"] for r in part.select("entity_id").collect()} for part in parts]
    assert sum(map(len, authors)) == len(set.union(*authors)) == 30 and len(authors[0]) == 24
    whole = concat_splits(*parts).select(*many.columns)
    assert sorted(map(str, whole.collect())) == sorted(map(str, many.collect()))
    with pytest.raises(ValueError, match="unknown split"):
        read_split(spark, path, "dev")
