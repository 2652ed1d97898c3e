"""An author with four fifths of all events spreads over tasks, and draws stay as they are. All rows are made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from chronovec.operators import sampling as smp


@pytest.fixture(scope="module")
def events(spark):
    """100,000 events, of which 80,000 are Ann's and the others belong to 500 authors."""
    rows = spark.range(100_000)
    author = F.when(F.col("id") % 5 > 0, F.lit("ann")).otherwise(F.concat(F.lit("u"), (F.col("id") / 5 % 500).cast("int")))
    return rows.select(
        author.alias("entity_id"), F.col("id").alias("record_id"), F.lit(0).alias("pos"), (F.col("id") / 1000).alias("time"),
        (F.col("id") % 97).alias("token_id"), (1.0 / (1 + F.col("id") % 7)).alias("inv_freq"))


@pytest.fixture()
def shuffled_joins(spark):
    names = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in names}
    for name, value in names.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def test_rows_of_the_heavy_author_spread_over_tasks(events, shuffled_joins):
    targets = smp.sample_targets(events)
    joined = smp._join_targets(events, targets, "entity_id").where("entity_id = 'ann'")
    tasks = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(tasks) == 80_000
    assert len(tasks) >= 4 and max(tasks) <= 40_000


def test_kernel_weights_by_hand(spark):
    rows = [("ann", 1, 0, 0.0, 5), ("ann", 2, 0, 0.25, 6), ("ann", 3, 0, 50.0, 7), ("bob", 4, 0, 3.0, 8)]
    tokens = spark.createDataFrame(rows, "entity_id string, record_id bigint, pos int, time double, token_id bigint")
    found = {r["record_id"]: r for r in smp.time_kernel_weights(tokens, smp.first_targets(tokens)).collect()}
    assert found[1]["prob"] == pytest.approx(1 / (1 + 0.6065306597))
    assert found[2]["prob"] == pytest.approx(0.6065306597 / (1 + 0.6065306597))
    assert found[3]["prob"] == 0.0 and found[3]["dt"] == 50.0 and found[3]["log_w"] == pytest.approx(-19999.5326)
    assert found[4]["prob"] == 1.0 and found[4]["log_w"] == pytest.approx(0.4673558)
