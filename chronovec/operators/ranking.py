"""Global positions and running sums without moving every row into one partition.

A window with no ``partitionBy`` sends the whole table to a single task. Instead the rows are range-partitioned on
the sort key (Spark samples the key to cut balanced ranges, so even one very large group is spread over many
partitions), sorted within each partition, and numbered locally. The numbered rows are written to the shared
folder once: the range bounds come from a sample, so two evaluations of the same plan could cut the ranges
differently, and the counts and the rows must see the same cut. The per-partition counts form a table with one
row per partition; its running offsets are broadcast back. The sort key must be total.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chronovec.session import materialize, new_work_dir

_LOW_BITS = (1 << 33) - 1


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)


def _sort_cols(order_cols: list) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order_cols]


def global_rank(df: DataFrame, order_cols: list, rank_col: str = "rank", num_partitions: int | None = None) -> DataFrame:
    """Add ``rank_col``: the 1-based position of each row in ascending ``order_cols`` order."""
    cols = _sort_cols(order_cols)
    n = _partitions(df, num_partitions)
    ordered = df.repartitionByRange(n, *cols).sortWithinPartitions(*cols)
    numbered = ordered.withColumn("_rid", F.monotonically_increasing_id()).withColumn(
        "_part", F.shiftright(F.col("_rid"), 33)
    )
    numbered = materialize(numbered, new_work_dir(df.sparkSession, "rank"))
    counts = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    return (
        numbered.join(F.broadcast(offsets), "_part")
        .withColumn(rank_col, F.col("_offset") + F.col("_rid").bitwiseAND(F.lit(_LOW_BITS)) + F.lit(1))
        .drop("_rid", "_part", "_offset")
    )


def prefix_sums(
    df: DataFrame,
    order_cols: list,
    value_cols: list[str],
    group_cols: list[str] | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``<value>_before`` for each value column: its sum over all earlier rows of the same group.

    Rows are ordered by ``group_cols`` then ``order_cols`` (a total order). The running sums are computed per range
    partition and shifted by the totals of the earlier partitions of the same group. The totals table has at most
    one row per partition and group, so Spark broadcasts it when it is small.
    """
    group_cols = group_cols or []
    cols = _sort_cols(group_cols + order_cols)
    n = _partitions(df, num_partitions)
    parted = df.repartitionByRange(n, *cols).withColumn("_part", F.spark_partition_id())
    parted = materialize(parted, new_work_dir(df.sparkSession, "prefix"))
    local_w = (
        Window.partitionBy("_part", *group_cols).orderBy(*_sort_cols(order_cols)).rowsBetween(Window.unboundedPreceding, -1)
    )
    local = parted
    for v in value_cols:
        local = local.withColumn(f"_{v}_local", F.coalesce(F.sum(v).over(local_w), F.lit(0)))
    totals = parted.groupBy("_part", *group_cols).agg(*[F.sum(v).alias(f"_{v}_tot") for v in value_cols])
    off_w = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_part",
        *group_cols,
        *[F.coalesce(F.sum(f"_{v}_tot").over(off_w), F.lit(0)).alias(f"_{v}_off") for v in value_cols],
    )
    out = local.join(offsets, ["_part", *group_cols])
    for v in value_cols:
        out = out.withColumn(f"{v}_before", F.col(f"_{v}_off") + F.col(f"_{v}_local"))
    return out.drop("_part", *[f"_{v}_local" for v in value_cols], *[f"_{v}_off" for v in value_cols])
