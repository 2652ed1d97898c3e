"""Dividing entities into train, validation and test sets of exact sizes."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronovec.functions import keyed
from chronovec.operators.ranking import global_rank

SPLITS = ("train", "val", "test")


def split_sizes(n: int, train_size: float = 0.8) -> tuple[int, int, int]:
    """``floor(train_size·n)`` train, half of the rest (rounded down) validation, the remainder test."""
    n_train = math.floor(train_size * n)
    n_val = math.floor((n - n_train) / 2)
    return n_train, n_val, n - n_train - n_val


def split_by_entity(
    df: DataFrame, train_size: float = 0.8, seed: int = 42, entity_col: str = "entity_id", allow_empty: bool = False
) -> DataFrame:
    """One row per distinct entity with its ``split``; no entity spans two splits.

    Entities are ordered by a keyed uniform of seed and entity (a seeded shuffle that does not depend on
    partitioning) and cut at the exact sizes of :func:`split_sizes`. An empty split raises unless ``allow_empty``.
    """
    entities = df.select(entity_col).where(F.col(entity_col).isNotNull()).distinct()
    n = entities.count()
    n_train, n_val, n_test = split_sizes(n, train_size)
    if min(n_train, n_val, n_test) < 1 and not allow_empty:
        raise ValueError(f"{n} entities cannot fill three splits: sizes {n_train}/{n_val}/{n_test}")
    shuffled = entities.withColumn("_u", keyed.text_uniform(seed, "split", F.col(entity_col)))
    ranked = global_rank(shuffled, ["_u", entity_col], "_rank")
    split = (
        F.when(F.col("_rank") <= n_train, F.lit("train"))
        .when(F.col("_rank") <= n_train + n_val, F.lit("val"))
        .otherwise(F.lit("test"))
    )
    return ranked.select(entity_col, split.alias("split"))


def split_column(df: DataFrame, train_size: float = 0.8, seed: int = 42, entity_col: str = "entity_id") -> Column:
    """The split that :func:`split_by_entity` gives each entity of ``df``, as a column for any table of these entities.

    The shuffled order of the entities is cut at two places, so two values decide every row and no table is joined.
    """
    place = F.struct(keyed.text_uniform(seed, "split", F.col(entity_col)).alias("u"), F.col(entity_col).alias("entity"))
    ends = split_by_entity(df, train_size, seed, entity_col).groupBy("split").agg(F.max(place).alias("end")).collect()
    end = {row["split"]: F.struct(F.lit(row["end"]["u"]).alias("u"), F.lit(row["end"]["entity"]).alias("entity")) for row in ends}
    return F.when(place <= end["train"], F.lit("train")).when(place <= end["val"], F.lit("val")).otherwise(F.lit("test"))


def write_by_split(tokens: DataFrame, path: str) -> None:
    """Write ``tokens`` partitioned by ``split``. Every task keeps a file open for each split, so no row is sorted."""
    conf, name = tokens.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(name)
    conf.set(name, str(len(SPLITS)))
    try:
        tokens.write.mode("overwrite").partitionBy("split").parquet(path)
    finally:
        conf.set(name, before)


def attach_split(tokens: DataFrame, assignment: DataFrame, entity_col: str = "entity_id") -> DataFrame:
    """Add each row's split. The assignment has one row per entity; AQE broadcasts it when it is small and
    splits the partitions of a very large entity otherwise."""
    return tokens.join(assignment.select(entity_col, "split"), entity_col)
