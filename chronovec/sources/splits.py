"""Reading stored token splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronovec.operators.split import SPLITS


def read_split(spark: SparkSession, path: str, split: str) -> DataFrame:
    """The stored rows of one split; the filter prunes the other split folders at the scan."""
    if split not in SPLITS:
        raise ValueError(f"unknown split {split!r}; expected one of {SPLITS}")
    return spark.read.parquet(path).where(F.col("split") == F.lit(split))


def concat_splits(*splits: DataFrame) -> DataFrame:
    """Union stored splits back into one table, repeated rows kept."""
    out = splits[0]
    for s in splits[1:]:
        out = out.unionByName(s)
    return out
