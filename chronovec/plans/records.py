"""A store of post rows that merges them into one record per author and post id.

Each batch of rows is one folder under ``<path>/rows``, and adding a batch never touches another one's folder. A batch that
is added again under its name replaces itself, so a run that broke off is mended by repeating its last batch. Records are
merged when they are read: from the distinct rows of all batches, whatever the batches and their order. The earliest row by
``(ts, label, text)`` gives the label, texts are joined with one space in that order, and ``n_rows`` counts the distinct
rows. Rows keep their wall-clock time; days are counted on reading, from a fixed origin or the earliest row of the store.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronovec.functions.text import days_since

ROW_COLUMNS = ["entity_id", "record_id", "ts", "label", "text"]
KEY = ["entity_id", "record_id"]


def add_batch(rows: DataFrame, path: str, batch: str | int) -> None:
    """Store a batch of rows (``entity_id, record_id, ts, label, text``) under its name."""
    rows.select(*ROW_COLUMNS).write.mode("overwrite").parquet(f"{path}/rows/batch={batch}")


def records_from_rows(rows: DataFrame) -> DataFrame:
    """One merged record per key, with the time of its earliest row."""
    ordered = F.sort_array(F.collect_list(F.struct("ts", "label", "text")))
    grouped = rows.select(*ROW_COLUMNS).distinct().groupBy(*KEY).agg(ordered.alias("_rows"))
    first = F.element_at("_rows", 1)
    return grouped.select(
        *KEY,
        first["ts"].alias("ts"),
        first["label"].alias("label"),
        F.array_join(F.transform("_rows", lambda r: r["text"]), " ").alias("text"),
        F.size("_rows").cast("long").alias("n_rows"),
    )


def read_merged(spark: SparkSession, path: str, origin: str | None = None) -> DataFrame:
    """The merged records; ``time`` is in days since ``origin``, or else since the earliest row of the store."""
    rows = spark.read.parquet(f"{path}/rows")
    start = F.lit(origin).cast("timestamp_ntz") if origin else rows.agg(F.min("ts")).scalar()
    return records_from_rows(rows).select(*KEY, days_since(start, F.col("ts")).alias("time"), "label", "text", "n_rows")


def merge_records(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    """Add ``rows`` to the store at ``path`` as a batch of their own and return the merged records table."""
    add_batch(rows, path, uuid.uuid4().hex)
    return read_merged(spark, path)
