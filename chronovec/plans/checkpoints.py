"""A store that keeps the best model checkpoint seen so far, judged by a monitored metric.

Each offered checkpoint carries its step and metric value. A better one (strictly lower for ``min``, strictly
higher otherwise; so ties keep the earlier step) is written to ``<path>/step=<n>`` and recorded in ``<path>/history``, from
which a store that is opened again knows its best step. Only then is the superseded folder removed, so a crash never leaves the
record without its checkpoint; a folder that an earlier run wrote stays. Offering the same step again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronovec.session import path_exists, remove_path


class CheckpointStore:
    def __init__(self, spark: SparkSession, path: str, mode: str = "min"):
        self.spark = spark
        self.path = path.rstrip("/")
        self.mode = mode
        self.best_step: int | None = None
        self.best_value: float | None = None
        self._written: set[int] = set()
        if path_exists(spark, f"{self.path}/history"):
            kept = spark.read.parquet(f"{self.path}/history")
            best = kept.orderBy("value" if mode == "min" else F.desc("value"), "step").first()
            self.best_step, self.best_value = best["step"], best["value"]

    def _better(self, value: float) -> bool:
        if self.best_value is None:
            return True
        return value < self.best_value if self.mode == "min" else value > self.best_value

    def offer(self, rows: DataFrame, step: int, value: float) -> bool:
        """Keep ``rows`` as the checkpoint of ``step`` if ``value`` beats the kept one; returns whether it did."""
        if step == self.best_step or not self._better(value):
            return False
        target = f"{self.path}/step={step}"
        rows.write.mode("overwrite").parquet(target)
        superseded, self.best_step, self.best_value = self.best_step, step, value
        self.spark.createDataFrame([(step, value)], "step long, value double").write.mode("append").parquet(
            f"{self.path}/history"
        )
        if superseded in self._written:
            remove_path(self.spark, f"{self.path}/step={superseded}")
        self._written.add(step)
        return True

    def read(self) -> DataFrame:
        if self.best_step is None or not path_exists(self.spark, f"{self.path}/step={self.best_step}"):
            raise ValueError("the store holds no checkpoint")
        return self.spark.read.parquet(f"{self.path}/step={self.best_step}")
