"""Session helpers: where jobs keep their intermediate tables, and shipping the package to Python workers."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

_SHIPPED: set[str] = set()


# Settings the jobs are designed for: adaptive execution re-plans joins and aggregates from runtime sizes,
# splits skewed join partitions (one author may hold a large share of all rows) and merges small partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The samplers group by the key they join on. Only with this are a hot author's rows split all the same.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply :data:`RECOMMENDED_CONF` to a session."""
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)
    return spark


def work_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and stored tables.

    It is the cluster's ``spark.checkpoint.dir``. A local session that has none gets a fresh checkpoint folder of its
    own, which later calls find again. A cluster session without the setting is refused, because a machine-local folder
    is not visible to every executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="chronovec-"))
    return spark.sparkContext.getCheckpointDir()


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A folder under the shared root that no other run uses."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet and read it back, which cuts the lineage and survives executor loss."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def remove_path(spark: SparkSession, path: str) -> None:
    """Delete a folder this run wrote itself, such as a superseded model state; callers never pass input paths."""
    fs, hpath = _fs_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


class Scratch:
    """Tables that a job writes for itself, each in a folder of its own that is removed once nothing reads it."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.name = spark, name
        self._paths: dict[str, str] = {}

    def keep(self, table: str, df: DataFrame) -> DataFrame:
        """Write ``df`` and read it back."""
        self._paths[table] = new_work_dir(self.spark, f"{self.name}-{table}")
        return materialize(df, self._paths[table])

    def drop(self, *tables: str) -> None:
        for table in tables:
            remove_path(self.spark, self._paths.pop(table))


def ship_package(spark: SparkSession) -> None:
    """Make ``chronovec`` importable in Python workers, once per application."""
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="chronovec-pkg-")
    zip_path = os.path.join(out_dir, "chronovec.zip")
    with zipfile.ZipFile(zip_path, "w") as zf:
        for folder, _, files in os.walk(pkg_dir):
            for fname in files:
                if fname.endswith(".py") or fname.endswith(".sql"):
                    full = os.path.join(folder, fname)
                    rel = os.path.relpath(full, os.path.dirname(pkg_dir))
                    zf.write(full, rel)
    sc.addPyFile(zip_path)
    _SHIPPED.add(app)
