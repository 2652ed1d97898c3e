"""A session without any settings of its own works."""

from __future__ import annotations

import os
import subprocess
import sys

PLAIN_SESSION = """
from pyspark.sql import SparkSession
from chronovec.session import Scratch, path_exists, work_root

spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
scratch = Scratch(spark, "plain")
assert scratch.keep("rows", spark.range(3)).count() == 3
path = scratch._paths["rows"]
assert path.startswith(work_root(spark)) and path_exists(spark, path)
scratch.drop("rows")
assert not path_exists(spark, path)
print("root", work_root(spark) == work_root(spark))
"""


def test_a_plain_local_session_stores_tables(tmp_path):
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = os.environ | {"SPARK_CONF_DIR": str(tmp_path), "PYTHONPATH": root}
    done = subprocess.run([sys.executable, "-c", PLAIN_SESSION], env=env, capture_output=True, text=True, timeout=300)
    assert "root True" in done.stdout, done.stderr[-2000:]
