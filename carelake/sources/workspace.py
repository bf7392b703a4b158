"""Where jobs put intermediate layers, checkpoints and stream state.

The work area is the shared folder named by ``spark.checkpoint.dir``, so that
everything written there survives the loss of an executor. Only a local
session without that setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_CONF = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """The session's shared work folder, creating a local one when unset."""
    root = spark.conf.get(_CONF, None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {_CONF} to a folder every executor can reach before running jobs on {master}")
    root = tempfile.mkdtemp(prefix="carelake-")
    spark.conf.set(_CONF, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the work folder for one run of ``name``."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` write to the shared work folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(work_root(spark))


def with_row_keys(table: DataFrame) -> tuple[DataFrame, str]:
    """``table`` with a key of its own for every row, and the name of that column.

    The rows are written to the work folder, so a key stays with its row however
    often the result is read.
    """
    key = "row_key"
    while key in map(str.lower, table.columns):
        key += "_"
    path = fresh_path(table.sparkSession, "rows")
    table.withColumn(key, F.monotonically_increasing_id()).write.parquet(path)
    return table.sparkSession.read.parquet(path), key
