"""Durable, idempotent sinks for streaming results, and how to read them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def versioned_writer(path: str, console: bool = False):
    """foreachBatch function writing each micro-batch to ``<path>/batch_id=N``.

    Rewriting a batch after a failure replaces exactly that batch's folder, so
    the sink is idempotent. With ``console`` the whole batch is also printed,
    which suits results with few rows.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        if console:
            batch = batch.persist()
            batch.show(batch.count(), truncate=False)
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
        if console:
            batch.unpersist()
    return write


def latest_batch(spark: SparkSession, path: str) -> DataFrame:
    """The rows of the newest batch (for complete-mode results)."""
    versions = spark.read.parquet(path)
    newest = versions.agg(F.max("batch_id")).first()[0]
    return versions.where(F.col("batch_id") == newest).drop("batch_id")
