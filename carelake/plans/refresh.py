"""Keeping a stored gold table up to date without building it anew."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions import group_bucket
from carelake.operators.features import build_features
from carelake.operators.ranking import materialize
from carelake.specs import GOLD_KEY, LABEL

BUCKET = "patient_bucket"
#: Parts of the stored table; an update rewrites only the parts of patients whose rows changed.
BUCKETS = 64


def _write(gold: DataFrame, path: str, mode: str) -> None:
    parted = gold.withColumn(BUCKET, group_bucket("subject_id", BUCKETS)).hint("rebalance", BUCKET)
    parted.write.mode(mode).option("partitionOverwriteMode", "dynamic").partitionBy(BUCKET).parquet(path)


def store_gold(tables: Mapping[str, DataFrame], path: str) -> None:
    """Build gold from typed tables and store it in parts, by patient."""
    _write(build_features(tables), path, "errorifexists")


def refresh_gold(spark: SparkSession, path: str, tables: Mapping[str, DataFrame], delivered: DataFrame) -> DataFrame:
    """Update the gold table at ``path`` after ``delivered`` admissions; return the rows that changed.

    ``tables`` holds the typed tables with the delivered admissions included. A late
    stay can become the next admission of an earlier one, so all stays of the
    patients concerned are computed anew, from their own child rows. All other
    patients' rows stay as they are. One row per changed admission: hadm_id,
    subject_id, change ('added', 'altered' or 'removed') and the label before and
    after. Delivering the same admissions again changes nothing.
    """
    concerned = materialize(delivered.select(F.col("subject_id").cast("bigint")).distinct())
    admissions = tables["admissions"].join(concerned, "subject_id", "left_semi")
    stays = admissions.select(GOLD_KEY)
    own = {name: table if name == "patients" else table.join(stays, GOLD_KEY, "left_semi")
           for name, table in tables.items() if name != "admissions"}
    fresh = materialize(build_features({**own, "admissions": admissions}))
    stored = spark.read.parquet(path)
    old = stored.join(concerned, "subject_id", "left_semi")

    def rows(gold: DataFrame, name: str) -> DataFrame:
        return gold.select(GOLD_KEY, F.struct(*fresh.columns).alias(name))

    before, after = F.col("before"), F.col("after")
    change = F.when(before.isNull(), "added").when(after.isNull(), "removed").otherwise("altered")
    changes = materialize(rows(old, "before").join(rows(fresh, "after"), GOLD_KEY, "full").where(~before.eqNullSafe(after)).select(
        GOLD_KEY, F.coalesce("after.subject_id", "before.subject_id").alias("subject_id"), change.alias("change"),
        F.col(f"before.{LABEL}").alias("label_before"), F.col(f"after.{LABEL}").alias("label_after")))
    touched = [r[0] for r in changes.select(group_bucket("subject_id", BUCKETS)).distinct().collect()]
    if touched:
        others = stored.where(F.col(BUCKET).isin(touched)).join(concerned, "subject_id", "left_anti").drop(BUCKET)
        _write(others.unionByName(fresh.where(group_bucket("subject_id", BUCKETS).isin(touched))), path, "overwrite")
    return changes
