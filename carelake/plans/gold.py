"""Silver to gold: one labelled feature row per kept admission."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelake.operators.features import build_features
from carelake.plans.silver import type_tables
from carelake.sources import layers, tables
from carelake.specs import CHILD_TABLES, GOLD_INPUT_TABLES, REQUIRED_TABLES


def typed_sources(spark: SparkSession, source_dir: str, names=GOLD_INPUT_TABLES) -> dict[str, DataFrame]:
    """The listed source tables of a folder with silver typing applied, in memory."""
    present = tables.table_paths(spark, source_dir)
    return type_tables({n: tables.read_path(spark, present[n]) for n in names if n in present})


def gold_from_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold features computed straight from a folder of source tables, without writing layers."""
    return build_features(typed_sources(spark, source_dir))


def run_gold(spark: SparkSession, silver_root: str, gold_path: str) -> DataFrame:
    """Read the silver layer, build gold and replace the gold dataset whole.

    Admissions and patients are mandatory (a missing one raises); each absent
    child table leaves out its columns. Returns the gold dataset as written.
    """
    silver = layers.read_layer(spark, silver_root, required=REQUIRED_TABLES, optional=CHILD_TABLES)
    gold = build_features(silver)
    layers.write_layer(gold, gold_path, mode="replace")
    return spark.read.parquet(gold_path)
