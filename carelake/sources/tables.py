"""Opening the clinical source tables of a folder by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelake.sources import files

_SUFFIXES = (".parquet", ".csv.gz", ".csv")


def stem(name: str) -> str:
    """Table name of a file or folder: its name without a known suffix."""
    low = name.lower()
    for suffix in _SUFFIXES:
        if low.endswith(suffix):
            return name[: -len(suffix)]
    return name


def table_paths(spark: SparkSession, folder: str) -> dict[str, str]:
    """Lower-case table name to path for every table-like entry of ``folder``."""
    return {stem(name).lower(): path for name, path in files.list_names(spark, folder)}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` of ``folder``; Parquet by default, CSV by suffix."""
    paths = table_paths(spark, folder)
    key = name.lower()
    if key not in paths:
        raise FileNotFoundError(f"table {name} not found in {folder}")
    return read_path(spark, paths[key])


def read_path(spark: SparkSession, path: str) -> DataFrame:
    low = path.lower()
    if low.endswith((".csv", ".csv.gz")):
        from carelake.sources.raw import read_raw
        return read_raw(spark, path)
    return spark.read.parquet(path)


def read_tables(spark: SparkSession, folder: str, names) -> dict[str, DataFrame]:
    return {n: read_table(spark, folder, n) for n in names}
