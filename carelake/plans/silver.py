"""Bronze to silver: parse the clinical time columns, drop nothing."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from carelake.functions.columns import to_timestamp_column
from carelake.sources import layers
from carelake.specs import SILVER_TIME_COLUMNS


def apply_types(df: DataFrame, time_columns) -> DataFrame:
    """Replace each listed text column by its parsed UTC timestamp, in place.

    Values that are not exactly ``yyyy-MM-dd HH:mm:ss`` naming a real instant
    become null; no row is dropped and no job fails. Absent optional columns
    are skipped; columns already typed as timestamps or dates are converted.
    """
    types = {f.name.lower(): f.dataType for f in df.schema.fields}
    casts = {}
    for c in time_columns:
        key = c.lower()
        if key in types:
            actual = next(f.name for f in df.schema.fields if f.name.lower() == key)
            casts[actual] = to_timestamp_column(actual, types[key])
    return df.withColumns(casts) if casts else df


def type_tables(tables: Mapping[str, DataFrame], spec: Mapping[str, tuple] = SILVER_TIME_COLUMNS) -> dict[str, DataFrame]:
    """Silver view of each table: listed time columns parsed, other tables unchanged."""
    return {name: apply_types(df, spec.get(name.lower(), ())) for name, df in tables.items()}


def run_silver(spark: SparkSession, bronze_root: str, silver_root: str,
               spec: Mapping[str, tuple] = SILVER_TIME_COLUMNS, parallelism: int = 8) -> dict[str, bool]:
    """Write every bronze dataset to silver once, with its time columns parsed.

    Finished silver datasets are skipped, so a rerun changes nothing. Tables
    are written concurrently. Returns dataset name to whether this run wrote
    it.
    """
    from concurrent.futures import ThreadPoolExecutor

    from carelake.sources import files

    def write(entry: tuple[str, str]) -> tuple[str, bool]:
        name, path = entry
        df = apply_types(spark.read.parquet(path), spec.get(name.lower(), ()))
        return name, layers.write_layer(df, f"{silver_root}/{name}", mode="once")

    datasets = files.list_names(spark, bronze_root)
    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(datasets)))) as pool:
        return dict(pool.map(write, datasets))
