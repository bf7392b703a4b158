"""Layer datasets: write-once and replace writes, layer scans, legacy calendars."""

from __future__ import annotations

import contextlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from carelake.sources import files

_REBASE_WRITE_CONFS = (
    "spark.sql.parquet.datetimeRebaseModeInWrite",
    "spark.sql.parquet.int96RebaseModeInWrite",
)


class UnfinishedOutputError(RuntimeError):
    """A target holds files of an earlier write that never completed."""


class MissingTableError(FileNotFoundError):
    """A mandatory table of a layer is absent."""


@contextlib.contextmanager
def in_legacy_calendar(df: DataFrame):
    """``df`` in a session that writes Parquet timestamps with the hybrid Julian/Gregorian calendar.

    Files written from it carry a marker that makes every later read rebase them
    back, so very old values (masked birth dates centuries before admission)
    round-trip exactly. The settings belong to that session alone: writes that run
    at the same time elsewhere keep the default.
    """
    own = df.sparkSession.newSession()
    own.conf.set("spark.sql.session.timeZone", df.sparkSession.conf.get("spark.sql.session.timeZone"))
    for k in _REBASE_WRITE_CONFS:
        own.conf.set(k, "LEGACY")
    name = f"legacy_{uuid.uuid4().hex}"
    df.createGlobalTempView(name)
    try:
        yield own.table(f"global_temp.{name}")
    finally:
        own.catalog.dropGlobalTempView(name)


def write_layer(df: DataFrame, path: str, mode: str = "once", partition_by=None,
                rebase: str = "CORRECTED") -> bool:
    """Write ``df`` as Parquet at ``path``; return whether anything was written.

    mode 'once' skips a target that already holds a finished dataset, so a
    rerun changes nothing, and raises on a target holding an unfinished
    earlier write. mode 'replace' overwrites the target whole. rebase
    'LEGACY' writes timestamps with the legacy calendar for this call only.
    """
    spark = df.sparkSession
    if mode == "once":
        if files.is_finished(spark, path):
            return False
        if files.has_content(spark, path):
            raise UnfinishedOutputError(f"{path} holds an unfinished earlier write")
        save_mode = "errorifexists"
    elif mode == "replace":
        save_mode = "overwrite"
    else:
        raise ValueError(f"unknown write mode {mode!r}")
    with in_legacy_calendar(df) if rebase.upper() == "LEGACY" else contextlib.nullcontext(df) as rows:
        writer = rows.write.mode(save_mode)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
    return True


def read_dataset(spark: SparkSession, path: str, rebase: str | None = None) -> DataFrame:
    reader = spark.read
    if rebase:
        reader = reader.option("datetimeRebaseMode", rebase).option("int96RebaseMode", rebase)
    return reader.parquet(path)


def read_layer(spark: SparkSession, root: str, required=(), optional=()) -> dict[str, DataFrame]:
    """Open the named datasets of a layer folder.

    Names compare without regard to case; the result maps each requested name
    (lower case) to its DataFrame. A missing required dataset raises
    ``MissingTableError``; a missing optional one is skipped.
    """
    found = {name.lower(): path for name, path in files.list_names(spark, root)}
    missing = [n for n in required if n.lower() not in found]
    if missing:
        raise MissingTableError(f"mandatory table(s) {', '.join(n.upper() for n in missing)} missing in {root}")
    out = {}
    for name in list(required) + list(optional):
        key = name.lower()
        if key in found:
            out[key] = spark.read.parquet(found[key])
    return out


def layer_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: upper-case name and row count, as one Spark job."""
    from pyspark.sql import functions as F

    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name.upper()).alias("table_name"), "row_count") for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
