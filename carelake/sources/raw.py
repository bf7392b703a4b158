"""Raw exports: header CSV read as text, and lineage stamping for bronze."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LINEAGE_COLUMNS = ("bronze_ingestion_timestamp", "bronze_source_file", "bronze_table_name")


def has_broken_lines(spark: SparkSession, path: str) -> bool:
    """Whether a quoted field of the CSV file holds a line break.

    Such a line has an odd number of quotes, as doubled quotes count twice. The
    lines are read by many tasks, which stop at the first one found.
    """
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return not spark.read.text(path).where(quotes % 2 == 1).isEmpty()


def read_raw(spark: SparkSession, path: str, multiline: bool | None = None) -> DataFrame:
    """Read header CSV (plain or gzip) with every column as text.

    Schema inference stays off, so codes keep their leading zeros. Rows that
    are too short are padded with nulls and longer ones cut to the header's
    width; empty fields are null. Doubled quotes inside a quoted field are one
    quote, and with ``multiline`` a quoted field may hold line breaks. Such a file
    is read by a single task, as gzip files are anyway, so by default a plain file
    is read that way only if it has such fields.
    """
    if multiline is None:
        multiline = path.lower().endswith(".gz") or has_broken_lines(spark, path)
    return (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("mode", "PERMISSIVE")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multiline)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def with_lineage(df: DataFrame, table: str, at: dt.datetime | str | Column | None = None) -> DataFrame:
    """Add ingestion time, source file and table name to every row.

    ``at`` defaults to the query's start time, one value for all rows. The
    source file is the full URI from the file scan's hidden metadata column,
    so ``df`` must come straight from a file-based read.
    """
    if at is None:
        when = F.current_timestamp()
    elif isinstance(at, Column):
        when = at
    else:
        text = at.strftime("%Y-%m-%d %H:%M:%S.%f") if isinstance(at, dt.datetime) else str(at)
        when = F.to_timestamp(F.concat(F.lit(text), F.lit("Z")), "yyyy-MM-dd HH:mm:ss[.SSSSSS]X")
    return df.select(
        "*",
        when.alias("bronze_ingestion_timestamp"),
        F.col("_metadata.file_path").alias("bronze_source_file"),
        F.lit(table).alias("bronze_table_name"),
    )
