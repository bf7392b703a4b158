"""What is wrong with a set of related tables, counted before anything is built from them."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.functions.columns import parse_time


def _finding(table: str, column: str, problem: str, checked: Column, failing: Column) -> Column:
    return F.struct(F.lit(table).alias("table_name"), F.lit(column.lower()).alias("column_name"), F.lit(problem).alias("problem"),
                    checked.cast("long").alias("checked"), failing.cast("long").alias("failing"))


def _columns(name: str, table: DataFrame, times: tuple) -> DataFrame:
    """Missing values of every column and unreadable times, in one pass."""
    found = [_finding(name, c, "missing", F.count("*"), F.count_if(F.col(c).isNull())) for c in table.columns]
    for field in table.schema:
        if field.name.lower() in times:
            unread = parse_time(field.name).isNull() if isinstance(field.dataType, T.StringType) else F.lit(False)
            found.append(_finding(name, field.name, "bad_time", F.count(field.name), F.count_if(F.col(field.name).isNotNull() & unread)))
    return table.agg(F.array(*found).alias("found")).select(F.inline("found"))


def _repeats(name: str, table: DataFrame) -> DataFrame:
    """Repeated rows, and different rows that share the first column's value.

    Rows travel as their key and a hash of all columns, so wide rows cost no more
    than narrow ones. Whether a value is null is hashed too, as hashing skips nulls.
    """
    key = table.columns[0]
    whole = F.xxhash64(*[F.col(c) for c in table.columns], *[F.col(c).isNull() for c in table.columns])
    rows = table.groupBy(F.col(key).alias("key"), whole.alias("row")).agg(F.count("*").alias("n"))
    keys = rows.groupBy("key").agg(F.sum("n").alias("n"), F.count("*").alias("different"))
    n, different = F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("different"), F.lit(0))
    return keys.agg(F.array(_finding(name, key, "repeated_row", n, n - different),
                            _finding(name, key, "shared_key", different, different - F.count("*"))).alias("found")).select(F.inline("found"))


def _orphans(tables: Mapping[str, DataFrame], parents: Mapping[str, str]) -> DataFrame:
    """Values that the parent table lacks, for all tables and keys in one join.

    Values are counted per table before they are shuffled, so a value that many rows
    share is one row per task.
    """
    def present(table: DataFrame) -> list[str]:
        return [c for c in parents if c in {x.lower() for x in table.columns}]

    known = reduce(DataFrame.unionByName, [
        tables[t].where(F.col(c).isNotNull()).select(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")).distinct()
        for c, t in parents.items()]).withColumn("known", F.lit(True))
    used = reduce(DataFrame.unionByName, [
        table.select(F.lit(name).alias("table_name"), F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])).alias("v")).select("table_name", "v.*")
        for name, table in tables.items() if (columns := [c for c in present(table) if parents[c] != name])])
    counts = used.groupBy("table_name", "column_name", "value").agg(F.count("value").alias("n"))
    return counts.join(known, ["column_name", "value"], "left").groupBy("table_name", "column_name").agg(
        F.sum("n").alias("checked"), F.sum(F.when(F.col("known").isNull(), F.col("n")).otherwise(0)).alias("failing")).select(
        "table_name", "column_name", F.lit("no_parent").alias("problem"), "checked", "failing")


def audit_tables(tables: Mapping[str, DataFrame], parents: Mapping[str, str], times: Mapping[str, tuple]) -> DataFrame:
    """One row per table, column and problem, also where nothing fails.

    ``parents`` names the table in which each key column is looked up, ``times`` the
    columns of each table that hold times as text. An empty table has no references
    to report.
    """
    parts = [part for name, table in tables.items() for part in (_columns(name, table, times.get(name, ())), _repeats(name, table))]
    return reduce(DataFrame.unionByName, [*parts, _orphans(tables, parents)])
