"""Moments at which a measured value changes to a new level."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.operators.ranking import materialize, running_totals

#: What the largest deviation exceeds in one of a hundred series without a shift.
ONE_PERCENT_LEVEL = 1.63


def level_shifts(values: DataFrame, by: str, order: Column, value: str, at: str, ranges: Column,
                 limit: float = ONE_PERCENT_LEVEL) -> DataFrame:
    """Stretches of constant level per group: start, rows and mean.

    A stretch is divided where the running sum of the distances from its mean is
    largest, if that sum exceeds ``limit`` deviations times the root of its rows,
    and both parts are treated likewise. All stretches of one depth are tried at
    once. The running sums are made a single time, along ``order`` and its
    ``ranges``; within a stretch, they only lack what lies before it. Finished
    stretches leave the table, so later rounds read only what may still change.
    """
    ones = materialize(values.select(by, at, order.alias("order"), F.col(value).alias("x"), F.lit(1).alias("one"), ranges.alias("range")))
    rows = materialize(running_totals(ones, [by], "order", ["one", "x"], F.col("range")).select(
        by, at, "x", F.col("cum_one").alias("place"), F.col("cum_x").alias("sum"), F.lit(0).cast("long").alias("begin")))
    finished = []
    while not rows.isEmpty():
        stretches = materialize(rows.groupBy(by, "begin").agg(
            F.count("*").alias("n"), F.avg("x").alias("mean"), F.stddev_pop("x").alias("deviation"),
            F.min_by(F.col("sum") - F.col("x"), "place").alias("before"), F.min(at).alias("started_at")))
        i = F.col("place") - F.col("begin")
        off = F.abs(F.col("sum") - F.col("before") - i * F.col("mean")) / (F.col("deviation") * F.sqrt("n"))
        joined = rows.join(stretches.where("deviation > 0"), [by, "begin"]).where(i < F.col("n"))
        cuts = materialize(joined.groupBy(by, "begin").agg(F.max(F.struct(off.alias("off"), (-F.col("place")).alias("place"))).alias("cut"))
                           .where(F.col("cut.off") > limit).select(by, "begin", (-F.col("cut.place")).alias("end")))
        finished.append(stretches.join(cuts, [by, "begin"], "left_anti"))
        part = F.when(F.col("place") > F.col("end"), F.col("end")).otherwise(F.col("begin"))
        rows = materialize(rows.join(cuts, [by, "begin"]).withColumn("begin", part).select(rows.columns))
    if not finished:
        finished = [rows.select(by, "begin", F.lit(0).cast("long").alias("n"), F.col("x").alias("mean"), F.col(at).alias("started_at"))]
    found = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), finished)
    level = F.row_number().over(Window.partitionBy(by).orderBy("begin"))
    return found.select(by, level.alias("level"), "started_at", F.col("n").alias("rows"), "mean")
