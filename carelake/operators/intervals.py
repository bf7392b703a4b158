"""Which interval of an entity holds a moment, without pairing moments and intervals.

Time is cut into slots of 1, 16, 256, ... seconds. An interval is the union of a few
dozen slots, each as long as fits, and a moment lies in one slot of every length. So
the slots' best intervals and the moments' slots meet in an ordinary join. Its keys
hold a stretch of time, which spreads an entity that owns a large share of all rows
over the cluster, and intervals that share a slot are reduced to one before they are
shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BASE = 16
_LENGTHS = [_BASE ** i for i in range(6)]


def _sequence(first: Column, end: Column) -> Column:
    return F.when(first < end, F.sequence(first, end - 1)).otherwise(F.array().cast("array<bigint>"))


def _slots(length: int, numbers: Column) -> Column:
    return F.transform(numbers, lambda n: F.struct(F.lit(length).alias("length"), n.alias("slot")))


def _covering_slots(start: Column, end: Column) -> Column:
    """The slots, as length and number, whose union is [start, end) in seconds."""
    parts = []
    for length in _LENGTHS:
        first, last = F.ceil(start / length), F.floor(end / length)
        if length == _LENGTHS[-1]:
            numbers = _sequence(first, last)
        else:
            # What longer slots leave over on both sides, or everything if none fits.
            low, high = F.ceil(first / _BASE) * _BASE, F.floor(last / _BASE) * _BASE
            numbers = F.when(low > high, _sequence(first, last)).otherwise(
                F.concat(_sequence(first, low), _sequence(high, last)))
        parts.append(_slots(length, numbers))
    return F.flatten(F.array(*parts))


def latest_holder(moments: DataFrame, intervals: DataFrame, entity: str, at: str, start: str, end: str,
                  name: str) -> DataFrame:
    """``moments`` with ``name``: of the entity's intervals that hold ``at``, the one that starts last.

    An interval holds both its ends, counted in whole seconds; equal starts go to the
    highest ``name``. It is null if no interval holds the moment, or the moment or
    the entity is null. Rows of ``moments`` that are equal become one.
    """
    seconds = F.unix_seconds(start), F.unix_seconds(end)
    slots = intervals.where(F.col(start) <= F.col(end)).select(
        entity, F.struct(F.col(start).alias("start"), F.col(name).alias("name")).alias("_holder"),
        F.explode(_covering_slots(seconds[0], seconds[1] + 1)).alias("_s")).select(entity, "_s.*", "_holder")
    best = slots.groupBy(entity, "length", "slot").agg(F.max("_holder").alias("_holder"))
    second = F.unix_seconds(at)
    points = moments.where(F.col(at).isNotNull()).select("*", F.explode(F.array(*[
        F.struct(F.lit(n).alias("length"), F.floor(second / n).alias("slot")) for n in _LENGTHS])).alias("_s")).select(*moments.columns, "_s.*")
    # Spark's size estimate misses that an interval has dozens of slots, so it would broadcast far too many of them.
    held = points.join(best.hint("merge"), [entity, "length", "slot"]).select(*moments.columns, "_holder")
    every = moments.withColumn("_holder", F.lit(None).cast(held.schema["_holder"].dataType))
    return every.unionByName(held).groupBy(*moments.columns).agg(F.max("_holder").alias("_holder")).select(
        *moments.columns, F.col("_holder.name").alias(name))
