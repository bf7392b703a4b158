"""Deterministic bucketing of an entity key, used for leak-free splits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from carelake.functions.columns import as_column


def group_bucket(key: str | Column, buckets: int = 10) -> Column:
    """Bucket 0..buckets-1 of the decimal text of ``key``.

    Spark's ``hash`` is 32-bit Murmur3 with seed 42 over the UTF-8 bytes of the
    text. Widening to 64 bits before ``abs`` keeps the smallest 32-bit value
    from overflowing, so every row of one key lands in one bucket on any
    partitioning.
    """
    h = F.hash(as_column(key).cast("string")).cast("bigint")
    return (F.abs(h) % F.lit(buckets)).cast("int")
