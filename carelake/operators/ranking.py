"""Running sums and ranks along an order without a window over a whole group.

A window partitioned only by a grouping key sends every row of a group to one
task; with one model, endpoint or class holding a large share of the rows that
task would dominate the job. The helpers here split each group into ordered
ranges of a caller-given, order-preserving range expression, run the window
per (group, range), and add each range's offset taken from a small per-range
summary table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it from there.

    Running sums read their input twice (the rows and the per-range
    summary); materializing the reduced input keeps the expensive scan and
    aggregation under it from running twice, and cuts the lineage so a lost
    executor does not recompute it.
    """
    from carelake.sources.workspace import ensure_checkpoint_dir

    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def running_totals(points: DataFrame, by: Sequence[str], order: str | Column, values: Sequence[str],
                   range_expr: Column, descending: bool = False, prefix: str = "cum_",
                   group_totals: bool = False, highest: Sequence[str] = ()) -> DataFrame:
    """Add ``prefix + v``: the inclusive running sum of each ``v`` along ``order`` within ``by``.

    ``range_expr`` must never decrease as ``order`` rises and should never be
    null (a non-nullable range lets both uses of the rows share one shuffle);
    the ``by`` columns must not be null. Rows tied on ``order`` are summed in an
    arbitrary but fixed sequence, so callers pass one row per distinct order
    value when ties must count together. With ``group_totals`` each row also
    gets ``total_v``, the sum of ``v`` over its whole group. Each column of
    ``highest`` adds ``top_v``, its running maximum.

    The per-range totals come from the same window partitioning as the
    running sums, so the range summary reuses the rows' shuffle instead of
    recomputing the input.
    """
    by = list(by)
    order_col = F.col(order) if isinstance(order, str) else order
    rows = points.withColumn("_range", range_expr)
    sort = order_col.desc() if descending else order_col.asc()
    part = Window.partitionBy(*by, "_range")
    within = part.orderBy(sort).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.select("*", *[F.sum(v).over(within).alias(f"_in_{v}") for v in values],
                       *[F.sum(v).over(part).alias(f"_t_{v}") for v in values],
                       *[F.max(v).over(within).alias(f"_up_{v}") for v in highest])
    totals = rows.groupBy(*by, "_range").agg(*[F.max(f"_t_{v}").alias(f"_t_{v}") for v in values],
                                             *[F.max(f"_up_{v}").alias(f"_h_{v}") for v in highest])
    range_sort = F.col("_range").desc() if descending else F.col("_range").asc()
    ordered = Window.partitionBy(*by).orderBy(range_sort)
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    cols = [F.coalesce(F.sum(f"_t_{v}").over(before), F.lit(0)).alias(f"_off_{v}") for v in values]
    cols += [F.max(f"_h_{v}").over(before).alias(f"_top_{v}") for v in highest]
    if group_totals:
        cols += [F.sum(f"_t_{v}").over(Window.partitionBy(*by)).alias(f"total_{v}") for v in values]
    offsets = totals.select(*by, "_range", *cols)
    joined = rows.join(offsets, on=by + ["_range"], how="inner")
    return joined.select(
        *points.columns,
        *[(F.col(f"_in_{v}") + F.col(f"_off_{v}")).alias(prefix + v) for v in values],
        *([F.col(f"total_{v}") for v in values] if group_totals else []),
        *[F.greatest(f"_up_{v}", f"_top_{v}").alias(f"top_{v}") for v in highest],
    )


def row_ranks(rows: DataFrame, by: Sequence[str], order: str, range_expr: Column, out: str = "rank") -> DataFrame:
    """0-based position of each row along ``order`` within ``by`` (ties by ``order`` only)."""
    ones = rows.withColumn("_one", F.lit(1))
    ranked = running_totals(ones, by, order, ["_one"], range_expr, prefix="_cum")
    return ranked.withColumn(out, F.col("_cum_one") - 1).drop("_one", "_cum_one")
