"""Calibrated probabilities from logged scores, by isotonic regression.

Put the scores in order and plot the positives so far against the rows so far. The
steepest line that stays below the plot and never bends down has the calibrated
probability as its slope. Its corners are found in two steps: those of any part of
the points, then those of what the parts have left over. A part keeps few points (of
n rows at most n ** (2/3)), so the second step fits in one task per model.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.operators.ranking import materialize, running_totals

_RANGES = 1 << 16


def _corners(points: pd.DataFrame) -> pd.DataFrame:
    """The points at which the line below all of them, starting from zero, gets steeper."""
    points = points.sort_values("x")
    kept, corners = [], [(0, 0)]
    for place, at in enumerate(zip(points["x"].tolist(), points["y"].tolist())):
        while len(corners) > 1:
            (x0, y0), (x1, y1) = corners[-2:]
            if (y1 - y0) * (at[0] - x1) < (at[1] - y1) * (x1 - x0):
                break
            corners.pop()
            kept.pop()
        corners.append(at)
        kept.append(place)
    return points.iloc[kept]


def calibrate(scored: DataFrame, by: str, score: str = "score", label: str = "label") -> DataFrame:
    """Per group and distinct score: rows, positives and the calibrated probability.

    Of all functions of the score that never fall, the result has the least squared
    error against the labels. Rows without a score are left out.
    """
    points = materialize(scored.where(F.col(score).isNotNull()).groupBy(by, score).agg(
        F.count("*").alias("rows"), F.count_if(F.col(label) == 1).alias("positives")))
    ranges = F.coalesce(F.floor(F.col(score) * _RANGES), F.lit(0))
    so_far = running_totals(points, [by], score, ["rows", "positives"], ranges).select(
        by, score, F.col("cum_rows").alias("x"), F.col("cum_positives").alias("y"))

    def of_part(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            yield from (_corners(group) for _, group in part.groupby(by))

    corners = (so_far.mapInPandas(of_part, so_far.schema).groupBy(by).applyInPandas(_corners, so_far.schema)
               .select(by, score, F.lit(1).alias("corner")))
    # Scores up to and including a corner share its block.
    marked = materialize(points.join(corners, [by, score], "left").fillna(0, ["corner"]))
    blocks = running_totals(marked, [by], score, ["corner"], ranges).withColumn("block", F.col("cum_corner") - F.col("corner"))
    rates = blocks.groupBy(by, "block").agg((F.sum("positives") / F.sum("rows")).alias("calibrated"))
    return blocks.join(rates, [by, "block"]).select(by, score, "rows", "positives", "calibrated")
