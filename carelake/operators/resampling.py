"""How far a model's ROC-AUC would vary with other patients, by redrawing stays.

In every redraw a stay counts as often as a Poisson variable says, which is what
drawing at random with replacement comes to. That number follows from a hash of the
stay and the redraw, so all redraws are made in one pass and the result depends on the
rows alone. The rows are put in order of their scores over the whole cluster. Each
task sums up its stretch: the weight of positives and negatives, and the pairs in
which the positive has the higher score. These sums, one number for each redraw, are
then joined from the lowest stretch to the highest.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REDRAWS = 2000
_ROWS = 1024
_LIMITS = [int(sum(math.exp(-1) / math.factorial(i) for i in range(k + 1)) * 2**64) for k in range(12)]


def _times_drawn(stays: np.ndarray, redraws: int) -> np.ndarray:
    """How often each stay is drawn, one column for each redraw."""
    x = stays.view(np.uint64)[:, None] + np.arange(1, redraws + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    x ^= x >> np.uint64(31)
    return sum((x >= np.uint64(limit)).astype(np.int64) for limit in _LIMITS)


def _joined(low: list[np.ndarray], high: list[np.ndarray]) -> list[np.ndarray]:
    """Positives, negatives and won pairs of two stretches, one above the other."""
    return [low[0] + high[0], low[1] + high[1], low[2] + high[2] + high[0] * low[1]]


def _one_score(rows: pd.DataFrame, redraws: int) -> list[np.ndarray]:
    """Positives and negatives of rows with the same score; their pairs are counted when all are together."""
    sums = np.zeros((3, redraws))
    for start in range(0, len(rows), _ROWS):
        part = rows.iloc[start:start + _ROWS]
        sums[:2] += part[["pos", "neg"]].to_numpy(np.int64).T @ _times_drawn(part["stay"].to_numpy(np.int64), redraws)
    return list(sums)


def _with_ties(sums: list[np.ndarray]) -> list[np.ndarray]:
    return [sums[0], sums[1], sums[0] * sums[1] / 2]


def _stretches(redraws: int, by: str):
    """The lowest score, the scores between and the highest score of a task's rows, per model."""
    def of_task(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(parts) or [pd.DataFrame(columns=[by, "score", "stay", "pos", "neg"])])
        for model, own in rows.groupby(by, sort=False):
            scores = own["score"].to_numpy()
            ends = {scores.min(), scores.max()}
            inside = scores[~np.isin(scores, list(ends))]
            between = None
            for score, tied in own.groupby("score"):
                sums = _one_score(tied, redraws)
                if score in ends:
                    yield pd.DataFrame({by: [model], "score": [score], "alone": [True], "sums": [np.concatenate(sums)]})
                else:
                    between = _joined(between, _with_ties(sums)) if between else _with_ties(sums)
            if between:
                yield pd.DataFrame({by: [model], "score": [inside.min()], "alone": [False], "sums": [np.concatenate(between)]})

    return of_task


def redrawn_auc(scored: DataFrame, by: str, stay: str = "hadm_id", score: str = "score", label: str = "label",
                redraws: int = REDRAWS, share: float = 0.95) -> DataFrame:
    """Per group: the number of stays, and the bounds of the middle ``share`` of ROC-AUC over all redraws.

    A stay is drawn with all its rows. Redraws without both labels are left out; the
    bounds are null if none is left. Rows without a score or a stay are ignored.
    """
    rows = scored.where(F.col(score).isNotNull() & F.col(stay).isNotNull()).groupBy(by, F.col(score).alias("score"), F.col(stay).cast("long").alias("stay")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg"))
    kind = scored.schema[by].dataType.simpleString()
    ordered = rows.repartitionByRange(by, "score", "stay")
    sums = ordered.mapInPandas(_stretches(redraws, by), f"`{by}` {kind}, score double, alone boolean, sums array<double>")
    edge = (1 - share) / 2

    def bounds(parts: pd.DataFrame) -> pd.DataFrame:
        total = [np.zeros(redraws)] * 3
        for (_, alone), same in parts.groupby(["score", "alone"]):
            stretch = list(np.sum(np.stack(same["sums"].to_numpy()), axis=0).reshape(3, redraws))
            total = _joined(total, _with_ties(stretch) if alone else stretch)
        pairs = total[0] * total[1]
        auc = total[2][pairs > 0] / pairs[pairs > 0]
        low, high = np.quantile(auc, [edge, 1 - edge]) if len(auc) else (None, None)
        return pd.DataFrame({by: [parts[by].iloc[0]], "lower": [low], "upper": [high]})

    found = sums.groupBy(by).applyInPandas(bounds, f"`{by}` {kind}, lower double, upper double")
    return rows.groupBy(by).agg(F.countDistinct("stay").alias("stays")).join(found, by)
