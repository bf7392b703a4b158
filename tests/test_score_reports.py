"""Calibrated scores and intervals of the ROC-AUC."""

import random

import numpy as np
import pytest

from carelake.operators.calibration import calibrate
from carelake.operators.resampling import redrawn_auc
from carelake.plans import evaluation


def _pooled(points):
    """Neighbouring scores pooled until the shares of positives rise: rows and positives by score."""
    blocks = []
    for score, rows, positives in sorted(points):
        blocks.append([rows, positives, [score]])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][0] >= blocks[-1][1] * blocks[-2][0]:
            rows, positives, scores = blocks.pop()
            blocks[-1] = [blocks[-1][0] + rows, blocks[-1][1] + positives, blocks[-1][2] + scores]
    return {s: positives / rows for rows, positives, scores in blocks for s in scores}


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_calibration_equals_pooling(spark, request, folder):
    rows = evaluation.score_calibration(spark, request.getfixturevalue(folder)).collect()
    assert {r.model_name for r in rows} >= {"decision_tree", "gaussian_nb"}
    for model in {r.model_name for r in rows}:
        own = [r for r in rows if r.model_name == model]
        want = _pooled([(r.score, r.scored_rows, r.readmitted) for r in own])
        assert {r.score: pytest.approx(r.calibrated) for r in own} == want


def test_calibration_by_hand(spark):
    rows = spark.createDataFrame([("m", s / 10, s % 2 == 0) for s in (1, 2, 3, 4)] + [("m", None, True)], "model string, score double, hit boolean")
    got = calibrate(rows.selectExpr("model", "score", "int(hit) AS label"), "model").orderBy("score").collect()
    assert [r.calibrated for r in got] == [0, 0.5, 0.5, 1]


def _auc(scores, labels, times):
    above = (scores[:, None] > scores[None, :]) + (scores[:, None] == scores[None, :]) / 2
    pos, neg = times * labels, times * (1 - labels)
    return pos @ above @ neg / (pos.sum() * neg.sum()) if pos.sum() * neg.sum() else np.nan


def test_interval_is_that_of_redrawing_stays(spark):
    rng, pick = np.random.default_rng(3), random.Random(3)
    rows = []
    for stay in range(120):
        ill = pick.random() < 0.3
        rows += [("m", stay, round(pick.gauss(0.6 if ill else 0.4, 0.2), 1), int(ill)) for _ in range(pick.choice([1, 1, 4]))]
    stays, scores, labels = (np.array([r[i] for r in rows]) for i in (1, 2, 3))
    draws = [_auc(scores, labels, np.bincount(rng.integers(0, 120, 120), minlength=120)[stays]) for _ in range(4000)]
    low, high = np.nanquantile(draws, [0.025, 0.975])
    table = spark.createDataFrame(rows + [("one", 1, 0.5, 1), ("m", 500, None, 1)], "model string, hadm_id long, score double, label int")
    results = [{r.model: r for r in redrawn_auc(t, "model").collect()} for t in (table, table.repartition(7, "score"))]
    assert results[0] == results[1]
    got = results[0]["m"]
    assert got.stays == 120 and abs(got.lower - low) < (high - low) / 10 and abs(got.upper - high) < (high - low) / 10
    assert results[0]["one"].lower is None


def test_intervals_hold_the_exact_area(spark, sf_dir):
    for r in evaluation.auc_intervals(spark, sf_dir).collect():
        assert 0 <= r.lower <= r.roc_auc <= r.upper <= 1
