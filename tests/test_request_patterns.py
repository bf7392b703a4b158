"""Bursts of errors and shifts of latency. The series are made up for the tests."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from carelake.operators.shifts import level_shifts
from carelake.plans import monitoring
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_bursts_match_sql(spark, request, folder):
    source = request.getfixturevalue(folder)
    assert_same(monitoring.error_bursts(spark, source), duck(source, monitoring.ERROR_BURSTS_SQL))


def _levels(x, begin=0):
    """The definition, stretch by stretch."""
    n, spread = len(x), x.std()
    if n > 1 and spread > 0:
        off = np.abs(np.cumsum(x - x.mean())[:-1]) / (spread * np.sqrt(n))
        cut = int(off.argmax()) + 1
        if off[cut - 1] > 1.63:
            return _levels(x[:cut], begin) + _levels(x[cut:], begin + cut)
    return [(begin, n, x.mean())]


def test_levels_equal_dividing_one_stretch_at_a_time(spark):
    rng, start = np.random.default_rng(8), dt.datetime(2026, 3, 1)
    series = {"steps": np.concatenate([rng.normal(m, 1, n) for m, n in ((0, 200), (3, 90), (3.5, 400), (-1, 30), (0, 200))]),
              "flat": np.full(50, 2.0), "one": np.array([1.0]), "noise": rng.normal(0, 1, 300)}
    rows = [(name, i, start + dt.timedelta(minutes=7 * i), float(x)) for name, xs in series.items() for i, x in enumerate(xs)]
    random.Random(1).shuffle(rows)
    table = spark.createDataFrame(rows, "name string, i int, ts timestamp, x double")
    got = level_shifts(table, "name", F.struct("ts", "i"), "x", "ts", F.floor(F.unix_seconds("ts") / 3600)).collect()
    assert len([r for r in got if r.name == "steps"]) >= 4
    for name, xs in series.items():
        own = sorted((r.level, r.started_at, r.rows, r["mean"]) for r in got if r.name == name)
        assert own == [(k + 1, start + dt.timedelta(minutes=7 * b), n, pytest.approx(m)) for k, (b, n, m) in enumerate(_levels(xs))]
    assert level_shifts(table.limit(0), "name", F.col("i"), "x", "ts", F.lit(0)).count() == 0


def test_latency_levels_add_up(spark, odd_dir):
    log = spark.read.parquet(f"{odd_dir}/request_log.parquet").where("latency_ms > 0")
    levels = monitoring.latency_shifts(spark, odd_dir)
    assert levels.agg(F.sum("requests")).first()[0] == log.select("request_id").distinct().count()
