import datetime as dt

import pytest
from pyspark.sql import functions as F

from carelake.operators import monitoring as mo
from carelake.plans import monitoring as q
from tests.oracle import assert_same, duck

CASES = [
    (q.latency_summary, q.LATENCY_SUMMARY_SQL),
    (q.latency_summary_by_endpoint, q.LATENCY_SUMMARY_BY_ENDPOINT_SQL),
    (q.request_rate, q.REQUEST_RATE_SQL),
    (q.rolling_mean_latency, q.ROLLING_MEAN_LATENCY_SQL),
    (q.error_rate, q.ERROR_RATE_SQL),
    (q.latency_histogram, q.LATENCY_HISTOGRAM_SQL),
    (q.request_counters, q.REQUEST_COUNTERS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_query_matches_sql(spark, sf_dir, query, sql, folder):
    d = sf_dir.replace("sf0.01", folder)
    assert_same(query(spark, d), duck(d, sql))


def test_summary_example(spark):
    t0 = dt.datetime(2026, 3, 2, 0, 0, 0)
    data = [(i, t0 + dt.timedelta(seconds=i), "/predict", 200, lat) for i, lat in enumerate([10.0, 20.0, 30.0, 100.0])]
    data += [(9, t0, "/predict", 500, 5.0), (9, t0, "/predict", 500, 5.0), (10, t0, "/health", 200, None)]
    df = spark.createDataFrame(data, "request_id long, ts timestamp_ntz, endpoint string, status int, latency_ms double")
    r = mo.latency_summary(df).first()
    assert (r["total"], r["success"], r["failure"]) == (6, 5, 1)
    assert (r["mean_ms"], r["max_ms"]) == (40.0, 100.0)
    assert r["p95_ms"] == pytest.approx(89.5, abs=1e-9)
    assert r["elapsed_s"] == pytest.approx(3.1)


def test_exact_quantile_matches_numpy(spark):
    import numpy as np
    vals = [float(v) for v in np.random.default_rng(7).lognormal(3, 1.5, 5000).round(3)] + [0.0, 0.0, 1e6]
    df = spark.createDataFrame([(i % 3, v) for i, v in enumerate(vals)], "g int, v double")
    got = {r["g"]: r["p"] for r in mo.exact_quantile(df, ["g"], "v", 0.95, "p").collect()}
    for g in range(3):
        want = np.percentile([v for i, v in enumerate(vals) if i % 3 == g], 95)
        assert got[g] == pytest.approx(want, rel=1e-12)
    assert mo.exact_quantile(df, [], "v", 0.5, "p").first()["p"] == pytest.approx(np.percentile(vals, 50))


def test_p95_approx_is_within_rank_bounds(spark, sf_dir):
    import numpy as np
    log = q._log(spark, sf_dir)
    approx = {r["endpoint"]: r for r in q.latency_p95_approx(spark, sf_dir).collect()}
    exact = mo.distinct_requests(log, "endpoint", "status", "latency_ms").where("status = 200 AND latency_ms IS NOT NULL").toPandas()
    for ep, g in exact.groupby("endpoint"):
        vals = np.sort(g["latency_ms"].to_numpy())
        assert approx[ep]["n"] == len(vals)
        lo, hi = np.quantile(vals, 0.94), np.quantile(vals, 0.96)
        assert lo <= approx[ep]["p95_ms"] <= hi


def test_histogram_laws(spark, sf_dir):
    h = q.latency_histogram(spark, sf_dir).toPandas()
    for _, g in h.groupby(["endpoint", "status"]):
        g = g.sort_values("le_ms")
        assert g["bucket_count"].is_monotonic_increasing
        assert g["bucket_count"].iloc[-1] == g["count"].iloc[-1]


def test_by_endpoint_totals_equal_overall(spark, sf_dir):
    by = q.latency_summary_by_endpoint(spark, sf_dir).agg(F.sum("total"), F.sum("success"), F.sum("failure")).first()
    one = q.latency_summary(spark, sf_dir).first()
    assert tuple(by) == (one["total"], one["success"], one["failure"])
