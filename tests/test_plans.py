"""Physical-plan properties that keep the jobs fast at scale."""

import pytest

from carelake.plans import cohort, evaluation, monitoring, preparation
from carelake.plans.gold import gold_from_sources

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")
PAIR_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


QUERIES = [
    lambda s, d: gold_from_sources(s, d),
    cohort.readmission_label,
    evaluation.evaluation_by_model_version,
    evaluation.roc_auc_binned,
    monitoring.latency_summary_by_endpoint,
    monitoring.request_rate,
    monitoring.error_rate,
    monitoring.latency_histogram,
    monitoring.request_counters,
    preparation.split_stratified,
    preparation.category_index,
]


@pytest.mark.parametrize("query", QUERIES)
def test_no_python_and_no_pairs(spark, small_dir, query):
    plan = _plan(query(spark, small_dir))
    assert not any(n in plan for n in PYTHON_NODES), plan
    assert not any(n in plan for n in PAIR_NODES), plan


def test_child_scans_read_only_needed_columns(spark, small_dir):
    plan = gold_from_sources(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<hadm_id:bigint,itemid:bigint>" in plan
    assert "ReadSchema: struct<hadm_id:bigint,drug:string>" in plan
    assert "charttime" not in plan and "dose_val_rx" not in plan


def test_child_features_share_one_aggregation(spark, small_dir):
    plan = _plan(gold_from_sources(spark, small_dir))
    assert plan.count("Union") == 1


def test_successful_latency_filter_reaches_the_scan(spark, small_dir):
    plan = _plan(monitoring.latency_p95_approx(spark, small_dir))
    assert "EqualTo(status,200)" in plan.split("PushedFilters")[1]


@pytest.mark.parametrize("query", [preparation.split_by_patient, preparation.split_random, preparation.split_stratified,
                                   preparation.split_sizes, preparation.category_index, preparation.one_hot_encode,
                                   preparation.balanced_weights])
def test_splits_never_read_child_tables(spark, small_dir, monkeypatch, query):
    seen = []
    build = preparation.gold_from_sources

    class Watched:
        def __init__(self, gold):
            self.gold = gold

        def select(self, *columns):
            seen.append(_plan(self.gold.select(*columns)))
            return self.gold.select(*columns)

    monkeypatch.setattr(preparation, "gold_from_sources", lambda *a: Watched(build(*a)))
    query(spark, small_dir)
    assert seen and not any("labevents" in p or "icustays" in p for p in seen)


def test_request_reports_use_no_sort(spark, small_dir):
    for query in (monitoring.request_rate, monitoring.latency_histogram, monitoring.request_counters):
        assert "SortAggregate" not in _plan(query(spark, small_dir))
    rates = monitoring.request_rate(spark, small_dir)
    assert rates.exceptAll(rates).count() == 0
