"""Laws across queries and properties that must not depend on row order or partitioning."""

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from carelake.operators import evaluation as ev
from carelake.operators import splits
from carelake.plans import cohort, preparation


def test_rate_groups_sum_to_class_balance(spark, sf_dir):
    groups = cohort.readmission_rate_by_admission_type(spark, sf_dir).agg(
        F.sum("admissions").alias("n"), F.sum("readmissions").alias("p")).first()
    balance = cohort.gold_class_balance(spark, sf_dir).first()
    assert groups["n"] == balance["negatives"] + balance["positives"]
    assert groups["p"] == balance["positives"]


def test_label_query_equals_gold_column(spark, sf_dir):
    from carelake.plans.gold import gold_from_sources
    labels = cohort.readmission_label(spark, sf_dir)
    gold = gold_from_sources(spark, sf_dir).select("hadm_id", "readmission_30")
    assert labels.exceptAll(gold).count() == 0 and gold.exceptAll(labels).count() == 0


def test_split_sizes_add_up(spark, sf_dir):
    r = preparation.split_sizes(spark, sf_dir).first()
    assert r["train"] + r["test"] == r["total"] and r["test"] > 0


def test_splits_ignore_partitioning(spark, sf_dir):
    gold = preparation.materialized_gold(spark, sf_dir)
    a = splits.split_stratified(gold).select("hadm_id", "is_train")
    b = splits.split_stratified(gold.repartition(5, "subject_id")).select("hadm_id", "is_train")
    assert a.exceptAll(b).count() == 0
    c = splits.split_by_group(gold).select("hadm_id", "is_train")
    d = splits.split_by_group(gold.repartition(3)).select("hadm_id", "is_train")
    assert c.exceptAll(d).count() == 0


def _brute(scores, labels, t):
    pred = scores >= t
    tp = int(np.sum(pred & (labels == 1)))
    fp = int(np.sum(pred & (labels != 1)))
    fn = int(np.sum(~pred & (labels == 1)))
    return tp, fp, fn


def _brute_auc(scores, labels):
    pos, neg = scores[labels == 1], scores[labels != 1]
    if len(pos) == 0 or len(neg) == 0:
        return None
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


rows_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 40).map(lambda i: i / 40), st.integers(0, 1)),
    min_size=1, max_size=40)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy)
def test_sweep_and_auc_match_brute_force(spark, rows):
    # Generated scores on a coarse grid, so ties and scores exactly on thresholds are common.
    df = spark.createDataFrame(rows, "model_name string, score double, label int").repartition(3)
    sweep = {(r["model_name"], r["threshold"]): (r["tp"], r["fp"], r["fn"])
             for r in ev.threshold_sweep(df, (5, 95), ["model_name"]).collect()}
    areas = {r["model_name"]: r["roc_auc"] for r in ev.curve_areas(df, ["model_name"]).collect()}
    for m in {r[0] for r in rows}:
        s = np.array([r[1] for r in rows if r[0] == m])
        y = np.array([r[2] for r in rows if r[0] == m])
        for i in (5, 25, 50, 75, 95):
            assert sweep[(m, i / 100)] == _brute(s, y, i / 100)
        want = _brute_auc(s, y)
        assert (areas[m] is None) if want is None else areas[m] == pytest.approx(want, abs=1e-12)


def test_hot_patient_next_admission_matches_plain_window(spark):
    import datetime as dt

    from pyspark.sql import Window

    from carelake.operators.cohort import with_next_event

    # A placeholder patient owns a third of the admissions, spread over two years with tied times.
    start = dt.datetime(2101, 1, 1)
    rows = []
    for i in range(3000):
        subject = 9999 if i % 3 == 0 else 10000 + i % 400
        when = start + dt.timedelta(hours=(i * 7919) % (24 * 730) // 6 * 6)
        rows.append((subject, 100000 + i, when))
    df = spark.createDataFrame(rows, "subject_id long, hadm_id long, admittime timestamp").repartition(8)
    got = with_next_event(df)
    plain = df.withColumn("want", F.lead("admittime").over(
        Window.partitionBy("subject_id").orderBy("admittime", "hadm_id")))
    joined = got.join(plain.select("hadm_id", "want"), "hadm_id")
    assert joined.where(~F.col("next_admittime").eqNullSafe(F.col("want"))).count() == 0
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "[subject_id#" in plan and "_chunk#" in plan
