import pytest
from pyspark.sql import functions as F

from carelake.operators import evaluation as ev
from carelake.plans import evaluation as q
from tests.oracle import assert_same, duck

EXAMPLE = [(0.905, 1), (0.805, 0), (0.705, 1), (0.705, 0), (0.405, 1), (0.305, 0), (0.205, 0), (0.105, 0)]

CASES = [
    (q.threshold_sweep, q.THRESHOLD_SWEEP_SQL),
    (q.best_threshold, q.BEST_THRESHOLD_SQL),
    (q.confusion_metrics, q.CONFUSION_METRICS_SQL),
    (q.roc_auc, q.ROC_AUC_SQL),
    (q.pr_auc, q.PR_AUC_SQL),
    (q.average_precision, q.AVERAGE_PRECISION_SQL),
    (q.prediction_accuracy, q.PREDICTION_ACCURACY_SQL),
    (q.champion_model, q.CHAMPION_MODEL_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_query_matches_sql(spark, sf_dir, query, sql, folder):
    d = sf_dir.replace("sf0.01", folder)
    assert_same(query(spark, d), duck(d, sql))


@pytest.fixture()
def example(spark):
    return spark.createDataFrame([("m", s, y) for s, y in EXAMPLE], "model_name string, score double, label int")


def test_example_sweep_and_best(example):
    sweep = {r["threshold"]: r for r in ev.threshold_sweep(example, (5, 95), ["model_name"]).collect()}
    assert len(sweep) == 91
    r = sweep[0.31]
    assert (r["tp"], r["fp"], r["fn"], r["f1"]) == (3, 2, 0, 0.75)
    best = ev.best_threshold(ev.threshold_sweep(example, (5, 95), ["model_name"]), ["model_name"]).first()
    assert best["threshold"] == 0.31 and best["f1"] == 0.75
    best81 = ev.best_threshold(ev.threshold_sweep(example, (10, 90), ["model_name"]), ["model_name"]).first()
    assert best81["threshold"] == 0.31


def test_example_confusion_and_areas(example):
    c = ev.confusion_at(example, 0.31, ["model_name"]).first()
    assert (c["tp"], c["fp"], c["tn"], c["fn"], c["f1"]) == (3, 2, 3, 0, 0.75)
    a = ev.curve_areas(example, ["model_name"]).first()
    assert a["roc_auc"] == pytest.approx(0.766667, abs=1e-6)
    assert a["pr_auc"] == pytest.approx(0.683333, abs=1e-6)
    assert a["average_precision"] == pytest.approx(0.7, abs=1e-9)
    assert ev.roc_auc_binned(example, 1000, ["model_name"]).first()["roc_auc_approx"] == pytest.approx(0.766667, abs=1e-6)


def test_all_zero_f1_defaults_to_half(spark):
    df = spark.createDataFrame([("m", 0.9, 0), ("m", 0.8, 0)], "model_name string, score double, label int")
    best = ev.best_threshold(ev.threshold_sweep(df, (5, 95), ["model_name"]), ["model_name"]).first()
    assert best["threshold"] == 0.5 and best["f1"] == 0.0
    assert ev.champion(ev.best_threshold(ev.threshold_sweep(df, (5, 95), ["model_name"]), ["model_name"])).count() == 0


def test_scores_on_grid_values_are_positive(spark):
    df = spark.createDataFrame([("m", i / 100, 1) for i in range(0, 101)], "model_name string, score double, label int")
    sweep = {r["threshold"]: r["tp"] for r in ev.threshold_sweep(df, (5, 95), ["model_name"]).collect()}
    for i in range(5, 96):
        assert sweep[i / 100] == sum(1 for j in range(0, 101) if j / 100 >= i / 100)


def test_areas_match_mllib(spark, sf_dir):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    scores = q._scores(spark, sf_dir).where("score IS NOT NULL")
    areas = {r["model_name"]: r for r in ev.curve_areas(scores, ["model_name"]).collect()}
    for m, r in areas.items():
        one = scores.where(F.col("model_name") == m).select(
            F.col("score").alias("rawPrediction"), F.col("label").cast("double").alias("label"))
        e = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", numBins=0)
        assert r["roc_auc"] == pytest.approx(e.evaluate(one, {e.metricName: "areaUnderROC"}), abs=1e-9)
        assert r["pr_auc"] == pytest.approx(e.evaluate(one, {e.metricName: "areaUnderPR"}), abs=1e-9)


def test_report_groups_equal_single_group_runs(spark, sf_dir):
    scores = q._scores(spark, sf_dir)
    report = {(r["model_name"], r["model_version"]): r
              for r in ev.evaluation_report(scores, ["model_name", "model_version"]).collect()}
    key = sorted(report)[0]
    alone = scores.where((F.col("model_name") == key[0]) & (F.col("model_version") == key[1]))
    single = ev.evaluation_report(alone, ["model_name"]).first()
    for c in ("rows", "threshold", "accuracy", "precision", "recall", "f1", "roc_auc", "pr_auc", "average_precision"):
        assert report[key][c] == pytest.approx(single[c], abs=1e-12), c


def test_binned_auc_error_bound(spark, sf_dir):
    scores = q._scores(spark, sf_dir)
    exact = {r["model_name"]: r["roc_auc"] for r in ev.curve_areas(scores, ["model_name"]).collect()}
    for r in ev.roc_auc_binned(scores, 1000, ["model_name"]).collect():
        assert abs(r["roc_auc_approx"] - exact[r["model_name"]]) <= 0.01
    coarse = {r["model_name"]: r["roc_auc_approx"] for r in ev.roc_auc_binned(scores, 7, ["model_name"]).collect()}
    assert all(abs(coarse[m] - exact[m]) < 0.5 for m in exact)
