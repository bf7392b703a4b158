import json

import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from carelake.operators import preparation as prep
from carelake.operators.scoring import parse_requests, score_requests
from carelake.plans import training as tr
from carelake.plans.preparation import materialized_gold
from carelake.sources.workspace import fresh_path


@pytest.fixture(scope="module")
def planted(spark, sf_dir):
    """Gold with a label planted from age and diagnosis count, so models have something to learn."""
    gold = materialized_gold(spark, sf_dir)
    signal = (F.col("age") > 60) & (F.col("diag_count") > 9) | (F.col("hadm_id") % 17 == 0)
    return gold.withColumn("readmission_30", signal.cast("int"))


def test_request_parsing_cases(spark):
    # Made-up scoring payloads, including broken ones.
    good = '{"AGE": 70, "GENDER": "M", "ADMISSION_TYPE": "EMERGENCY", "DIAG_COUNT": 12, "PROC_COUNT": 1, ' \
           '"AVG_ICU_LOS": 2.5, "ICU_STAY_COUNT": 1, "RX_COUNT": 10, "LAB_COUNT": 40, "EXTRA": true}'
    payloads = [good, f"[{good}, 42, {good.replace('70', '\"70\"')}]", "42", "[]", "null", '"hello"',
                good[:30], good.replace('"AGE": 70', '"age": 70'), good.replace(' "RELIGION"', ''),
                good.replace('"GENDER": "M"', '"GENDER": null'), good.replace("70", '"NaN"'), good.replace("70", "NaN"),
                good.replace("70", '"Infinity"'), f"{good}, {good}", f"[{good}] xyz", good.replace('"', "'"),
                json.dumps(good), f"\n {good}", json.dumps([good])]
    df = spark.createDataFrame(list(enumerate(payloads)), "request_id long, payload string")
    out = {(r["request_id"], r["position"]): (r["status"], r["message"]) for r in parse_requests(df).collect()}
    assert out[(0, 0)] == ("success", None)
    assert out[(1, 0)][0] == "success" and out[(1, 1)][0] == "error" and out[(1, 2)][0] == "error"
    for rid in (2, 3, 4, 5, 6):
        assert out[(rid, None)][0] == "error" and out[(rid, None)][1]
    assert out[(7, 0)][0] == "error" and "AGE" in out[(7, 0)][1]
    assert out[(9, 0)] == ("success", None) and out[(17, 0)] == ("success", None)
    assert {k for k in out if k[0] in range(10, 19)} == {(10, 0), (12, 0), (17, 0), (18, 0)} | {(i, None) for i in (11, 13, 14, 15, 16)}
    assert all(out[k][0] == "error" and out[k][1] for k in out if k[0] >= 10 and k[0] != 17)


def test_scoring_requests_with_a_bundle(spark, planted):
    result = tr.train_grouped(planted, forest_trees=10)
    bundle = result.winning_bundle
    payload = '{"AGE": 80, "GENDER": "M", "ADMISSION_TYPE": "unseen", "DIAG_COUNT": 20, "PROC_COUNT": 1, ' \
              '"AVG_ICU_LOS": 2.5, "ICU_STAY_COUNT": 1, "RX_COUNT": 10, "LAB_COUNT": 40}'
    df = spark.createDataFrame([(1, payload), (2, "[1]"), (3, payload.replace("80", '"NaN"'))], "request_id long, payload string")
    rows = {r["request_id"]: r for r in score_requests(df, bundle).collect()}
    assert rows[1]["status"] == "success" and 0 <= rows[1]["risk_score"] <= 1
    assert rows[1]["prediction"] == int(rows[1]["risk_score"] >= bundle.threshold)
    assert rows[1]["model_name"] == bundle.name
    assert rows[3]["status"] == "error" and rows[3]["risk_score"] is None
    assert rows[2]["status"] == "error" and rows[2]["risk_score"] is None and rows[2]["model_name"] is None


def test_gaussian_nb_statistics_match_mllib(spark, planted):
    from pyspark.ml.classification import NaiveBayes
    from carelake.operators import splits
    train = splits.split_by_group(planted).where("is_train")
    stats = {(r["label"], r["feature"]): r for r in tr.gaussian_nb_statistics(train).collect()}
    data = VectorAssembler(inputCols=list(prep.GOLD_NUMERIC), outputCol="features").transform(train)
    nb = NaiveBayes(modelType="gaussian", labelCol="readmission_30").fit(data.withColumn("readmission_30", F.col("readmission_30").cast("double")))
    for ci in range(2):
        for fi, f in enumerate(prep.GOLD_NUMERIC):
            assert stats[(ci, f)]["mean"] == pytest.approx(nb.theta.toArray()[ci][fi], rel=1e-9)
            assert stats[(ci, f)]["variance"] == pytest.approx(nb.sigma.toArray()[ci][fi], rel=1e-6)


def test_numeric_preset_rejects_empty_input(spark, planted):
    with pytest.raises(prep.EmptyInputError):
        tr.train_numeric(planted.limit(0))


def test_winner_rules():
    from carelake.plans.training import _winner
    zeros = [{"model_name": "random_forest", "f1": 0.0}, {"model_name": "logistic_regression", "f1": 0.0}]
    assert _winner(zeros, "f1", ("logistic_regression", "random_forest")) == "logistic_regression"
    assert _winner(zeros, "f1", ("logistic_regression", "random_forest"), require_positive=True) is None
    tied = [{"model_name": "random_forest", "f1": 0.2}, {"model_name": "logistic_regression", "f1": 0.2}]
    assert _winner(tied, "f1", ("logistic_regression", "random_forest")) == "logistic_regression"


def test_balanced_preset_with_a_small_grid(spark, planted):
    runs = fresh_path(spark, "runs")
    grid = {"maxIter": (3, 6), "maxDepth": (2,), "stepSize": (0.1, 0.3)}
    result = tr.train_balanced(planted, fresh_path(spark, "bundle"), runs, boosted_grid=grid)
    board = {r["model_name"]: r for r in result.leaderboard.collect()}
    assert set(board) == set(tr.BALANCED_ORDER) and sum(r["is_winner"] for r in board.values()) == 1
    assert all(board[m]["roc_auc"] > 0.75 for m in ("random_forest", "decision_tree", "gradient_boosting"))
    tr.train_grouped(planted, runs_path=runs, forest_trees=3)
    tr.train_numeric(planted, runs_path=runs)
    history = spark.read.parquet(runs)
    assert history.count() == 10 and history.select("run_id").distinct().count() == 10


def test_logistic_coefficients_are_the_optimum(spark, planted):
    import numpy as np
    from carelake.operators import splits

    rows = tr.logistic_coefficients(planted).orderBy("slot").collect()
    train = splits.split_by_group(planted).where("is_train").withColumn("label", F.col("readmission_30").cast("double"))
    data = prep.assembled_pipeline(scale=True).fit(train).transform(train).select("label", "features").collect()
    x, y = np.array([r.features.toArray() for r in data]), np.array([r.label for r in data])
    intercept, weights = rows[0].coefficient, np.array([r.coefficient for r in rows[1:]])
    error = 1 / (1 + np.exp(-(x @ weights + intercept))) - y
    assert abs(error.mean()) < 1e-3 and np.abs(x.T @ error / len(y) + 0.1 * weights).max() < 1e-3


def test_many_categories_add_no_columns(spark):
    rows = [(i, f"v{i:05d}" if i else None, float(i)) for i in range(10_000)]
    df = spark.createDataFrame(rows, "hadm_id int, text string, x double")
    model = prep.fit_balanced_preparation(df, prep.Roles("label", ("hadm_id",), ("x",), ("text",)))
    out = model.transform(df)
    assert len(out.columns) < 10 and out.first().features.size == 10_001
    assert model.transform(df.where("hadm_id = 0")).first().features.indices.tolist()[-1] == 10_000
