import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from carelake.functions import group_bucket
from carelake.operators import preparation as prep
from carelake.operators import splits
from carelake.plans import preparation as q
from tests.oracle import assert_same, duck

CASES = [
    (q.split_stratified, q.SPLIT_STRATIFIED_SQL),
    (q.balanced_weights, q.BALANCED_WEIGHTS_SQL),
    (q.standardize_numeric, q.STANDARDIZE_NUMERIC_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_sql(spark, sf_dir, query, sql):
    assert_same(query(spark, sf_dir), duck(sf_dir, sql))


def test_hash_buckets(spark):
    df = spark.createDataFrame([(str(i),) for i in range(1, 11)], "k string")
    got = [r["b"] for r in df.select(group_bucket("k").alias("b")).collect()]
    assert got == [4, 9, 2, 4, 9, 5, 3, 4, 9, 5]
    assert spark.range(1).select(F.hash(F.lit("1"))).first()[0] == 1625004744


def test_patient_split_never_straddles(spark, sf_dir):
    s = q.split_by_patient(spark, sf_dir)
    assert s.groupBy("subject_id").agg(F.countDistinct("is_train").alias("n")).where("n > 1").count() == 0
    share = s.agg(F.avg(F.col("is_train").cast("double"))).first()[0]
    assert 0.7 < share < 0.9


def test_stratified_split_exact_sizes(spark, sf_dir):
    s = q.split_stratified(spark, sf_dir).toPandas()
    n = len(s)
    t = math.ceil(0.2 * n)
    assert (~s["is_train"]).sum() == t
    for c, g in s.groupby("readmission_30"):
        assert abs((~g["is_train"]).sum() - t * len(g) / n) <= 1


def test_stratified_quotas_remainders(spark):
    # 7 rows of class 0 and 3 of class 1: t = 2, base 1 + 0, the leftover goes to class 1 (remainder 6 > 4).
    df = spark.createDataFrame([(i, 0 if i < 7 else 1) for i in range(10)], "hadm_id long, readmission_30 int")
    quotas = {r["readmission_30"]: r["_quota"] for r in splits.stratified_quotas(df, "readmission_30", 0.2).collect()}
    assert quotas == {0: 1, 1: 1}
    out = splits.split_stratified(df).toPandas()
    assert (~out["is_train"]).sum() == 2


def test_random_split_share_and_repeatability(spark, sf_dir):
    gold = q.materialized_gold(spark, sf_dir)
    a = splits.split_random(gold).select("hadm_id", "is_train")
    b = splits.split_random(gold).select("hadm_id", "is_train")
    assert a.exceptAll(b).count() == 0
    share = 1 - a.agg(F.avg(F.col("is_train").cast("double"))).first()[0]
    assert abs(share - 0.2) <= 0.05


def test_category_index_example(spark):
    df = spark.createDataFrame([("b",), ("b",), ("a",), ("c",), (None,)], "v string")
    got = {(r["value"], r["index"], r["train_count"]) for r in prep.category_index(df, ["v"]).collect()}
    assert got == {("b", 0, 2), ("a", 1, 1), ("c", 2, 1), (None, 3, 1)}
    test = spark.createDataFrame([(1, "b"), (2, None), (3, "z")], "hadm_id long, v string")
    slots = {r["hadm_id"]: (r["size"], r["hot_slot"]) for r in prep.one_hot_slots(test, prep.category_index(df, ["v"]), cols=["v"]).collect()}
    assert slots == {1: (3, 0), 2: (3, None), 3: (3, None)}


def test_mllib_indexer_agrees_with_category_index(spark, sf_dir):
    gold = q.patient_split(spark, sf_dir)
    train = gold.where("is_train")
    idx = prep.category_index(train).toPandas()
    model = prep.assembled_pipeline().fit(train)
    labels = next(s for s in model.stages if hasattr(s, "labelsArray")).labelsArray
    for col, vals in zip(prep.GOLD_CATEGORICAL, labels):
        mine = idx[(idx.column_name == col) & idx.value.notna()].sort_values("index")["value"].tolist()
        assert mine == list(vals), col


def test_assembled_vectors_follow_one_hot_slots(spark, sf_dir):
    vecs = {r["hadm_id"]: r["features"] for r in q.assemble_features(spark, sf_dir).collect()}
    slots = q.one_hot_encode(spark, sf_dir).toPandas()
    sizes = slots.groupby("column_name")["size"].first()
    width = 7 + sum(sizes[c] for c in prep.GOLD_CATEGORICAL)
    assert {len(v) for v in vecs.values()} == {width}
    some = slots[slots.hadm_id == slots.hadm_id.iloc[0]].set_index("column_name")
    v = vecs[int(slots.hadm_id.iloc[0])]
    offset = 7
    for c in prep.GOLD_CATEGORICAL:
        block = v[offset: offset + sizes[c]]
        hot = some.loc[c, "hot_slot"]
        assert sum(block) == (0 if np.isnan(hot) else 1)
        if not np.isnan(hot):
            assert block[int(hot)] == 1.0
        offset += sizes[c]


def test_unit_variance_scaling(spark, sf_dir):
    gold = q.patient_split(spark, sf_dir)
    raw = {r["hadm_id"]: r["features"] for r in q.assemble_features(spark, sf_dir).collect()}
    scaled = {r["hadm_id"]: r["scaled"] for r in q.scale_unit_variance(spark, sf_dir).collect()}
    train_ids = [r["hadm_id"] for r in gold.where("is_train").select("hadm_id").collect()]
    m = np.array([raw[i] for i in train_ids])
    sd = m.std(axis=0, ddof=1)
    for i in list(raw)[:50]:
        want = [x / s if s > 0 else 0.0 for x, s in zip(raw[i], sd)]
        assert np.allclose(scaled[i], want, rtol=1e-9, atol=1e-12)


def test_balanced_preparation_blocks(spark):
    train = spark.createDataFrame([(1.0, "b", 0), (3.0, None, 1), (5.0, "a", 0)], "age double, g string, readmission_30 int")
    roles = prep.Roles("readmission_30", (), ("age",), ("g",))
    model = prep.fit_balanced_preparation(train, roles)
    test = spark.createDataFrame([(3.0, "a", 0), (3.0, "zz", 0), (3.0, None, 0)], "age double, g string, readmission_30 int")
    got = [list(r["features"]) for r in model.transform(test).select("features").collect()]
    assert got == [[0.0, 1.0, 0.0, 0.0], [0.0, 0.0, 0.0, 0.0], [0.0, 0.0, 0.0, 1.0]]


def test_training_frame_roles(spark, sf_dir):
    roles = {r["column_name"]: r["role"] for r in q.training_frame(spark, sf_dir).collect()}
    assert roles["readmission_30"] == "label" and roles["hadm_id"] == "id" and roles["age"] == "numeric"
    assert roles["gender"] == "categorical" and list(roles.values()).count("label") == 1
    with pytest.raises(prep.EmptyInputError):
        prep.training_frame(q.materialized_gold(spark, sf_dir).limit(0))
