import datetime as dt

import pytest
from pyspark.sql import functions as F

from carelake.operators import cohort as co
from carelake.operators import features as fe
from carelake.plans import cohort as q
from carelake.plans.silver import apply_types
from tests.oracle import assert_same, duck

CASES = [
    (q.admission_patient_join, q.ADMISSION_PATIENT_JOIN_SQL),
    (q.age_at_admission, q.AGE_AT_ADMISSION_SQL),
    (q.valid_age_cohort, q.VALID_AGE_COHORT_SQL),
    (q.next_admission, q.NEXT_ADMISSION_SQL),
    (q.days_to_next_admission, q.DAYS_TO_NEXT_ADMISSION_SQL),
    (q.readmission_label, q.READMISSION_LABEL_SQL),
    (q.diagnosis_count, q.DIAGNOSIS_COUNT_SQL),
    (q.procedure_count, q.PROCEDURE_COUNT_SQL),
    (q.icu_stay_stats, q.ICU_STAY_STATS_SQL),
    (q.prescription_count, q.PRESCRIPTION_COUNT_SQL),
    (q.lab_count, q.LAB_COUNT_SQL),
    (q.readmission_rate_by_admission_type, q.READMISSION_RATE_BY_TYPE_SQL),
    (q.gold_class_balance, q.CLASS_BALANCE_SQL),
    (q.readmission_rate_by_age_band, q.READMISSION_RATE_BY_AGE_BAND_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_sql(spark, sf_dir, query, sql):
    assert_same(query(spark, sf_dir), duck(sf_dir, sql))


@pytest.mark.parametrize("query,sql", CASES[:6], ids=[c[0].__name__ for c in CASES[:6]])
def test_query_matches_sql_on_odd_rows(spark, odd_dir, query, sql):
    assert_same(query(spark, odd_dir), duck(odd_dir, sql))


def test_gold_matches_sql(spark, sf_dir):
    from carelake.plans.gold import gold_from_sources
    assert_same(gold_from_sources(spark, sf_dir), duck(sf_dir, q.GOLD_FEATURES_SQL))


def test_gold_job_writes_and_matches(spark, small_dir):
    gold = q.gold_readmission_features(spark, small_dir)
    assert_same(gold, duck(small_dir, q.GOLD_FEATURES_SQL))
    assert [f.dataType.simpleString() for f in gold.schema.fields] == [
        "bigint", "bigint", "string", "string", "string", "string", "string", "string", "int", "int",
        "bigint", "bigint", "double", "bigint", "bigint", "bigint"]


def _frame(spark, rows):
    schema = "subject_id string, hadm_id string, admittime string, dischtime string"
    return apply_types(spark.createDataFrame(rows, schema), ["admittime", "dischtime"])


def test_label_boundaries(spark):
    # Each patient has one stay discharged 2020-01-10 12:00 and one next admission.
    nexts = {"same": ("2020-01-10 18:00:00", 1), "earlier_same_day": ("2020-01-10 08:00:00", 1),
             "day30": ("2020-02-09 23:00:00", 1), "day31": ("2020-02-10 08:00:00", 0)}
    rows = []
    for i, (name, (nxt, _)) in enumerate(nexts.items()):
        rows.append((name, f"{i}0", "2020-01-01 00:00:00", "2020-01-10 12:00:00"))
        rows.append((name, f"{i}1", nxt, "2020-03-01 00:00:00"))
    rows.append(("overlap", "90", "2020-01-05 00:00:00", "2020-01-10 12:00:00"))
    rows.append(("overlap", "91", "2020-01-09 12:00:00", "2020-01-12 00:00:00"))
    rows.append(("junk", "95", "2020-01-01 00:00:00", "junk"))
    rows.append(("junk", "96", "2020-01-12 12:00:00", "2020-01-13 00:00:00"))
    out = {r["hadm_id"]: r for r in co.label_recurrence(_frame(spark, rows)).collect()}
    for i, (name, (_, label)) in enumerate(nexts.items()):
        assert out[f"{i}0"]["readmission_30"] == label, name
        assert out[f"{i}1"]["readmission_30"] == 0
    assert out["90"]["days_to_next_admit"] == -1 and out["90"]["readmission_30"] == 0
    assert out["95"]["days_to_next_admit"] is None and out["95"]["readmission_30"] == 0


def test_label_of_three_patients(spark):
    rows = [("ann", "31", "2019-05-04 09:30:00", "2019-05-06 18:00:00"),
            ("ann", "32", "2019-06-05 07:15:00", "2019-06-20 10:00:00"),
            ("ann", "33", "2019-07-21 22:00:00", "2019-07-23 08:00:00"),
            ("bob", "41", "2019-05-01 12:00:00", "2019-05-02 12:00:00"),
            ("eve", "51", "2019-02-26 23:59:00", "2019-02-28 00:01:00"),
            ("eve", "52", "2019-03-01 00:00:00", "2019-03-09 00:00:00")]
    out = {r["hadm_id"]: (r["days_to_next_admit"], r["readmission_30"])
           for r in co.label_recurrence(_frame(spark, rows)).collect()}
    assert out == {"31": (30, 1), "32": (31, 0), "33": (None, 0), "41": (None, 0), "51": (1, 1), "52": (None, 0)}


def test_next_event_crosses_chunks_and_ties(spark):
    # One hot entity with stays spread over many chunks and tied start times.
    rows = []
    for i in range(60):
        day = 1 + (i // 3)
        rows.append(("hot", f"{1000 + i}", f"2020-01-{day:02d} 10:00:00" if day <= 28 else f"2020-02-{day - 28:02d} 10:00:00",
                     "2020-03-01 00:00:00"))
    df = _frame(spark, rows)
    got = {r["hadm_id"]: r["next_admittime"] for r in co.with_next_event(df).collect()}
    plain = df.withColumn("n", F.lead("admittime").over(
        __import__("pyspark.sql").sql.Window.partitionBy("subject_id").orderBy("admittime", "hadm_id")))
    want = {r["hadm_id"]: r["n"] for r in plain.collect()}
    assert got == want


def test_age_boundaries(spark):
    born = dt.date(2000, 1, 1)
    cases = {-366: -1, -365: 0, 365: 0, 366: 1, 43829: 119, 43830: 120}
    rows = [(str(d), "x", (born + dt.timedelta(days=d)).strftime("%Y-%m-%d 00:00:00"), "2000-01-01 00:00:00")
            for d in cases]
    df = spark.createDataFrame(rows, "hadm_id string, subject_id string, admittime string, dob string")
    df = apply_types(df, ["admittime", "dob"])
    got = {int(r["hadm_id"]): r["age"] for r in co.with_age(df).collect()}
    assert got == cases
    kept = {int(r["hadm_id"]) for r in co.filter_age(co.with_age(df)).collect()}
    assert kept == {-365, 365, 366, 43829}


def test_missing_child_table_omits_columns(spark, small_dir):
    from carelake.plans.gold import typed_sources
    t = typed_sources(spark, small_dir)
    del t["icustays"]
    cols = fe.build_features(t).columns
    assert "avg_icu_los" not in cols and "icu_stay_count" not in cols and "lab_count" in cols
    with pytest.raises(KeyError):
        fe.build_features({"admissions": t["admissions"]})


def test_results_do_not_depend_on_session_time_zone(spark, sf_dir):
    want = {r["hadm_id"]: (r["days_to_next_admit"]) for r in q.days_to_next_admission(spark, sf_dir).collect()}
    ages = {r["hadm_id"]: r["age"] for r in q.age_at_admission(spark, sf_dir).collect()}
    saved = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        got = {r["hadm_id"]: (r["days_to_next_admit"]) for r in q.days_to_next_admission(spark, sf_dir).collect()}
        got_ages = {r["hadm_id"]: r["age"] for r in q.age_at_admission(spark, sf_dir).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", saved)
    assert got == want and got_ages == ages
