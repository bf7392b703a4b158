"""Reports about patients' earlier stays, laboratory results, exclusions and feature drift."""

import json
import os
from collections import Counter, defaultdict

import pytest

from carelake.operators import cohort as co
from carelake.plans import cohort, streams
from carelake.plans.gold import gold_from_sources, typed_sources

HISTORY_SQL = """
SELECT a.hadm_id, count(s.hadm_id) AS stays, count_if(to_date(a.admittime) - to_date(s.dischtime) <= INTERVAL 365 DAYS) AS recent,
       datediff(a.admittime, max(s.dischtime)) AS days
FROM kept a LEFT JOIN kept s ON a.subject_id = s.subject_id AND s.admittime < a.admittime AND s.dischtime <= a.admittime
GROUP BY a.hadm_id, a.admittime
"""


@pytest.fixture(params=["sf_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_history_equals_pairing_all_stays(spark, folder):
    t = typed_sources(spark, folder, ("admissions", "patients"))
    co.kept_admissions(t["admissions"], t["patients"]).createOrReplaceTempView("kept")
    want = {tuple(r) for r in spark.sql(HISTORY_SQL).collect()}
    got = {(r[0], *r[2:]) for r in cohort.admission_history_features(spark, folder).collect()}
    assert got == want


def test_every_admission_is_in_gold_or_excluded(spark, folder):
    out = cohort.gold_exclusions(spark, folder).select("hadm_id", "reason").collect()
    gold = [r[0] for r in gold_from_sources(spark, folder).select("hadm_id").collect()]
    every = [r[0] for r in typed_sources(spark, folder, ("admissions",))["admissions"].select("hadm_id").collect()]
    assert sorted(gold + [r.hadm_id for r in out]) == sorted(every)
    assert {r.reason for r in out} <= {"no_patient", "no_admittime", "no_birth_date", "age_below_0", "age_120_or_more"}


def test_lab_profile_by_hand(spark, folder):
    from carelake.functions.columns import parse_time

    rows = {r.row_id: r for r in spark.read.parquet(os.path.join(folder, "labevents.parquet")).withColumn(
        "at", parse_time("charttime").cast("double")).collect()}
    groups = defaultdict(list)
    for r in rows.values():
        if r.hadm_id is not None:
            groups[r.hadm_id, r.itemid].append(r)

    def number(text):
        try:
            return float(text) if text and not set(text.lower()) & set("einf_") else None
        except ValueError:
            return None

    got = {(r.hadm_id, r.itemid): r for r in cohort.admission_lab_profile(spark, folder).collect()}
    assert got.keys() == groups.keys()
    for key, members in groups.items():
        valued = [(r.at is not None, r.at or 0, r.row_id, number(r.valuenum)) for r in members if number(r.valuenum) is not None]
        r = got[key]
        assert (r.results, r.abnormal_results, r.numeric_results) == (
            len(members), sum(m.flag == "abnormal" for m in members), len(valued))
        assert r.last_value == (max(valued)[3] if valued else None)
        assert (r.min_value, r.max_value) == ((min(v[3] for v in valued), max(v[3] for v in valued)) if valued else (None, None))


def test_drift_by_hand(spark, folder):
    gold = gold_from_sources(spark, folder).toPandas()
    objects = []
    for r in spark.read.parquet(os.path.join(folder, "score_requests.parquet")).collect():
        try:
            value = json.loads(r.payload)
        except ValueError:
            continue
        objects += [o for o in (value if isinstance(value, list) else [value]) if isinstance(o, dict)]
    got = {r.feature: r for r in streams.request_feature_drift(spark, folder).collect()}
    assert len(got) == 13
    for feature, row in got.items():
        ours = [v for v in gold[feature] if v is not None and v == v]
        kind = str if isinstance(ours[0], str) else (int, float)
        sent = [o[feature.upper()] for o in objects if isinstance(o.get(feature.upper()), kind) and o[feature.upper()] is not True]
        assert (row.gold_values, row.request_values, row.request_missing) == (len(ours), len(sent), len(objects) - len(sent))
        a, b = Counter(ours), Counter(sent)
        if kind is str:
            want = sum(abs(a[v] / len(ours) - b[v] / len(sent)) for v in a | b) / 2
        else:
            want = seen_a = seen_b = 0
            for v in sorted(a | b):
                seen_a, seen_b = seen_a + a[v], seen_b + b[v]
                want = max(want, abs(seen_a / len(ours) - seen_b / len(sent)))
        assert row.drift == pytest.approx(want)
