"""The audit of source tables, stays compared by diagnoses, and the yearly backtest."""

import itertools
import os
import random
from collections import Counter, defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F
from carelake.plans import backtest, cohort
from carelake.plans.gold import gold_from_sources


@pytest.fixture(params=["sf_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def _table(folder, name):
    return pd.read_parquet(os.path.join(folder, f"{name}.parquet"), dtype_backend="numpy_nullable")


def _is_time(text):
    import datetime as dt

    try:
        return bool(dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S"))
    except ValueError:
        return False


def _codes(folder):
    out = defaultdict(set)
    for stay, code in _table(folder, "diagnoses_icd")[["hadm_id", "icd9_code"]].dropna().itertuples(index=False):
        out[stay].add(code)
    return out


def test_diagnosis_sets_by_hand(spark, folder):
    codes = _codes(folder)
    stays = [(codes.get(r.hadm_id, set()), r.readmission_30) for r in cohort.readmission_label(spark, folder).collect()]
    again = [c for c, label in stays if label]
    least, want, level = max(5, 0.02 * len(again)), {}, {()}
    for size in itertools.count(1):
        common = {c for c, n in Counter(itertools.chain.from_iterable(again)).items() if n >= least}
        level = {tuple(sorted({*s, c})) for s in level for c in common if c not in s}
        counts = {s: sum(c >= set(s) for c in again) for s in level}
        level = {s for s, n in counts.items() if n >= least}
        want |= {s: (counts[s], sum(c >= set(s) for c, _ in stays)) for s in level}
        if not level:
            break
    got = {tuple(r.codes): (r.readmissions, r.admissions) for r in cohort.diagnosis_sets(spark, folder).collect()}
    assert want and got == want


def test_similar_admissions_by_hand(spark, folder):
    codes, patient = _codes(folder), dict(_table(folder, "admissions")[["hadm_id", "subject_id"]].itertuples(index=False))
    stays = {s: c for s, c in codes.items() if s in patient}
    got = {r.hadm_id: r for r in cohort.similar_admissions(spark, folder).collect()}
    assert got.keys() == stays.keys()
    for stay, own in stays.items():
        best = max((len(own & c) / len(own | c), -s) for s, c in stays.items() if patient[s] != patient[stay])
        r = got[stay]
        assert (r.codes, r.similarity, r.match_hadm_id) == (len(own), *((best[0], -best[1]) if best[0] >= 0.5 else (None, None)))


def test_backtest_years_cover_gold(spark, sf_dir):
    rows = backtest.yearly_backtest(spark, sf_dir).collect()
    gold = gold_from_sources(spark, sf_dir).select("hadm_id", "readmission_30").join(
        spark.read.parquet(os.path.join(sf_dir, "admissions.parquet")).select("hadm_id", "admittime", "dischtime"), "hadm_id").toPandas()
    year = gold["admittime"].str[:4].astype(int)
    done = pd.to_datetime(gold["dischtime"], format="%Y-%m-%d %H:%M:%S", errors="coerce").dt.normalize()
    assert {r.year for r in rows} == set(year) - {year.min()}
    for r in rows:
        known = (year < r.year) & (done <= pd.Timestamp(r.year, 1, 1) - pd.Timedelta(days=31))
        assert (r.train_rows, r.test_rows, r.readmissions) == (
            known.sum(), (year == r.year).sum(), gold["readmission_30"][year == r.year].sum())
        assert r.roc_auc is None or 0 <= r.roc_auc <= 1
