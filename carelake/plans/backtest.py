"""Whether the readmission model holds over time."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.columns import utc_day
from carelake.operators import evaluation as ev
from carelake.operators.features import build_features
from carelake.operators.models import positive_probability
from carelake.operators.ranking import materialize
from carelake.plans.gold import typed_sources
from carelake.plans.training import fit_logistic
from carelake.specs import HORIZON_DAYS, LABEL

FITS_AT_ONCE = 4


def backtest_by_year(gold: DataFrame, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Per year but the first: a model trained on what was known before it, measured on that year's admissions.

    ``gold`` also has ``admittime`` and ``dischtime``. A label is known once the stay
    has ended ``horizon_days`` before the year, so later discharges don't take part in
    the training. roc_auc is null if either side lacks one of the two labels.
    """
    rows = materialize(gold.withColumns({"year": F.year(F.timestamp_seconds(F.unix_seconds("admittime"))),
                                         "label": F.col(LABEL).cast("double")}))
    years = sorted(r[0] for r in rows.select("year").distinct().collect())[1:]

    def known(year: int) -> DataFrame:
        begins = F.unix_date(F.make_date(F.lit(year), F.lit(1), F.lit(1)))
        return rows.where((F.col("year") < year) & (utc_day("dischtime") < begins - horizon_days))

    def one(year: int) -> DataFrame:
        train, test = known(year), rows.where(F.col("year") == year)
        positives, n = train.agg(F.sum("label"), F.count("*")).first()
        if not positives or positives == n:
            return test.select(F.lit(n).alias("train_rows"), "year", "label", F.lit(None).cast("double").alias("score"))
        preparation, model = fit_logistic(train)
        return model.transform(preparation.transform(test)).select(
            F.lit(n).alias("train_rows"), "year", "label", positive_probability().alias("score"))

    if not years:
        return rows.sparkSession.createDataFrame([], "year int, train_rows long, test_rows long, readmissions long, roc_auc double")
    with ThreadPoolExecutor(FITS_AT_ONCE) as pool:
        scored = materialize(reduce(DataFrame.unionByName, pool.map(one, years)))
    counts = scored.groupBy("year", F.col("train_rows").cast("long").alias("train_rows")).agg(
        F.count("*").alias("test_rows"), F.count_if(F.col("label") == 1).alias("readmissions"))
    return counts.join(ev.curve_areas(scored, ["year"]).select("year", "roc_auc"), "year", "left")


def yearly_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """The grouped preset's logistic regression, trained and tested year by year."""
    tables = typed_sources(spark, source_dir)
    times = tables["admissions"].select("hadm_id", "admittime", "dischtime")
    return backtest_by_year(build_features(tables).join(times, "hadm_id"))
