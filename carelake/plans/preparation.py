"""Split and feature-preparation queries over the gold table.

Gold is computed from the source tables and checkpointed once per query, so
fitting on training rows and applying to every row never recomputes it.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators import preparation as prep
from carelake.operators import splits
from carelake.plans.gold import gold_from_sources
from carelake.sources.workspace import ensure_checkpoint_dir
from carelake.specs import GOLD_CATEGORICAL, GOLD_NUMERIC, LABEL


def materialized_gold(spark: SparkSession, source_dir: str, *columns: str) -> DataFrame:
    """Gold from the sources, written once to the shared checkpoint folder.

    Only ``columns`` are built if any are given: child tables that they don't
    need are never read.
    """
    ensure_checkpoint_dir(spark)
    return gold_from_sources(spark, source_dir).select(*(columns or ["*"])).checkpoint(eager=True)


def patient_split(spark: SparkSession, source_dir: str, *columns: str) -> DataFrame:
    return splits.split_by_group(materialized_gold(spark, source_dir, *columns))


def stratified_split(spark: SparkSession, source_dir: str, *columns: str) -> DataFrame:
    return splits.split_stratified(materialized_gold(spark, source_dir, *columns))


def training_frame(spark: SparkSession, source_dir: str) -> DataFrame:
    gold = gold_from_sources(spark, source_dir)
    framed, roles = prep.training_frame(gold)
    return prep.roles_table(gold, roles)


def split_by_patient(spark: SparkSession, source_dir: str) -> DataFrame:
    return patient_split(spark, source_dir, "hadm_id", "subject_id")


def split_random(spark: SparkSession, source_dir: str) -> DataFrame:
    return splits.split_random(materialized_gold(spark, source_dir, "hadm_id")).select("hadm_id", "is_train")


def split_stratified(spark: SparkSession, source_dir: str) -> DataFrame:
    return stratified_split(spark, source_dir, "hadm_id", LABEL).select("hadm_id", LABEL, "is_train")


def split_sizes(spark: SparkSession, source_dir: str) -> DataFrame:
    return splits.split_sizes(patient_split(spark, source_dir, "subject_id"))


def category_index(spark: SparkSession, source_dir: str) -> DataFrame:
    gold = patient_split(spark, source_dir, "subject_id", *GOLD_CATEGORICAL)
    return prep.category_index(gold.where("is_train"))


def one_hot_encode(spark: SparkSession, source_dir: str) -> DataFrame:
    gold = patient_split(spark, source_dir, "hadm_id", "subject_id", *GOLD_CATEGORICAL)
    index = prep.category_index(gold.where("is_train"))
    return prep.one_hot_slots(gold, index)


def assemble_features(spark: SparkSession, source_dir: str) -> DataFrame:
    gold = patient_split(spark, source_dir)
    model = prep.assembled_pipeline().fit(gold.where("is_train"))
    return model.transform(gold).select("hadm_id", vector_to_array("features").alias("features"))


def scale_unit_variance(spark: SparkSession, source_dir: str) -> DataFrame:
    gold = patient_split(spark, source_dir)
    model = prep.assembled_pipeline(scale=True).fit(gold.where("is_train"))
    return model.transform(gold).select("hadm_id", vector_to_array("features").alias("scaled"))


def standardize_numeric(spark: SparkSession, source_dir: str) -> DataFrame:
    gold = stratified_split(spark, source_dir)
    stage = prep.fit_standardizer(gold.where("is_train"), GOLD_NUMERIC)
    return stage.transform(gold).select("hadm_id", *[F.col(f"{c}__std").alias(c) for c in GOLD_NUMERIC])


def balanced_weights(spark: SparkSession, source_dir: str) -> DataFrame:
    train = stratified_split(spark, source_dir, "hadm_id", LABEL).where("is_train")
    return splits.with_class_weights(train).select("hadm_id", LABEL, "weight")


def balanced_feature_preparation(spark: SparkSession, source_dir: str) -> DataFrame:
    gold = stratified_split(spark, source_dir)
    _, roles = prep.training_frame(gold.drop("is_train"))
    model = prep.fit_balanced_preparation(gold.where("is_train"), roles)
    return model.transform(gold).select("hadm_id", vector_to_array("features").alias("features"))


def _gold_sql() -> str:
    from carelake.plans.cohort import GOLD_SQL
    return GOLD_SQL


# Stratified split in plain SQL: per-class quotas, then the smallest md5 digests per class.
STRATIFIED_SPLIT_CTES = _gold_sql().rstrip() + """
, classes AS (SELECT readmission_30, count(*) AS nc FROM gold GROUP BY readmission_30)
, totals AS (SELECT sum(nc) AS n, ceil(CAST(0.2 AS DOUBLE) * sum(nc)) AS t FROM classes)
, base AS (SELECT c.readmission_30, c.nc, floor(t.t * c.nc / t.n) AS b, (t.t * c.nc) % t.n AS r, t.t
           FROM classes c, totals t)
, quota AS (SELECT readmission_30,
                   b + CASE WHEN row_number() OVER (ORDER BY r DESC, readmission_30) <= max(t) OVER () - sum(b) OVER ()
                            THEN 1 ELSE 0 END AS q
            FROM base)
, ranked AS (SELECT g.*, row_number() OVER (PARTITION BY g.readmission_30 ORDER BY md5('42:' || g.hadm_id)) - 1 AS rk
             FROM gold g)
, strat AS (SELECT r.*, r.rk >= q.q AS is_train FROM ranked r JOIN quota q ON r.readmission_30 = q.readmission_30)
"""

SPLIT_STRATIFIED_SQL = STRATIFIED_SPLIT_CTES + "SELECT hadm_id, readmission_30, is_train FROM strat"

BALANCED_WEIGHTS_SQL = STRATIFIED_SPLIT_CTES + """
, tr AS (SELECT * FROM strat WHERE is_train)
, cw AS (SELECT readmission_30, (SELECT count(*) FROM tr) / ((SELECT count(DISTINCT readmission_30) FROM tr) * count(*)) AS weight
         FROM tr GROUP BY readmission_30)
SELECT tr.hadm_id, tr.readmission_30, cw.weight FROM tr JOIN cw ON tr.readmission_30 = cw.readmission_30
"""

STANDARDIZE_NUMERIC_SQL = STRATIFIED_SPLIT_CTES + """
, st AS (SELECT avg(age) ma, stddev_pop(age) sa, avg(diag_count) md, stddev_pop(diag_count) sd,
                avg(proc_count) mp, stddev_pop(proc_count) sp, avg(avg_icu_los) ml, stddev_pop(avg_icu_los) sl,
                avg(icu_stay_count) mi, stddev_pop(icu_stay_count) si, avg(rx_count) mr, stddev_pop(rx_count) sr,
                avg(lab_count) mb, stddev_pop(lab_count) sb FROM strat WHERE is_train)
SELECT hadm_id,
  CASE WHEN sa = 0 THEN 0.0 ELSE (age - ma) / sa END AS age,
  CASE WHEN sd = 0 THEN 0.0 ELSE (diag_count - md) / sd END AS diag_count,
  CASE WHEN sp = 0 THEN 0.0 ELSE (proc_count - mp) / sp END AS proc_count,
  CASE WHEN sl = 0 THEN 0.0 ELSE (avg_icu_los - ml) / sl END AS avg_icu_los,
  CASE WHEN si = 0 THEN 0.0 ELSE (icu_stay_count - mi) / si END AS icu_stay_count,
  CASE WHEN sr = 0 THEN 0.0 ELSE (rx_count - mr) / sr END AS rx_count,
  CASE WHEN sb = 0 THEN 0.0 ELSE (lab_count - mb) / sb END AS lab_count
FROM strat, st
"""
