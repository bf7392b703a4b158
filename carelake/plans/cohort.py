"""Cohort and feature queries over a folder of clinical source tables.

Each function takes ``(spark, source_dir)`` and returns a DataFrame; the SQL
constants beside them state the same results in plain SQL over tables named
like the sources, as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators import cohort as co
from carelake.operators import diagnoses as dg
from carelake.operators import features as fe
from carelake.operators import history as hi
from carelake.operators import survival
from carelake.functions.columns import parse_time
from carelake.operators.intervals import latest_holder
from carelake.operators.ranking import materialize
from carelake.plans.gold import gold_from_sources, typed_sources
from carelake.sources import tables
from carelake.specs import FEATURE_SPECS, LABEL


def _spec(name: str):
    return [s for s in FEATURE_SPECS if s.name == name]


def admission_patient_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each admission with its patient's gender and birth date, as exported text."""
    adm = tables.read_table(spark, source_dir, "admissions").select("hadm_id", "subject_id", "admittime")
    pat = tables.read_table(spark, source_dir, "patients")
    return co.join_patients(adm, pat).select("hadm_id", "subject_id", "gender", "dob", "admittime")


def _joined(spark: SparkSession, source_dir: str) -> DataFrame:
    t = typed_sources(spark, source_dir, ("admissions", "patients"))
    return co.join_patients(t["admissions"], t["patients"])


def age_at_admission(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar days from birth to admission and whole-year age, before any filter."""
    aged = co.with_age(_joined(spark, source_dir), days_col="days")
    return aged.select("hadm_id", "subject_id", "days", "age")


def valid_age_cohort(spark: SparkSession, source_dir: str) -> DataFrame:
    """Admissions whose patient is at least 0 and under 120 years old."""
    kept = co.filter_age(co.with_age(_joined(spark, source_dir)))
    return kept.select("hadm_id", "subject_id", "age")


def _labelled(spark: SparkSession, source_dir: str) -> DataFrame:
    return fe.labelled_cohort(typed_sources(spark, source_dir, ("admissions", "patients")))


def next_admission(spark: SparkSession, source_dir: str) -> DataFrame:
    """The same patient's next kept admission time, null for the last stay."""
    return _labelled(spark, source_dir).select("hadm_id", "subject_id", "admittime", "next_admittime")


def days_to_next_admission(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar days from discharge to the next kept admission."""
    return _labelled(spark, source_dir).select("hadm_id", "days_to_next_admit")


def readmission_label(spark: SparkSession, source_dir: str) -> DataFrame:
    """1 when the patient returns within 0 to 30 calendar days of discharge."""
    return _labelled(spark, source_dir).select("hadm_id", LABEL)


def gold_exclusions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every admission that gold leaves out, with the first reason that applies."""
    t = typed_sources(spark, source_dir, ("admissions", "patients"))
    return hi.excluded_admissions(t["admissions"], t["patients"])


def admission_history_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """The patient's earlier stays for each gold admission."""
    t = typed_sources(spark, source_dir, ("admissions", "patients"))
    kept = co.kept_admissions(t["admissions"], t["patients"])
    return hi.admission_history(materialize(kept.select("hadm_id", "subject_id", "admittime", "dischtime")))


def admission_lab_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Laboratory results summarised per admission and item."""
    return hi.lab_profile(tables.read_table(spark, source_dir, "labevents"), tables.read_table(spark, source_dir, "lab_items"))


def unlinked_lab_stays(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stay during which each laboratory result without an admission id was taken."""
    labs = tables.read_table(spark, source_dir, "labevents").where("hadm_id IS NULL").select(
        "row_id", "subject_id", parse_time("charttime").alias("charttime"))
    stays = typed_sources(spark, source_dir, ("admissions",))["admissions"]
    return latest_holder(labs, stays, "subject_id", "charttime", "admittime", "dischtime", "hadm_id")


def readmission_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of discharged patients not yet readmitted, day by day."""
    t = typed_sources(spark, source_dir, ("admissions", "patients"))
    return survival.product_limit(survival.follow_up(fe.labelled_cohort(t), t["patients"]))


def diagnosis_sets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Combinations of diagnoses that are common before a readmission, and how often they lead to one."""
    codes = dg.code_sets(tables.read_table(spark, source_dir, "diagnoses_icd"))
    labelled = _labelled(spark, source_dir).select("hadm_id", (F.col(LABEL) == 1).alias("readmitted"))
    stays = labelled.join(codes, "hadm_id", "left").withColumn("codes", F.coalesce("codes", F.array().cast("array<string>")))
    return dg.frequent_sets(stays)


def similar_admissions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Another patient's most similar admission by diagnosis codes, as a matched case."""
    admissions = tables.read_table(spark, source_dir, "admissions").select("hadm_id", "subject_id")
    return dg.most_similar(admissions.join(dg.code_sets(tables.read_table(spark, source_dir, "diagnoses_icd")), "hadm_id"))


def _child_count(spark: SparkSession, source_dir: str, table: str, names) -> DataFrame:
    specs = [s for n in names for s in _spec(n)]
    return fe.aggregate(tables.read_table(spark, source_dir, table), specs)


def diagnosis_count(spark: SparkSession, source_dir: str) -> DataFrame:
    return _child_count(spark, source_dir, "diagnoses_icd", ["diag_count"])


def procedure_count(spark: SparkSession, source_dir: str) -> DataFrame:
    return _child_count(spark, source_dir, "procedures_icd", ["proc_count"])


def icu_stay_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return _child_count(spark, source_dir, "icustays", ["avg_icu_los", "icu_stay_count"])


def prescription_count(spark: SparkSession, source_dir: str) -> DataFrame:
    return _child_count(spark, source_dir, "prescriptions", ["rx_count"])


def lab_count(spark: SparkSession, source_dir: str) -> DataFrame:
    return _child_count(spark, source_dir, "labevents", ["lab_count"])


def gold_readmission_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full lake run: bronze, silver, then gold replaced whole and read back."""
    from carelake.plans.lake import build_layers

    roots = build_layers(spark, source_dir)
    return spark.read.parquet(roots["gold"])


def rate_by(gold: DataFrame, by: str = "admission_type", label: str = LABEL) -> DataFrame:
    """Admissions, readmissions and their rate per value of ``by`` (null is a group)."""
    return gold.groupBy(by).agg(
        F.count(F.lit(1)).alias("admissions"),
        F.count_if(F.col(label) == 1).alias("readmissions"),
    ).withColumn("rate", F.col("readmissions") / F.col("admissions"))


def readmission_rate_by_admission_type(spark: SparkSession, source_dir: str) -> DataFrame:
    return rate_by(gold_from_sources(spark, source_dir))


def readmission_rate_by_age_band(spark: SparkSession, source_dir: str, width: int = 10) -> DataFrame:
    """Admissions, readmissions and rate per age band [b, b + width) over the gold cohort."""
    gold = gold_from_sources(spark, source_dir)
    banded = gold.withColumn("age_band", (F.floor(F.col("age") / width) * width).cast("int"))
    return rate_by(banded, "age_band")


def class_balance(gold: DataFrame, label: str = LABEL) -> DataFrame:
    """Negatives, positives and negatives / positives (1.0 without positives)."""
    agg = gold.agg(F.count_if(F.col(label) == 0).alias("negatives"),
                   F.count_if(F.col(label) == 1).alias("positives"))
    ratio = F.when(F.col("positives") == 0, F.lit(1.0)).otherwise(F.col("negatives") / F.col("positives"))
    return agg.withColumn("ratio", ratio)


def gold_class_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    return class_balance(gold_from_sources(spark, source_dir))


# Plain-SQL statement of the cohort rules over the source tables (DuckDB dialect).
COHORT_SQL = """
WITH pat AS (
  SELECT subject_id, gender, try_strptime(dob, '%Y-%m-%d %H:%M:%S') AS dob FROM patients
), adm AS (
  SELECT hadm_id, subject_id, admission_type, insurance, religion, marital_status, ethnicity,
         try_strptime(admittime, '%Y-%m-%d %H:%M:%S') AS admittime,
         try_strptime(dischtime, '%Y-%m-%d %H:%M:%S') AS dischtime
  FROM admissions
), aged AS (
  SELECT a.*, p.gender,
         CAST(date_diff('day', CAST(p.dob AS DATE), CAST(a.admittime AS DATE)) AS INTEGER) AS days
  FROM adm a JOIN pat p ON a.subject_id = p.subject_id
), ages AS (
  SELECT *, CAST(trunc(days / CAST(365.25 AS DOUBLE)) AS INTEGER) AS age FROM aged
), kept AS (
  SELECT * FROM ages WHERE age >= 0 AND age < 120
), nxt AS (
  SELECT *, lead(admittime) OVER (PARTITION BY subject_id ORDER BY admittime, hadm_id) AS next_admittime
  FROM kept
), labelled AS (
  SELECT *, CAST(date_diff('day', CAST(dischtime AS DATE), CAST(next_admittime AS DATE)) AS INTEGER)
              AS days_to_next_admit
  FROM nxt
), cohort AS (
  SELECT *, CASE WHEN days_to_next_admit BETWEEN 0 AND 30 THEN 1 ELSE 0 END AS readmission_30 FROM labelled
)
"""

GOLD_SQL = COHORT_SQL.rstrip() + """
, diag AS (SELECT hadm_id, count(icd9_code) AS n FROM diagnoses_icd GROUP BY hadm_id)
, proc AS (SELECT hadm_id, count(icd9_code) AS n FROM procedures_icd GROUP BY hadm_id)
, icu AS (SELECT hadm_id, avg(TRY_CAST(los AS FLOAT)) AS los, count(icustay_id) AS n FROM icustays GROUP BY hadm_id)
, rx AS (SELECT hadm_id, count(drug) AS n FROM prescriptions GROUP BY hadm_id)
, lab AS (SELECT hadm_id, count(itemid) AS n FROM labevents GROUP BY hadm_id)
, gold AS (
  SELECT c.subject_id, c.hadm_id, c.admission_type, c.insurance, c.religion, c.marital_status, c.ethnicity,
         c.gender, c.age, c.readmission_30,
         CAST(coalesce(diag.n, 0) AS BIGINT) AS diag_count, CAST(coalesce(proc.n, 0) AS BIGINT) AS proc_count,
         CAST(coalesce(icu.los, 0) AS DOUBLE) AS avg_icu_los, CAST(coalesce(icu.n, 0) AS BIGINT) AS icu_stay_count,
         CAST(coalesce(rx.n, 0) AS BIGINT) AS rx_count, CAST(coalesce(lab.n, 0) AS BIGINT) AS lab_count
  FROM cohort c
  LEFT JOIN diag ON c.hadm_id = diag.hadm_id LEFT JOIN proc ON c.hadm_id = proc.hadm_id
  LEFT JOIN icu ON c.hadm_id = icu.hadm_id LEFT JOIN rx ON c.hadm_id = rx.hadm_id
  LEFT JOIN lab ON c.hadm_id = lab.hadm_id
)
"""

GOLD_FEATURES_SQL = GOLD_SQL + "SELECT * FROM gold"

ADMISSION_PATIENT_JOIN_SQL = """
SELECT a.hadm_id, a.subject_id, p.gender, p.dob, a.admittime
FROM admissions a JOIN patients p ON a.subject_id = p.subject_id
"""

AGE_AT_ADMISSION_SQL = COHORT_SQL + "SELECT hadm_id, subject_id, days, age FROM ages"
VALID_AGE_COHORT_SQL = COHORT_SQL + "SELECT hadm_id, subject_id, age FROM kept"
NEXT_ADMISSION_SQL = COHORT_SQL + "SELECT hadm_id, subject_id, admittime, next_admittime FROM cohort"
DAYS_TO_NEXT_ADMISSION_SQL = COHORT_SQL + "SELECT hadm_id, days_to_next_admit FROM cohort"
READMISSION_LABEL_SQL = COHORT_SQL + "SELECT hadm_id, readmission_30 FROM cohort"

DIAGNOSIS_COUNT_SQL = "SELECT hadm_id, count(icd9_code) AS diag_count FROM diagnoses_icd GROUP BY hadm_id"
PROCEDURE_COUNT_SQL = "SELECT hadm_id, count(icd9_code) AS proc_count FROM procedures_icd GROUP BY hadm_id"
ICU_STAY_STATS_SQL = """
SELECT hadm_id, avg(TRY_CAST(los AS FLOAT)) AS avg_icu_los, count(icustay_id) AS icu_stay_count
FROM icustays GROUP BY hadm_id
"""
PRESCRIPTION_COUNT_SQL = "SELECT hadm_id, count(drug) AS rx_count FROM prescriptions GROUP BY hadm_id"
LAB_COUNT_SQL = "SELECT hadm_id, count(itemid) AS lab_count FROM labevents GROUP BY hadm_id"

READMISSION_RATE_BY_TYPE_SQL = GOLD_SQL + """
SELECT admission_type, count(*) AS admissions, CAST(sum(readmission_30) AS BIGINT) AS readmissions,
       sum(readmission_30) / count(*) AS rate
FROM gold GROUP BY admission_type
"""

READMISSION_RATE_BY_AGE_BAND_SQL = GOLD_SQL + """
SELECT CAST(floor(age / 10) * 10 AS INTEGER) AS age_band, count(*) AS admissions,
       CAST(sum(readmission_30) AS BIGINT) AS readmissions, sum(readmission_30) / count(*) AS rate
FROM gold GROUP BY 1
"""

CLASS_BALANCE_SQL = GOLD_SQL + """
SELECT CAST(count(*) FILTER (WHERE readmission_30 = 0) AS BIGINT) AS negatives,
       CAST(count(*) FILTER (WHERE readmission_30 = 1) AS BIGINT) AS positives,
       CASE WHEN count(*) FILTER (WHERE readmission_30 = 1) = 0 THEN 1.0
            ELSE count(*) FILTER (WHERE readmission_30 = 0) / count(*) FILTER (WHERE readmission_30 = 1) END AS ratio
FROM gold
"""

UNLINKED_LAB_STAYS_SQL = """
WITH stay AS (
  SELECT hadm_id, subject_id, try_strptime(admittime, '%Y-%m-%d %H:%M:%S') AS admittime,
         try_strptime(dischtime, '%Y-%m-%d %H:%M:%S') AS dischtime FROM admissions
), lab AS (
  SELECT DISTINCT row_id, subject_id, try_strptime(charttime, '%Y-%m-%d %H:%M:%S') AS charttime
  FROM labevents WHERE hadm_id IS NULL
)
SELECT l.row_id, l.subject_id, l.charttime, max_by(s.hadm_id, (s.admittime, s.hadm_id)) AS hadm_id
FROM lab l LEFT JOIN stay s ON l.subject_id = s.subject_id AND l.charttime BETWEEN s.admittime AND s.dischtime
GROUP BY ALL
"""

READMISSION_CURVE_SQL = COHORT_SQL.rstrip() + """
, ended AS (
  SELECT max(greatest(admittime, dischtime)) AS last FROM cohort
), followed AS (
  SELECT next_admittime IS NOT NULL AS again, CASE WHEN next_admittime IS NOT NULL THEN days_to_next_admit
    ELSE greatest(0, date_diff('day', CAST(dischtime AS DATE),
      CAST(least(try_strptime(p.dod, '%Y-%m-%d %H:%M:%S'), last) AS DATE))) END AS day
  FROM cohort c JOIN patients p ON c.subject_id = p.subject_id, ended WHERE dischtime IS NOT NULL
), days AS (
  SELECT CAST(day AS INTEGER) AS day, count(*) FILTER (WHERE again) AS readmitted, count(*) FILTER (WHERE NOT again) AS censored
  FROM followed WHERE day >= 0 GROUP BY 1
), risk AS (
  SELECT *, CAST(sum(readmitted + censored) OVER (ORDER BY day DESC) AS BIGINT) AS at_risk FROM days
)
SELECT day, at_risk, readmitted, censored, product(1 - readmitted / at_risk) OVER (ORDER BY day) AS not_readmitted FROM risk
"""
