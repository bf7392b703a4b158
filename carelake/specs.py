"""Clinical defaults: table names, column roles and fixed parameters.

Every operator takes column and table names as parameters; the values here are
the defaults for the hospital-readmission tables. Names compare without regard
to case, as Spark resolves columns.
"""

from __future__ import annotations

from dataclasses import dataclass

# Mandatory and optional inputs of the gold feature table.
REQUIRED_TABLES = ("admissions", "patients")
CHILD_TABLES = ("diagnoses_icd", "procedures_icd", "icustays", "prescriptions", "labevents")
GOLD_INPUT_TABLES = ("patients", "admissions") + CHILD_TABLES

# Raw sources the bronze layer ingests, highest priority first.
RAW_SOURCE_TABLES = (
    "patients", "admissions", "diagnoses_icd", "procedures_icd", "icustays",
    "prescriptions", "labevents", "lab_items", "admission_events",
    "score_requests", "request_log", "model_scores",
)

# Very large sources that a bronze run records but does not read.
DEFERRED_TABLES = ("CHARTEVENTS", "NOTEEVENTS", "PROCEDUREEVENTS_MV")

# Text columns parsed into timestamps when a table moves from bronze to silver.
SILVER_TIME_COLUMNS = {
    "admissions": ("admittime", "dischtime", "deathtime"),
    "patients": ("dob", "dod"),
    "icustays": ("intime", "outtime"),
}

# The table in which each id has its record.
KEY_TABLES = {"subject_id": "patients", "hadm_id": "admissions", "icustay_id": "icustays", "itemid": "lab_items"}

# Layout of every clinical time value in the raw exports.
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Gold table: fixed leading columns, then one group per optional child table.
GOLD_KEY = "hadm_id"
LABEL = "readmission_30"
HORIZON_DAYS = 30
AGE_RANGE = (0, 120)
GOLD_CATEGORICAL = ("admission_type", "insurance", "religion", "marital_status", "ethnicity", "gender")
GOLD_NUMERIC = ("age", "diag_count", "proc_count", "avg_icu_los", "icu_stay_count", "rx_count", "lab_count")
GOLD_IDS = ("subject_id", "hadm_id")
LABEL_CANDIDATES = ("readmission_30", "readmitted", "label", "target")


@dataclass(frozen=True)
class FeatureSpec:
    """One per-admission aggregate of a child table.

    kind is 'count' (non-null values of column) or 'mean' (mean of column read
    as a 32-bit float, unparseable text ignored).
    """

    name: str
    table: str
    column: str
    kind: str


FEATURE_SPECS = (
    FeatureSpec("diag_count", "diagnoses_icd", "icd9_code", "count"),
    FeatureSpec("proc_count", "procedures_icd", "icd9_code", "count"),
    FeatureSpec("avg_icu_los", "icustays", "los", "mean"),
    FeatureSpec("icu_stay_count", "icustays", "icustay_id", "count"),
    FeatureSpec("rx_count", "prescriptions", "drug", "count"),
    FeatureSpec("lab_count", "labevents", "itemid", "count"),
)

# Admission columns that may leave the hospital in an export or event message.
EXPORT_COLUMNS = (
    "hadm_id", "admission_type", "admittime", "dischtime", "insurance",
    "religion", "marital_status", "ethnicity", "diagnosis",
)

# Fields of an admission message read by the running-count stream.
EVENT_FIELDS = ("hadm_id", "admission_type", "admittime", "dischtime", "insurance", "diagnosis")

# Threshold grids: i/100 for i in the given inclusive range.
GROUPED_GRID = (5, 95)
BALANCED_GRID = (10, 90)

# Order in which the training presets fit their models; earlier wins ties.
MODEL_ORDER = ("logistic_regression", "random_forest", "gradient_boosting", "decision_tree", "gaussian_nb")

# Upper bounds, in milliseconds, of the cumulative latency histogram.
LATENCY_BOUNDS_MS = (5.0, 10.0, 25.0, 50.0, 75.0, 100.0, 250.0, 500.0, 750.0, 1000.0,
                     2500.0, 5000.0, 7500.0, 10000.0, float("inf"))
