"""Scoring requests: JSON payloads of one object or a list, scored element by element.

A bad payload or element never fails the job; it becomes a row with status
'error' and a message. The same function serves batch tables and streams.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.functions.json import STRICT, json_kind, json_value
from carelake.operators.models import Bundle, positive_probability

# Request keys (case-sensitive) and the gold columns they feed.
NUMERIC_REQUEST_FIELDS = {"AGE": "age", "DIAG_COUNT": "diag_count", "PROC_COUNT": "proc_count",
                          "AVG_ICU_LOS": "avg_icu_los", "ICU_STAY_COUNT": "icu_stay_count",
                          "RX_COUNT": "rx_count", "LAB_COUNT": "lab_count"}
CATEGORICAL_REQUEST_FIELDS = {"GENDER": "gender", "ADMISSION_TYPE": "admission_type", "INSURANCE": "insurance",
                              "RELIGION": "religion", "MARITAL_STATUS": "marital_status", "ETHNICITY": "ethnicity"}

_ELEMENT = T.StructType([T.StructField(k, T.DoubleType()) for k in NUMERIC_REQUEST_FIELDS]
                        + [T.StructField(k, T.StringType()) for k in CATEGORICAL_REQUEST_FIELDS])


def payload_elements(payload: str) -> Column:
    """The elements of a list, or the one value of an object; null for anything else."""
    value = json_value(payload)
    return (F.when(json_kind(value) == "OBJECT", F.array(value))
            .when(json_kind(value) == "ARRAY", F.try_variant_get(value, "$", "array<variant>")))


def element_fields(element: Column) -> Column:
    """The request fields of one JSON object; a field of the wrong JSON type is null."""
    return F.from_json(F.to_json(element), _ELEMENT, STRICT)


def parse_requests(df: DataFrame, payload: str = "payload", keep=("request_id",)) -> DataFrame:
    """One row per list element (an object is element 0) with features, status and message.

    Payloads that are not JSON, scalars and empty lists give one error row
    with position null. Elements that are not objects, or lack a numeric
    feature (missing, null or not a JSON number), give an error row.
    """
    rows = df.select(*keep, payload_elements(payload).alias("_items"))
    rows = rows.select(*keep, "_items", F.posexplode_outer("_items").alias("_pos", "_elem"))
    is_object = F.coalesce(json_kind(F.col("_elem")) == "OBJECT", F.lit(False))
    rows = rows.withColumn("_f", element_fields(F.when(is_object, F.col("_elem"))))
    missing = F.concat_ws(", ", *[F.when(F.col(f"_f.{k}").isNull(), F.lit(k)) for k in NUMERIC_REQUEST_FIELDS])
    message = (F.when(F.col("_items").isNull(), F.lit("payload is not a JSON object or list"))
               .when(F.col("_pos").isNull(), F.lit("payload is an empty list"))
               .when(~is_object, F.lit("element is not a JSON object"))
               .when(missing != "", F.concat(F.lit("missing or non-numeric feature: "), missing)))
    feats = [F.coalesce(F.col(f"_f.{k}"), F.lit(0.0)).alias(v) for k, v in NUMERIC_REQUEST_FIELDS.items()]
    cats = [F.col(f"_f.{k}").alias(v) for k, v in CATEGORICAL_REQUEST_FIELDS.items()]
    return rows.select(*keep, F.col("_pos").cast("int").alias("position"),
                       F.when(message.isNull(), F.lit("success")).otherwise(F.lit("error")).alias("status"),
                       message.alias("message"), *feats, *cats)


def score_requests(df: DataFrame, bundle: Bundle, payload: str = "payload", keep=("request_id",)) -> DataFrame:
    """Parse and score every request element; error rows carry null score fields."""
    parsed = parse_requests(df, payload, keep)
    scored = bundle.model.transform(parsed)
    ok: Column = F.col("status") == "success"
    risk = F.when(ok, positive_probability())
    return scored.select(
        *keep, "position", "status",
        risk.alias("risk_score"),
        F.when(ok, (positive_probability() >= F.lit(bundle.threshold)).cast("int")).alias("prediction"),
        F.when(ok, F.lit(float(bundle.threshold))).alias("threshold"),
        F.when(ok, F.lit(bundle.name)).alias("model_name"),
        "message",
    )
