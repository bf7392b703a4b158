"""How far the values sent to the scoring service have moved from the gold table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions.json import json_kind
from carelake.operators.ranking import running_totals
from carelake.operators.scoring import (
    CATEGORICAL_REQUEST_FIELDS,
    NUMERIC_REQUEST_FIELDS,
    element_fields,
    payload_elements,
)

_FIELDS = {**NUMERIC_REQUEST_FIELDS, **CATEGORICAL_REQUEST_FIELDS}


def _values(columns: dict[str, str]):
    """One entry per feature: its name and its value as a number or as text."""
    no_number, no_text = F.lit(None).cast("double"), F.lit(None).cast("string")
    return F.explode(F.array(*[F.struct(
        F.lit(feature).alias("feature"),
        (F.col(columns[key]).cast("double") if key in NUMERIC_REQUEST_FIELDS else no_number).alias("number"),
        (no_text if key in NUMERIC_REQUEST_FIELDS else F.col(columns[key])).alias("text"))
        for key, feature in _FIELDS.items()])).alias("_v")


def _text_field(element: str, key: str):
    """A field of a JSON object if it is a JSON string."""
    value = F.try_variant_get(element, f"$.{key}", "variant")
    return F.when(json_kind(value) == "STRING", F.try_variant_get(element, f"$.{key}", "string")).alias(key)


def feature_drift(gold: DataFrame, requests: DataFrame, payload: str = "payload") -> DataFrame:
    """Per feature: values on both sides, requests without one, and the distance of the distributions.

    For text the distance is half the summed difference of shares; for numbers it is
    the largest difference of the shares at or below any value. Both sides are
    reduced to counts per distinct value before anything is compared.
    """
    objects = (requests.select(F.explode(payload_elements(payload)).alias("_e"))
               .where(json_kind(F.col("_e")) == "OBJECT")
               .select(element_fields(F.col("_e")).alias("_f"), *[_text_field("_e", k) for k in CATEGORICAL_REQUEST_FIELDS])
               .select(*[F.col(f"_f.{k}").alias(k) for k in NUMERIC_REQUEST_FIELDS], *CATEGORICAL_REQUEST_FIELDS))
    ours = gold.select(_values(_FIELDS)).select("_v.*", F.lit(1).alias("gold"), F.lit(0).alias("sent"))
    theirs = objects.select(_values({k: k for k in _FIELDS})).select("_v.*", F.lit(0).alias("gold"), F.lit(1).alias("sent"))
    points = (ours.unionByName(theirs).groupBy("feature", "number", "text")
              .agg(F.sum("gold").alias("gold"), F.sum("sent").alias("sent")))
    has_value = F.col("number").isNotNull() | F.col("text").isNotNull()
    value_range = F.coalesce(F.floor(F.log2(F.lit(1.0) + F.greatest("number", F.lit(0.0))) * 64), F.lit(0))
    run = running_totals(points.where(has_value), ["feature"], "number", ["gold", "sent"], value_range, group_totals=True)

    def apart(a, b):
        return F.abs(F.col(a) / F.col("total_gold") - F.col(b) / F.col("total_sent"))

    drift = run.groupBy("feature").agg(
        F.max("total_gold").alias("gold_values"), F.max("total_sent").alias("request_values"),
        F.when(F.count("text") > 0, F.sum(apart("gold", "sent")) / 2).otherwise(F.max(apart("cum_gold", "cum_sent"))).alias("drift"))
    missing = points.groupBy("feature").agg(F.sum(F.when(~has_value, F.col("sent")).otherwise(0)).alias("request_missing"))
    return missing.join(drift, "feature", "left").select(
        "feature", F.coalesce("gold_values", F.lit(0)).alias("gold_values"),
        F.coalesce("request_values", F.lit(0)).alias("request_values"), "request_missing",
        F.when((F.col("gold_values") > 0) & (F.col("request_values") > 0), F.col("drift")).alias("drift"))
