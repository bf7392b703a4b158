"""What the gold table leaves out, and what a patient's earlier stays and tests say."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions import calendar_days
from carelake.functions.columns import parse_time, utc_day
from carelake.operators.cohort import with_age
from carelake.operators.ranking import running_totals
from carelake.specs import AGE_RANGE

_DAY_MICROS = 86_400_000_000
_PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def excluded_admissions(admissions: DataFrame, patients: DataFrame) -> DataFrame:
    """hadm_id, subject_id and reason of every typed admission that gold leaves out."""
    known = patients.select("subject_id", "dob", F.lit(True).alias("_known"))
    aged = with_age(admissions.select("hadm_id", "subject_id", "admittime").join(known, "subject_id", "left"))
    reason = (F.when(F.col("_known").isNull(), "no_patient").when(F.col("admittime").isNull(), "no_admittime")
              .when(F.col("dob").isNull(), "no_birth_date").when(F.col("age") < AGE_RANGE[0], "age_below_0")
              .when(F.col("age") >= AGE_RANGE[1], "age_120_or_more"))
    return aged.select("hadm_id", "subject_id", reason.alias("reason")).where("reason IS NOT NULL")


def admission_history(kept: DataFrame, recent_days: int = 365) -> DataFrame:
    """Per kept admission: the patient's earlier stays, recent ones, and days since the last discharge.

    A stay counts from the moment it is over, and as recent until its discharge
    day is too long ago. Both moments and the admissions themselves are put in one
    order per patient, so running sums give all counts; stays are never paired, and
    a placeholder patient with many stays is spread over many tasks.
    """
    admitted, discharged = F.unix_micros("admittime"), F.unix_micros("dischtime")
    over = F.greatest(discharged, admitted + 1)
    old = F.greatest(over, (utc_day("dischtime").cast("bigint") + recent_days + 1) * F.lit(_DAY_MICROS))
    none = F.lit(None).cast("bigint")

    def moment(at, stays, olds, discharge, hadm_id):
        return F.struct(at.alias("at"), F.lit(stays).alias("stays"), F.lit(olds).alias("olds"),
                        discharge.alias("discharge"), hadm_id.alias("hadm_id"))

    # Doubling the time leaves room to put an admission after what ends at the same instant.
    ended = F.when(F.col("dischtime").isNotNull(), F.array(
        moment(over * 2, 1, 0, discharged, none), moment(old * 2, 0, 1, none, none)))
    moments = F.concat(F.array(moment(admitted * 2 + 1, 0, 0, none, F.col("hadm_id").cast("bigint"))),
                       F.coalesce(ended, F.array().cast("array<struct<at:bigint,stays:int,olds:int,discharge:bigint,hadm_id:bigint>>")))
    points = kept.select("subject_id", F.explode(moments).alias("_m")).select("subject_id", "_m.*")
    run = running_totals(points, ["subject_id"], "at", ["stays", "olds"],
                         F.coalesce(F.floor(F.col("at") / (2 * _DAY_MICROS)), F.lit(0)), highest=["discharge"])
    last = F.timestamp_micros("top_discharge")
    return run.where("hadm_id IS NOT NULL").select(
        "hadm_id", "subject_id", F.col("cum_stays").cast("bigint").alias("prior_stays"),
        (F.col("cum_stays") - F.col("cum_olds")).cast("bigint").alias(f"prior_stays_{recent_days}"),
        calendar_days(last, F.timestamp_micros(F.floor((F.col("at") - 1) / 2).cast("bigint"))).alias("days_since_discharge"))


def lab_profile(labevents: DataFrame, lab_items: DataFrame) -> DataFrame:
    """Counts, range, mean and last value of the numeric results per admission and item.

    Copies of a result share its row_id. Only text that is a plain decimal number
    has a value; everything else counts as a result only.
    """
    number = F.when(F.trim("valuenum").rlike(_PLAIN_NUMBER), F.trim("valuenum")).try_cast("double")
    rows = (labevents.where("hadm_id IS NOT NULL").select("row_id", "hadm_id", "itemid", "charttime", "valuenum", "flag")
            .distinct().withColumns({"_x": number, "_at": parse_time("charttime")}))
    latest = F.when(F.col("_x").isNotNull(), F.struct("_at", "row_id"))
    profile = rows.groupBy("hadm_id", "itemid").agg(
        F.count("*").alias("results"), F.count_if(F.col("flag") == "abnormal").alias("abnormal_results"),
        F.count("_x").alias("numeric_results"), F.min("_x").alias("min_value"), F.max("_x").alias("max_value"),
        F.avg("_x").alias("mean_value"), F.max_by("_x", latest).alias("last_value"))
    return profile.join(lab_items.select("itemid", "label"), "itemid", "left").select(
        "hadm_id", "itemid", "label", "results", "abnormal_results", "numeric_results",
        "min_value", "max_value", "mean_value", "last_value")
