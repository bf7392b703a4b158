"""How long discharged patients stay out of hospital, when not all are followed to the end."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions import calendar_days


def follow_up(cohort: DataFrame, patients: DataFrame) -> DataFrame:
    """day and readmitted for every stay of a labelled cohort that can be followed.

    A stay is followed to the patient's next admission, else to the patient's death
    or the last date in the cohort, whichever comes first. Stays without a discharge
    time, or readmitted before it, can't be followed.
    """
    last = cohort.agg(F.max(F.greatest("admittime", "dischtime"))).first()[0]
    died = patients.select("subject_id", "dod")
    again = F.col("next_admittime").isNotNull()
    censored = F.greatest(calendar_days("dischtime", F.least("dod", F.lit(last).cast("timestamp"))), F.lit(0))
    return (cohort.where("dischtime IS NOT NULL").join(died, "subject_id", "left")
            .select(F.when(again, F.col("days_to_next_admit")).otherwise(censored).alias("day"), again.alias("readmitted"))
            .where("day >= 0"))


def product_limit(followed: DataFrame) -> DataFrame:
    """Per day with an event: stays at risk, readmitted, censored, and the share not readmitted so far.

    The stays are reduced to one row per day before anything is put in order, so the
    windows hold as many rows as the data spans days.
    """
    days = followed.groupBy("day").agg(F.count_if("readmitted").alias("readmitted"), F.count_if(~F.col("readmitted")).alias("censored"))
    at_risk = F.sum(F.col("readmitted") + F.col("censored")).over(Window.orderBy(F.desc("day")))
    stayed = F.product(1 - F.col("readmitted") / F.col("at_risk")).over(Window.orderBy("day"))
    return days.withColumn("at_risk", at_risk).select("day", "at_risk", "readmitted", "censored", stayed.alias("not_readmitted"))
