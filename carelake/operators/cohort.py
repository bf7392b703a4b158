"""Admission cohort: patient join, age, next admission and the 30-day label.

Times are expected as parsed timestamps (see ``plans.silver.apply_types``).
Day counts are calendar-date differences in UTC.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions import calendar_days, whole_years
from carelake.specs import AGE_RANGE, HORIZON_DAYS

_DAY_SECONDS = 86_400
_NULL_CHUNK = -(1 << 62)


def join_patients(admissions: DataFrame, patients: DataFrame, key: str = "subject_id",
                  patient_columns=("gender", "dob")) -> DataFrame:
    """Inner equi-join of admissions and patients; admissions without a patient vanish.

    Only the patient columns asked for cross the join, so lineage or other
    columns of the same name on both sides never clash. Both sides grow with
    the data, so no broadcast is forced; the optimizer picks the strategy.
    """
    right = patients.select(key, *patient_columns)
    return admissions.join(right, on=key, how="inner")


def with_age(df: DataFrame, born: str = "dob", at: str = "admittime",
             days_col: str | None = None, out: str = "age") -> DataFrame:
    """Age in whole years: calendar days from ``born`` to ``at`` / 365.25, truncated toward zero."""
    days = calendar_days(born, at)
    if days_col:
        df = df.withColumn(days_col, days)
        return df.withColumn(out, whole_years(F.col(days_col)))
    return df.withColumn(out, whole_years(days))


def filter_age(df: DataFrame, age: str = "age", low: int = AGE_RANGE[0], high: int = AGE_RANGE[1]) -> DataFrame:
    """Keep ``low <= age < high``; null ages and masked ages (about 300) go."""
    return df.filter((F.col(age) >= low) & (F.col(age) < high))


def with_next_event(df: DataFrame, entity: str = "subject_id", start: str = "admittime",
                    tiebreak: str = "hadm_id", out: str = "next_admittime",
                    chunk_seconds: int = _DAY_SECONDS) -> DataFrame:
    """Add the ``start`` of each row's successor within its ``entity``.

    Rows are ordered by ``start`` then ``tiebreak`` (null starts first), and
    the last row of an entity gets null. A plain window partitioned by the
    entity would put a placeholder patient that owns a large share of all
    admissions into a single task. Instead rows are windowed per entity and
    time chunk; the last row of a chunk takes the first start of the entity's
    next non-empty chunk, found over a per-chunk summary that holds one row
    per (entity, chunk); it is aggregated map-side, so its shuffle carries at
    most one row per (entity, chunk) and map task. Rows with a null entity
    only see successors within their own chunk.
    """
    # Null starts sort first, so they share a chunk below every real one.
    chunk = F.coalesce(F.floor(F.unix_seconds(F.col(start)) / F.lit(chunk_seconds)), F.lit(_NULL_CHUNK))
    rows = df.withColumn("_chunk", chunk)
    in_chunk = Window.partitionBy(entity, "_chunk").orderBy(F.col(start).asc_nulls_first(), F.col(tiebreak))
    rows = (rows.withColumn("_has_next", F.lead(F.lit(True)).over(in_chunk))
                .withColumn("_next_in_chunk", F.lead(start).over(in_chunk)))
    chunks = rows.groupBy(entity, "_chunk").agg(F.min(start).alias("_first"))
    by_chunk = Window.partitionBy(entity).orderBy("_chunk")
    chunks = chunks.select(entity, "_chunk", F.lead("_first").over(by_chunk).alias("_next_chunk_first"))
    joined = rows.join(chunks, on=[entity, "_chunk"], how="left")
    nxt = F.when(F.col("_has_next").isNotNull(), F.col("_next_in_chunk")).otherwise(F.col("_next_chunk_first"))
    return joined.withColumn(out, nxt).drop("_chunk", "_has_next", "_next_in_chunk", "_next_chunk_first")


def with_gap(df: DataFrame, end: str = "dischtime", next_start: str = "next_admittime",
             out: str = "days_to_next_admit") -> DataFrame:
    """Calendar days from ``end`` to ``next_start``; negative when stays overlap."""
    return df.withColumn(out, calendar_days(end, next_start))


def recurrence_label(gap: str | Column = "days_to_next_admit", horizon_days: int = HORIZON_DAYS) -> Column:
    """1 when the gap lies in [0, horizon] days, else 0; never null."""
    g = F.col(gap) if isinstance(gap, str) else gap
    return F.when(g.between(0, horizon_days), F.lit(1)).otherwise(F.lit(0))


def label_recurrence(df: DataFrame, entity: str = "subject_id", start: str = "admittime",
                     end: str = "dischtime", tiebreak: str = "hadm_id",
                     horizon_days: int = HORIZON_DAYS, out: str = "readmission_30") -> DataFrame:
    """Next admission, gap and label in one step."""
    df = with_next_event(df, entity, start, tiebreak)
    df = with_gap(df, end)
    return df.withColumn(out, recurrence_label("days_to_next_admit", horizon_days))


def kept_admissions(admissions: DataFrame, patients: DataFrame) -> DataFrame:
    """Typed admissions joined to patients, with age, filtered to plausible ages."""
    joined = join_patients(admissions, patients)
    return filter_age(with_age(joined))
