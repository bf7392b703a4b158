"""Per-admission aggregates of the child tables and the gold feature table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.functions import parse_float32
from carelake.operators.cohort import kept_admissions, label_recurrence
from carelake.operators.ranking import materialize
from carelake.specs import FEATURE_SPECS, GOLD_IDS, GOLD_KEY, FeatureSpec

GOLD_FIXED = ("subject_id", "hadm_id", "admission_type", "insurance", "religion",
              "marital_status", "ethnicity", "gender", "age", "readmission_30")

_COHORT_COLUMNS = ("subject_id", "hadm_id", "admittime", "dischtime", "admission_type", "insurance", "religion",
                   "marital_status", "ethnicity")


def _value(spec: FeatureSpec):
    if spec.kind == "mean":
        return parse_float32(spec.column)
    if spec.kind == "count":
        return F.col(spec.column)
    raise ValueError(f"unknown aggregate kind {spec.kind!r}")


def _aggregate(spec: FeatureSpec, col):
    if spec.kind == "mean":
        return F.avg(col).alias(spec.name)
    return F.count(col).alias(spec.name)


def aggregate(table: DataFrame, specs: Sequence[FeatureSpec], key: str = GOLD_KEY) -> DataFrame:
    """One row per distinct ``key`` of ``table`` (null included) with each spec's value.

    Counts take non-null values, repeated rows included; means read the
    column as a 32-bit float and ignore text that does not parse (null when
    nothing parses). Partial aggregation runs before the shuffle, so a hot key
    costs one row per map task.
    """
    return table.groupBy(key).agg(*[_aggregate(s, _value(s)) for s in specs])


def aggregate_children(tables: Mapping[str, DataFrame], specs: Sequence[FeatureSpec] = FEATURE_SPECS,
                       key: str = GOLD_KEY) -> tuple[DataFrame | None, list[FeatureSpec]]:
    """All child aggregates in one shuffle.

    Each present child table contributes its key and its specs' values (null
    for the other tables' columns); one grouping over the union yields every
    feature per key. Specs whose table is absent are dropped.
    """
    present = [s for s in specs if s.table in tables]
    if not present:
        return None, []
    parts = []
    for table_name in dict.fromkeys(s.table for s in present):
        t = tables[table_name]
        cols = [F.col(key).cast("bigint").alias(key)]
        for s in present:
            if s.table == table_name:
                v = _value(s)
                cols.append((v.cast("double") if s.kind == "mean" else F.when(v.isNotNull(), F.lit(1))).alias(s.name))
            else:
                cols.append(F.lit(None).cast(T.DoubleType() if s.kind == "mean" else T.IntegerType()).alias(s.name))
        parts.append(t.select(*cols))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    aggs = [F.avg(s.name).alias(s.name) if s.kind == "mean" else F.count(s.name).alias(s.name) for s in present]
    return union.groupBy(key).agg(*aggs), present


def attach(base: DataFrame, aggregate_df: DataFrame, columns: Sequence[str], key: str = GOLD_KEY,
           fill=0) -> DataFrame:
    """Left-join per-key aggregates and fill only their columns where no child row exists."""
    joined = base.join(aggregate_df, on=key, how="left")
    return joined.fillna(fill, subset=list(columns))


def _named(column: str) -> Column:
    """``column`` under its lower-case name, ids as numbers."""
    return (F.col(column).cast("bigint") if column in GOLD_IDS else F.col(column)).alias(column)


def labelled_cohort(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Kept admissions with age, next admission, gap and 30-day label.

    The next admission is found from the rows and from a summary of them, so the
    cohort is written once, with the columns it needs, and read from there. Column
    names may have any case, and ids may be text, as in a CSV export.
    """
    present = {c.lower() for c in tables["admissions"].columns}
    admissions = tables["admissions"].select(*[_named(c) for c in _COHORT_COLUMNS if c in present])
    patients = tables["patients"].select(*[_named(c) for c in ("subject_id", "gender", "dob")])
    return label_recurrence(materialize(kept_admissions(admissions, patients).drop("dob")))


def build_features(tables: Mapping[str, DataFrame], specs: Sequence[FeatureSpec] = FEATURE_SPECS) -> DataFrame:
    """Gold: one labelled feature row per kept admission.

    ``tables`` maps lower-case table names to typed (silver) DataFrames;
    admissions and patients are mandatory. The columns of an absent child
    table are left out; an admission without child rows, or without a
    parseable stay length, gets 0.
    """
    for name in ("admissions", "patients"):
        if name not in tables:
            raise KeyError(f"mandatory table {name} missing")
    cohort = labelled_cohort(tables).select(*GOLD_FIXED)
    children, present = aggregate_children(tables, specs)
    if children is None:
        return cohort
    names = [s.name for s in present]
    gold = attach(cohort, children, names)
    ordered = [s.name for s in specs if s.name in names]
    return gold.select(*GOLD_FIXED, *ordered)
