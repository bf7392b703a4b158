"""Admission messages: allow-listed export view, JSON encoding and decoding."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.functions.json import STRICT, json_kind, json_value
from carelake.specs import EVENT_FIELDS, EXPORT_COLUMNS


def export_view(df: DataFrame, columns: Sequence[str] = EXPORT_COLUMNS, limit: int | None = None,
                order_by: Sequence[str] = ("hadm_id",)) -> DataFrame:
    """Only the allow-listed columns, optionally the first ``limit`` rows by ``order_by``.

    This is column selection, not anonymisation. The limited form is a
    per-partition top-k followed by a merge, never a global sort.
    """
    view = df.select(*columns)
    if limit is not None:
        view = view.orderBy(*order_by).limit(limit)
    return view


def encode_events(df: DataFrame, columns: Sequence[str] = EXPORT_COLUMNS, key: str = "hadm_id") -> DataFrame:
    """One JSON object per row with upper-case keys; nulls are written as explicit JSON null.

    The key column is written as a JSON number, every other column as its text.
    """
    fields = [(F.col(c).cast("bigint") if c == key else F.col(c).cast("string")).alias(c.upper()) for c in columns]
    value = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return df.select(F.col(key).cast("bigint").alias(key), value.alias("value"))


def event_schema(fields: Sequence[str] = EVENT_FIELDS, key: str = "hadm_id") -> T.StructType:
    return T.StructType([T.StructField(f.upper(), T.LongType() if f == key else T.StringType()) for f in fields])


def decode_events(df: DataFrame, value: str = "value", fields: Sequence[str] = EVENT_FIELDS,
                  keep: Sequence[str] = ()) -> DataFrame:
    """Parse each message into typed fields, keeping every message.

    Keys match case-sensitively and extra keys are ignored. A field of the
    wrong JSON type (a quoted number for the id) is null while the others
    survive; a message that is not a JSON object gives all fields null.
    """
    text = F.col(value).cast("string")
    parsed = F.from_json(F.when(json_kind(json_value(text)) == "OBJECT", text), event_schema(fields), STRICT)
    return df.select(*keep, parsed.alias("_e")).select(
        *keep, *[F.col(f"_e.{f.upper()}").alias(f) for f in fields])
