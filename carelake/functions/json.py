"""Strict reading of JSON text: nothing but one complete value is accepted."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from carelake.functions.columns import as_column

#: Parser options that refuse what JSON itself refuses.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def json_value(text: str | Column) -> Column:
    """``text`` as a variant, or null unless it is exactly one JSON value.

    A parser stops after the first value, so the text is read inside a list and
    inside an object: whatever follows the value breaks one of the two.
    """
    text = as_column(text).cast("string")
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    named = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    return F.when(listed.isNotNull(), F.try_variant_get(named, "$.v", "variant"))


def json_kind(value: Column) -> Column:
    """The type of a variant: OBJECT, ARRAY, STRING, BIGINT, DOUBLE, VOID and so on."""
    return F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)
