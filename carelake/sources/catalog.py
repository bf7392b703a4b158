"""Publishing layer datasets as catalog tables and verifying them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_V2_PROVIDERS = ("iceberg", "delta")

VERIFY_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("provider", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("count_matches", T.BooleanType()),
    T.StructField("schema_matches", T.BooleanType()),
    T.StructField("passed", T.BooleanType()),
])


def default_provider(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.sources.default", "parquet").lower()


def create_namespace(spark: SparkSession, namespace: str, location: str | None = None) -> None:
    clause = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}{clause}")


def create_or_replace(df: DataFrame, table: str, provider: str | None = None) -> None:
    """Create ``table`` from ``df`` or replace it whole.

    Table formats with their own catalog (Iceberg, Delta) replace atomically
    through the v2 writer; file sources in the session catalog are replaced
    by an overwriting ``saveAsTable``.
    """
    provider = (provider or default_provider(df.sparkSession)).lower()
    if provider in _V2_PROVIDERS:
        df.writeTo(table).using(provider).createOrReplace()
    else:
        df.write.format(provider).mode("overwrite").saveAsTable(table)


def describe(spark: SparkSession, table: str) -> dict[str, str]:
    """Provider and location of a catalog table from its extended description."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name IN ('Provider', 'Location')").collect()
    return {r["col_name"].lower(): (r["data_type"] or "") for r in rows}


def _shape(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name.lower(), f.dataType.simpleString()) for f in schema.fields]


def verify_row(spark: SparkSession, table: str, source: DataFrame | None = None,
               provider: str | None = None) -> tuple:
    """(table, rows, provider, location, count ok, schema ok, passed) for one table."""
    published = spark.table(table)
    rows = published.count()
    meta = describe(spark, table)
    actual_provider = meta.get("provider", "").lower()
    expected = (provider or default_provider(spark)).lower()
    if source is not None:
        count_ok = rows == source.count()
        schema_ok = _shape(published.schema) == _shape(source.schema)
    else:
        count_ok, schema_ok = True, True
    passed = bool(count_ok and schema_ok and expected in actual_provider)
    return (table, rows, actual_provider, meta.get("location"), count_ok, schema_ok, passed)


def verify(spark: SparkSession, table: str, source: DataFrame | None = None,
           provider: str | None = None) -> DataFrame:
    """One-row report comparing a catalog table with its source dataset.

    A differing count gives passed = false, never an error.
    """
    return spark.createDataFrame([verify_row(spark, table, source, provider)], VERIFY_SCHEMA)
