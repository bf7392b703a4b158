"""Message topics: Kafka in production, a folder of files wherever Kafka is not available.

Callers pass a format and its options, so the same job publishes to or reads
from Kafka (``format='kafka'`` with ``kafka.bootstrap.servers`` and a topic)
or from a folder (``text``, ``json`` or ``parquet`` with ``path``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from carelake.sources import files


def publish_events(df: DataFrame, fmt: str = "text", **options) -> None:
    """Write the ``value`` column of every row, unkeyed, to a topic."""
    out = df.select("value")
    if fmt == "kafka":
        out.write.format("kafka").options(**options).save()
    else:
        out.write.mode("append").format(fmt).options(**{k: v for k, v in options.items() if k != "path"}).save(options["path"])


def stream_path(spark: SparkSession, path: str) -> str:
    """A file stream needs a folder; a single file is read through an exact-name glob."""
    if files.exists(spark, path) and not _is_dir(spark, path):
        head, name = path.rstrip("/").rsplit("/", 1)
        return f"{head}/{name[:-1]}[{name[-1]}]"
    return path


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p).isDirectory())


def read_events(spark: SparkSession, fmt: str = "parquet", schema: T.StructType | None = None,
                max_files_per_trigger: int | None = None, **options) -> DataFrame:
    """Subscribe to a topic from its earliest message as a streaming DataFrame."""
    reader = spark.readStream.format(fmt)
    if fmt == "kafka":
        opts = {"startingOffsets": "earliest", **options}
        return reader.options(**opts).load().selectExpr("CAST(value AS STRING) AS value", "offset AS event_offset",
                                                         "partition AS topic_partition", "timestamp AS received_at")
    if schema is not None:
        reader = reader.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = options.pop("path")
    return reader.options(**options).load(stream_path(spark, path))
