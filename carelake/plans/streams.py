"""Message, stream and request-scoring queries over a folder of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators import events as evt
from carelake.operators import monitoring as mo
from carelake.operators.drift import feature_drift
from carelake.operators.models import Bundle
from carelake.operators.scoring import score_requests
from carelake.plans.gold import gold_from_sources
from carelake.plans.preparation import materialized_gold
from carelake.plans.training import train_grouped
from carelake.sources import tables, topics
from carelake.sources.workspace import fresh_path
from carelake.streaming import jobs, sinks

# Files of a stored log that a stream reads at a time, so that old request ids leave its state on the way.
FILES_PER_BATCH = 64


def export_allowlist(spark: SparkSession, source_dir: str) -> DataFrame:
    """The nine allow-listed admission columns of the 100 admissions with the smallest id."""
    return evt.export_view(tables.read_table(spark, source_dir, "admissions"), limit=100)


def event_decode(spark: SparkSession, source_dir: str) -> DataFrame:
    events = tables.read_table(spark, source_dir, "admission_events")
    return evt.decode_events(events, keep=("event_offset",))


def admission_event_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode every admission as a message, publish it unkeyed, and read the topic back."""
    topic = fresh_path(spark, "admission-topic")
    encoded = evt.encode_events(tables.read_table(spark, source_dir, "admissions"))
    topics.publish_events(encoded, "text", path=topic)
    published = spark.read.text(topic)
    return published.select(F.get_json_object("value", "$.HADM_ID").cast("bigint").alias("hadm_id"), "value")


def _table_stream(spark: SparkSession, source_dir: str, name: str, **opts) -> DataFrame:
    path = tables.table_paths(spark, source_dir)[name]
    schema = spark.read.parquet(path).schema
    return topics.read_events(spark, "parquet", schema=schema, path=path, **opts)


def admission_type_running_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running count of admission messages per type, from a stream over the message table."""
    root = fresh_path(spark, "running-counts")
    stream = _table_stream(spark, source_dir, "admission_events")
    query = jobs.start_running_counts(stream, f"{root}/sink", f"{root}/checkpoint", console=True)
    jobs.run_until_drained(query)
    return sinks.latest_batch(spark, f"{root}/sink")


def _window_stream(spark: SparkSession, source_dir: str, name: str, count, columns) -> DataFrame:
    """Counts per window from the request log read as a stream, open windows included."""
    root = fresh_path(spark, name)
    stream = _table_stream(spark, source_dir, "request_log", max_files_per_trigger=FILES_PER_BATCH)
    query = jobs.start_windows(stream, count, f"{root}/sink", f"{root}/checkpoint")
    jobs.run_until_drained(query)
    log = tables.read_table(spark, source_dir, "request_log")
    return jobs.with_open_windows(f"{root}/sink", log, count, columns)


def request_rate_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Requests per second per endpoint and sliding window, from a stream with a 10-minute lateness bound."""
    return mo.as_rates(_window_stream(spark, source_dir, "request-rates", mo.count_requests, ["endpoint"]))


def rolling_mean_latency_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean latency per endpoint and sliding window, from the same kind of stream."""
    return mo.as_means(_window_stream(spark, source_dir, "latencies", mo.sum_latencies, ["endpoint", "latency_ms"]))


def error_rate_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Error replies per second by status and sliding window, from the same kind of stream."""
    return mo.as_error_rates(_window_stream(spark, source_dir, "errors", mo.count_errors, ["status"]))


def admission_topic_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bring the lake's admissions up to date with the topic and read them back."""
    root = fresh_path(spark, "admission-ingest")
    query = jobs.start_admission_ingest(_table_stream(spark, source_dir, "admission_events"), root, f"{root}/checkpoint")
    jobs.run_until_drained(query)
    return jobs.merge_admissions(spark, root)


def score_request_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score the request table as a stream with the grouped preset's saved winner."""
    root = fresh_path(spark, "request-scoring")
    train_grouped(materialized_gold(spark, source_dir), f"{root}/bundle")
    bundle = Bundle.load(spark, f"{root}/bundle")
    stream = _table_stream(spark, source_dir, "score_requests")
    query = jobs.start_request_scoring(stream, bundle, f"{root}/sink", f"{root}/checkpoint")
    jobs.run_until_drained(query)
    return spark.read.parquet(f"{root}/sink")


def request_feature_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distance between gold's feature values and those sent to the scoring service."""
    return feature_drift(gold_from_sources(spark, source_dir), tables.read_table(spark, source_dir, "score_requests"))


def score_request_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The same scoring as a batch job over the request table."""
    root = fresh_path(spark, "request-scoring")
    train_grouped(materialized_gold(spark, source_dir), f"{root}/bundle")
    bundle = Bundle.load(spark, f"{root}/bundle")
    return score_requests(tables.read_table(spark, source_dir, "score_requests"), bundle)


# Plain-SQL statements (DuckDB dialect).
EXPORT_ALLOWLIST_SQL = """
SELECT hadm_id, admission_type, admittime, dischtime, insurance, religion, marital_status, ethnicity, diagnosis
FROM admissions ORDER BY hadm_id LIMIT 100
"""

ADMISSION_TYPE_RUNNING_COUNTS_SQL = """
SELECT CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' AND json_type(value, '$.ADMISSION_TYPE') = 'VARCHAR'
            THEN json_extract_string(value, '$.ADMISSION_TYPE') END AS admission_type,
       count(*) AS count
FROM admission_events GROUP BY 1
"""

# One micro-batch over the whole table drops no row, so the stream equals the batch rates.
REQUEST_RATE_STREAM_SQL = """
WITH d AS (SELECT DISTINCT * FROM request_log),
w AS (SELECT date_trunc('minute', ts) - k * INTERVAL 1 MINUTE AS window_start, * FROM d, range(0, 5) r(k))
SELECT window_start, endpoint, count(*) AS requests, count(*) / 300.0 AS rate FROM w GROUP BY window_start, endpoint
"""
