"""Queries over the scoring service's request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators import bursts
from carelake.operators import monitoring as mo
from carelake.operators.shifts import level_shifts
from carelake.sources import tables

# Instant at which the request counters are read.
COUNTERS_AS_OF = "2026-03-05 12:00:00"


def _log(spark: SparkSession, source_dir: str) -> DataFrame:
    return tables.read_table(spark, source_dir, "request_log")


def latency_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return mo.latency_summary(_log(spark, source_dir))


def latency_summary_by_endpoint(spark: SparkSession, source_dir: str) -> DataFrame:
    return mo.latency_summary(_log(spark, source_dir), by=("endpoint",))


def request_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return mo.request_rate(_log(spark, source_dir))


def rolling_mean_latency(spark: SparkSession, source_dir: str) -> DataFrame:
    return mo.rolling_mean_latency(_log(spark, source_dir))


def error_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return mo.error_rate(_log(spark, source_dir))


def latency_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    return mo.latency_histogram(_log(spark, source_dir))


def request_counters(spark: SparkSession, source_dir: str) -> DataFrame:
    return mo.request_counters(_log(spark, source_dir), COUNTERS_AS_OF)


def latency_p95_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    return mo.latency_quantile_approx(_log(spark, source_dir))


def error_bursts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each endpoint's bursts of error replies, five quiet minutes apart."""
    return bursts.error_bursts(_log(spark, source_dir))


def latency_shifts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The levels of each endpoint's latency, on a logarithmic scale, and when each began."""
    timed = mo.distinct_requests(_log(spark, source_dir), "endpoint", "latency_ms", where=F.col("latency_ms") > 0)
    hour = F.floor(F.unix_seconds("ts") / 3600)
    levels = level_shifts(timed.withColumn("x", F.ln("latency_ms")), "endpoint", F.struct("ts", "request_id"), "x", "ts", hour)
    return levels.select("endpoint", "level", "started_at", F.col("rows").alias("requests"), F.exp("mean").alias("typical_ms"))


# Plain-SQL statements of the same summaries (DuckDB dialect).
_SUMMARY_BODY = """
  count(*) AS total, count(*) FILTER (WHERE status = 200) AS success,
  count(*) - count(*) FILTER (WHERE status = 200) AS failure,
  avg(latency_ms) FILTER (WHERE status = 200) AS mean_ms,
  quantile_cont(latency_ms, 0.95) FILTER (WHERE status = 200) AS p95_ms,
  max(latency_ms) FILTER (WHERE status = 200) AS max_ms,
  (max(epoch_us(ts) + coalesce(latency_ms, 0) * 1000) - min(epoch_us(ts))) / 1e6 AS elapsed_s
"""

LATENCY_SUMMARY_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM request_log), s AS (SELECT {_SUMMARY_BODY} FROM d)
SELECT *, CASE WHEN elapsed_s > 0 THEN success / elapsed_s END AS throughput FROM s
"""

LATENCY_SUMMARY_BY_ENDPOINT_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM request_log), s AS (SELECT endpoint, {_SUMMARY_BODY} FROM d GROUP BY endpoint)
SELECT *, CASE WHEN elapsed_s > 0 THEN success / elapsed_s END AS throughput FROM s
"""

_WINDOWED = """
WITH d AS (SELECT DISTINCT * FROM request_log),
w AS (SELECT date_trunc('minute', ts) - k * INTERVAL 1 MINUTE AS window_start, * FROM d, range(0, 5) r(k))
"""

REQUEST_RATE_SQL = _WINDOWED + """
SELECT window_start, endpoint, count(*) AS requests, count(*) / 300.0 AS rate FROM w GROUP BY window_start, endpoint
"""

ROLLING_MEAN_LATENCY_SQL = _WINDOWED + """
SELECT window_start, endpoint, count(*) AS requests, sum(latency_ms) / count(*) AS mean_latency_ms
FROM w WHERE latency_ms IS NOT NULL GROUP BY window_start, endpoint
"""

ERROR_RATE_SQL = _WINDOWED + """
, e AS (SELECT window_start, status, count(*) AS errors FROM w WHERE status BETWEEN 400 AND 599 GROUP BY ALL)
, wins AS (SELECT DISTINCT window_start FROM w)
SELECT window_start, status, errors, errors / 300.0 AS rate FROM e
UNION ALL
SELECT window_start, CAST(NULL AS INTEGER), 0, 0.0 FROM wins WHERE window_start NOT IN (SELECT window_start FROM e)
"""

LATENCY_HISTOGRAM_SQL = """
WITH d AS (SELECT DISTINCT * FROM request_log WHERE latency_ms IS NOT NULL),
b AS (SELECT unnest([5.0, 10.0, 25.0, 50.0, 75.0, 100.0, 250.0, 500.0, 750.0, 1000.0, 2500.0, 5000.0, 7500.0,
                     10000.0, 'Infinity'::DOUBLE]) AS le_ms),
g AS (SELECT endpoint, status, sum(latency_ms) AS sum_ms, count(*) AS count FROM d GROUP BY endpoint, status)
SELECT g.endpoint, g.status, b.le_ms,
       (SELECT count(*) FROM d WHERE d.endpoint = g.endpoint AND d.status = g.status AND d.latency_ms <= b.le_ms)
         AS bucket_count,
       g.sum_ms, g.count
FROM g, b
"""

REQUEST_COUNTERS_SQL = """
WITH d AS (SELECT DISTINCT * FROM request_log WHERE latency_ms IS NOT NULL),
t AS (SELECT epoch_us(TIMESTAMP '2026-03-05 12:00:00') AS as_of_us),
f AS (SELECT 'finished' AS metric, endpoint, status,
             count(*) FILTER (WHERE epoch_us(ts) + latency_ms * 1000 <= (SELECT as_of_us FROM t)) AS value
      FROM d GROUP BY endpoint, status)
SELECT * FROM f WHERE value > 0
UNION ALL
SELECT 'in_flight', endpoint, CAST(NULL AS INTEGER),
       count(*) FILTER (WHERE epoch_us(ts) <= (SELECT as_of_us FROM t) AND epoch_us(ts) + latency_ms * 1000 > (SELECT as_of_us FROM t))
FROM d GROUP BY endpoint
"""

ERROR_BURSTS_SQL = """
WITH d AS (SELECT DISTINCT * FROM request_log),
e AS (SELECT *, lag(ts) OVER (PARTITION BY endpoint ORDER BY ts) AS before FROM d WHERE status BETWEEN 400 AND 599),
b AS (SELECT *, sum(CASE WHEN before IS NULL OR ts - before > INTERVAL 5 MINUTE THEN 1 ELSE 0 END)
             OVER (PARTITION BY endpoint ORDER BY ts) AS burst FROM e),
g AS (SELECT endpoint, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS errors FROM b GROUP BY endpoint, burst),
r AS (SELECT g.*, (SELECT count(*) FROM d WHERE d.endpoint = g.endpoint AND d.ts BETWEEN g.started_at AND g.ended_at) AS requests
      FROM g)
SELECT *, errors / requests AS error_share FROM r
"""
