"""Bursts of errors in the request log, separated by quiet gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.operators.cohort import with_next_event
from carelake.operators.monitoring import distinct_requests
from carelake.operators.ranking import materialize, running_totals

ERRORS = (400, 599)
GAP_SECONDS = 300
_DAY_SECONDS = 86_400


def error_bursts(log: DataFrame, gap_seconds: int = GAP_SECONDS, endpoint: str = "endpoint",
                 status: str = "status", ts: str = "ts") -> DataFrame:
    """Per burst: endpoint, first and last error, errors, requests in between and the share that failed.

    An error belongs to the burst of the error before it if it comes at most
    ``gap_seconds`` later. Requests are counted per instant first; from then on the
    log is put in order by endpoint and day, so a busy endpoint is spread over many
    tasks.
    """
    day = F.floor(F.unix_seconds(ts) / _DAY_SECONDS)
    instants = distinct_requests(log, endpoint, status, ts=ts).groupBy(endpoint, ts).agg(
        F.count("*").alias("requests"), F.count_if(F.col(status).between(*ERRORS)).alias("errors"))
    errors = running_totals(materialize(instants), [endpoint], ts, ["requests"], day).where("errors > 0")
    following = with_next_event(materialize(errors), endpoint, ts, ts, out="next")
    last = F.col("next").isNull() | (F.unix_micros("next") - F.unix_micros(ts) > gap_seconds * 1_000_000)
    ended = running_totals(materialize(following.withColumn("last", last.cast("int"))), [endpoint], ts, ["last"], day)
    bursts = ended.groupBy(endpoint, (F.col("cum_last") - F.col("last")).alias("burst")).agg(
        F.min(ts).alias("started_at"), F.max(ts).alias("ended_at"), F.sum("errors").alias("errors"),
        (F.max("cum_requests") - F.min(F.col("cum_requests") - F.col("requests"))).alias("requests"))
    return bursts.select(endpoint, "started_at", "ended_at", "errors", "requests", (F.col("errors") / F.col("requests")).alias("error_share"))
