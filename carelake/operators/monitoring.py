"""Request-log analytics for the scoring service.

The log has one row per HTTP request: id, start time, endpoint, status and
latency. Rows that share a request id are copies of one request and count
once. Windows are half-open, aligned to whole UTC minutes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions.columns import epoch_micros, to_timestamp_column
from carelake.operators.ranking import materialize, running_totals
from carelake.specs import LATENCY_BOUNDS_MS

SUCCESS = 200


def distinct_requests(log: DataFrame, *columns: str, key: str = "request_id", ts: str = "ts",
                      where: Column | None = None) -> DataFrame:
    """``ts`` (as a UTC timestamp) and ``columns`` of each request, once per request id.

    Rows sharing a request id are copies, so distinct rows of the needed
    columns are distinct requests, found by hashing alone. For the same reason
    a row filter may go first, where it reaches the scan.
    """
    dtype = log.schema[ts].dataType
    if where is not None:
        log = log.where(where)
    wanted = dict.fromkeys([key, ts, *columns])
    return log.select(*wanted).distinct().withColumn(ts, to_timestamp_column(ts, dtype))


def _ts_micros(ts: str) -> Column:
    return epoch_micros(ts)


def exact_quantile(df: DataFrame, by: Sequence[str], value: str, q: float, out: str) -> DataFrame:
    """Linearly interpolated quantile at position q (n - 1) of the sorted values, per group.

    Values are reduced to distinct values with counts, positions come from
    running counts split into order-preserving ranges of the value's
    logarithm, and the two values around the position are picked by plain
    aggregation. No group's values are ever gathered in one place.
    """
    by = list(by)
    key = by if by else ["_all"]
    rows = df.where(F.col(value).isNotNull())
    if not by:
        rows = rows.withColumn("_all", F.lit(1))
    pts = materialize(rows.groupBy(*key, value).agg(F.count(F.lit(1)).alias("_c")))
    ranges = F.coalesce(F.floor(F.log2(F.lit(1.0) + F.greatest(F.col(value), F.lit(0.0))) * 64), F.lit(0))
    with_n = running_totals(pts, key, value, ["_c"], ranges, group_totals=True).withColumnRenamed("total__c", "_n")
    pos = F.lit(q) * (F.col("_n") - 1)
    lo = F.floor(pos)
    picked = with_n.groupBy(*key).agg(
        F.min(F.when(F.col("cum__c") > lo, F.col(value))).alias("_lo"),
        F.min(F.when(F.col("cum__c") > lo + 1, F.col(value))).alias("_hi"),
        F.first(pos - lo).alias("_frac"),
    )
    result = picked.select(*key, (F.col("_lo") + F.col("_frac") * (F.coalesce("_hi", "_lo") - F.col("_lo"))).alias(out))
    return result.drop("_all") if not by else result


def latency_summary(log: DataFrame, by: Sequence[str] = (), latency: str = "latency_ms",
                    status: str = "status", ts: str = "ts", q: float = 0.95) -> DataFrame:
    """Totals, successes, failures; mean, p95 and max latency of successes; throughput.

    elapsed_s runs from the earliest start to the latest start plus latency
    (a null latency counts as 0); throughput is successes per elapsed second.
    """
    by = list(by)
    rows = distinct_requests(log, *by, status, latency, ts=ts)
    ok = F.col(status) == SUCCESS
    start = _ts_micros(ts)
    end = start.cast("double") + F.coalesce(F.col(latency), F.lit(0.0)) * 1000
    aggs = [
        F.count(F.lit(1)).alias("total"), F.count_if(ok).alias("success"),
        F.avg(F.when(ok, F.col(latency))).alias("mean_ms"),
        F.max(F.when(ok, F.col(latency))).alias("max_ms"),
        ((F.max(end) - F.min(start)) / 1e6).alias("elapsed_s"),
    ]
    summary = rows.groupBy(*by).agg(*aggs) if by else rows.agg(*aggs)
    successes = rows.where(ok)
    p95 = exact_quantile(successes, by, latency, q, "p95_ms")
    if by:
        summary = summary.join(p95, on=by, how="left")
    else:
        summary = summary.withColumn("_k", F.lit(1)).join(p95.withColumn("_k", F.lit(1)), "_k", "left").drop("_k")
    return summary.select(
        *by, "total", "success", (F.col("total") - F.col("success")).alias("failure"),
        "mean_ms", "p95_ms", "max_ms", "elapsed_s",
        F.when(F.col("elapsed_s") > 0, F.col("success") / F.col("elapsed_s")).alias("throughput"),
    )


def sliding_windows(ts: str = "ts", width_minutes: int = 5, slide_minutes: int = 1) -> Column:
    return F.window(ts, f"{width_minutes} minutes", f"{slide_minutes} minutes")


def _counted(rows: DataFrame, window: Column, by: Sequence[str | Column], *aggregates: Column) -> DataFrame:
    """Aggregates per window and group; rows are counted map-side, before the shuffle.

    Serves tables and streams alike: a stream needs the whole window as its key.
    """
    counts = rows.groupBy(window.alias("_w"), *by).agg(*aggregates)
    return counts.select(F.col("_w.start").alias("window_start"), *[c for c in counts.columns if c != "_w"])


def count_requests(rows: DataFrame, window: Column, by: Sequence[str] = ("endpoint",)) -> DataFrame:
    return _counted(rows, window, by, F.count(F.lit(1)).alias("requests"))


def sum_latencies(rows: DataFrame, window: Column, by: Sequence[str] = ("endpoint",),
                  latency: str = "latency_ms") -> DataFrame:
    return _counted(rows.where(F.col(latency).isNotNull()), window, by,
                    F.count(F.lit(1)).alias("requests"), F.sum(latency).alias("total_ms"))


def count_errors(rows: DataFrame, window: Column, status: str = "status") -> DataFrame:
    """Replies per window and error status; everything else counts under null."""
    error = F.when(F.col(status).between(400, 599), F.col(status)).cast("int").alias("status")
    return _counted(rows, window, [error], F.count(F.lit(1)).alias("errors"))


def as_rates(counts: DataFrame, width_minutes: int = 5) -> DataFrame:
    return counts.withColumn("rate", F.col("requests") / F.lit(float(width_minutes * 60)))


def as_means(sums: DataFrame) -> DataFrame:
    return sums.withColumn("mean_latency_ms", F.col("total_ms") / F.col("requests")).drop("total_ms")


def as_error_rates(counts: DataFrame, width_minutes: int = 5) -> DataFrame:
    """Error rows per window, or one zero row where a window has traffic but no error."""
    any_error = F.max(F.col("status").isNotNull()).over(Window.partitionBy("window_start"))
    kept = counts.withColumn("_any", any_error).where(F.col("status").isNotNull() | ~F.col("_any"))
    errors = F.when(F.col("status").isNull(), F.lit(0)).otherwise(F.col("errors")).cast("bigint")
    return kept.select("window_start", "status", errors.alias("errors"),
                       (errors / F.lit(float(width_minutes * 60))).alias("rate"))


def request_rate(log: DataFrame, width_minutes: int = 5, slide_minutes: int = 1,
                 by: Sequence[str] = ("endpoint",), ts: str = "ts") -> DataFrame:
    """Requests and requests per second per sliding window and ``by`` group."""
    window = sliding_windows(ts, width_minutes, slide_minutes)
    return as_rates(count_requests(distinct_requests(log, *by, ts=ts), window, by), width_minutes)


def rolling_mean_latency(log: DataFrame, width_minutes: int = 5, slide_minutes: int = 1,
                         by: Sequence[str] = ("endpoint",), latency: str = "latency_ms", ts: str = "ts") -> DataFrame:
    """Mean latency of all requests with a latency, per sliding window and group."""
    rows = distinct_requests(log, *by, latency, ts=ts, where=F.col(latency).isNotNull())
    return as_means(sum_latencies(rows, sliding_windows(ts, width_minutes, slide_minutes), by, latency))


def error_rate(log: DataFrame, width_minutes: int = 5, slide_minutes: int = 1,
               status: str = "status", ts: str = "ts") -> DataFrame:
    """4xx and 5xx replies per second by status per sliding window.

    A window with traffic but no error gives one row with status null and
    rate 0; windows without traffic give nothing.
    """
    rows = distinct_requests(log, status, ts=ts)
    return as_error_rates(count_errors(rows, sliding_windows(ts, width_minutes, slide_minutes), status), width_minutes)


def latency_histogram(log: DataFrame, bounds: Sequence[float] = LATENCY_BOUNDS_MS,
                      by: Sequence[str] = ("endpoint", "status"), latency: str = "latency_ms") -> DataFrame:
    """Cumulative counts of latencies at or below each bound, with sum and count, per group."""
    by = list(by)
    rows = distinct_requests(log, *by, latency, where=F.col(latency).isNotNull())
    aggs = [F.count_if(F.col(latency) <= F.lit(float(b))).alias(f"_b{i}") for i, b in enumerate(bounds)]
    wide = rows.groupBy(*by).agg(*aggs, F.sum(latency).alias("sum_ms"), F.count(F.lit(1)).alias("count"))
    buckets = F.array(*[F.struct(F.lit(float(b)).alias("le_ms"), F.col(f"_b{i}").alias("bucket_count"))
                        for i, b in enumerate(bounds)])
    return wide.select(*by, F.explode(buckets).alias("_h"), "sum_ms", "count").select(
        *by, "_h.le_ms", "_h.bucket_count", "sum_ms", "count")


def request_counters(log: DataFrame, as_of: str, by: str = "endpoint", status: str = "status",
                     latency: str = "latency_ms", ts: str = "ts") -> DataFrame:
    """Finished requests per endpoint and status, and requests in flight per endpoint, at ``as_of``.

    A request ends at ts + latency. Rows without a latency are left out.
    ``as_of`` is a UTC time as text.
    """
    rows = distinct_requests(log, by, status, latency, ts=ts, where=F.col(latency).isNotNull())
    at = F.unix_micros(F.to_timestamp(F.concat(F.lit(as_of), F.lit("Z")), "yyyy-MM-dd HH:mm:ssX"))
    start = _ts_micros(ts)
    end = start.cast("double") + F.col(latency) * 1000
    done = F.struct(F.lit("finished").alias("metric"), F.col(status).cast("int").alias("status"), (end <= at).alias("hit"))
    open_ = F.struct(F.lit("in_flight").alias("metric"), F.lit(None).cast("int").alias("status"),
                     ((start <= at) & (end > at)).alias("hit"))
    return (rows.select(by, F.explode(F.array(done, open_)).alias("_m")).groupBy("_m.metric", by, "_m.status")
            .agg(F.count_if("_m.hit").alias("value"))
            .where((F.col("value") > 0) | (F.col("metric") == "in_flight"))
            .select("metric", by, "status", "value"))


def latency_quantile_approx(log: DataFrame, q: float = 0.95, by: Sequence[str] = ("endpoint",),
                            latency: str = "latency_ms", status: str = "status", accuracy: int = 10_000) -> DataFrame:
    """Approximate quantile of successful latencies per group from a bounded-size sketch.

    The rank error is at most n / accuracy, well inside 0.01 n.
    """
    rows = distinct_requests(log, *by, latency, where=(F.col(status) == SUCCESS) & F.col(latency).isNotNull())
    return rows.groupBy(*by).agg(F.count(F.lit(1)).alias("n"),
                                 F.percentile_approx(latency, q, accuracy).alias("p95_ms"))
