"""The streaming jobs.

Each ``start_*`` function wires source, transformation, checkpoint and sink
and returns the running query; ``run_until_drained`` runs a query over all
input available now and stops, which is how a scheduled job uses them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from carelake.functions.columns import to_timestamp_column
from carelake.operators.events import decode_events
from carelake.operators.models import Bundle
from carelake.operators.monitoring import distinct_requests, sliding_windows
from carelake.operators.scoring import score_requests
from carelake.sources import files
from carelake.specs import EXPORT_COLUMNS
from carelake.streaming.sinks import versioned_writer

LATENESS = "10 minutes"
#: Parts of the admissions table; a merge rewrites only those with changed admissions.
TABLE_PARTS = 64
_PART = "admission_part"


class UndrainedStreamError(TimeoutError):
    """A stream was stopped before it had read all its input."""


def _trigger(writer, available_now: bool, interval: str | None):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval or "10 seconds")


def running_counts(events: DataFrame, by: str = "admission_type") -> DataFrame:
    """All-time count of decoded messages per ``by`` value (null is a group; repeats count again)."""
    decoded = decode_events(events)
    return decoded.groupBy(by).agg(F.count(F.lit(1)).alias("count"))


def start_running_counts(events: DataFrame, sink: str, checkpoint: str, by: str = "admission_type",
                         console: bool = True, available_now: bool = True, interval: str | None = None,
                         name: str | None = None) -> StreamingQuery:
    """Keep the complete running counts; every micro-batch writes the full result to ``sink``.

    The state lives in ``checkpoint``, so a restart resumes without recounting.
    Complete mode keeps one state row per distinct key, which suits
    low-cardinality keys such as admission types.
    """
    writer = (running_counts(events, by).writeStream.outputMode("complete")
              .foreachBatch(versioned_writer(sink, console)).option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    return _trigger(writer, available_now, interval).start()


def distinct_request_stream(log: DataFrame, lateness: str = LATENESS, key: str = "request_id",
                            ts: str = "ts") -> DataFrame:
    """The request log as a stream of distinct requests, with ``ts`` in UTC.

    Copies are dropped within the lateness bound, after which their state goes.
    """
    rows = log.withColumn(ts, to_timestamp_column(ts, log.schema[ts].dataType)).withWatermark(ts, lateness)
    return rows.dropDuplicatesWithinWatermark([key])


def start_windows(log: DataFrame, count: Callable[[DataFrame, Column], DataFrame], sink: str, checkpoint: str,
                  lateness: str = LATENESS, available_now: bool = True, interval: str | None = None,
                  name: str | None = None) -> StreamingQuery:
    """Append each window's ``count`` to a Parquet sink, once, when it can no longer change.

    ``count`` aggregates distinct requests per window, as the batch report does
    (``operators.monitoring``). Windows that are still open when the input ends stay
    in the state; ``with_open_windows`` adds them for a report.
    """
    counts = count(distinct_request_stream(log, lateness), sliding_windows())
    writer = (counts.writeStream.outputMode("append").format("parquet")
              .option("path", sink).option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    return _trigger(writer, available_now, interval).start()


def with_open_windows(sink: str, log: DataFrame, count: Callable[[DataFrame, Column], DataFrame],
                      columns: Sequence[str], ts: str = "ts") -> DataFrame:
    """The closed windows in ``sink`` plus those still open, counted from the end of ``log``.

    Windows close in order, so the open ones start after the last closed one, and
    only rows after that moment are read.
    """
    time = to_timestamp_column(ts, log.schema[ts].dataType)
    everything = count(distinct_requests(log, *columns, ts=ts), sliding_windows(ts))
    closed = log.sparkSession.read.schema(everything.schema).parquet(sink)
    last = closed.agg(F.max(F.unix_micros("window_start"))).first()[0]
    if last is None:
        return everything
    after = F.timestamp_micros(F.lit(last))
    tail = count(distinct_requests(log.where(time > after), *columns, ts=ts), sliding_windows(ts))
    return closed.unionByName(tail.where(F.col("window_start") > after))


def start_admission_ingest(events: DataFrame, root: str, checkpoint: str, available_now: bool = True,
                           interval: str | None = None) -> StreamingQuery:
    """Sort messages into ``<root>/changes`` and ``<root>/quarantine``, batch by batch.

    A message is usable when it names an admission. Each batch keeps the newest
    message per admission; ``merge_admissions`` brings them into the table. Rewriting
    a batch after a failure replaces exactly its own folders.
    """
    changes, quarantine = versioned_writer(f"{root}/changes"), versioned_writer(f"{root}/quarantine")

    def write(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_events(batch, fields=EXPORT_COLUMNS, keep=("event_offset", "value")).persist()
        changes(newest_admissions(decoded.where("hadm_id IS NOT NULL").drop("value")), batch_id)
        quarantine(decoded.where("hadm_id IS NULL").select("event_offset", "value"), batch_id)
        decoded.unpersist()

    writer = events.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def newest_admissions(messages: DataFrame) -> DataFrame:
    """The fields of the message with the highest offset, per admission."""
    fields = [c for c in EXPORT_COLUMNS if c != "hadm_id"]
    newest = messages.groupBy("hadm_id").agg(
        F.max_by(F.struct(*fields), "event_offset").alias("_m"), F.max("event_offset").alias("event_offset"))
    return newest.select("hadm_id", "_m.*", "event_offset")


def merge_admissions(spark: SparkSession, root: str) -> DataFrame:
    """Bring the table ``<root>/admissions`` up to date with ``<root>/changes`` and return it.

    Only batches that came after the last merge are read, and only the parts of the
    table that hold their admissions are rewritten. ``<root>/merged`` notes the last
    batch once its rows are in the table; a merge that was cut short is repeated by
    the next one, with the same result. ``root`` belongs to one checkpoint, since the
    batches are told apart by its numbers.
    """
    table, merged = f"{root}/admissions", f"{root}/merged"
    changes = spark.read.parquet(f"{root}/changes")
    if files.is_finished(spark, merged):
        changes = changes.where(F.col("batch_id") > spark.read.parquet(merged).agg(F.max("batch_id")).first()[0])
    last = changes.agg(F.max("batch_id")).first()[0]
    part = F.pmod(F.xxhash64("hadm_id"), F.lit(TABLE_PARTS)).cast("int")
    schema = T.StructType([f for f in changes.schema if f.name != "batch_id"] + [T.StructField(_PART, T.IntegerType())])
    if last is not None:
        fresh = newest_admissions(changes)
        if files.exists(spark, table):
            touched = [r[0] for r in changes.select(part).distinct().collect()]
            fresh = newest_admissions(fresh.unionByName(
                spark.read.schema(schema).parquet(table).where(F.col(_PART).isin(touched)).drop(_PART)))
        (fresh.withColumn(_PART, part).hint("rebalance", _PART).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(_PART).parquet(table))
        spark.range(1).select(F.lit(last).alias("batch_id")).write.mode("append").parquet(merged)
    return spark.read.schema(schema).parquet(table).drop(_PART)


def start_request_scoring(requests: DataFrame, bundle: Bundle, sink: str, checkpoint: str,
                          available_now: bool = True, interval: str | None = None,
                          name: str | None = None) -> StreamingQuery:
    """Score each request element and append the results to a Parquet sink.

    The file sink commits each micro-batch exactly once with the checkpoint,
    so a restart neither loses nor repeats requests.
    """
    scored = score_requests(requests, bundle)
    writer = (scored.writeStream.format("parquet").outputMode("append")
              .option("path", sink).option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    return _trigger(writer, available_now, interval).start()


def run_until_drained(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait until an available-now query has read all its input.

    A query that needs more than ``timeout_s`` seconds is stopped and reported as
    an error, since its sink is incomplete; starting it again with the same
    checkpoint resumes where it stopped.
    """
    if timeout_s is None:
        query.awaitTermination()
    elif not query.awaitTermination(timeout_s):
        query.stop()
        raise UndrainedStreamError(f"stream not drained after {timeout_s} s; restart it with its checkpoint to resume")
