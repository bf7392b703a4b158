import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from carelake.operators import events as evt
from carelake.operators import monitoring as mo
from carelake.plans import streams
from carelake.sources import topics
from carelake.sources.workspace import fresh_path
from carelake.streaming import jobs, sinks
from tests.oracle import assert_same, duck


def _split_into_files(src: str, dest: str, parts: int, order: str) -> list[str]:
    table = pq.read_table(src).sort_by(order)
    os.makedirs(dest, exist_ok=True)
    n = table.num_rows
    out = []
    for i in range(parts):
        piece = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        path = os.path.join(dest, f"part-{i:03d}.parquet")
        pq.write_table(piece, path)
        out.append(path)
    return out


def test_running_counts_survive_restart(spark, sf_dir, tmp_path):
    src = os.path.join(sf_dir, "admission_events.parquet")
    staged = str(tmp_path / "staged")
    pieces = _split_into_files(src, staged, 4, "event_offset")
    topic = str(tmp_path / "topic")
    os.makedirs(topic)
    root = fresh_path(spark, "counts")
    schema = spark.read.parquet(src).schema

    def run():
        stream = topics.read_events(spark, "parquet", schema=schema, max_files_per_trigger=1, path=topic)
        jobs.run_until_drained(jobs.start_running_counts(stream, f"{root}/sink", f"{root}/ck", console=False), 300)

    for p in pieces[:2]:
        os.rename(p, os.path.join(topic, os.path.basename(p)))
    run()
    for p in pieces[2:]:
        os.rename(p, os.path.join(topic, os.path.basename(p)))
    run()
    got = sinks.latest_batch(spark, f"{root}/sink")
    want = evt.decode_events(spark.read.parquet(src)).groupBy("admission_type").agg(F.count(F.lit(1)).alias("count"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_running_counts_match_sql(spark, odd_dir):
    assert_same(streams.admission_type_running_counts(spark, odd_dir),
                duck(odd_dir, streams.ADMISSION_TYPE_RUNNING_COUNTS_SQL))


WINDOWS = [(streams.request_rate_stream, mo.request_rate), (streams.rolling_mean_latency_stream, mo.rolling_mean_latency),
           (streams.error_rate_stream, mo.error_rate)]


def _rounded(df):
    rows = df.select(F.unix_micros("window_start"), *df.columns[1:]).collect()
    return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows), key=str)


@pytest.mark.parametrize("stream, batch", WINDOWS)
def test_window_streams_equal_the_batch_reports(spark, sf_dir, stream, batch):
    want = _rounded(batch(spark.read.parquet(os.path.join(sf_dir, "request_log.parquet"))))
    saved = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert _rounded(stream(spark, sf_dir)) == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", saved)


def test_windows_over_many_batches_and_a_restart(spark, sf_dir, tmp_path):
    src = os.path.join(sf_dir, "request_log.parquet")
    log = spark.read.parquet(src)
    pieces, topic = _split_into_files(src, str(tmp_path / "staged"), 6, "ts"), str(tmp_path / "log")
    os.makedirs(topic)
    root = fresh_path(spark, "rates")
    for part in (pieces[:3], pieces[3:], []):
        for p in part:
            os.rename(p, os.path.join(topic, os.path.basename(p)))
        stream = topics.read_events(spark, "parquet", schema=log.schema, max_files_per_trigger=1, path=topic)
        jobs.run_until_drained(jobs.start_windows(stream, mo.count_requests, f"{root}/sink", f"{root}/ck"))
    closed = spark.read.parquet(f"{root}/sink")
    assert closed.count() == closed.select("window_start", "endpoint").distinct().count() > 0
    got = jobs.with_open_windows(f"{root}/sink", log, mo.count_requests, ["endpoint"])
    assert _rounded(mo.as_rates(got)) == _rounded(mo.request_rate(log))


def test_an_undrained_stream_is_an_error_and_resumes(spark, sf_dir, tmp_path):
    src = os.path.join(sf_dir, "admission_events.parquet")
    staged = str(tmp_path / "topic")
    _split_into_files(src, staged, 12, "event_offset")
    root = fresh_path(spark, "counts")

    def start():
        stream = topics.read_events(spark, "parquet", schema=spark.read.parquet(src).schema, max_files_per_trigger=1, path=staged)
        return jobs.start_running_counts(stream, f"{root}/sink", f"{root}/ck", console=False)

    with pytest.raises(jobs.UndrainedStreamError):
        jobs.run_until_drained(start(), 0.5)
    jobs.run_until_drained(start())
    assert sinks.latest_batch(spark, f"{root}/sink").agg(F.sum("count")).first()[0] == spark.read.parquet(src).count()


def test_console_shows_every_group(spark, tmp_path, capsys):
    groups = spark.range(130).selectExpr("concat('group-', id) AS admission_type")
    sinks.versioned_writer(str(tmp_path / "sink"), console=True)(groups, 0)
    assert capsys.readouterr().out.count("group-") == 130


def test_admission_ingest_keeps_the_newest_message(spark, odd_dir, tmp_path):
    src = os.path.join(odd_dir, "admission_events.parquet")
    got = {r.hadm_id: r for r in streams.admission_topic_ingest(spark, odd_dir).collect()}
    want = {}
    for r in evt.decode_events(spark.read.parquet(src), fields=evt.EXPORT_COLUMNS, keep=("event_offset",)).collect():
        if r.hadm_id is not None and r.event_offset >= getattr(want.get(r.hadm_id), "event_offset", -1):
            want[r.hadm_id] = r
    assert {k: r.asDict() for k, r in got.items()} == {k: r.asDict() for k, r in want.items()}
    staged, root = str(tmp_path / "topic"), fresh_path(spark, "ingest")
    _split_into_files(src, staged, 5, "received_at")
    stream = topics.read_events(spark, "parquet", schema=spark.read.parquet(src).schema, max_files_per_trigger=1, path=staged)
    jobs.run_until_drained(jobs.start_admission_ingest(stream, root, f"{root}/ck"))
    assert {r.hadm_id: r.asDict() for r in jobs.merge_admissions(spark, root).collect()} == {k: r.asDict() for k, r in got.items()}
    usable = evt.decode_events(spark.read.parquet(src)).where("hadm_id IS NOT NULL").count()
    assert spark.read.parquet(f"{root}/quarantine").count() == spark.read.parquet(src).count() - usable


def test_merge_rewrites_only_parts_with_changed_admissions(spark, tmp_path):
    topic, root = str(tmp_path / "topic"), str(tmp_path / "lake")

    def deliver(rows):
        messages = [(o, f'{{"HADM_ID": {h}, "DIAGNOSIS": "{d}"}}') for o, h, d in rows]
        spark.createDataFrame(messages, "event_offset long, value string").coalesce(1).write.mode("append").parquet(topic)
        stream = topics.read_events(spark, "parquet", schema=spark.read.parquet(topic).schema, path=topic)
        jobs.run_until_drained(jobs.start_admission_ingest(stream, root, f"{root}/ck"))
        table = jobs.merge_admissions(spark, root)
        return {r.hadm_id: r.diagnosis for r in table.collect()}, set(table.inputFiles())

    first, files = deliver([(i, i, "old") for i in range(300)])
    assert first == {i: "old" for i in range(300)}
    second, changed = deliver([(300, 7, "new"), (301, 7, "newer"), (5, 9, "late copy")])
    assert second == first | {7: "newer"}
    assert 1 <= len(files - changed) <= 2
    assert deliver([(302, 1000, "more")])[0] == second | {1000: "more"}
    assert {r.hadm_id: r.diagnosis for r in jobs.merge_admissions(spark, root).collect()} == second | {1000: "more"}


def test_event_decode_cases(spark):
    # Made-up admission messages covering every malformed shape.
    values = ['{"HADM_ID": 5, "ADMISSION_TYPE": "X", "EXTRA": 1}', '{"HADM_ID": "5", "ADMISSION_TYPE": "X"}',
              '{"hadm_id": 5, "admission_type": "X"}', 'heartbeat', '{"HADM_ID": 5, "ADMIS',
              '{"HADM_ID": 6, "DIAGNOSIS": "\\u00c9T\\u2013A"}', '{"HADM_ID": 7} xyz', "{'HADM_ID': 7}",
              '{"HADM_ID": 7}, {"HADM_ID": 8}', '{"HADM_ID": 7}] x [', '"{\\"HADM_ID\\": 7}"', '[{"HADM_ID": 7}]']
    df = spark.createDataFrame(list(enumerate(values)), "event_offset long, value string")
    out = {r["event_offset"]: r for r in evt.decode_events(df, keep=("event_offset",)).collect()}
    assert (out[0]["hadm_id"], out[0]["admission_type"]) == (5, "X")
    assert (out[1]["hadm_id"], out[1]["admission_type"]) == (None, "X")
    assert all(out[i]["hadm_id"] is None and out[i]["admission_type"] is None for i in (2, 3, 4, 6, 7, 8, 9, 10, 11))
    assert out[5]["diagnosis"] == "ÉT–A" and out[5]["admission_type"] is None


def test_export_round_trips_as_json(spark, odd_dir):
    import json
    out = {r["hadm_id"]: json.loads(r["value"]) for r in streams.admission_event_export(spark, odd_dir).collect()}
    src = spark.read.parquet(os.path.join(odd_dir, "admissions.parquet")).collect()
    assert len(out) == len(src)
    for r in src[:200]:
        msg = out[r["hadm_id"]]
        assert set(msg) == {c.upper() for c in evt.EXPORT_COLUMNS}
        assert msg["HADM_ID"] == r["hadm_id"] and msg["DIAGNOSIS"] == r["diagnosis"] and msg["RELIGION"] == r["religion"]


def test_export_allowlist(spark, odd_dir):
    assert_same(streams.export_allowlist(spark, odd_dir), duck(odd_dir, streams.EXPORT_ALLOWLIST_SQL))


def test_scoring_stream_equals_batch(spark, small_dir, tmp_path):
    from carelake.operators.scoring import score_requests
    from carelake.plans.preparation import materialized_gold
    from carelake.plans.training import train_grouped

    bundle = train_grouped(materialized_gold(spark, small_dir), forest_trees=5).winning_bundle
    src = os.path.join(small_dir, "score_requests.parquet")
    staged = str(tmp_path / "requests")
    _split_into_files(src, staged, 3, "request_id")
    root = fresh_path(spark, "scoring")
    stream = topics.read_events(spark, "parquet", schema=spark.read.parquet(src).schema,
                                max_files_per_trigger=1, path=staged)
    jobs.run_until_drained(jobs.start_request_scoring(stream, bundle, f"{root}/sink", f"{root}/ck"), 300)
    streamed = spark.read.parquet(f"{root}/sink")
    batch = score_requests(spark.read.parquet(src), bundle).select(*streamed.columns)
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0
