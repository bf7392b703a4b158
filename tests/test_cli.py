import os

import pytest

from carelake import cli
from carelake.sources.workspace import fresh_path
from carelake.streaming.sinks import latest_batch


def test_lake_train_score_from_the_command_line(spark, small_dir):
    root = fresh_path(spark, "cli")
    cli.run(spark, cli.parser().parse_args(["lake", "--source", small_dir, "--root", root]))
    gold = f"{root}/gold/readmission_features"
    assert spark.read.parquet(gold).count() > 0
    cli.run(spark, cli.parser().parse_args(["publish", "--root", root]))
    bundle = f"{root}/bundle"
    cli.run(spark, cli.parser().parse_args(["train", "--gold", gold, "--preset", "numeric", "--runs", f"{root}/runs"]))
    assert spark.read.parquet(f"{root}/runs").count() == 3
    cli.run(spark, cli.parser().parse_args(["train", "--gold", gold, "--preset", "grouped", "--bundle", bundle]))
    cli.run(spark, cli.parser().parse_args(["score", "--gold", gold, "--bundle", bundle, "--out", f"{root}/scores"]))
    assert spark.read.parquet(f"{root}/scores").count() == spark.read.parquet(gold).count()
    assert os.path.basename(gold) == "readmission_features"


def _run(spark, *words):
    cli.run(spark, cli.parser().parse_args(list(words)))


def test_topic_commands(spark, small_dir):
    root = fresh_path(spark, "cli-topic")
    _run(spark, "export", "--source", small_dir, "--format", "text", "--option", f"path={root}/topic")
    admissions = spark.read.parquet(os.path.join(small_dir, "admissions.parquet"))
    for _ in range(2):  # a second run finds no new messages
        _run(spark, "counts", "--format", "text", "--option", f"path={root}/topic", "--sink", f"{root}/counts",
             "--checkpoint", f"{root}/ck")
    assert latest_batch(spark, f"{root}/counts").agg({"count": "sum"}).first()[0] == admissions.count()
    events = os.path.join(small_dir, "admission_events.parquet")
    _run(spark, "ingest", "--format", "parquet", "--option", f"path={events}", "--root", f"{root}/lake",
         "--checkpoint", f"{root}/ck2")
    assert spark.read.parquet(f"{root}/lake/admissions").count() > 0
    with pytest.raises(SystemExit):
        cli.parser().parse_args(["export", "--source", "x", "--option", "path"])
