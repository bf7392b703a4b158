import datetime as dt
import os
import uuid

import pandas as pd
import pytest
from pyspark.sql import functions as F

from carelake import cli
from carelake.plans import cohort
from carelake.sources import catalog, files, layers, raw
from carelake.sources.workspace import fresh_path
from carelake.specs import GOLD_INPUT_TABLES
from tests.oracle import assert_same, duck


def test_raw_csv_is_text_and_tolerates_ragged_rows(spark, tmp_path):
    # Made-up export rows: a short row, a long row, a quoted comma and quote, a line break, a leading zero.
    text = ('code,name,note\n'
            '007,"Smith, ""Jr""",ok\n'
            '008,short\n'
            '009,long,row,extra\n'
            '010,"two\nlines",\n'
            '011,,""\n')
    p = tmp_path / "t.csv"
    p.write_text(text)
    rows = [tuple(r) for r in raw.read_raw(spark, str(p)).collect()]
    assert rows[0] == ("007", 'Smith, "Jr"', "ok")
    assert rows[1] == ("008", "short", None)
    assert rows[2] == ("009", "long", "row")
    assert rows[3] == ("010", "two\nlines", None)
    assert rows[4][0:2] == ("011", None)
    assert all(isinstance(v, (str, type(None))) for r in rows for v in r)


def test_plain_csv_is_split_unless_fields_hold_line_breaks(spark, tmp_path):
    lines = "".join(f'{i},"a ""b"", c"\n' for i in range(20000))
    (tmp_path / "plain.csv").write_text("id,note\n" + lines)
    (tmp_path / "broken.csv").write_text("id,note\n" + lines + '7,"two\nlines"\n')
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        plain = raw.read_raw(spark, str(tmp_path / "plain.csv"))
        broken = raw.read_raw(spark, str(tmp_path / "broken.csv"))
        assert plain.rdd.getNumPartitions() > 3 and broken.rdd.getNumPartitions() == 1
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert plain.where("note = 'a \"b\", c'").count() == 20000 and broken.count() == 20001


def test_legacy_calendar_leaves_other_writes_alone(spark):
    key = "spark.sql.parquet.datetimeRebaseModeInWrite"
    with layers.in_legacy_calendar(spark.range(3)) as rows:
        assert rows.count() == 3 and rows.sparkSession.conf.get(key) == "LEGACY"
        assert spark.conf.get(key) != "LEGACY"


def test_gold_from_upper_case_csv_exports(spark, small_dir, tmp_path):
    """Exports as a hospital sends them: gzip CSV with upper-case headers."""
    source = tmp_path / "export"
    source.mkdir()
    for name in GOLD_INPUT_TABLES:
        table = pd.read_parquet(os.path.join(small_dir, f"{name}.parquet"), dtype_backend="numpy_nullable")
        table.rename(columns=str.upper).to_csv(source / f"{name.upper()}.csv.gz", index=False)
    root = fresh_path(spark, "upper")
    cli.run(spark, cli.parser().parse_args(["lake", "--source", str(source), "--root", root]))
    assert_same(spark.read.parquet(f"{root}/gold/readmission_features"), duck(small_dir, cohort.GOLD_FEATURES_SQL))
