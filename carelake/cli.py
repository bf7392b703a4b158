"""Command-line entry point for scheduled runs, e.g. with spark-submit.

    spark-submit --py-files carelake.zip carelake/cli.py lake --source s3a://raw --root s3a://lake
    spark-submit --py-files carelake.zip carelake/cli.py publish --root s3a://lake
    spark-submit --py-files carelake.zip carelake/cli.py train --gold s3a://lake/gold/readmission_features --preset grouped \
        --bundle s3a://models/readmission --runs s3a://models/runs
    spark-submit --py-files carelake.zip carelake/cli.py score --gold ... --bundle s3a://models/readmission --out s3a://scores/today
    spark-submit --py-files carelake.zip carelake/cli.py verify --table gold.readmission_features --path s3a://lake/gold/readmission_features
    spark-submit --py-files carelake.zip carelake/cli.py export --source s3a://raw --format kafka \
        --option kafka.bootstrap.servers=broker:9092 --option topic=admissions
    spark-submit --py-files carelake.zip carelake/cli.py counts --format kafka --option kafka.bootstrap.servers=broker:9092 \
        --option subscribe=admissions --sink s3a://lake/counts --checkpoint s3a://lake/checkpoints/counts --follow

The session comes from the submitting environment; ``spark.checkpoint.dir``
must name a folder every executor can reach.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="carelake")
    sub = p.add_subparsers(dest="command", required=True)
    lake = sub.add_parser("lake", help="raw sources to bronze, silver and gold")
    lake.add_argument("--source", required=True, help="folder of raw source tables")
    lake.add_argument("--root", required=True, help="folder receiving bronze/, silver/ and gold/")
    pub = sub.add_parser("publish", help="publish the layers under --root as catalog tables")
    pub.add_argument("--root", required=True)
    pub.add_argument("--provider", default=None)
    train = sub.add_parser("train", help="train a preset on a gold table")
    train.add_argument("--gold", required=True)
    train.add_argument("--preset", choices=("grouped", "balanced", "numeric"), default="grouped")
    train.add_argument("--bundle", default=None, help="where to save the winner's bundle")
    train.add_argument("--runs", default=None, help="run table to append to")
    score = sub.add_parser("score", help="score a gold table with a saved bundle")
    score.add_argument("--gold", required=True)
    score.add_argument("--bundle", required=True)
    score.add_argument("--out", required=True)
    verify = sub.add_parser("verify", help="check a published table, and end with an error if it fails")
    verify.add_argument("--table", required=True)
    verify.add_argument("--path", default=None, help="dataset it was published from, to compare rows and columns with")
    verify.add_argument("--provider", default=None)
    export = sub.add_parser("export", help="publish admissions as messages to a topic")
    export.add_argument("--source", required=True, help="folder of source tables")
    export.add_argument("--limit", type=int, default=None, help="only so many admissions, by id")
    counts = sub.add_parser("counts", help="keep running counts per admission type from a topic")
    counts.add_argument("--sink", required=True)
    ingest = sub.add_parser("ingest", help="bring a table of admissions up to date with a topic")
    ingest.add_argument("--root", required=True, help="folder of the table, its changes and unusable messages")
    for stream in (counts, ingest):
        stream.add_argument("--checkpoint", required=True)
    counts.add_argument("--follow", action="store_true", help="go on with new messages instead of stopping at the last")
    for topic in (export, counts, ingest):
        topic.add_argument("--format", default="kafka", help="kafka, or a file format with --option path=<folder>")
        topic.add_argument("--option", action="append", default=[], type=_option, metavar="NAME=VALUE")
    return p


def _option(text: str) -> tuple[str, str]:
    name, sign, value = text.partition("=")
    if not sign:
        raise argparse.ArgumentTypeError(f"{text!r} is not NAME=VALUE")
    return name, value


def _subscribe(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """The topic as a stream; files take their columns from what the folder holds."""
    from carelake.sources import topics

    options = dict(args.option)
    schema = None if args.format == "kafka" else spark.read.format(args.format).load(options["path"]).schema
    return topics.read_events(spark, args.format, schema=schema, **options)


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    from carelake.plans import lake, training

    if args.command == "lake":
        lake.build_layers(spark, args.source, names=None, root=args.root.rstrip("/"))
    elif args.command == "publish":
        root = args.root.rstrip("/")
        roots = {"bronze": f"{root}/bronze", "silver": f"{root}/silver", "gold": f"{root}/gold/readmission_features"}
        report = lake.publish_and_report(spark, lake.layer_datasets(spark, roots), f"{root}/publish-report", args.provider)
        report.show(report.count(), truncate=False)
    elif args.command == "train":
        gold = spark.read.parquet(args.gold)
        if args.preset == "grouped":
            result = training.train_grouped(gold, args.bundle, args.runs)
        elif args.preset == "balanced":
            result = training.train_balanced(gold, args.bundle, args.runs)
        else:
            result = training.train_numeric(gold, args.bundle, args.runs)
        result.leaderboard.show(truncate=False)
    elif args.command == "score":
        from carelake.operators.models import Bundle

        bundle = Bundle.load(spark, args.bundle)
        scored = bundle.score(spark.read.parquet(args.gold))
        out = scored.select("hadm_id", "risk_score", "prediction", "threshold", "model_name")
        out.write.mode("overwrite").parquet(args.out)
    elif args.command == "verify":
        from carelake.sources import catalog

        source = spark.read.parquet(args.path) if args.path else None
        report = catalog.verify(spark, args.table, source, args.provider)
        report.show(truncate=False)
        if not report.first()["passed"]:
            raise lake.PublishError(f"{args.table} failed verification")
    elif args.command == "export":
        from carelake.operators import events
        from carelake.sources import tables, topics

        view = events.export_view(tables.read_table(spark, args.source, "admissions"), limit=args.limit)
        topics.publish_events(events.encode_events(view), args.format, **dict(args.option))
    elif args.command == "counts":
        from carelake.streaming import jobs

        query = jobs.start_running_counts(_subscribe(spark, args), args.sink, args.checkpoint, available_now=not args.follow)
        query.awaitTermination()
    elif args.command == "ingest":
        from carelake.streaming import jobs

        jobs.run_until_drained(jobs.start_admission_ingest(_subscribe(spark, args), args.root, args.checkpoint))
        jobs.merge_admissions(spark, args.root)


def main(argv: list[str] | None = None) -> None:
    args = parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"carelake-{args.command}").getOrCreate()
    run(spark, args)


if __name__ == "__main__":
    main(sys.argv[1:])
