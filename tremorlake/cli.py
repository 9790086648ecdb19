"""The command line: one subcommand per job of the three layers, and one to run any plan."""

import argparse
import inspect
import logging
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tremorlake.jobs.batch import batch_pipeline
from tremorlake.jobs.serving import publish_forms, serve_report, serve_reports
from tremorlake.operators.statistics import top_region_years
from tremorlake.plans import all_plans
from tremorlake.session import build_session
from tremorlake.sources.downloads import extract_catalog, read_raw_csv
from tremorlake.sources.scratch import temporary_steps
from tremorlake.sources.tables import RETENTION, AppendTable
from tremorlake.sources.topic import Topic
from tremorlake.sources.views import read_batch_view
from tremorlake.streaming.sinks import AVAILABLE_NOW_TRIGGER, DEFAULT_TRIGGER, await_all
from tremorlake.streaming.speed import start_speed_pipeline


def _resolve_topic(args: argparse.Namespace) -> Topic:
    return Topic.kafka(args.topic) if args.topic else Topic.folder(args.topic_folder)


def _write_or_show(result: DataFrame, output: str | None) -> None:
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=False)


def extract(spark: SparkSession, args: argparse.Namespace) -> None:
    """Select years and magnitudes from CSV downloads, and land one folder per year."""
    raw = read_raw_csv(spark, args.downloads)
    extract_catalog(raw, args.output, args.first_year, args.last_year, args.min_mag)


def batch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Recompute the batch view, load the serving table and show the busiest region-years."""
    batch_pipeline(spark, args.downloads, args.table, args.serving, args.table_path)
    top_region_years(read_batch_view(spark, args.table)).show(truncate=False)


def submit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate a Parquet table of forms and publish the accepted ones."""
    publish_forms(
        spark.read.parquet(args.forms), _resolve_topic(args), args.rejects, args.run_id
    )


def speed(spark: SparkSession, args: argparse.Namespace) -> None:
    """Count the topic's messages into the speed table until stopped."""
    paths = (args.speed, args.quarantine)
    retention = timedelta(minutes=args.retention_minutes)
    await_all(
        start_speed_pipeline(
            spark, _resolve_topic(args), *paths, args.trigger, retention
        )
    )


def lookup(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the merged answer for one region and year."""
    serve_report(spark, args.region, args.year, args.serving, args.speed).show(
        truncate=False
    )


def reports(spark: SparkSession, args: argparse.Namespace) -> None:
    """Answer a Parquet table of lookups."""
    requests = spark.read.parquet(args.requests)
    answers = serve_reports(
        spark, requests, args.serving, args.speed, args.rejects, args.run_id
    )
    _write_or_show(answers, args.output)


def expired(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the folders of a table that earlier runs replaced and that no reader needs any more."""
    table = AppendTable(
        spark, args.table_path, retention=timedelta(minutes=args.retention_minutes)
    )
    for folder in table.expired():
        print(folder)


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a plan over a dataset folder."""
    _write_or_show(all_plans()[args.plan](spark, args.data_dir), args.output)


def _build_parser() -> argparse.ArgumentParser:
    topic = argparse.ArgumentParser(add_help=False)
    source = topic.add_mutually_exclusive_group(required=True)
    source.add_argument("--topic", help="a Kafka topic on the brokers in KAFKA_BROKERS")
    source.add_argument(
        "--topic-folder", help="a folder of files with one message per line"
    )
    stores = argparse.ArgumentParser(add_help=False)
    stores.add_argument(
        "--serving", required=True, help="the serving table or its cell dump"
    )
    stores.add_argument(
        "--speed", required=True, help="the speed table or its cell dump"
    )
    output = argparse.ArgumentParser(add_help=False)
    output.add_argument(
        "--output", help="a new Parquet folder; by default a few rows are shown"
    )
    named = argparse.ArgumentParser(add_help=False)
    named.add_argument(
        "--run-id", help="names this run, so that a retry appends nothing twice"
    )
    retained = argparse.ArgumentParser(add_help=False)
    retained.add_argument(
        "--retention-minutes",
        type=float,
        default=RETENTION / timedelta(minutes=1),
        help="how long a reader may keep the state of the table that it opened",
    )

    parser = argparse.ArgumentParser(prog="tremorlake", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(job, *parents: argparse.ArgumentParser) -> argparse.ArgumentParser:
        added = commands.add_parser(job.__name__, help=job.__doc__, parents=parents)
        added.set_defaults(job=job)
        return added

    options = command(extract)
    options.add_argument("downloads", help="a folder of CSV files")
    options.add_argument("output", help="the folder in which a new run is written")
    options.add_argument("--first-year", type=int, default=2015)
    options.add_argument("--last-year", type=int, default=2024)
    options.add_argument("--min-mag", type=float, default=3.0)

    options = command(batch)
    options.add_argument("downloads", help="a folder of CSV files")
    options.add_argument("--table", required=True, help="the name of the batch view")
    options.add_argument(
        "--table-path", help="where its files go; by default the warehouse"
    )
    options.add_argument(
        "--serving", required=True, help="the folder of the serving table"
    )

    options = command(submit, topic, named)
    options.add_argument(
        "forms", help="a table with region, year and magnitude as text"
    )
    options.add_argument(
        "--rejects", required=True, help="where rejected forms are appended"
    )

    options = command(speed, topic, retained)
    options.add_argument("--speed", required=True, help="the folder of the speed table")
    options.add_argument(
        "--quarantine", required=True, help="where bad messages are appended"
    )
    options.add_argument(
        "--trigger",
        default=DEFAULT_TRIGGER,
        help=f"an interval, or '{AVAILABLE_NOW_TRIGGER}' to catch up",
    )

    options = command(expired, retained)
    options.add_argument(
        "table_path", help="the folder of a serving, speed or other stored table"
    )

    options = command(lookup, stores)
    options.add_argument("region")
    options.add_argument("year")

    options = command(reports, stores, output, named)
    options.add_argument("requests", help="a table with region and year as text")
    options.add_argument(
        "--rejects", help="where requests with a missing field are appended"
    )

    options = command(run, output)
    options.add_argument(
        "plan", choices=all_plans(), metavar="PLAN", help="see 'plans'"
    )
    options.add_argument("data_dir", help="a folder with the dataset's Parquet tables")

    commands.add_parser("plans", help="List the plans.").set_defaults(job=None)
    return parser


def main(argv: list[str] | None = None) -> None:
    """Run one subcommand."""
    args = _build_parser().parse_args(argv)
    if args.job is None:
        for name, plan in all_plans().items():
            print(f"{name}: {inspect.getdoc(plan).splitlines()[0]}")
        return
    logging.basicConfig(level=logging.WARNING)
    spark = build_session()
    with temporary_steps(spark):
        args.job(spark, args)
