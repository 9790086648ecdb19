"""Ingest form submissions and serve lookup requests in bulk."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tremorlake.operators.forms import validate_submissions
from tremorlake.operators.lookups import (
    bulk_lookup,
    format_report,
    join_answers,
    point_lookup,
    validate_requests,
)
from tremorlake.schemas import STATS_COLUMNS
from tremorlake.sources.runs import ProgressCallback, append_run
from tremorlake.sources.topic import Topic, publish_events
from tremorlake.sources.views import load_merged_view


def publish_forms(
    forms: DataFrame,
    topic: Topic,
    rejects_path: str,
    run_id: str | None = None,
    progress: ProgressCallback | None = None,
) -> None:
    """Publish one message per valid form and append rejected forms to a Parquet table.

    Forms are not deduplicated: each one is a new event. Pass a `run_id` to make retries
    idempotent, so that rejects are appended once and messages are published once per topic.
    """
    events, rejects = validate_submissions(forms)
    append_run(rejects, rejects_path, run_id)
    publish_events(events, topic, run_id, f"{rejects_path}/_sent", progress)


def answer_requests(
    spark: SparkSession,
    requests: DataFrame,
    serving_path: str,
    speed_path: str,
    rejects_path: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Look up each valid request in the serving and speed stores (keyed tables or cell dumps).

    Requests with a missing field are excluded from the result. If `rejects_path` is set, they are
    appended there, once per `run_id`.
    """
    merged_view = load_merged_view(spark, serving_path, speed_path)
    valid_requests, rejects = validate_requests(requests)
    if rejects_path:
        append_run(rejects, rejects_path, run_id)
    return bulk_lookup(valid_requests, merged_view)


def serve_reports(
    spark: SparkSession,
    requests: DataFrame,
    serving_path: str,
    speed_path: str,
    rejects_path: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Run `answer_requests` and format the magnitudes as shown on the result page."""
    results = answer_requests(
        spark, requests, serving_path, speed_path, rejects_path, run_id
    )
    return format_report(results)


def serve_report(
    spark: SparkSession, region: str, year: str, serving_path: str, speed_path: str
) -> DataFrame:
    """Return the report for one key. Scans only files that may contain it and writes nothing."""
    if not region or not year:
        raise ValueError("a lookup needs both a region and a year")
    request = spark.range(1).select(
        lit(region).alias("region"), lit(year).alias("year")
    )
    matched_rows = point_lookup(
        load_merged_view(spark, serving_path, speed_path), region, year
    )
    return format_report(
        join_answers(validate_requests(request)[0], matched_rows)
    ).select(*STATS_COLUMNS)
