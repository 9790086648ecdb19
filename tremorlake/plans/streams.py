"""Additional streaming plans for messages, forms, lookups and the catalog feed."""

from collections.abc import Sequence
from contextlib import ExitStack
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tremorlake.operators.cells import import_cells
from tremorlake.operators.lookups import validate_requests
from tremorlake.operators.messages import decode_events, running_counters
from tremorlake.schemas import MEASURE_COLUMNS
from tremorlake.sources.dataset import (
    TableReplayer,
    land_downloads,
    read_table,
    stream_table,
    table_path,
)
from tremorlake.sources.downloads import stream_downloads
from tremorlake.sources.scratch import scratch_folder
from tremorlake.sources.views import get_keyed_view, load_keyed_view, load_merged_view
from tremorlake.streaming import activity, forms, lookups, records
from tremorlake.streaming.catalog import FileIngestor, RevisionStatsAggregator
from tremorlake.streaming.sinks import (
    AVAILABLE_NOW_TRIGGER,
    LOW_LATENCY_TRIGGER,
    append_parquet_stream,
    await_all,
)
from tremorlake.streaming.speed import write_deduplicated_stats, write_speed_view

MARCH_WEEK_ENDS = tuple(datetime(2025, 3, day, tzinfo=UTC) for day in (8, 15, 22))


def _stream_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "quake_messages")


def _load_serving_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return import_cells(read_table(spark, data_dir, "stats_cells"))


def stream_deduplicated_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered messages in the stream and maintain all four measures per key."""
    path = scratch_folder(spark, "stats")
    await_all(
        [
            write_deduplicated_stats(
                _stream_messages(spark, data_dir), path, trigger=AVAILABLE_NOW_TRIGGER
            )
        ]
    )
    return get_keyed_view(spark, path).read()


def stream_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages per region and `sent_at` hour; late data updates hours already written."""
    path = scratch_folder(spark, "hours")
    await_all(
        [
            activity.write_hourly_activity(
                _stream_messages(spark, data_dir), path, AVAILABLE_NOW_TRIGGER
            )
        ]
    )
    return activity.read_hourly_activity(spark, path)


def stream_surge_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag ten-minute windows in which a region has at least 20 messages."""
    path = scratch_folder(spark, "surges")
    messages_df = _stream_messages(spark, data_dir)
    await_all(
        [activity.write_surge_alerts(messages_df, path, trigger=AVAILABLE_NOW_TRIGGER)]
    )
    return activity.read_surge_alerts(spark, path)


def stream_report_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group messages per region into bursts, each likely reporting a single felt earthquake."""
    path = scratch_folder(spark, "bursts")
    await_all(
        [
            activity.write_bursts(
                _stream_messages(spark, data_dir), path, trigger=AVAILABLE_NOW_TRIGGER
            )
        ]
    )
    return activity.read_bursts(spark, path)


def stream_record_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on magnitudes that exceed the stored maximum, which the speed layer never updates."""
    path = scratch_folder(spark, "records")
    messages_df = _stream_messages(spark, data_dir)
    serving_df = _load_serving_view(spark, data_dir)
    await_all(
        [
            records.write_record_alerts(
                messages_df, serving_df, path, trigger=AVAILABLE_NOW_TRIGGER
            )
        ]
    )
    return records.read_record_alerts(spark, path)


def stream_live_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the top 20 region-years by event count, adding messages to the stored counts."""
    path = scratch_folder(spark, "leaderboard")
    messages_df = _stream_messages(spark, data_dir)
    serving_df = _load_serving_view(spark, data_dir)
    await_all(
        [
            records.write_leaderboard(
                messages_df, serving_df, path, trigger=AVAILABLE_NOW_TRIGGER
            )
        ]
    )
    return records.read_leaderboard(spark, path)


def stream_double_submit_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate double-submitted forms in the stream so they do not inflate the counters."""
    path = scratch_folder(spark, "forms")
    forms_df = stream_table(spark, data_dir, "quake_submissions")
    await_all([forms.write_single_forms(forms_df, path, trigger=AVAILABLE_NOW_TRIGGER)])
    return forms.read_single_forms(spark, path)


def stream_lookup_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve a stream of lookups from the batch and speed stores."""
    work_dir = scratch_folder(spark, "lookups")
    store_paths = [
        table_path(data_dir, name) for name in ("stats_cells", "speed_cells")
    ]
    merged_df = load_merged_view(spark, *store_paths)
    requests_df = stream_table(spark, data_dir, "lookup_requests")
    await_all(
        lookups.write_lookup_answers(
            requests_df,
            merged_df,
            f"{work_dir}/answers",
            f"{work_dir}/rejects",
            trigger=AVAILABLE_NOW_TRIGGER,
        )
    )
    return spark.read.parquet(f"{work_dir}/answers").select(
        "request_id", "region_year", *MEASURE_COLUMNS
    )


def stream_live_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve a stream of lookups from the batch store and a stream-maintained speed table."""
    work_dir = scratch_folder(spark, "live")
    speed_path = f"{work_dir}/speed"
    output_path = f"{work_dir}/answers"
    counters_df = running_counters(decode_events(_stream_messages(spark, data_dir)))
    await_all(
        [write_speed_view(counters_df, speed_path, trigger=AVAILABLE_NOW_TRIGGER)]
    )
    requests_df = stream_table(spark, data_dir, "lookup_requests")
    serving_path = table_path(data_dir, "stats_cells")
    await_all(
        [
            lookups.write_live_answers(
                requests_df,
                serving_path,
                speed_path,
                output_path,
                AVAILABLE_NOW_TRIGGER,
            )
        ]
    )
    return lookups.read_live_answers(spark, output_path).select(
        "request_id", "region_year", *MEASURE_COLUMNS
    )


def stream_live_lookups(
    spark: SparkSession,
    data_dir: str,
    period_ends: Sequence[datetime] = MARCH_WEEK_ENDS,
) -> DataFrame:
    """Serve lookups in one streaming query while another updates the speed table.

    Messages and requests are replayed week by week, and each week's messages are aggregated before
    its lookups arrive. Neither query is restarted, and emitted results are never updated.
    """
    work_dir = scratch_folder(spark, "live")
    serving_path, speed_path, output_path = (
        f"{work_dir}/{name}" for name in ("batch", "speed", "answers")
    )
    load_keyed_view(_load_serving_view(spark, data_dir), serving_path)
    message_replayer = TableReplayer(
        read_table(spark, data_dir, "quake_messages"), "sent_at"
    )
    request_replayer = TableReplayer(
        read_table(spark, data_dir, "lookup_requests"), "requested_at"
    )
    counters_df = running_counters(decode_events(message_replayer.stream))

    with ExitStack() as stack:
        counter_query = write_speed_view(
            counters_df, speed_path, trigger=LOW_LATENCY_TRIGGER
        )
        stack.callback(counter_query.stop)
        lookup_query = lookups.write_live_answers(
            request_replayer.stream,
            serving_path,
            speed_path,
            output_path,
            LOW_LATENCY_TRIGGER,
        )
        stack.callback(lookup_query.stop)
        rejects_df = validate_requests(request_replayer.stream)[1]
        rejects_query = append_parquet_stream(
            rejects_df, f"{work_dir}/rejects", LOW_LATENCY_TRIGGER
        )
        stack.callback(rejects_query.stop)
        for end_time in (*period_ends, None):
            message_replayer.deliver(end_time)
            counter_query.processAllAvailable()
            request_replayer.deliver(end_time)
            lookup_query.processAllAvailable()
        rejects_query.processAllAvailable()
    return lookups.read_live_answers(spark, output_path).select(
        "request_id", "region_year", *MEASURE_COLUMNS
    )


def stream_stale_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lookups that may have missed a message sent in the preceding ten seconds."""
    path = scratch_folder(spark, "stale")
    requests_df = stream_table(spark, data_dir, "lookup_requests")
    messages_df = _stream_messages(spark, data_dir)
    await_all(
        [
            lookups.write_stale_lookups(
                requests_df, messages_df, path, trigger=AVAILABLE_NOW_TRIGGER
            )
        ]
    )
    return lookups.read_stale_lookups(spark, path)


def stream_catalog_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest arriving CSV downloads into a cleaned event table and return the per-file load log."""
    ingestor = FileIngestor(spark, scratch_folder(spark, "ingest"))
    downloads_df = stream_downloads(spark, land_downloads(spark, data_dir))
    await_all([ingestor.start(downloads_df, AVAILABLE_NOW_TRIGGER)])
    return ingestor.load_log()


def stream_catalog_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain statistics over a catalog stream in which revisions supersede earlier versions."""
    aggregator = RevisionStatsAggregator(spark, scratch_folder(spark, "revised"))
    await_all(
        [
            aggregator.start(
                stream_table(spark, data_dir, "quake_catalog"), AVAILABLE_NOW_TRIGGER
            )
        ]
    )
    return aggregator.read()
