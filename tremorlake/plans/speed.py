"""Speed layer plans: form submissions, messages and running counters."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tremorlake.analyses.audits import compare_cutover_views
from tremorlake.jobs.cutover import cut_over, read_views
from tremorlake.jobs.layers import Layers
from tremorlake.jobs.serving import publish_forms
from tremorlake.operators.cells import export_speed_cells
from tremorlake.operators.forms import validate_submissions
from tremorlake.operators.lookups import bulk_lookup, validate_requests
from tremorlake.operators.messages import decode_events, running_counters
from tremorlake.operators.statistics import catalog_stats
from tremorlake.plans.drills import SimulatedFailure, stop
from tremorlake.schemas import COUNTER_COLUMNS, MEASURE_COLUMNS, RECORD_KEY
from tremorlake.sources.dataset import (
    TableReplayer,
    read_catalog,
    read_table,
    stream_table,
    table_glob,
)
from tremorlake.sources.scratch import scratch_folder
from tremorlake.sources.topic import Topic, read_messages
from tremorlake.sources.views import get_keyed_view
from tremorlake.streaming.replay import RecoveringSpeedLayer
from tremorlake.streaming.sinks import (
    AVAILABLE_NOW_TRIGGER,
    LOW_LATENCY_TRIGGER,
    append_parquet_stream,
    await_all,
)
from tremorlake.streaming.speed import (
    publish_form_stream,
    start_speed_pipeline,
    write_quarantine,
)

EARLY_MARCH = datetime(2025, 3, 4, tzinfo=UTC)
MID_MARCH = datetime(2025, 3, 15, tzinfo=UTC)
LATE_MARCH = datetime(2025, 3, 22, tzinfo=UTC)


def _run_speed_layer(spark: SparkSession, topic: Topic, work_dir: str) -> DataFrame:
    """Run the speed layer in `work_dir` on all available messages and return the speed table."""
    speed_path = f"{work_dir}/speed"
    await_all(
        start_speed_pipeline(
            spark, topic, speed_path, f"{work_dir}/quarantine", AVAILABLE_NOW_TRIGGER
        )
    )
    return get_keyed_view(spark, speed_path).read()


def publish_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each valid form as a JSON message and return the decoded messages."""
    work_dir = scratch_folder(spark, "forms")
    topic = Topic.folder(f"{work_dir}/topic")
    publish_forms(
        read_table(spark, data_dir, "quake_submissions"), topic, f"{work_dir}/rejects"
    )
    return decode_events(read_messages(spark, topic))


def publish_forms_across_runs(
    spark: SparkSession, data_dir: str, split_at: datetime = MID_MARCH
) -> DataFrame:
    """Publish forms to two topics under several run IDs and return each topic's counters.

    Recovery drill: run A publishes the forms received before `split_at` and is retried. Run B
    publishes the rest, fails after its first file and is retried. Run C republishes A's forms
    under a new run ID, so they are counted twice. Finally, A is also published to a mirror topic.
    """
    work_dir = scratch_folder(spark, "forms")
    topics = {name: Topic.folder(f"{work_dir}/{name}") for name in ("main", "mirror")}
    forms_df = read_table(spark, data_dir, "quake_submissions")
    columns = ["region", "year", "magnitude"]
    is_before_split = col("received_at") < split_at
    before_split_df = forms_df.filter(is_before_split).select(columns)
    num_files = max(2, spark.sparkContext.defaultParallelism)
    after_split_df = (
        forms_df.filter(~is_before_split).select(columns).repartition(num_files)
    )

    def publish(
        df: DataFrame, run_id: str, topic_name: str = "main", **options
    ) -> None:
        publish_forms(df, topics[topic_name], f"{work_dir}/rejects", run_id, **options)

    def count_messages(topic_name: str) -> DataFrame:
        counters_df = running_counters(
            decode_events(read_messages(spark, topics[topic_name]))
        )
        return counters_df.select(
            lit(topic_name).alias("topic"), "region_year", *COUNTER_COLUMNS
        )

    publish(before_split_df, "A")
    publish(before_split_df, "A")
    with suppress(SimulatedFailure):
        publish(after_split_df, "B", progress=stop)
    publish(after_split_df, "B")
    publish(before_split_df, "C")
    publish(before_split_df, "A", "mirror")
    return count_messages("main").unionByName(count_messages("mirror"))


def submission_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forms that fail validation, with a reason naming the invalid field."""
    _, rejects_df = validate_submissions(
        read_table(spark, data_dir, "quake_submissions")
    )
    return rejects_df.select("submission_id", "region", "year", "magnitude", "reason")


def decode_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the JSON message stream into typed events."""
    path = scratch_folder(spark, "events")
    events_df = decode_events(stream_table(spark, data_dir, "quake_messages")).drop(
        "sent_at"
    )
    await_all([append_parquet_stream(events_df, path, AVAILABLE_NOW_TRIGGER)])
    return spark.read.schema(events_df.schema).parquet(path)


def message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine undecodable messages with their payload and reason without failing the stream."""
    path = scratch_folder(spark, "quarantine")
    messages_df = stream_table(spark, data_dir, "quake_messages")
    await_all([write_quarantine(messages_df, path, AVAILABLE_NOW_TRIGGER)])
    return spark.read.parquet(path).select(*RECORD_KEY, "value", "reason")


def speed_view_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream messages into the speed table: total and strong event counts per region and year."""
    topic = Topic.capture(table_glob(data_dir, "quake_messages"))
    return _run_speed_layer(spark, topic, scratch_folder(spark, "speed"))


def run_speed_view_restart(
    spark: SparkSession, data_dir: str, stop_at: datetime = MID_MARCH
) -> DataFrame:
    """Stop the speed layer at `stop_at`, restart it twice and return the counts before and after.

    The first restart has no new input, and the second processes all remaining messages.
    """
    work_dir = scratch_folder(spark, "speed")
    input_path = f"{work_dir}/inbox"
    topic = Topic.capture(input_path)
    messages_df = read_table(spark, data_dir, "quake_messages")
    is_before_stop = col("sent_at") < stop_at

    messages_df.filter(is_before_stop).write.parquet(input_path)
    at_stop_df = _run_speed_layer(spark, topic, work_dir).select(
        "region_year", col("num_quakes").alias("num_quakes_at_stop")
    )
    _run_speed_layer(spark, topic, work_dir)
    messages_df.filter(~is_before_stop).write.mode("append").parquet(input_path)
    final_df = _run_speed_layer(spark, topic, work_dir).select(
        "region_year", *COUNTER_COLUMNS
    )
    return final_df.join(at_stop_df, "region_year", "left").fillna(
        0, ["num_quakes_at_stop"]
    )


def forms_to_speed_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and publish a stream of forms, then aggregate the messages in a second stream."""
    work_dir = scratch_folder(spark, "speed")
    topic = Topic.folder(f"{work_dir}/topic")
    forms_df = stream_table(spark, data_dir, "quake_submissions")
    checkpoint_path = f"{work_dir}/producer"
    rejects_path = f"{work_dir}/rejects"
    await_all(
        publish_form_stream(
            forms_df, topic, checkpoint_path, rejects_path, AVAILABLE_NOW_TRIGGER
        )
    )
    return _run_speed_layer(spark, topic, work_dir)


def run_speed_view_cutover(
    spark: SparkSession, data_dir: str, cutoff: datetime = MID_MARCH
) -> DataFrame:
    """Merge messages sent before `cutoff` into the batch view and trim the speed view."""
    path = scratch_folder(spark, "views")
    raw_df = read_catalog(spark, data_dir)
    messages_df = read_table(spark, data_dir, "quake_messages")
    cut_over(raw_df, messages_df, cutoff, path)
    return compare_cutover_views(*read_views(spark, path))


def run_lookups_across_cutover(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = MID_MARCH.date(),
    cutover_at: datetime = LATE_MARCH,
) -> DataFrame:
    """Serve all lookups before and after a live cutover, and again once the stream ends.

    At `cutover_at`, messages from the days before `cutoff` are merged into the serving table.
    """
    work_dir = scratch_folder(spark, "layers")
    layers = Layers(spark, work_dir)
    message_replayer = TableReplayer(
        read_table(spark, data_dir, "quake_messages"), "sent_at"
    )
    requests_df, rejects_df = validate_requests(
        read_table(spark, data_dir, "lookup_requests")
    )
    rejects_df.write.parquet(f"{work_dir}/rejects")

    def get_current_counts(output_col: str) -> DataFrame:
        results_df = bulk_lookup(requests_df, layers.merged())
        return results_df.select("request_id", col("num_quakes").alias(output_col))

    layers.create(catalog_stats(read_catalog(spark, data_dir)))
    message_replayer.deliver(cutover_at)
    await_all([layers.count(message_replayer.stream, AVAILABLE_NOW_TRIGGER)])
    before_df = get_current_counts("quakes_before")
    layers.cut_over(cutoff)
    after_df = get_current_counts("quakes_after")
    message_replayer.deliver()
    await_all([layers.count(message_replayer.stream, AVAILABLE_NOW_TRIGGER)])
    final_df = bulk_lookup(requests_df, layers.merged()).select(
        "request_id", *MEASURE_COLUMNS
    )
    return before_df.join(after_df, "request_id").join(final_df, "request_id")


def run_lookups_during_writes(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = EARLY_MARCH,
    num_batches: int = 25,
) -> DataFrame:
    """Serve all lookups during and after a cutover that runs concurrently with streaming writes.

    Concurrency drill: messages before `cutoff` (a UTC midnight) are aggregated, then a slow reader
    opens a snapshot of the stores. The remaining messages arrive in daily batches, with the last
    batch containing everything left. The first half of the batches runs concurrently with the
    cutover's serving table update, and the second half with its trim step. Live results use the
    state of the stores between those two steps. The slow reader queries its snapshot last.
    """
    work_dir = scratch_folder(spark, "layers")
    layers = Layers(spark, work_dir)
    message_replayer = TableReplayer(
        read_table(spark, data_dir, "quake_messages"), "sent_at"
    )
    requests_df, rejects_df = validate_requests(
        read_table(spark, data_dir, "lookup_requests")
    )
    rejects_df.write.parquet(f"{work_dir}/rejects")
    batch_end_times = [
        *(cutoff + timedelta(days=n) for n in range(1, num_batches)),
        None,
    ]

    def process_batches(*end_times: datetime | None) -> None:
        for end_time in end_times:
            message_replayer.deliver(end_time)
            counter_query.processAllAvailable()

    def get_counts(merged_df: DataFrame, output_col: str) -> DataFrame:
        return bulk_lookup(requests_df, merged_df).select(
            "request_id", col("num_quakes").alias(output_col)
        )

    layers.create(catalog_stats(read_catalog(spark, data_dir)))
    counter_query = layers.count(message_replayer.stream, LOW_LATENCY_TRIGGER)
    try:
        process_batches(cutoff)
        pre_cutover_df = layers.merged()
        with ThreadPoolExecutor(1) as pool:
            merge_future = pool.submit(layers.absorb, cutoff.date())
            process_batches(*batch_end_times[: num_batches // 2])
            merge_future.result()
            mid_cutover_df = layers.merged()
            trim_future = pool.submit(layers.trim)
            lookup_future = pool.submit(get_counts, mid_cutover_df, "live_quakes")
            process_batches(*batch_end_times[num_batches // 2 :])
            trim_future.result()
    finally:
        counter_query.stop()
    final_df = bulk_lookup(requests_df, layers.merged()).select(
        "request_id", *COUNTER_COLUMNS
    )
    return (
        get_counts(pre_cutover_df, "held_quakes")
        .join(lookup_future.result(), "request_id")
        .join(final_df, "request_id")
    )


def run_quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stream, then repair and replay quarantined messages with quoted numbers."""
    layer = RecoveringSpeedLayer(spark, scratch_folder(spark, "speed"))
    messages_df = stream_table(spark, data_dir, "quake_messages")
    await_all(layer.start(messages_df, AVAILABLE_NOW_TRIGGER))
    layer.replay()
    await_all(layer.start(messages_df, AVAILABLE_NOW_TRIGGER))
    return layer.read().select("region_year", *COUNTER_COLUMNS, "num_recovered")


def export_speed_store_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic into binary counter cells to rebuild a wide-column speed store."""
    messages_df = read_table(spark, data_dir, "quake_messages")
    return export_speed_cells(running_counters(decode_events(messages_df)))
