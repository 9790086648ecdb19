"""Speed layer jobs that publish forms as messages and aggregate messages into counters."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, when
from pyspark.sql.streaming import StreamingQuery

from tremorlake.operators.forms import validate_submissions
from tremorlake.operators.messages import (
    validate_messages,
    encode_events,
    decode_keyed_events,
    quarantine_events,
    running_counters,
    split_validated_messages,
)
from tremorlake.operators.sketches import build_count_min_sketch
from tremorlake.operators.statistics import merge_measures, measure_aggregates
from tremorlake.schemas import RECORD_KEY
from tremorlake.sources.runs import append_run
from tremorlake.sources.scratch import materialize
from tremorlake.sources.tables import RETENTION, KeyedTable
from tremorlake.sources.topic import Topic, read_event_stream
from tremorlake.sources.views import get_keyed_view
from tremorlake.streaming.sinks import (
    DEFAULT_TRIGGER,
    append_parquet_stream,
    commit_batches,
    for_each_batch,
    start,
    state_on_disk,
)


def write_speed_view(
    counters: DataFrame,
    path: str,
    checkpoint: str | None = None,
    trigger: str = DEFAULT_TRIGGER,
    retention: timedelta = RETENTION,
) -> StreamingQuery:
    """Upsert the totals of changed keys into the speed table after every micro-batch.

    A snapshot opened by a reader stays readable for `retention`.
    """
    table = get_keyed_view(counters.sparkSession, path, retention=retention)
    return commit_batches(counters, table, trigger, checkpoint=checkpoint)


def write_quarantine(
    messages: DataFrame, path: str, trigger: str = DEFAULT_TRIGGER
) -> StreamingQuery:
    """Append every undecodable message, with its payload and a reason, to a Parquet table."""
    return append_parquet_stream(quarantine_events(messages), path, trigger)


def start_speed_pipeline(
    spark: SparkSession,
    topic: Topic,
    speed_path: str,
    quarantine_path: str,
    trigger: str = DEFAULT_TRIGGER,
    retention: timedelta = RETENTION,
) -> list[StreamingQuery]:
    """Aggregate the topic's messages into the speed table and quarantine invalid ones.

    A single stream reads and parses each message once. Both sinks track their committed
    micro-batches, so restarting with the same paths resumes without data loss or duplicates, even
    after a failure between the two writes. Counters are incremented in the table, so the stream is
    stateless and the cost of a micro-batch is independent of the total number of keys.
    """
    table = get_keyed_view(spark, speed_path, retention=retention)

    def write_batch(batch_df: DataFrame, version: int) -> None:
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        valid_df, rejected_df = split_validated_messages(batch_df.persist())
        try:
            if version == 1 or rejected_df.count():
                append_run(rejected_df, quarantine_path, run_id=f"{query_id}/{version}")
            table.add(running_counters(valid_df), version)
        finally:
            batch_df.unpersist()

    validated_df = validate_messages(read_event_stream(spark, topic))
    rejected_payload = when(col("reason").isNotNull(), col("value"))
    return [
        for_each_batch(
            validated_df.withColumn("value", rejected_payload),
            table,
            write_batch,
            trigger,
        )
    ]


def publish_form_stream(
    forms: DataFrame,
    topic: Topic,
    checkpoint: str,
    rejects_path: str,
    trigger: str = DEFAULT_TRIGGER,
) -> list[StreamingQuery]:
    """Publish valid forms to `topic` as messages and write rejected forms to `rejects_path`.

    Delivery is exactly-once for a file-based topic. Spark's Kafka sink is at-least-once and may
    write duplicates after a failure.
    """
    valid_df, rejected_df = validate_submissions(forms)
    writer = (
        encode_events(valid_df)
        .writeStream.format(topic.format)
        .options(**topic.options)
    )
    return [
        start(writer, checkpoint, trigger),
        append_parquet_stream(rejected_df, rejects_path, trigger),
    ]


def write_deduplicated_stats(
    messages: DataFrame, path: str, trigger: str = DEFAULT_TRIGGER
) -> StreamingQuery:
    """Maintain all four measures per key, deduplicating redeliveries however late they arrive.

    The state holds one row per record. Deduplication uses an aggregation because `dropDuplicates`
    would shuffle all copies of a record to one task. A record is new if it was first and last seen
    in the same micro-batch.
    """
    table = get_keyed_view(messages.sparkSession, path)
    new_records = (
        decode_keyed_events(messages)
        .withColumn("batch_time", current_timestamp())
        .groupBy(*RECORD_KEY, "region_year", "magnitude")
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter(col("is_new"))
    )

    def compute_totals(records: DataFrame) -> DataFrame:
        deltas = records.groupBy("region_year").agg(*measure_aggregates("magnitude"))
        return (
            merge_measures(table.read(), materialize(deltas), table.key)
            if table.exists()
            else deltas
        )

    with state_on_disk(table.spark):
        return commit_batches(new_records, table, trigger, prepare=compute_totals)


def write_counter_sketch(
    messages: DataFrame, path: str, trigger: str = DEFAULT_TRIGGER
) -> StreamingQuery:
    """Count messages in a count-min sketch, bounding state size regardless of region cardinality."""
    sketch = build_count_min_sketch(decode_keyed_events(messages), "region_year")
    return commit_batches(
        sketch, KeyedTable(messages.sparkSession, path, ["counter_no"]), trigger
    )


def read_counter_sketch(spark: SparkSession, path: str) -> DataFrame:
    """Return the count-min sketch of the messages processed so far, for `estimate_counts`."""
    return KeyedTable(spark, path, ["counter_no"]).read()
