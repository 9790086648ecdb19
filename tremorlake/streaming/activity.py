"""Message activity aggregated by event time (`sent_at`).

These streams have no watermark. Each upserts its changed rows into a keyed table, so late data
updates earlier results instead of being dropped.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    lag,
    timestamp_seconds,
    unix_micros,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from tremorlake.functions.instants import SECOND_MICROS, time_bucket
from tremorlake.operators.messages import decode_events
from tremorlake.operators.statistics import count_aggregates
from tremorlake.sources.tables import KeyedTable
from tremorlake.streaming.sinks import DEFAULT_TRIGGER, commit_batches

SURGE_MESSAGE_THRESHOLD = 20
BURST_GAP_SECONDS = 300

_HOUR_KEY = ["hour_start", "region"]
_SURGE_KEY = ["window_start", "region"]
_SLOT_KEY = ["region", "slot"]


def write_hourly_activity(
    messages: DataFrame, path: str, trigger: str = DEFAULT_TRIGGER
) -> StreamingQuery:
    """Maintain both counters and the maximum magnitude per region and UTC hour."""
    hour_start = timestamp_seconds(time_bucket(col("sent_at"), 3_600) * 3_600)
    hourly_stats = (
        decode_events(messages)
        .groupBy(hour_start.alias("hour_start"), "region")
        .agg(*count_aggregates("magnitude"), F.max("magnitude").alias("max_mag"))
    )
    return commit_batches(
        hourly_stats, KeyedTable(messages.sparkSession, path, _HOUR_KEY), trigger
    )


def read_hourly_activity(spark: SparkSession, path: str) -> DataFrame:
    """Return the hourly aggregates written so far, including the current partial hour."""
    return KeyedTable(spark, path, _HOUR_KEY).read()


def write_surge_alerts(
    messages: DataFrame,
    path: str,
    min_messages: int = SURGE_MESSAGE_THRESHOLD,
    trigger: str = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Upsert one alert per region and ten-minute window with at least `min_messages` messages.

    Windows slide every five minutes. An alert is emitted as soon as the threshold is reached.
    """
    surges = (
        decode_events(messages)
        .groupBy(window("sent_at", "10 minutes", "5 minutes"), "region")
        .agg(count("*").alias("num_messages"), avg("magnitude").alias("avg_mag"))
        .filter(col("num_messages") >= min_messages)
        .select(
            col("window.start").alias("window_start"),
            "region",
            "num_messages",
            "avg_mag",
        )
    )
    return commit_batches(
        surges, KeyedTable(messages.sparkSession, path, _SURGE_KEY), trigger
    )


def read_surge_alerts(spark: SparkSession, path: str) -> DataFrame:
    """Return the surge alerts emitted so far, with their latest counts."""
    return KeyedTable(spark, path, _SURGE_KEY).read()


def write_bursts(
    messages: DataFrame, path: str, trigger: str = DEFAULT_TRIGGER
) -> StreamingQuery:
    """Pre-aggregate messages per region and five-minute bucket for `read_bursts`.

    Messages in the same bucket always belong to the same burst. A session window would shuffle all
    of a region's messages to one task and could not emit the last, still open burst.
    """
    bucket_stats = (
        decode_events(messages)
        .groupBy("region", time_bucket(col("sent_at"), BURST_GAP_SECONDS).alias("slot"))
        .agg(
            F.min("sent_at").alias("first_sent_at"),
            F.max("sent_at").alias("last_sent_at"),
            count("*").alias("num_messages"),
            F.sum("magnitude").alias("sum_mag"),
            F.max("magnitude").alias("max_mag"),
        )
    )
    return commit_batches(
        bucket_stats, KeyedTable(messages.sparkSession, path, _SLOT_KEY), trigger
    )


def read_bursts(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per burst, sessionizing each region's messages on gaps over five minutes.

    A region has at most 288 buckets per day, regardless of message volume.
    """
    region_window = Window.partitionBy("region").orderBy("slot")
    gap_micros = unix_micros("first_sent_at") - unix_micros(
        lag("last_sent_at").over(region_window)
    )
    return (
        KeyedTable(spark, path, _SLOT_KEY)
        .read()
        .withColumn("starts_burst", gap_micros > BURST_GAP_SECONDS * SECOND_MICROS)
        .withColumn("burst_no", count_if("starts_burst").over(region_window))
        .groupBy("region", "burst_no")
        .agg(
            F.min("first_sent_at").alias("first_sent_at"),
            F.max("last_sent_at").alias("last_sent_at"),
            F.sum("num_messages").alias("num_messages"),
            (F.sum("sum_mag") / F.sum("num_messages")).alias("avg_mag"),
            F.max("max_mag").alias("max_mag"),
        )
        .drop("burst_no")
    )
