"""Streaming jobs that join messages with the stored batch view."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, row_number
from pyspark.sql.streaming import StreamingQuery

from tremorlake.operators.joins import lookup_join
from tremorlake.operators.messages import (
    decode_events,
    decode_keyed_events,
    running_counters,
)
from tremorlake.schemas import RECORD_KEY
from tremorlake.sources.scratch import materialize
from tremorlake.sources.tables import AppendTable, KeyedTable, upsert_rows
from tremorlake.sources.views import get_keyed_view
from tremorlake.streaming.sinks import DEFAULT_TRIGGER, commit_batches


def write_record_alerts(
    messages: DataFrame, serving: DataFrame, path: str, trigger: str = DEFAULT_TRIGGER
) -> StreamingQuery:
    """Append one alert per record whose magnitude exceeds the stored maximum for its key.

    Redelivered records are deduplicated against existing alerts. This keeps the stream stateless,
    so Spark can split skewed join partitions, which it never does in stateful streams.
    """
    alerts_table = AppendTable(messages.sparkSession, path, order=RECORD_KEY)
    max_magnitudes = serving.select("region_year", col("max_mag").alias("stored_max"))
    candidate_alerts = (
        lookup_join(decode_keyed_events(messages), max_magnitudes, "region_year")
        .filter(col("magnitude") > col("stored_max"))
        .select(*RECORD_KEY, "region_year", "magnitude", "stored_max")
    )

    def deduplicate_alerts(batch_df: DataFrame) -> DataFrame:
        if not alerts_table.exists():
            return batch_df.distinct()
        # Filter on one offset range per topic partition so the scan can skip older alerts.
        records, (partition, offset) = materialize(batch_df.distinct()), map(
            col, RECORD_KEY
        )
        ranges = records.groupBy(partition).agg(F.min(offset), F.max(offset)).collect()
        predicates = [
            (partition == partition_id) & offset.between(low, high)
            for partition_id, low, high in ranges
        ]
        existing_alerts = alerts_table.read().filter(
            reduce(Column.__or__, predicates, lit(False))
        )
        return records.join(existing_alerts, RECORD_KEY, "left_anti")

    return commit_batches(
        candidate_alerts, alerts_table, trigger, prepare=deduplicate_alerts
    )


def read_record_alerts(spark: SparkSession, path: str) -> DataFrame:
    """Return the alerts emitted so far."""
    return AppendTable(spark, path).read()


def _get_leaderboard_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, f"{path}/list", ["position"])


def _rank_top_k(counts: DataFrame, k: int) -> DataFrame:
    batch_count = coalesce("batch_quakes", lit(0)).alias("batch_quakes")
    speed_count = coalesce("speed_quakes", lit(0)).alias("speed_quakes")
    sort_cols = [desc("num_quakes"), "region_year"]
    totals = counts.select(
        "region_year",
        (batch_count + speed_count).alias("num_quakes"),
        batch_count,
        speed_count,
    )
    position = row_number().over(Window.orderBy(*sort_cols)).alias("position")
    return totals.orderBy(*sort_cols).limit(k).select(position, "*")


def write_leaderboard(
    messages: DataFrame,
    serving: DataFrame,
    path: str,
    k: int = 20,
    trigger: str = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Rewrite the top `k` keys by combined batch and speed count after every micro-batch.

    The first micro-batch of a run ranks all keys. Counts only increase after that, so later
    micro-batches only need to rank the previous top `k` and the keys that changed.
    """
    spark = messages.sparkSession
    speed_table, leaderboard = get_keyed_view(
        spark, f"{path}/speed"
    ), _get_leaderboard_table(spark, path)
    batch_counts = materialize(
        serving.select("region_year", col("num_quakes").alias("batch_quakes"))
    )
    speed_counts = running_counters(decode_events(messages)).select(
        "region_year", col("num_quakes").alias("speed_quakes")
    )
    has_ranked_all = False

    def update_leaderboard(version: int) -> None:
        nonlocal has_ranked_all
        if leaderboard.version() == version:
            return
        if has_ranked_all:
            updates = batch_counts.join(
                speed_table.changes(version), "region_year", "right"
            )
            counts = upsert_rows(
                leaderboard.read().select(updates.columns), updates, ["region_year"]
            )
        else:
            counts = batch_counts.join(speed_table.read(), "region_year", "full")
        leaderboard.replace(_rank_top_k(counts, k), version)
        has_ranked_all = True

    return commit_batches(speed_counts, speed_table, trigger, after=update_leaderboard)


def read_leaderboard(spark: SparkSession, path: str) -> DataFrame:
    """Return the leaderboard as of the latest micro-batch."""
    return _get_leaderboard_table(spark, path).read()
