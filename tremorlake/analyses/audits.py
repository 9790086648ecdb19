"""Reconciliation checks for the stores and the message topic."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    min_by,
    row_number,
    shiftright,
    when,
)

from tremorlake.operators.messages import deduplicate_records, decode_keyed_events
from tremorlake.operators.ordered import last_before, sum_before, with_window_columns
from tremorlake.operators.statistics import count_aggregates, measure_aggregates
from tremorlake.schemas import COUNTER_COLUMNS, MEASURE_COLUMNS, RECORD_KEY

# Runs are first computed within buckets of 2 ** 12 offsets to bound the window partition size.
_OFFSET_BUCKET_BITS = 12


def _prefix_counters(df: DataFrame, prefix: str) -> DataFrame:
    return df.select("region_year", *COUNTER_COLUMNS).toDF(
        "region_year", f"{prefix}_quakes", f"{prefix}_strong"
    )


def detect_serving_drift(stored_df: DataFrame, recomputed_df: DataFrame) -> DataFrame:
    """Compare a serving store with a recompute, labeling keys missing, stale, changed or same."""
    joined_df = (
        _prefix_counters(stored_df, "stored")
        .withColumn("is_stored", lit(True))
        .join(_prefix_counters(recomputed_df, "fresh"), "region_year", "full")
    )
    counters_match = (col("stored_quakes") == col("fresh_quakes")) & (
        col("stored_strong") == col("fresh_strong")
    )
    status = (
        when(col("is_stored").isNull(), "missing")
        .when(col("fresh_quakes").isNull(), "stale")
        .when(counters_match, "same")
        .otherwise("changed")
    )
    return joined_df.select(
        "region_year",
        status.alias("status"),
        "stored_quakes",
        "fresh_quakes",
        "stored_strong",
        "fresh_strong",
    )


def find_counter_mismatches(speed_df: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the keys whose stored counters differ from a deduplicated replay of the messages."""
    replayed_df = (
        deduplicate_records(messages)
        .groupBy("region_year")
        .agg(*count_aggregates("magnitude"))
    )
    excess = col("stored_quakes") - col("replayed_quakes")
    return (
        _prefix_counters(speed_df, "stored")
        .join(_prefix_counters(replayed_df, "replayed"), "region_year", "full")
        .fillna(0)
        .filter((excess != 0) | (col("stored_strong") != col("replayed_strong")))
        .select(
            "region_year",
            "stored_quakes",
            "replayed_quakes",
            "stored_strong",
            "replayed_strong",
            excess.alias("excess_quakes"),
        )
    )


def compare_cutover_views(batch_df: DataFrame, speed_df: DataFrame) -> DataFrame:
    """Full outer join the batch and speed views, filling missing counters with 0."""
    return (
        batch_df.select("region_year", *COUNTER_COLUMNS, "avg_mag", "max_mag")
        .withColumnsRenamed(
            {"num_quakes": "batch_quakes", "num_strong_quakes": "batch_strong"}
        )
        .join(_prefix_counters(speed_df, "speed"), "region_year", "full")
        .fillna(0, ["batch_quakes", "batch_strong", "speed_quakes", "speed_strong"])
    )


def merge_full_measures(serving_df: DataFrame, messages: DataFrame) -> DataFrame:
    """Merge stored rows with messages. Unlike in a lookup, the mean and maximum cover both.

    Each stored mean is weighted by its count, and ignored unless that count is positive.
    """
    message_stats = (
        decode_keyed_events(messages)
        .groupBy("region_year")
        .agg(*measure_aggregates("magnitude"))
    )
    count = col("num_quakes")
    mean = col("avg_mag")
    weight = when(mean.isNotNull() & (count > 0), count)
    return (
        serving_df.select("region_year", *MEASURE_COLUMNS)
        .unionByName(message_stats)
        .groupBy("region_year")
        .agg(
            coalesce(F.sum(count), lit(0)).alias("num_quakes"),
            (F.sum(mean * weight) / F.sum(weight)).alias("avg_mag"),
            F.max("max_mag").alias("max_mag"),
            coalesce(F.sum("num_strong_quakes"), lit(0)).alias("num_strong_quakes"),
        )
    )


def find_offset_runs(messages: DataFrame) -> DataFrame:
    """Find runs of consecutive offsets per partition, with redelivery counts and preceding gaps.

    Uses gaps and islands: an offset minus the count of preceding offsets is constant within a run.
    """
    offset = col("msg_offset")
    first_offset = col("first_offset")
    last_offset = col("last_offset")
    bucket_window = Window.partitionBy("partition_id", "stretch").orderBy(offset)
    partial_runs = (
        messages.groupBy(*RECORD_KEY)
        .agg((F.count("*") - 1).alias("num_redelivered"))
        .withColumn("stretch", shiftright(offset, _OFFSET_BUCKET_BITS))
        .withColumn("run", offset - row_number().over(bucket_window))
        .groupBy("partition_id", "stretch", "run")
        .agg(
            F.min(offset).alias("first_offset"),
            F.max(offset).alias("last_offset"),
            F.count("*").alias("length"),
            F.sum("num_redelivered").alias("num_redelivered"),
        )
        .drop("stretch", "run")
    )
    ordered_runs = with_window_columns(
        partial_runs,
        ["partition_id"],
        ["first_offset"],
        seen=sum_before("length"),
        previous_offset=last_before("last_offset"),
    )
    return (
        ordered_runs.groupBy("partition_id", (first_offset - col("seen")).alias("run"))
        .agg(
            F.min(first_offset).alias("first_offset"),
            F.max(last_offset).alias("last_offset"),
            F.sum("num_redelivered").alias("num_redelivered"),
            min_by(first_offset - col("previous_offset") - 1, first_offset).alias(
                "missing_before"
            ),
        )
        .drop("run")
    )
