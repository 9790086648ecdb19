"""Deduplication of repeated submissions (double clicks) in the form stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    sequence,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tremorlake.functions.instants import SECOND_MICROS, time_bucket
from tremorlake.sources.tables import KeyedTable
from tremorlake.streaming.sinks import DEFAULT_TRIGGER, commit_batches, state_on_disk

DEDUP_WINDOW_SECONDS = 10

_SLOT_KEY = ["slot", "form"]


def write_single_forms(
    forms: DataFrame, path: str, trigger: str = DEFAULT_TRIGGER
) -> StreamingQuery:
    """Deduplicate identical forms submitted by the same visitor within ten seconds.

    Among identical forms in a ten-second bucket, all but the first are duplicates, and the first
    only needs comparing with the last one in the previous bucket. Each form is therefore assigned
    to its own bucket and the next, and the state is two values per bucket. A late form can
    reclassify a previously retained form as a duplicate.
    """
    has_visitor_id = col("visitor_id").isNotNull()
    # Key anonymous forms by submission ID so they never match another form.
    fallback_id = when(~has_visitor_id, col("submission_id")).alias("own_id")
    dedup_key = struct("visitor_id", fallback_id, "region", "year", "magnitude").alias(
        "form"
    )
    bucket = time_bucket(col("received_at"), DEDUP_WINDOW_SECONDS) + col("slots_ahead")
    is_own_bucket = col("slots_ahead") == 0
    buckets = (
        forms.withColumn(
            "slots_ahead", explode(sequence(lit(0), has_visitor_id.cast("int")))
        )
        .groupBy(bucket.alias("slot"), dedup_key)
        .agg(
            F.min(when(is_own_bucket, struct("received_at", "submission_id"))).alias(
                "first"
            ),
            F.max(when(~is_own_bucket, col("received_at"))).alias("last_before"),
        )
    )
    gap_micros = unix_micros("first.received_at") - unix_micros("last_before")
    is_duplicate = coalesce(
        gap_micros <= DEDUP_WINDOW_SECONDS * SECOND_MICROS, lit(False)
    )
    first_per_bucket = buckets.filter(col("first").isNotNull()).select(
        *_SLOT_KEY, "first.*", is_duplicate.alias("is_double")
    )
    with state_on_disk(forms.sparkSession):
        return commit_batches(
            first_per_bucket, KeyedTable(forms.sparkSession, path, _SLOT_KEY), trigger
        )


def read_single_forms(spark: SparkSession, path: str) -> DataFrame:
    """Return the deduplicated forms as of the latest micro-batch."""
    deduplicated_df = (
        KeyedTable(spark, path, _SLOT_KEY).read().filter(~col("is_double"))
    )
    return deduplicated_df.select("submission_id", "received_at", "form.*").drop(
        "own_id"
    )
