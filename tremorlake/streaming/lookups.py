"""Streaming jobs that process lookup requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, bool_or, col, explode, lit, unix_micros
from pyspark.sql.streaming import StreamingQuery

from tremorlake.functions.fields import flag_strong
from tremorlake.functions.instants import SECOND_MICROS, floor_div, time_bucket
from tremorlake.operators.joins import lookup_join
from tremorlake.operators.lookups import bulk_lookup, validate_requests
from tremorlake.operators.messages import decode_keyed_events
from tremorlake.operators.ordered import sum_over_spans
from tremorlake.schemas import RECORD_KEY
from tremorlake.sources.tables import AppendTable, KeyedTable
from tremorlake.sources.views import load_merged_view
from tremorlake.streaming.sinks import (
    DEFAULT_TRIGGER,
    append_parquet_stream,
    commit_batches,
)

# How long a message can wait for the speed layer's next micro-batch.
PENDING_WINDOW_SECONDS = 10
_SLOTS_PER_HOUR = 3600 // PENDING_WINDOW_SECONDS


def write_lookup_answers(
    requests: DataFrame,
    merged_view: DataFrame,
    responses_path: str,
    rejects_path: str,
    trigger: str = DEFAULT_TRIGGER,
) -> list[StreamingQuery]:
    """Append one response per valid request and write invalid requests to `rejects_path`.

    The merged view is computed once at startup. Use `write_live_answers` to pick up store updates.
    """
    valid_df, rejected_df = validate_requests(requests)
    return [
        append_parquet_stream(
            bulk_lookup(valid_df, merged_view), responses_path, trigger
        ),
        append_parquet_stream(rejected_df, rejects_path, trigger),
    ]


def write_live_answers(
    requests: DataFrame,
    serving_path: str,
    speed_path: str,
    path: str,
    trigger: str = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Append one response per valid request, rereading the stores in every micro-batch.

    Speed layer updates and new serving table loads are reflected in the next response without
    a restart.
    """

    def look_up_batch(batch_df: DataFrame) -> DataFrame:
        return bulk_lookup(
            batch_df, load_merged_view(batch_df.sparkSession, serving_path, speed_path)
        )

    responses_table = AppendTable(requests.sparkSession, path)
    return commit_batches(
        validate_requests(requests)[0], responses_table, trigger, prepare=look_up_batch
    )


def read_live_answers(spark: SparkSession, path: str) -> DataFrame:
    """Return the responses written so far by `write_live_answers`."""
    return AppendTable(spark, path).read()


def _get_stale_lookups_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, f"{path}/lookups", ["request_id"])


def write_stale_lookups(
    requests: DataFrame, messages: DataFrame, path: str, trigger: str = DEFAULT_TRIGGER
) -> StreamingQuery:
    """For each request, maintain the count of messages sent for its key in the prior ten seconds.

    A stream-stream join would pair every request for a hot key with every matching message.
    Instead, both streams are appended to one log, and each micro-batch recomputes the affected
    ten-second buckets, which handles late data on either side.
    """
    spark = requests.sparkSession
    log_table = AppendTable(spark, f"{path}/arrivals", order=["hour"])
    stale_table = _get_stale_lookups_table(spark, path)

    def bucket_by_time(df: DataFrame, time_col: str, *columns: str) -> DataFrame:
        bucket = time_bucket(col(time_col), PENDING_WINDOW_SECONDS)
        bucket_cols = [
            bucket.alias("slot"),
            floor_div(bucket, _SLOTS_PER_HOUR).alias("hour"),
        ]
        return df.select(
            "region_year", *bucket_cols, unix_micros(time_col).alias("at"), *columns
        )

    log_entries = bucket_by_time(
        validate_requests(requests)[0], "requested_at", "request_id"
    ).unionByName(
        bucket_by_time(
            decode_keyed_events(messages), "sent_at", *RECORD_KEY, "magnitude"
        ),
        allowMissingColumns=True,
    )

    def update_pending_counts(version: int) -> None:
        stale_table.commit(
            _count_pending_messages(log_table.read(), log_table.changes(version)),
            version,
        )

    return commit_batches(log_entries, log_table, trigger, after=update_pending_counts)


def read_stale_lookups(spark: SparkSession, path: str) -> DataFrame:
    """Return the requests with pending messages, as of the latest micro-batch."""
    return _get_stale_lookups_table(spark, path).read()


def _count_pending_messages(
    log_entries: DataFrame, new_entries: DataFrame
) -> DataFrame:
    """Recompute pending message counts for the logged requests that `new_entries` may affect."""
    # Filtering on an explicit list of hours enables data skipping, even if a row is days late.
    neighbor_hours = array(
        *[floor_div(col("slot") + offset, _SLOTS_PER_HOUR) for offset in (-1, 1)]
    )
    hours = new_entries.select(explode(neighbor_hours)).distinct().collect()
    pruned_log = log_entries.filter(col("hour").isin([hour for (hour,) in hours]))

    # A new entry affects requests in its bucket and the next; these also need the previous bucket.
    required_buckets = (
        new_entries.withColumn("offset", explode(lit([-1, 0, 1])))
        .groupBy("region_year", (col("slot") + col("offset")).alias("slot"))
        .agg(bool_or(col("offset") >= 0).alias("is_affected"))
    )
    candidates = lookup_join(pruned_log, required_buckets, ["region_year", "slot"])

    is_request = col("request_id").isNotNull()
    requests = candidates.filter(is_request & col("is_affected")).select(
        "request_id", "region_year", "at"
    )
    pending_intervals = (
        candidates.filter(~is_request)
        .distinct()
        .select(
            "region_year",
            col("at").alias("start"),
            (col("at") + PENDING_WINDOW_SECONDS * SECOND_MICROS).alias("end"),
            lit(1).alias("num_pending"),
            flag_strong(col("magnitude")).cast("int").alias("num_pending_strong"),
        )
    )
    weight_cols = ["num_pending", "num_pending_strong"]
    counts = sum_over_spans(
        requests, pending_intervals, ["region_year"], "request_id", weight_cols
    )
    return counts.filter(col("num_pending") > 0).drop("at")
