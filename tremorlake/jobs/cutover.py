"""Move older messages from the speed view into the batch view.

Without a cutover the speed view grows unbounded, and the mean and maximum never include its events.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, unix_micros
from pyspark.sql.streaming import StreamingQuery

from tremorlake.functions.fields import row_key
from tremorlake.operators.cleaning import counted_events
from tremorlake.operators.messages import decode_events, running_counters
from tremorlake.operators.statistics import measure_aggregates
from tremorlake.schemas import COUNTER_COLUMNS, MEASURE_COLUMNS, SERVING_COLUMNS
from tremorlake.sources.tables import KeyedTable
from tremorlake.streaming.sinks import DEFAULT_TRIGGER
from tremorlake.streaming.speed import write_speed_view


def _open_views_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, ["is_batch", "region_year"])


def cut_over(raw: DataFrame, messages: DataFrame, cutoff: datetime, path: str) -> None:
    """Write the catalog and messages before `cutoff` to the batch view, the rest to the speed view.

    Both views are committed atomically, so readers see each message in exactly one of them. Lookups
    then use `path` as the batch store, and as the speed store until `resume_speed_view` takes over.
    """
    if cutoff.tzinfo is None:
        raise ValueError("the cutoff needs a time zone")
    catalog_events = counted_events(raw).select(
        "region", "year", "mag", lit(True).alias("is_batch")
    )
    stream_events = decode_events(messages).select(
        "region",
        col("year").cast("string"),
        col("magnitude").alias("mag"),
        (col("sent_at") < cutoff).alias("is_batch"),
    )
    views = (
        catalog_events.unionByName(stream_events)
        .groupBy("is_batch", "region", "year")
        .agg(*measure_aggregates())
        .select("is_batch", row_key(), "region", "year", *MEASURE_COLUMNS)
        .withColumn("cutoff_micros", unix_micros(lit(cutoff)))
    )
    _open_views_table(raw.sparkSession, path).replace(views)


def resume_speed_view(
    messages: DataFrame, path: str, speed_path: str, trigger: str = DEFAULT_TRIGGER
) -> StreamingQuery:
    """Aggregate messages at or after the cutoff stored in `path` into a new table at `speed_path`.

    The query starts with empty state, which drops keys that appeared only in older messages.
    """
    cutoff_row = (
        _open_views_table(messages.sparkSession, path)
        .read()
        .select("cutoff_micros")
        .first()
    )
    recent_messages = (
        messages.filter(unix_micros("sent_at") >= cutoff_row[0])
        if cutoff_row
        else messages
    )
    return write_speed_view(
        running_counters(decode_events(recent_messages)), speed_path, trigger=trigger
    )


def read_views(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Return the batch view and the speed view from the same cutover."""
    views = _open_views_table(spark, path).read()
    return (
        views.filter(col("is_batch")).select(*SERVING_COLUMNS),
        views.filter(~col("is_batch")).select(
            "region_year", "region", "year", *COUNTER_COLUMNS
        ),
    )
