"""Serving and speed tables that support cutover without interrupting lookups.

Unlike `jobs.cutover`, this does not reread the catalog or the topic: the speed table stores all
four measures per key, send date and micro-batch, which is enough to move whole days.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, unix_millis
from pyspark.sql.streaming import StreamingQuery

from tremorlake.functions.instants import DAY_MILLIS, floor_div
from tremorlake.operators.lookups import merge_views
from tremorlake.operators.messages import decode_keyed_events
from tremorlake.operators.statistics import (
    rollup_aggregates,
    merge_measures,
    measure_aggregates,
    with_row_key,
)
from tremorlake.sources.scratch import materialize_with_count, temporary_steps
from tremorlake.sources.tables import RETENTION, AppendTable
from tremorlake.sources.views import get_keyed_view
from tremorlake.streaming.sinks import DEFAULT_TRIGGER, commit_batches

_LABEL_COLUMNS = ["region_year", "region", "year"]
# A serving row covers its key's messages up to this day (exclusive) and micro-batch (inclusive).
_WATERMARK_COLUMNS = ["moved_before_day", "moved_through_batch"]
_EPOCH = date(1970, 1, 1)


def _with_cutover_watermarks(speed: DataFrame, serving: DataFrame) -> DataFrame:
    return speed.join(
        serving.select("region_year", *_WATERMARK_COLUMNS), "region_year", "left"
    )


def _is_moved() -> Column:
    is_before_watermark = col("day") < col("moved_before_day")
    return (
        is_before_watermark & (col("batch_no") <= col("moved_through_batch"))
    ).eqNullSafe(True)


class Layers:
    """The serving and speed tables stored under `path`.

    A cutover takes effect in a single commit to the serving table, whose watermarks record which
    speed rows have been merged. Readers skip those rows, so the speed table can be trimmed at any
    time. A late message for a day already moved stays in the speed table until the next cutover.

    One cutover at a time may run concurrently with the stream, even from another process: the
    stream only appends commits to the speed table, and a trim only rewrites earlier ones. A
    reader's snapshot stays valid for `retention`, regardless of concurrent writes.
    """

    def __init__(
        self, spark: SparkSession, path: str, retention: timedelta = RETENTION
    ):
        self.serving = get_keyed_view(spark, f"{path}/serving", retention=retention)
        self.speed = AppendTable(
            spark, f"{path}/speed", ["region_year"], retention=retention
        )

    def create(self, stats: DataFrame) -> None:
        """Create the serving table from a batch view if the table does not exist."""
        null_watermarks = dict.fromkeys(_WATERMARK_COLUMNS, lit(None).cast("bigint"))
        self.serving.replace(
            with_row_key(stats).withColumns(null_watermarks), version=0
        )

    def count(
        self, messages: DataFrame, trigger: str = DEFAULT_TRIGGER
    ) -> StreamingQuery:
        """Start or resume a stateless query that aggregates messages into the speed table."""

        def aggregate_batch(events: DataFrame) -> DataFrame:
            day = floor_div(unix_millis("sent_at"), DAY_MILLIS).alias("day")
            batch_no = lit((self.speed.version() or 0) + 1).cast("bigint")
            daily_groups = events.groupBy(
                "region_year", "region", col("year").cast("string"), day
            )
            return daily_groups.agg(*measure_aggregates("magnitude")).withColumn(
                "batch_no", batch_no
            )

        return commit_batches(
            decode_keyed_events(messages), self.speed, trigger, prepare=aggregate_batch
        )

    def cut_over(self, cutoff: date) -> None:
        """Move messages sent before the UTC date `cutoff` into the serving table.

        This is idempotent, even when retried after a partial run.
        """
        self.absorb(cutoff)
        self.trim()

    def absorb(self, cutoff: date) -> None:
        """Merge speed rows into the serving table. The cutover takes effect in this first phase."""
        if not self.speed.exists():
            return
        (speed, version), serving = self.speed.snapshot(), self.serving.read()
        cutoff_day = greatest(
            "moved_before_day", lit((cutoff - _EPOCH).days).cast("bigint")
        )
        with temporary_steps(self.speed.spark):
            updates, num_keys = materialize_with_count(
                _with_cutover_watermarks(speed, serving)
                .filter(~_is_moved() & (col("day") < cutoff_day))
                .groupBy(*_LABEL_COLUMNS)
                .agg(*rollup_aggregates(), F.max(cutoff_day).alias("moved_before_day"))
                .withColumn("moved_through_batch", lit(version).cast("bigint"))
            )
            if num_keys:
                watermark_aggs = [
                    F.max(name).alias(name) for name in _WATERMARK_COLUMNS
                ]
                self.serving.commit(
                    merge_measures(serving, updates, _LABEL_COLUMNS, *watermark_aggs)
                )

    def trim(self) -> None:
        """Delete merged rows from the speed table. This second phase does not affect lookups."""
        if not self.speed.exists():
            return
        speed, version = self.speed.snapshot()
        rows = _with_cutover_watermarks(speed, self.serving.read())
        if not rows.filter(_is_moved()).isEmpty():
            self.speed.rewrite(
                rows.filter(~_is_moved()).drop(*_WATERMARK_COLUMNS), version
            )

    def merged(self) -> DataFrame:
        """Return one row per key across both tables, counting each message exactly once."""
        if not self.speed.exists():
            return merge_views(self.serving.read(), self.serving.read().limit(0))
        # Read the speed table first: rows trimmed from it are in every later serving snapshot.
        speed = self.speed.read()
        serving = self.serving.read()
        return merge_views(
            serving, _with_cutover_watermarks(speed, serving).filter(~_is_moved())
        )
