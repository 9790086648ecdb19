"""Streaming ingestion of catalog files and of revisions that supersede earlier event versions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, try_divide, when
from pyspark.sql.streaming import StreamingQuery

from tremorlake.functions.fields import (
    derive_magnitude,
    derive_region,
    derive_year,
    flag_strong,
)
from tremorlake.operators.cleaning import (
    KEPT,
    counted_events,
    dropped_rows,
    row_outcome,
)
from tremorlake.operators.joins import filter_by_keys
from tremorlake.operators.versions import latest_versions
from tremorlake.schemas import STATS_COLUMNS
from tremorlake.sources.downloads import parse_download_lines
from tremorlake.sources.tables import AppendTable, KeyedTable
from tremorlake.streaming.sinks import (
    DEFAULT_TRIGGER,
    commit_batches,
    for_each_batch,
    state_on_disk,
)

_STATS_KEY = ["region", "year"]
_BIN_KEY = [*_STATS_KEY, "mag"]
_LOAD_LOG_SCHEMA = (
    "file_name string, num_kept bigint, num_rejected bigint, max_mag double"
)


class FileIngestor:
    """Ingests each downloaded file exactly once into three tables under `path`.

    `events` holds the valid rows, `quarantine` the rejected rows with their file name and
    rejection reason, and `log` the per-file load metrics.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.events = AppendTable(spark, f"{path}/events")
        self.quarantine = AppendTable(spark, f"{path}/quarantine")
        self.log = AppendTable(spark, f"{path}/log")

    def start(
        self, downloads: DataFrame, trigger: str = DEFAULT_TRIGGER
    ) -> StreamingQuery:
        """Start ingesting the stream returned by `stream_downloads`."""
        return for_each_batch(downloads, self.log, self._load, trigger)

    def load_log(self) -> DataFrame:
        """Return the valid and rejected row counts and the maximum valid magnitude per file."""
        if not self.log.exists():
            return self.log.spark.createDataFrame([], _LOAD_LOG_SCHEMA)
        return (
            self.log.read()
            .groupBy("file_name")
            .agg(
                F.sum("num_kept").alias("num_kept"),
                F.sum("num_rejected").alias("num_rejected"),
                F.max("max_mag").alias("max_mag"),
            )
        )

    def _load(self, lines: DataFrame, version: int) -> None:
        batch_df = parse_download_lines(lines)
        is_valid = col("outcome") == KEPT
        file_metrics = (
            batch_df.select("file_name", "mag", row_outcome())
            .groupBy("file_name")
            .agg(
                count_if(is_valid).alias("num_kept"),
                count_if(~is_valid).alias("num_rejected"),
                F.max(when(is_valid, derive_magnitude(col("mag")))).alias("max_mag"),
            )
        )
        batch_df.persist()
        try:
            self.events.commit(counted_events(batch_df, "id", "file_name"), version)
            self.quarantine.commit(dropped_rows(batch_df), version)
            self.log.commit(file_metrics, version)
        finally:
            batch_df.unpersist()


class RevisionStatsAggregator:
    """Maintains region-year statistics for a feed in which revisions supersede earlier versions.

    Streaming state tracks the latest version of each event. Three tables under `path` are derived
    from it: per-event contributions, a magnitude histogram per region and year, and the statistics.
    The histogram allows a maximum to decrease without rescanning the events.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._events = KeyedTable(spark, f"{path}/events", ["id"])
        self._bins = KeyedTable(spark, f"{path}/magnitudes", _BIN_KEY)
        self._stats = KeyedTable(spark, f"{path}/stats", _STATS_KEY)

    def start(
        self, raw_df: DataFrame, trigger: str = DEFAULT_TRIGGER
    ) -> StreamingQuery:
        """Start aggregating a stream of raw catalog rows."""
        contributions = latest_versions(raw_df, through="place").select(
            "id",
            derive_region(col("place")).alias("region"),
            derive_year(col("event_time")).alias("year"),
            derive_magnitude(col("mag")).alias("mag"),
            (row_outcome() == KEPT).alias("counts"),
        )
        with state_on_disk(raw_df.sparkSession):
            return commit_batches(
                contributions, self._events, trigger, after=self._update
            )

    def read(self) -> DataFrame:
        """Return the four measures for each region and year that still has events."""
        return self._stats.read().filter(col("num_quakes") > 0).select(*STATS_COLUMNS)

    def _update(self, version: int) -> None:
        self._bins.commit(self._changed_bins(version), version)
        changed_keys = self._bins.changes(version).select(*_STATS_KEY).distinct()
        mag, count = col("mag"), col("count")
        stats = (
            self._bins.read()
            .join(changed_keys, _STATS_KEY, "left_semi")
            .groupBy(*_STATS_KEY)
            .agg(
                F.sum(count).alias("num_quakes"),
                try_divide(F.sum(mag * count), F.sum(count)).alias("avg_mag"),
                F.max(when(count > 0, mag)).alias("max_mag"),
                F.sum(when(flag_strong(mag), count).otherwise(0)).alias(
                    "num_strong_quakes"
                ),
            )
        )
        self._stats.commit(stats, version)

    def _changed_bins(self, version: int) -> DataFrame:
        """Return updated counts for the magnitude bins that gained or lost events in `version`."""

        def sum_by_bin(df: DataFrame) -> DataFrame:
            return df.groupBy(*_BIN_KEY).agg(F.sum("count").alias("count"))

        def to_deltas(events: DataFrame, sign: int) -> DataFrame:
            return events.filter(col("counts")).select(
                *_BIN_KEY, lit(sign).alias("count")
            )

        upserts = self._events.changes(version)
        if version == 1:
            return sum_by_bin(to_deltas(upserts, 1))
        retractions = filter_by_keys(self._events.read(before=version), upserts, "id")
        deltas = sum_by_bin(
            to_deltas(upserts, 1).unionByName(to_deltas(retractions, -1))
        )
        previous_counts = self._bins.read(before=version).join(
            deltas, _BIN_KEY, "left_semi"
        )
        return sum_by_bin(deltas.unionByName(previous_counts))
