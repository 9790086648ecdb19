"""Batch layer: build the batch view and the serving table from raw catalog rows."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tremorlake.operators.cleaning import EVENT_FIELDS, dropped_rows, row_outcome
from tremorlake.operators.statistics import catalog_stats, merge_measures
from tremorlake.operators.versions import (
    latest_versions,
    newer_versions,
    without_headers,
)
from tremorlake.schemas import RAW_COLUMNS, STATS_COLUMNS
from tremorlake.sources.downloads import (
    read_raw_csv,
    parse_download_lines,
    stream_downloads,
)
from tremorlake.sources.runs import append_run
from tremorlake.sources.scratch import materialize
from tremorlake.sources.tables import KeyedTable
from tremorlake.sources.views import (
    publish_serving,
    replace_batch_year,
    save_batch_view,
)
from tremorlake.streaming.sinks import AVAILABLE_NOW_TRIGGER, await_all, commit_batches


def refresh_batch_view(
    spark: SparkSession, raw_table: str, view_table: str, view_path: str | None = None
) -> DataFrame:
    """Recompute the batch view from a named raw table, dropping stale keys from earlier runs."""
    return save_batch_view(catalog_stats(spark.table(raw_table)), view_table, view_path)


def batch_pipeline(
    spark: SparkSession,
    raw_path: str,
    view_table: str,
    serving_path: str,
    view_path: str | None = None,
) -> DataFrame:
    """Rebuild the batch view from a download directory and upsert it into the serving table."""
    stats = catalog_stats(read_raw_csv(spark, raw_path, columns=EVENT_FIELDS))
    return publish_serving(save_batch_view(stats, view_table, view_path), serving_path)


def reload_year(
    spark: SparkSession, raw_path: str, view_table: str, year: str
) -> DataFrame:
    """Recompute one year of the batch view from new downloads only. Other years are unchanged."""
    raw = read_raw_csv(spark, raw_path, columns=EVENT_FIELDS)
    year_rows = raw.filter(col("event_time").startswith(year))
    return replace_batch_year(catalog_stats(year_rows), view_table, year)


def quarantine_dropped_rows(
    raw: DataFrame, path: str, run_id: str | None = None
) -> DataFrame:
    """Append rows excluded from the batch view to the Parquet table at `path`.

    Returns row counts for all outcomes. The append is idempotent for a given `run_id`.
    """
    append_run(dropped_rows(raw), path, run_id)
    outcome_counts = raw.groupBy(row_outcome()).agg(count("*").alias("num_rows"))
    # An unpartitioned window is safe here because there is only one row per outcome.
    total = F.sum("num_rows").over(Window.partitionBy())
    return outcome_counts.withColumn("share", col("num_rows") / total)


class IncrementalView:
    """A batch view updated incrementally from new downloads, without rescanning the catalog.

    `num_added` is the portion of each count contributed by those downloads.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, ["region", "year"])

    def create(self, raw: DataFrame) -> None:
        """Create the view from the current catalog if it does not exist."""
        stats = catalog_stats(raw).withColumn("num_added", lit(0).cast("bigint"))
        self._table.replace(stats, version=0)

    def add_downloads(self, raw_path: str) -> None:
        """Merge unprocessed files from `raw_path`. Every call must use the same directory."""
        download_stream = stream_downloads(self._table.spark, raw_path)
        await_all(
            [
                commit_batches(
                    download_stream,
                    self._table,
                    AVAILABLE_NOW_TRIGGER,
                    prepare=self._fold,
                )
            ]
        )

    def read(self) -> DataFrame:
        """Return the view, equivalent to a full recompute over the catalog and all downloads."""
        return self._table.read().select(*STATS_COLUMNS, "num_added")

    def _fold(self, batch: DataFrame) -> DataFrame:
        stats = catalog_stats(parse_download_lines(batch, columns=EVENT_FIELDS))
        new_stats = materialize(stats.withColumn("num_added", col("num_quakes")))
        num_added = F.sum("num_added").alias("num_added")
        return merge_measures(self._table.read(), new_stats, self._table.key, num_added)


class CurrentEvents:
    """A table holding the latest version of each event, with all 22 columns.

    `action` records how a row was written: 'kept' from the initial load, 'inserted' or 'updated'.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, ["id"])

    def create(self, raw: DataFrame) -> None:
        """Create the table from the catalog's latest event versions if it does not exist."""
        latest = latest_versions(without_headers(raw))
        self._table.replace(
            latest.select(*RAW_COLUMNS, lit("kept").alias("action")), version=0
        )

    def merge(self, download: DataFrame) -> None:
        """Upsert new events and strictly newer revisions. Only those rows are written."""
        self._table.commit(newer_versions(self._table.read(), download))

    def read(self) -> DataFrame:
        """Return one row per event."""
        return self._table.read()
