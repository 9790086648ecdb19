"""Batch layer plans: CSV downloads, the raw table, the batch view and the serving table."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tremorlake.jobs.batch import (
    CurrentEvents,
    IncrementalView,
    batch_pipeline,
    quarantine_dropped_rows,
    refresh_batch_view,
    reload_year,
)
from tremorlake.operators import statistics
from tremorlake.operators.cells import import_cells
from tremorlake.operators.cleaning import (
    clean_events,
    drop_header_rows,
    with_flag_and_key,
)
from tremorlake.plans.drills import SimulatedFailure, stop
from tremorlake.sources.dataset import land_downloads, read_catalog, read_table
from tremorlake.sources.downloads import (
    extract_catalog,
    read_raw_csv,
    register_raw_table,
)
from tremorlake.sources.scratch import scratch_folder, unique_name
from tremorlake.sources.views import (
    unregister_batch_view,
    load_keyed_view,
    open_batch_view,
    publish_serving,
    save_batch_view,
)


def catalog_yearly_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract magnitude 3+ events from 2015 to 2024 as CSV files partitioned by year."""
    raw_df = read_catalog(spark, data_dir)
    return extract_catalog(raw_df, scratch_folder(spark, "extract"))


def raw_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the downloaded CSV files as an external table and read it."""
    return register_raw_table(
        spark, unique_name("raw"), land_downloads(spark, data_dir)
    )


def catalog_typed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the downloaded CSV files with the typed schema; malformed numbers become null."""
    return drop_header_rows(
        read_raw_csv(spark, land_downloads(spark, data_dir), typed=True)
    )


def clean_catalog_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean raw rows into events with year, magnitude, region, strong flag and row key."""
    return with_flag_and_key(clean_events(read_catalog(spark, data_dir)))


def catalog_drop_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every raw row as kept or dropped, and quarantine dropped rows for repair."""
    raw_df = read_catalog(spark, data_dir)
    return quarantine_dropped_rows(raw_df, scratch_folder(spark, "dropped"))


def batch_view_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully refresh the batch view: count, mean, maximum and strong count per region and year."""
    raw_table = unique_name("raw")
    read_catalog(spark, data_dir).createTempView(raw_table)
    view_path = scratch_folder(spark, "stats")
    return refresh_batch_view(spark, raw_table, unique_name("stats"), view_path)


def top_region_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 region-years by event count from the saved batch view."""
    return statistics.top_region_years(batch_view_refresh(spark, data_dir))


def serving_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a refreshed batch view into a serving table populated by earlier loads."""
    serving_path = scratch_folder(spark, "serving")
    load_keyed_view(
        import_cells(read_table(spark, data_dir, "stats_cells")), serving_path
    )
    return publish_serving(batch_view_refresh(spark, data_dir), serving_path)


def catalog_files_to_serving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch layer end to end, from CSV downloads to the batch view and serving table."""
    work_dir = scratch_folder(spark, "batch")
    downloads_path = land_downloads(spark, data_dir)
    serving_path = f"{work_dir}/serving"
    view_path = f"{work_dir}/stats"
    return batch_pipeline(
        spark, downloads_path, unique_name("stats"), serving_path, view_path
    )


def batch_view_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new downloads into the saved batch view without rescanning the existing catalog."""
    view = IncrementalView(spark, scratch_folder(spark, "stats"))
    view.create(read_catalog(spark, data_dir))
    view.add_downloads(land_downloads(spark, data_dir))
    return view.read()


def batch_view_year_reload(
    spark: SparkSession, data_dir: str, year: str = "2024"
) -> DataFrame:
    """Overwrite one year of the batch view from a new download, leaving other years unchanged."""
    table_name = unique_name("stats")
    stats_df = statistics.catalog_stats(read_catalog(spark, data_dir))
    save_batch_view(stats_df, table_name, scratch_folder(spark, "stats"))
    return reload_year(spark, land_downloads(spark, data_dir), table_name, year)


def batch_view_reopen(
    spark: SparkSession, data_dir: str, year: str = "2024"
) -> DataFrame:
    """Reopen the batch view from storage after a failed overwrite and again after the retry.

    Recovery drill: one year of the view is reloaded, then the first overwrite fails after writing
    its rows but before publishing them. The view is unregistered from the Spark catalog before
    each reopen.
    """
    table_name = unique_name("stats")
    work_dir = scratch_folder(spark, "stats")
    view_path = f"{work_dir}/view"
    downloads_path = land_downloads(spark, data_dir)

    def reopen_and_snapshot(stage: str) -> DataFrame:
        unregister_batch_view(spark, table_name)
        view_df = open_batch_view(spark.newSession(), table_name, view_path)
        view_df.write.parquet(f"{work_dir}/{stage}")
        return spark.read.parquet(f"{work_dir}/{stage}").select(
            lit(stage).alias("stage"), "*"
        )

    save_batch_view(
        statistics.catalog_stats(read_catalog(spark, data_dir)), table_name, view_path
    )
    reload_year(spark, downloads_path, table_name, year)
    replacement_df = statistics.catalog_stats(read_raw_csv(spark, downloads_path))
    with suppress(SimulatedFailure):
        save_batch_view(replacement_df, table_name, view_path, audit=stop)
    interrupted_df = reopen_and_snapshot("interrupted")
    save_batch_view(replacement_df, table_name, view_path)
    return interrupted_df.unionByName(reopen_and_snapshot("replaced"))


def catalog_revision_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a later download into the current events table, keeping the latest revisions."""
    events_table = CurrentEvents(spark, scratch_folder(spark, "events"))
    events_table.create(read_catalog(spark, data_dir))
    events_table.merge(read_raw_csv(spark, land_downloads(spark, data_dir)))
    return events_table.read().select(
        "id", "updated", "event_time", "mag", "magtype", "place", "status", "action"
    )
