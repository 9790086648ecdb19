"""Serving layer plans: the batch and speed stores, the merged view and lookups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tremorlake.jobs.batch import refresh_batch_view
from tremorlake.jobs.serving import answer_requests, publish_forms, serve_reports
from tremorlake.operators import lookups
from tremorlake.operators.cells import export_cells, import_cells, import_speed_cells
from tremorlake.operators.statistics import catalog_stats, with_row_key
from tremorlake.schemas import MEASURE_COLUMNS, STATS_COLUMNS
from tremorlake.sources.dataset import read_catalog, read_table, table_path
from tremorlake.sources.scratch import scratch_folder, unique_name
from tremorlake.sources.topic import Topic
from tremorlake.sources.views import load_keyed_view, load_merged_view, publish_serving
from tremorlake.streaming.sinks import AVAILABLE_NOW_TRIGGER, await_all
from tremorlake.streaming.speed import start_speed_pipeline


def export_serving_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the batch view as binary wide-column cells that are byte-identical across runs."""
    stats_df = catalog_stats(read_catalog(spark, data_dir), exact_avg=True)
    return export_cells(with_row_key(stats_df))


def import_stats_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode a cell dump of the batch store into typed serving rows."""
    return import_cells(read_table(spark, data_dir, "stats_cells"))


def import_speed_store_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode a speed store cell dump into counters, parsing region and year from the row key."""
    return import_speed_cells(read_table(spark, data_dir, "speed_cells"))


def point_lookup(
    spark: SparkSession, data_dir: str, region: str = "Velmora", year: str = "2019"
) -> DataFrame:
    """Load the batch and speed views into keyed tables and look up one region-year in each."""

    def load_and_query(view_name: str, df: DataFrame) -> DataFrame:
        view_df = load_keyed_view(df, scratch_folder(spark, view_name))
        return lookups.point_lookup(view_df, region, year).withColumn(
            "view_name", lit(view_name)
        )

    batch_df = load_and_query("batch", import_stats_cells(spark, data_dir))
    speed_df = load_and_query("speed", import_speed_store_cells(spark, data_dir))
    combined_df = batch_df.unionByName(speed_df, allowMissingColumns=True)
    return combined_df.select("view_name", "region_year", *MEASURE_COLUMNS)


def build_merged_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the batch and speed stores into one current row per key."""
    store_paths = [
        table_path(data_dir, name) for name in ("stats_cells", "speed_cells")
    ]
    return lookups.fill_labels_from_key(load_merged_view(spark, *store_paths))


def _build_reports(spark: SparkSession, data_dir: str, speed_path: str) -> DataFrame:
    requests_df = read_table(spark, data_dir, "lookup_requests")
    serving_path = table_path(data_dir, "stats_cells")
    rejects_path = scratch_folder(spark, "rejects")
    reports_df = serve_reports(
        spark, requests_df, serving_path, speed_path, rejects_path
    )
    return reports_df.select("request_id", *STATS_COLUMNS)


def build_lookup_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve all lookups from both stores, formatted for the result page."""
    return _build_reports(spark, data_dir, table_path(data_dir, "speed_cells"))


def lookup_without_speed_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fall back to serving lookups from the batch store when the speed store is unavailable."""
    return _build_reports(spark, data_dir, scratch_folder(spark, "no_speed_store"))


def lookup_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lookups that fail validation, with a reason naming the missing field."""
    _, rejects_df = lookups.validate_requests(
        read_table(spark, data_dir, "lookup_requests")
    )
    return rejects_df.select("request_id", "region", "year", "reason")


def all_layers_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all layers end to end, from the raw catalog and forms to one merged result per lookup."""
    work_dir = scratch_folder(spark, "layers")
    serving_path = f"{work_dir}/serving"
    speed_path = f"{work_dir}/speed"
    topic = Topic.folder(f"{work_dir}/topic")

    publish_forms(
        read_table(spark, data_dir, "quake_submissions"),
        topic,
        f"{work_dir}/form_rejects",
    )
    queries = start_speed_pipeline(
        spark, topic, speed_path, f"{work_dir}/quarantine", AVAILABLE_NOW_TRIGGER
    )
    try:
        raw_table = unique_name("raw")
        read_catalog(spark, data_dir).createTempView(raw_table)
        stats_df = refresh_batch_view(
            spark, raw_table, unique_name("stats"), f"{work_dir}/stats"
        )
        publish_serving(stats_df, serving_path)
    finally:
        await_all(queries)

    requests_df = read_table(spark, data_dir, "lookup_requests")
    results_df = answer_requests(
        spark, requests_df, serving_path, speed_path, f"{work_dir}/lookup_rejects"
    )
    return results_df.select("request_id", "region_year", *MEASURE_COLUMNS)
