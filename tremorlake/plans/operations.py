"""Store and topic audits, and reports on visitor lookups and submissions."""

from pyspark.sql import DataFrame, SparkSession

from tremorlake.analyses import audits, traffic, visits
from tremorlake.operators.cells import import_cells
from tremorlake.operators.cleaning import counted_events
from tremorlake.operators.statistics import catalog_stats, with_row_key
from tremorlake.sources.dataset import read_catalog, read_table


def serving_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the serving store with recomputed stats to find missing, stale and outdated keys."""
    stored_df = import_cells(read_table(spark, data_dir, "stats_cells"))
    return audits.detect_serving_drift(
        stored_df, with_row_key(catalog_stats(read_catalog(spark, data_dir)))
    )


def speed_counter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stored speed counters against a replay to find duplicate or lost increments."""
    stored_df = import_cells(read_table(spark, data_dir, "speed_cells"))
    return audits.find_counter_mismatches(
        stored_df, read_table(spark, data_dir, "quake_messages")
    )


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lost and redelivered records in the captured topic."""
    return audits.find_offset_runs(read_table(spark, data_dir, "quake_messages"))


def merged_view_full_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the batch store with the messages so that mean and maximum cover both layers."""
    stored_df = import_cells(read_table(spark, data_dir, "stats_cells"))
    return audits.merge_full_measures(
        stored_df, read_table(spark, data_dir, "quake_messages")
    )


def lookup_outcomes_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily lookups by outcome: rejected, missed or served by either store."""
    tables = ("lookup_requests", "stats_cells", "speed_cells")
    return traffic.count_daily_outcomes(
        *[read_table(spark, data_dir, name) for name in tables]
    )


def lookup_miss_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest matching catalog region for misspelled lookups."""
    requests_df = read_table(spark, data_dir, "lookup_requests")
    return traffic.suggest_region_corrections(
        requests_df, counted_events(read_catalog(spark, data_dir))
    )


def reconstruct_counts_at_request_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the expected speed counters as of each lookup's request time."""
    requests_df = read_table(spark, data_dir, "lookup_requests")
    return traffic.counts_at_request_time(
        requests_df, read_table(spark, data_dir, "quake_messages")
    )


def match_submissions_to_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match submitted earthquakes against the catalog to detect possible double counting."""
    forms_df = read_table(spark, data_dir, "quake_submissions")
    return traffic.count_catalog_matches(forms_df, read_catalog(spark, data_dir))


def visitor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize forms and lookups, and count lookups for keys the visitor just submitted."""
    forms_df = read_table(spark, data_dir, "quake_submissions")
    return visits.build_visitor_sessions(
        forms_df, read_table(spark, data_dir, "lookup_requests")
    )
