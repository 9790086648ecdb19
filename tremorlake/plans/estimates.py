"""Approximate queries using bounded-size sketches, and sampling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tremorlake.analyses.magnitudes import approximate_quantiles
from tremorlake.analyses.traffic import count_requests_by_key
from tremorlake.operators import sketches
from tremorlake.operators.cleaning import counted_events
from tremorlake.operators.lookups import validate_requests
from tremorlake.operators.sampling import stratified_sample
from tremorlake.sources.dataset import read_catalog, read_table, stream_table
from tremorlake.sources.scratch import scratch_folder
from tremorlake.streaming.sinks import AVAILABLE_NOW_TRIGGER, await_all
from tremorlake.streaming.speed import read_counter_sketch, write_counter_sketch


def _save_and_reload(sketch_df: DataFrame, label: str) -> DataFrame:
    path = scratch_folder(sketch_df.sparkSession, label)
    sketch_df.write.orc(path)
    return sketch_df.sparkSession.read.schema(sketch_df.schema).orc(path)


def approx_magnitude_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each region's median and upper magnitude percentiles with bounded rank error."""
    return approximate_quantiles(counted_events(read_catalog(spark, data_dir)))


def approx_distinct_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct events per region and year, and across all years, from saved sketches."""
    sketches_df = sketches.event_summaries(
        counted_events(read_catalog(spark, data_dir), "id")
    )
    return sketches.estimate_distinct_events(
        _save_and_reload(sketches_df, "event_summaries")
    )


def approx_hot_lookup_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys (over 0.2% of lookups) in bounded memory to identify cache candidates."""
    valid_df, _ = validate_requests(read_table(spark, data_dir, "lookup_requests"))
    hot_keys_df = sketches.frequent_keys(valid_df, "region_year")
    return hot_keys_df.withColumnsRenamed(
        {"estimate": "est_requests", "total": "total_requests"}
    )


def approx_stored_key_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a Bloom filter of the stored keys and probe it for lookups that may have a match."""
    cells_df = read_table(spark, data_dir, "stats_cells").unionByName(
        read_table(spark, data_dir, "speed_cells")
    )
    bloom_df = _save_and_reload(
        sketches.build_bloom_filter(cells_df, "row_key"), "key_filter"
    )
    keys_df = count_requests_by_key(read_table(spark, data_dir, "lookup_requests"))
    return sketches.probe_bloom_filter(keys_df, "region_year", bloom_df)


def approx_stream_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the message stream into a fixed-size sketch and estimate requested keys' counts."""
    path = scratch_folder(spark, "counter_sketch")
    messages_df = stream_table(spark, data_dir, "quake_messages")
    await_all([write_counter_sketch(messages_df, path, trigger=AVAILABLE_NOW_TRIGGER)])
    keys_df = count_requests_by_key(read_table(spark, data_dir, "lookup_requests"))
    counts_df = sketches.estimate_counts(
        keys_df, "region_year", read_counter_sketch(spark, path)
    )
    return counts_df.select("region_year", col("estimate").alias("est_quakes"))


def catalog_stratified_sample(
    spark: SparkSession, data_dir: str, size: int = 20
) -> DataFrame:
    """Draw a deterministic, weighted sample stratified by region and year."""
    events_df = counted_events(read_catalog(spark, data_dir), "id")
    population_df = events_df.select("region", "year", "id", "event_time", "mag")
    return stratified_sample(population_df, ["region", "year"], size)
