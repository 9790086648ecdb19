"""Catalog reports: statistics by region and year, version history and data quality."""

from pyspark.sql import DataFrame, SparkSession

from tremorlake.analyses import magnitudes, quality, rankings
from tremorlake.operators.aliases import canonical_stats, resolve_aliases
from tremorlake.operators.cleaning import counted_events
from tremorlake.operators.statistics import catalog_stats
from tremorlake.operators.versions import (
    versions_published_before,
    latest_versions,
    revision_history,
)
from tremorlake.schemas import STATS_COLUMNS
from tremorlake.sources.dataset import read_catalog, read_table


def stats_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the four measures by region and year, by region, by year and overall."""
    rollup_df = rankings.rollup_stats(catalog_stats(read_catalog(spark, data_dir)))
    return rollup_df.select("level", *STATS_COLUMNS)


def region_year_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's gap-filled counts from 2015 to 2024 with year-over-year change."""
    return rankings.compute_yearly_trend(catalog_stats(read_catalog(spark, data_dir)))


def top_regions_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten regions with the most strong earthquakes in each year."""
    return rankings.get_top_regions(catalog_stats(read_catalog(spark, data_dir)))


def strongest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three events by magnitude for each region and year."""
    return rankings.get_strongest_per_region_year(read_catalog(spark, data_dir))


def town_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize seismic activity near each town named in the `place` column."""
    return rankings.summarize_town_activity(read_catalog(spark, data_dir))


def magnitude_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact min, max, median and upper percentiles of magnitude per region and year."""
    return magnitudes.percentiles(counted_events(read_catalog(spark, data_dir)))


def region_alias_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve region alias chains to canonical names and flag cycles."""
    return resolve_aliases(read_table(spark, data_dir, "region_aliases"))


def canonical_region_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the batch statistics with aliases grouped under their canonical region."""
    stats_df = catalog_stats(read_catalog(spark, data_dir))
    return canonical_stats(stats_df, read_table(spark, data_dir, "region_aliases"))


def batch_view_as_of(
    spark: SparkSession, data_dir: str, date: str = "2022-01-01"
) -> DataFrame:
    """Recompute the statistics from the event versions that were current as of `date`."""
    published_df = versions_published_before(read_catalog(spark, data_dir), date)
    return catalog_stats(latest_versions(published_df, through="place"))


def batch_view_overcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicates, superseded revisions and non-earthquakes inflate each count."""
    return quality.overcount(read_catalog(spark, data_dir))


def catalog_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each event's version history, with validity intervals and magnitude changes."""
    return revision_history(read_catalog(spark, data_dir))


def catalog_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each of the 22 raw columns for completeness and numeric content."""
    return quality.profile_columns(read_catalog(spark, data_dir))


def network_review_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report review coverage and update lag per network and year."""
    return quality.compute_review_lag(read_catalog(spark, data_dir))
