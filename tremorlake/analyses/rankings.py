"""Totals, trends and rankings by region and year."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    format_string,
    get,
    grouping_id,
    lag,
    lit,
    posexplode,
    row_number,
    try_divide,
    when,
)

from tremorlake.functions.fields import derive_town, derive_town_distance
from tremorlake.operators.cleaning import counted_events
from tremorlake.operators.statistics import rollup_aggregates
from tremorlake.operators.versions import latest_versions

NEAR_TOWN_KM = 25


def rollup_stats(stats: DataFrame) -> DataFrame:
    """Aggregate the four measures over a region/year cube, labeling each grain in `level`."""
    levels = lit(["region_year", "region", "year", "total"])
    level = get(levels, grouping_id().cast("int")).alias("level")
    return stats.cube("region", "year").agg(level, *rollup_aggregates())


def compute_yearly_counts(
    stats: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Return a zero-filled array of yearly `counts` for each region with events in the range."""
    years = [f"{year:04d}" for year in range(first_year, last_year + 1)]
    counts = [
        F.sum(when(col("year") == year, col("num_quakes")).otherwise(0))
        for year in years
    ]
    stats_in_range = stats.filter(col("year").between(years[0], years[-1]))
    return stats_in_range.groupBy("region").agg(array(*counts).alias("counts"))


def compute_yearly_trend(
    stats: DataFrame, first_year: int = 2015, last_year: int = 2024
) -> DataFrame:
    """Compute each region's yearly count, change, three-year moving average and running total."""
    yearly_counts = compute_yearly_counts(stats, first_year, last_year).select(
        "region", posexplode("counts").alias("offset", "num_quakes")
    )
    region_window = Window.partitionBy("region").orderBy("offset")
    prev_count = lag("num_quakes").over(region_window)
    change = col("num_quakes") - prev_count
    three_year_sum = (
        col("num_quakes") + prev_count + lag("num_quakes", 2).over(region_window)
    )
    return yearly_counts.select(
        "region",
        format_string("%04d", col("offset") + first_year).alias("year"),
        "num_quakes",
        change.alias("change"),
        try_divide(change, prev_count).alias("change_ratio"),
        (three_year_sum / 3).alias("three_year_mean"),
        F.sum("num_quakes").over(region_window).alias("running_total"),
    )


def get_top_regions(stats: DataFrame, k: int = 10) -> DataFrame:
    """Return each year's top `k` regions by strong event count, with their share of its total."""
    strong_stats = stats.filter(col("num_strong_quakes") > 0)
    yearly_totals = strong_stats.groupBy("year").agg(
        F.sum("num_strong_quakes").alias("total")
    )
    # Filtering on the row number lets each task shuffle only its local top `k` per year.
    rank_window = Window.partitionBy("year").orderBy(
        desc("num_strong_quakes"), desc("num_quakes"), "region"
    )
    return (
        strong_stats.withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= k)
        .join(yearly_totals, "year")
        .select(
            "year",
            "position",
            "region",
            "num_strong_quakes",
            "num_quakes",
            (col("num_strong_quakes") / col("total")).alias("strong_share"),
        )
    )


def get_strongest_per_region_year(raw: DataFrame, k: int = 3) -> DataFrame:
    """Return the `k` strongest events per region and year, using each event's latest version."""
    events = counted_events(latest_versions(raw, through="place"), "id", "place")
    rank_window = Window.partitionBy("region", "year").orderBy(
        desc("mag"), "event_time", "id"
    )
    return (
        events.withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= k)
        .select("region", "year", "position", "id", "event_time", "mag", "place")
    )


def summarize_town_activity(raw: DataFrame) -> DataFrame:
    """Aggregate events by the town parsed from places like "12 km NNE of Town, Region"."""
    place = col("place")
    events = counted_events(
        raw, derive_town(place).alias("town"), derive_town_distance(place).alias("km")
    )
    return (
        events.filter(col("town") != "")
        .groupBy("region", "town")
        .agg(
            count("*").alias("num_quakes"),
            count_if(col("km") <= NEAR_TOWN_KM).alias("num_within_25km"),
            F.min("km").alias("nearest_km"),
            F.max("mag").alias("max_mag"),
        )
    )
