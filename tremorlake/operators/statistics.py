"""Aggregate four measures: event count, mean magnitude, maximum magnitude and strong event count."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    desc,
    map_from_entries,
    struct,
)

from tremorlake.functions.exact import sum_to_nearest_double, split_by_exponent
from tremorlake.functions.fields import STRONG_MAGNITUDE, flag_strong, row_key
from tremorlake.operators.cleaning import counted_events
from tremorlake.schemas import COUNTER_COLUMNS, STATS_COLUMNS


def count_aggregates(
    mag_col: str = "mag", threshold: float = STRONG_MAGNITUDE
) -> list[Column]:
    """Return the aggregate expressions for `num_quakes` and `num_strong_quakes`."""
    return [
        count("*").alias("num_quakes"),
        count_if(flag_strong(col(mag_col), threshold)).alias("num_strong_quakes"),
    ]


def measure_aggregates(
    mag_col: str = "mag", threshold: float = STRONG_MAGNITUDE
) -> list[Column]:
    """Return the aggregate expressions that compute the four measures from events."""
    total_count, strong_count = count_aggregates(mag_col, threshold)
    return [
        total_count,
        avg(mag_col).alias("avg_mag"),
        F.max(mag_col).alias("max_mag"),
        strong_count,
    ]


def rollup_aggregates() -> list[Column]:
    """Return expressions that roll up pre-aggregated measures, weighting the mean by event count."""
    return [
        F.sum("num_quakes").alias("num_quakes"),
        (F.sum(col("avg_mag") * col("num_quakes")) / F.sum("num_quakes")).alias(
            "avg_mag"
        ),
        F.max("max_mag").alias("max_mag"),
        F.sum("num_strong_quakes").alias("num_strong_quakes"),
    ]


def merge_measures(
    existing: DataFrame, incoming: DataFrame, keys: list[str], *extra_aggs: Column
) -> DataFrame:
    """Merge `incoming` and `existing` measures for the incoming keys, adding any `extra_aggs`.

    `incoming` is read twice. If it is a small materialized table, `existing` is not shuffled.
    """
    matched = existing.join(incoming, keys, "left_semi")
    return (
        incoming.unionByName(matched)
        .groupBy(*keys)
        .agg(*rollup_aggregates(), *extra_aggs)
    )


def region_year_stats(
    events: DataFrame, threshold: float = STRONG_MAGNITUDE, exact_avg: bool = False
) -> DataFrame:
    """Compute the four measures per region and year. Only partial aggregates are shuffled.

    The low-order bits of a floating-point mean depend on row order. With `exact_avg`, magnitudes
    are rounded to six decimals and summed exactly, first per exponent and then across exponents.
    """
    if not exact_avg:
        return events.groupBy("region", "year").agg(
            *measure_aggregates("mag", threshold)
        )
    exponent, term = split_by_exponent(col("mag"))
    return (
        events.groupBy("region", "year", exponent.alias("exponent"))
        .agg(
            *count_aggregates("mag", threshold),
            F.max("mag").alias("max_mag"),
            F.sum(term).alias("sum"),
        )
        .groupBy("region", "year")
        .agg(
            *[F.sum(name).alias(name) for name in COUNTER_COLUMNS],
            F.max("max_mag").alias("max_mag"),
            map_from_entries(collect_list(struct("exponent", "sum"))).alias("sums"),
        )
        .withColumn("avg_mag", sum_to_nearest_double(col("sums")) / col("num_quakes"))
        .select(*STATS_COLUMNS)
    )


def catalog_stats(raw: DataFrame, exact_avg: bool = False) -> DataFrame:
    """Build the batch view from a raw catalog."""
    return region_year_stats(counted_events(raw), exact_avg=exact_avg)


def with_row_key(stats: DataFrame) -> DataFrame:
    """Convert the batch view to serving rows by prepending the `region_year` key."""
    return stats.select(row_key(), *STATS_COLUMNS)


def top_region_years(stats: DataFrame, k: int = 20) -> DataFrame:
    """Return the top `k` region-years by event count, breaking ties by ascending region, then year."""
    return stats.orderBy(desc("num_quakes"), "region", "year").limit(k)
