"""Data quality metrics for the raw catalog: completeness, overcounting and review lag."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, length, lit, when

from tremorlake.functions.evaluation import evaluate_once
from tremorlake.functions.fields import derive_year, is_non_empty
from tremorlake.functions.instants import DAY_MILLIS, parse_instant
from tremorlake.functions.numbers import parse_number
from tremorlake.operators.cleaning import counted_events
from tremorlake.operators.earthquakes import EARTHQUAKE
from tremorlake.operators.ordered import exact_percentiles
from tremorlake.operators.versions import latest_versions
from tremorlake.sources.scratch import materialize


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile each string column: null, empty and distinct counts, max length and numeric range.

    Values are pre-aggregated, so each distinct value is shuffled once per task and parsed once.
    """
    value = col("value")
    frequency = col("copies")
    number = col("number")
    value_counts = (
        df.unpivot([], df.columns, "column_name", "value")
        .groupBy("column_name", "value")
        .agg(count("*").alias("copies"))
    )
    # Add a zero-count row per column so that an empty table still gets a profile.
    placeholder_rows = df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(df.columns)).alias("column_name"), lit(0).alias("copies")
    )

    def count_rows_where(condition):
        return F.sum(when(condition, frequency).otherwise(0))

    return (
        value_counts.unionByName(placeholder_rows, allowMissingColumns=True)
        .withColumn("number", parse_number(value))
        .groupBy("column_name")
        .agg(
            count_rows_where(value.isNull()).alias("num_null"),
            count_rows_where(value == "").alias("num_empty"),
            count(value).alias("num_distinct"),
            F.max(length(value)).alias("max_length"),
            count_rows_where(number.isNotNull()).alias("num_numbers"),
            F.min(number).alias("min_number"),
            F.max(number).alias("max_number"),
        )
    )


def overcount(raw: DataFrame) -> DataFrame:
    """Compare batch view row counts with deduplicated earthquake counts per region and year."""
    group_keys = ["region", "year"]
    row_counts = (
        counted_events(raw).groupBy(*group_keys).agg(count("*").alias("num_rows"))
    )
    event_counts = (
        counted_events(latest_versions(raw, through="type"), "type")
        .groupBy(*group_keys)
        .agg(
            count("*").alias("num_events"),
            count_if(col("type") == EARTHQUAKE).alias("num_earthquakes"),
        )
    )
    return (
        row_counts.join(event_counts, group_keys, "left")
        .fillna(0, ["num_events", "num_earthquakes"])
        .withColumn("overcount", col("num_rows") - col("num_earthquakes"))
    )


def compute_review_lag(raw: DataFrame) -> DataFrame:
    """Compute reviewed event counts and days from origin to last update per network and year."""
    group_keys = ["net", "year"]
    millis, lag = col("millis"), col("lag")
    events = materialize(
        latest_versions(raw, through="status")
        .filter(is_non_empty(col("net")))
        .select("*", evaluate_once(parse_instant(col("event_time")).alias("millis")))
        .filter(millis.isNotNull())
        .select(
            "net",
            derive_year(col("event_time")).alias("year"),
            (col("status") == "reviewed").alias("is_reviewed"),
            ((parse_instant(col("updated")) - millis) / DAY_MILLIS).alias("lag"),
        )
    )
    counts = events.groupBy(*group_keys).agg(
        count("*").alias("num_events"), count_if("is_reviewed").alias("num_reviewed")
    )
    percentiles = {"median_lag_days": 0.5, "max_lag_days": 1.0}
    lag_stats = exact_percentiles(
        events.filter(lag >= 0), group_keys, "lag", **percentiles
    )
    return counts.join(lag_stats.drop("size"), group_keys, "left")
