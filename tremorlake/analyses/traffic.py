"""Visitor lookups and submissions, compared with the batch and speed tables and the catalog."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    struct,
    translate,
    trim,
    when,
)

from tremorlake.functions.fields import is_non_empty, row_key
from tremorlake.functions.instants import utc_day
from tremorlake.functions.numbers import EXACT_DECIMAL_TYPE, parse_decimal
from tremorlake.operators.cleaning import counted_events
from tremorlake.operators.forms import validate_submissions
from tremorlake.operators.joins import lookup_join
from tremorlake.operators.lookups import is_valid_request, validate_requests
from tremorlake.operators.messages import deduplicate_records
from tremorlake.operators.ordered import (
    last_before,
    sum_before,
    sum_over_spans,
    with_window_columns,
)
from tremorlake.operators.spelling import fuzzy_match_names
from tremorlake.operators.statistics import count_aggregates
from tremorlake.schemas import COUNTER_COLUMNS
from tremorlake.sources.scratch import materialize

# Magnitudes that differ by at most this much may be the same earthquake.
MAGNITUDE_TOLERANCE = "0.1"


def count_requests_by_key(requests: DataFrame) -> DataFrame:
    """Count valid requests per row key as `num_requests`."""
    valid_requests, _ = validate_requests(requests)
    return valid_requests.groupBy("region_year").agg(count("*").alias("num_requests"))


def count_daily_outcomes(
    requests: DataFrame, stats_cells: DataFrame, speed_cells: DataFrame
) -> DataFrame:
    """Count lookups per UTC day and outcome: rejected, miss, or served by batch, speed or both."""
    in_batch = bool_or("is_batch")
    in_speed = bool_or(~col("is_batch"))
    source_layer = (
        when(~in_speed, "batch_only").when(~in_batch, "speed_only").otherwise("both")
    )
    stored_keys = (
        stats_cells.select("row_key", lit(True).alias("is_batch"))
        .unionByName(speed_cells.select("row_key", lit(False).alias("is_batch")))
        .groupBy(col("row_key").alias("region_year"))
        .agg(source_layer.alias("held_by"))
    )
    request_counts = requests.groupBy(
        utc_day(col("requested_at")).alias("day"),
        when(is_valid_request(), row_key()).alias("region_year"),
        "visitor_id",
    ).count()
    outcome = when(col("region_year").isNull(), "rejected").otherwise(
        coalesce("held_by", lit("miss"))
    )
    return (
        lookup_join(request_counts, stored_keys, "region_year", "left")
        .groupBy("day", outcome.alias("outcome"))
        .agg(
            F.sum("count").alias("num_requests"),
            count_distinct("region_year").alias("num_keys"),
            count_distinct("visitor_id").alias("num_visitors"),
        )
    )


def _normalize_name(col_name: str) -> Column:
    return translate(
        trim(col_name), string.ascii_uppercase, string.ascii_lowercase
    ).alias("text")


def suggest_region_corrections(requests: DataFrame, events: DataFrame) -> DataFrame:
    """Suggest a known region within edit distance 2, if any, for each unknown requested region.

    Surrounding spaces and ASCII case are ignored. Candidates are ranked by lowest edit distance,
    then by highest event count.
    """
    known_regions = materialize(
        events.groupBy(col("region").alias("name"))
        .agg(count("*").alias("weight"))
        .select("*", _normalize_name("name"))
    )
    unmatched_regions = materialize(
        requests.filter(is_non_empty(col("region")))
        .groupBy(col("region").alias("name"))
        .agg(count("*").alias("num_requests"))
        .join(known_regions, "name", "left_anti")
        .select("*", _normalize_name("name"))
    )
    best_matches = (
        fuzzy_match_names(unmatched_regions.select("text").distinct(), known_regions)
        .groupBy("text")
        .agg(F.min(struct("distance", -col("weight"), "name")).alias("best"))
    )
    return unmatched_regions.join(best_matches, "text", "left").select(
        col("name").alias("requested_region"),
        "num_requests",
        col("best.name").alias("suggestion"),
        "best.distance",
    )


def counts_at_request_time(requests: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the speed layer counters for each valid request's key as of the request time.

    Requests and messages are unioned into one timeline per key to avoid a range join.
    """
    increments = (
        deduplicate_records(messages)
        .groupBy("region_year", "sent_at")
        .agg(*count_aggregates("magnitude"))
        .toDF("region_year", "sent_at", "added", "added_strong")
        .withColumn("at", col("sent_at"))
    )
    valid_requests, _ = validate_requests(requests)
    lookups = valid_requests.select(
        "request_id", "region_year", col("requested_at").alias("at")
    )
    # Messages have a null request id, so they sort before requests with the same timestamp.
    timeline = with_window_columns(
        lookups.unionByName(increments, allowMissingColumns=True),
        ["region_year"],
        ["at", "request_id"],
        num_quakes=sum_before("added"),
        num_strong_quakes=sum_before("added_strong"),
        last_sent_at=last_before("sent_at"),
    )
    request_rows = timeline.filter(col("request_id").isNotNull())
    return request_rows.select(
        "request_id", "region_year", *COUNTER_COLUMNS, "last_sent_at"
    )


def _to_shifted_decimal(text_col: str, double_col: str, offset: str = "0") -> Column:
    """Build a sort key from an exact decimal plus `offset`, using the double on overflow."""
    decimal_value = parse_decimal(col(text_col))
    return struct(
        when(decimal_value.isNull(), col(double_col)).otherwise(0.0).alias("huge"),
        (
            coalesce(decimal_value, lit(0).cast(EXACT_DECIMAL_TYPE))
            + lit(offset).cast(EXACT_DECIMAL_TYPE)
        ).alias("exact"),
    )


def count_catalog_matches(forms: DataFrame, raw: DataFrame) -> DataFrame:
    """Count catalog rows for each accepted form's key, in total and within magnitude tolerance."""
    catalog = materialize(
        counted_events(raw, col("mag").alias("text"))
        .groupBy(row_key(), "text", "mag")
        .agg(count("*").alias("num_similar"))
    )
    magnitude_ranges = catalog.select(
        "region_year",
        _to_shifted_decimal("text", "mag", f"-{MAGNITUDE_TOLERANCE}").alias("start"),
        _to_shifted_decimal("text", "mag", MAGNITUDE_TOLERANCE).alias("end"),
        "num_similar",
    )
    totals = catalog.groupBy("region_year").agg(
        F.sum("num_similar").alias("num_catalog"), F.max("mag").alias("max_mag")
    )
    accepted_forms, _ = validate_submissions(forms)
    submissions = accepted_forms.select(
        "submission_id",
        row_key(),
        "magnitude",
        _to_shifted_decimal("magnitude_text", "magnitude").alias("at"),
    )
    matched = sum_over_spans(
        submissions, magnitude_ranges, ["region_year"], "submission_id", ["num_similar"]
    )
    return lookup_join(matched, totals, "region_year", "left").select(
        "submission_id",
        "region_year",
        "magnitude",
        coalesce("num_catalog", lit(0)).alias("num_catalog"),
        "num_similar",
        (col("magnitude") > col("max_mag")).alias("exceeds_catalog"),
    )
