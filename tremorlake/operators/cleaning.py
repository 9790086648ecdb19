"""Cleaning of raw catalog rows into the events counted by the batch view.

Duplicates, revisions and all event types are counted, and there is no minimum magnitude. These
functions work on both batch and streaming DataFrames.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from tremorlake.functions.evaluation import evaluate_once
from tremorlake.functions.fields import (
    derive_magnitude,
    derive_region,
    derive_year,
    flag_strong,
    is_year,
    is_non_empty,
    row_key,
)
from tremorlake.functions.numbers import parse_integer, parse_number
from tremorlake.schemas import HEADER_TIME_COLUMN, RAW_TYPES

KEPT = "kept"
# Raw columns required to build the batch view.
EVENT_FIELDS = ("event_time", "mag", "place")


def drop_header_rows(raw: DataFrame) -> DataFrame:
    """Drop header rows embedded in the data and rows with a null `event_time`."""
    return raw.filter(col("event_time") != HEADER_TIME_COLUMN)


def cast_declared_types(raw: DataFrame) -> DataFrame:
    """Cast numeric columns to their declared types. Unparseable values become null."""
    parsers = {"double": parse_number, "int": parse_integer}
    numeric_cols = [name for name in raw.columns if RAW_TYPES.get(name) in parsers]
    return raw.withColumns(
        {name: parsers[RAW_TYPES[name]](col(name)) for name in numeric_cols}
    )


def project_events(raw: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Project raw rows to `event_time`, `year`, `mag`, `region` and any `extra_cols`."""
    derived = evaluate_once(
        derive_year(col("event_time")).alias("year"),
        derive_magnitude(col("mag")).alias("mag"),
        derive_region(col("place")).alias("region"),
    )
    return raw.select("event_time", derived, *extra_cols)


def filter_valid_events(events: DataFrame) -> DataFrame:
    """Keep the events with a magnitude and a four-digit year."""
    return events.filter(col("mag").isNotNull() & is_year(col("year")))


def drop_blank_regions(df: DataFrame) -> DataFrame:
    """Drop events or statistics whose region is null or empty."""
    return df.filter(is_non_empty(col("region")))


def clean_events(raw: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Return events with a valid year and magnitude, whether or not they have a region."""
    return filter_valid_events(project_events(drop_header_rows(raw), *extra_cols))


def counted_events(raw: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Return the events counted by the batch view: those with a year, a magnitude and a region."""
    return drop_blank_regions(clean_events(raw, *extra_cols))


def with_flag_and_key(events: DataFrame) -> DataFrame:
    """Add `is_strong` and `region_year` to clean events."""
    return events.select("*", flag_strong(col("mag")).alias("is_strong"), row_key())


def row_outcome() -> Column:
    """Return 'kept' for a valid raw row, or otherwise its first rejection reason."""
    event_time = col("event_time")
    return (
        when(event_time.isNull(), "no_time")
        .when(event_time == HEADER_TIME_COLUMN, "header")
        .when(~is_year(derive_year(event_time)), "bad_year")
        .when(derive_magnitude(col("mag")).isNull(), "bad_mag")
        .when(~is_non_empty(derive_region(col("place"))), "no_region")
        .otherwise(KEPT)
        .alias("outcome")
    )


def dropped_rows(raw: DataFrame) -> DataFrame:
    """Return rejected raw rows unchanged, with the rejection reason in `outcome`."""
    return raw.select("*", row_outcome()).filter(col("outcome") != KEPT)
