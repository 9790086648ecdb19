"""Year, magnitude, region and row key expressions shared by all layers."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    left,
    length,
    lit,
    ltrim,
    regexp_extract,
    substring,
    substring_index,
    trim,
    when,
)

from tremorlake.functions.numbers import parse_number

STRONG_MAGNITUDE = 5.0

_WHITE_SPACE = " \t\n\x0b\x0c\r"
_NEAR_TOWN_PATTERN = r"^(\d++) ?km [NESW]{1,3} of ([^,]*+),"


def is_non_empty(text: Column) -> Column:
    """Return true for a non-empty string, and false (never null) otherwise."""
    return text.isNotNull() & (text != "")


def derive_year(event_time: Column) -> Column:
    """Extract the first four characters as the year, without validating the timestamp."""
    return substring(event_time, 1, 4)


def is_year(text: Column) -> Column:
    """Check whether `text` is exactly four ASCII digits."""
    return text.rlike(r"^\d{4}\z")


def derive_magnitude(mag: Column) -> Column:
    """Parse the magnitude as a double, returning null if it is not a finite number."""
    return parse_number(mag)


def derive_region(place: Column) -> Column:
    """Extract the trimmed text after the last comma in `place`, or all of it if there is no comma.

    Case and Unicode form are preserved, and "CA" and "California" are different regions.
    """
    after_comma = ltrim(substring_index(place, ",", -1), lit(_WHITE_SPACE))
    return trim(when(place.contains(","), after_comma).otherwise(place))


def derive_town(place: Column) -> Column:
    """Extract the town from a place like "12 km NNE of Town, Region", or "" for other formats."""
    return trim(regexp_extract(place, _NEAR_TOWN_PATTERN, 2))


def derive_town_distance(place: Column) -> Column:
    """Extract the distance in km from a place like "12 km NNE of Town, Region"."""
    return regexp_extract(place, _NEAR_TOWN_PATTERN, 1).try_cast("double")


def flag_strong(mag: Column, threshold: float = STRONG_MAGNITUDE) -> Column:
    """Check whether the magnitude is at least `threshold`."""
    return mag >= threshold


def derive_row_key(region: Column, year: Column) -> Column:
    """Build the `<region>_<year>` join key shared by all layers, or null if either part is null."""
    return concat(region, lit("_"), year.cast("string"))


def region_of_key(key: Column) -> Column:
    """Extract the region before the key's last underscore, or null if there is no underscore."""
    year = substring_index(key, "_", -1)
    return when(key.contains("_"), left(key, length(key) - length(year) - 1))


def year_of_key(key: Column) -> Column:
    """Extract the year after the key's last underscore, or null if there is no underscore."""
    return when(key.contains("_"), substring_index(key, "_", -1))


def row_key() -> Column:
    """Build the `region_year` column from the `region` and `year` columns."""
    return derive_row_key(col("region"), col("year")).alias("region_year")
