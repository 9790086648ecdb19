"""Selection of input events for the seismological analyses.

Unlike the batch view, these analyses deduplicate events to their latest version and exclude blasts
and sentinel magnitudes such as -9.99.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_and, bool_or, col, when, xxhash64

from tremorlake.functions.fields import derive_region, derive_year, is_non_empty
from tremorlake.functions.instants import parse_instant
from tremorlake.functions.numbers import parse_decimal, parse_number
from tremorlake.operators.joins import collect_keys_if_small
from tremorlake.operators.versions import latest_versions

EARTHQUAKE = "earthquake"
MIN_MAGNITUDE, MAX_MAGNITUDE = -2, 10

# Versions of an event are ordered by the main columns, then the detail columns, then `type`.
_MAIN_COLUMNS = ["updated", "event_time", "latitude", "longitude", "depth", "mag"]
_DETAIL_COLUMNS = ["magtype", "nst", "gap", "dmin", "rms", "net", "place"]


def nullify_detail_columns(raw: DataFrame) -> DataFrame:
    """Set detail columns to null to reduce shuffle size in analyses of origins and magnitudes.

    These columns are needed only as tie-breakers between versions that match on the main columns
    but disagree on whether the event is an earthquake. Such rows are identified first and left
    intact, as are rows whose hash collides with theirs. If there are too many conflicts to collect,
    the input is returned unchanged.
    """
    main_hash = xxhash64("id", *_MAIN_COLUMNS)
    is_quake = col("type").eqNullSafe(EARTHQUAKE)
    conflicts = (
        raw.filter(is_non_empty(col("id")))
        .groupBy(main_hash.alias("main"))
        .agg((bool_or(is_quake) & ~bool_and(is_quake)).alias("is_disputed"))
        .filter(col("is_disputed"))
    )
    if (conflict_hashes := collect_keys_if_small(conflicts, "main")) is None:
        return raw
    return raw.withColumns(
        {
            name: when(main_hash.isin(conflict_hashes), col(name))
            for name in _DETAIL_COLUMNS
        }
    )


def current_events(raw: DataFrame) -> DataFrame:
    """Return the latest version of each event as a typed row.

    Unparseable values become null, and `millis` is the origin time.
    """
    return typed_events(latest_versions(raw, through="type"))


def typed_events(versions: DataFrame, *extra_cols: str) -> DataFrame:
    """Parse already deduplicated rows into the `current_events` schema, plus any `extra_cols`."""
    numeric_cols = ["latitude", "longitude", "depth", "mag", "nst", "gap"]
    return versions.select(
        "id",
        "event_time",
        derive_year(col("event_time")).alias("year"),
        parse_instant(col("event_time")).alias("millis"),
        *[parse_number(col(name)).alias(name) for name in numeric_cols],
        when(parse_number(col("mag")).isNotNull(), parse_decimal(col("mag"))).alias(
            "exact_mag"
        ),
        "magtype",
        "net",
        "place",
        derive_region(col("place")).alias("region"),
        "type",
        *extra_cols,
    )


def has_epicenter() -> Column:
    """Return whether an event's latitude and longitude are within valid ranges."""
    return col("latitude").between(-90, 90) & col("longitude").between(-180, 180)


def is_earthquake() -> Column:
    """Return whether an event is of type earthquake and has a plausible magnitude."""
    return (col("type") == EARTHQUAKE) & col("mag").between(
        MIN_MAGNITUDE, MAX_MAGNITUDE
    )


def is_located() -> Column:
    """Return whether an event has an epicenter and a valid origin time."""
    return col("millis").isNotNull() & has_epicenter()


def earthquakes(raw: DataFrame) -> DataFrame:
    """Return current events of type earthquake with a plausible magnitude."""
    return current_events(raw).filter(is_earthquake())


def regional_earthquakes(raw: DataFrame) -> DataFrame:
    """Return earthquakes with a region."""
    return earthquakes(raw).filter(is_non_empty(col("region")))


def timed_earthquakes(raw: DataFrame) -> DataFrame:
    """Return earthquakes with a region and a valid origin time."""
    return regional_earthquakes(raw).filter(col("millis").isNotNull())


def located_earthquakes(raw: DataFrame) -> DataFrame:
    """Return earthquakes with an epicenter and a valid origin time."""
    return earthquakes(raw).filter(is_located())
