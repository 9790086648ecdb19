"""Merge the batch and speed views and serve lookups from them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from tremorlake.functions.display import to_fixed
from tremorlake.functions.fields import (
    derive_row_key,
    is_non_empty,
    region_of_key,
    row_key,
    year_of_key,
)
from tremorlake.operators.joins import collect_keys_if_small
from tremorlake.schemas import COUNTER_COLUMNS, SERVING_COLUMNS
from tremorlake.sources.scratch import materialize


def is_valid_request() -> Column:
    """Check that a request has a non-empty region and year. Nothing else is validated."""
    return is_non_empty(col("region")) & is_non_empty(col("year"))


def validate_requests(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split batch or streaming requests into valid rows, with `region_year`, and rejected rows.

    Neither field is trimmed or parsed, so the year "02019" matches nothing. A rejected row's
    `reason` is the name of its first missing field.
    """
    reason = (
        when(is_non_empty(col("region")), "year").otherwise("region").alias("reason")
    )
    return (
        requests.filter(is_valid_request()).select("*", row_key()),
        requests.filter(~is_valid_request()).select("*", reason),
    )


def point_lookup(view: DataFrame, region: str, year: str | int) -> DataFrame:
    """Return the row of a keyed view that exactly matches `region` and `year`, if any."""
    return view.filter(col("region_year") == derive_row_key(lit(region), lit(year)))


def merge_views(serving: DataFrame, speed: DataFrame) -> DataFrame:
    """Merge the views by key, summing counters and taking other columns from the batch view.

    This is a full outer join, written as a union and aggregate so that a key filter on the result
    is still pushed down to both scans.
    """
    combined = serving.select(*SERVING_COLUMNS).unionByName(
        speed.select("region_year", *COUNTER_COLUMNS), allowMissingColumns=True
    )

    def merge_column(name: str) -> Column:
        return coalesce(F.sum(name), lit(0)) if name in COUNTER_COLUMNS else F.max(name)

    return combined.groupBy("region_year").agg(
        *[merge_column(name).alias(name) for name in SERVING_COLUMNS[1:]]
    )


def _label_or_default(label: Column, fallback: Column) -> Column:
    return when(is_non_empty(label), label).otherwise(fallback)


def fill_labels_from_key(view: DataFrame) -> DataFrame:
    """Fill in a missing region or year from the row key."""
    key = col("region_year")
    return view.withColumns(
        {
            "region": _label_or_default(col("region"), region_of_key(key)),
            "year": _label_or_default(col("year"), year_of_key(key)),
        }
    )


def bulk_lookup(requests: DataFrame, merged_view: DataFrame) -> DataFrame:
    """Return one row per valid request. Unmatched requests get zero counts and null magnitudes.

    Stored labels take precedence over requested ones. For a small request set, the keys are pushed
    down to both stores and nothing is written. For a larger one, the matching rows are materialized
    so that Spark can broadcast them if they are small, or else split a hot key. A stream may request
    any key, so it is joined to a snapshot of the full view taken at call time.
    """
    if requests.isStreaming:
        return join_answers(requests, materialize(merged_view))
    if (keys := collect_keys_if_small(requests, "region_year")) is not None:
        return join_answers(requests, merged_view.filter(col("region_year").isin(keys)))
    requested_keys = requests.select("region_year").distinct()
    return join_answers(
        requests,
        materialize(merged_view.join(requested_keys, "region_year", "left_semi")),
    )


def join_answers(requests: DataFrame, merged_view: DataFrame) -> DataFrame:
    """Run the `bulk_lookup` join against a view already filtered to the requested keys."""
    stored = merged_view.withColumnsRenamed(
        {"region": "stored_region", "year": "stored_year"}
    )
    filled_columns = {
        "region": _label_or_default(col("stored_region"), col("region")),
        "year": _label_or_default(col("stored_year"), col("year")),
        **{name: coalesce(name, lit(0)) for name in COUNTER_COLUMNS},
    }
    results = requests.join(stored, "region_year", "left").withColumns(filled_columns)
    return results.drop("stored_region", "stored_year")


def format_report(results: DataFrame) -> DataFrame:
    """Format `avg_mag` to two decimals and `max_mag` to one, using "N/A" for missing values."""
    return results.withColumns(
        {"avg_mag": to_fixed(col("avg_mag"), 2), "max_mag": to_fixed(col("max_mag"), 1)}
    )
