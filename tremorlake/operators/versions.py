"""Event deduplication, change detection and revision history.

The raw catalog has one row per downloaded version of an event. The latest version is the row with
the greatest `updated`. Ties are broken by the remaining columns, descending with nulls last.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from tremorlake.functions.fields import is_non_empty
from tremorlake.functions.numbers import parse_number
from tremorlake.operators.ordered import (
    next_value,
    last_before,
    sum_before,
    with_window_columns,
)
from tremorlake.schemas import HEADER_TIME_COLUMN, RAW_COLUMNS


def _columns_through(last_column: str) -> list[str]:
    return RAW_COLUMNS[: RAW_COLUMNS.index(last_column) + 1]


def _latest_row(columns: list[str]) -> Column:
    tiebreakers = [name for name in columns if name not in ("id", "updated")]
    return F.max(struct("updated", *tiebreakers)).alias("row")


def without_headers(raw: DataFrame) -> DataFrame:
    """Drop header rows, keeping rows with a null `event_time`."""
    return raw.filter(~col("event_time").eqNullSafe(HEADER_TIME_COLUMN))


def latest_versions(raw: DataFrame, through: str = RAW_COLUMNS[-1]) -> DataFrame:
    """Return the latest row for each non-empty ID in a batch or streaming DataFrame.

    Only columns up to and including `through` are read and returned. Later columns could only break
    ties between rows that match on all of these. Each task shuffles just one row per ID.
    """
    grouped_by_id = raw.filter(is_non_empty(col("id"))).groupBy("id")
    return grouped_by_id.agg(_latest_row(_columns_through(through))).select(
        "id", "row.*"
    )


def versions_published_before(raw: DataFrame, cutoff_date: str) -> DataFrame:
    """Return the versions published before `cutoff_date`, an ISO 8601 string."""
    return raw.filter(is_non_empty(col("updated")) & (col("updated") < cutoff_date))


def newer_versions(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the latest `incoming` rows to upsert into the `existing` table of current events.

    `action` is 'inserted' for a new ID and 'updated' for a strictly later revision. Only
    `id` and `updated` are read from `existing`.
    """
    existing_versions = existing.select("id", struct("updated").alias("known"))
    action = (
        when(col("known").isNull(), "inserted")
        .when(struct("updated") > col("known"), "updated")
        .alias("action")
    )
    return (
        latest_versions(without_headers(incoming))
        .join(existing_versions, "id", "left")
        .select(*RAW_COLUMNS, action)
        .filter(col("action").isNotNull())
    )


def revision_history(raw: DataFrame) -> DataFrame:
    """Return one row per event version (SCD Type 2), with validity range and previous magnitude."""
    versions = (
        without_headers(raw)
        .filter(is_non_empty(col("id")) & is_non_empty(col("updated")))
        .groupBy("id", col("updated").alias("valid_from"))
        .agg(_latest_row(_columns_through("status")))
        .select(
            "id",
            "valid_from",
            # Wrap in a struct so that `last_before` does not skip versions with a null magnitude.
            struct(parse_number(col("row.mag")).alias("mag")).alias("reading"),
            "row.place",
            "row.status",
            lit(1).alias("one"),
        )
    )
    history = with_window_columns(
        versions,
        ["id"],
        ["valid_from"],
        num_earlier=sum_before("one"),
        previous=last_before("reading"),
        valid_to=next_value("valid_from"),
    )
    return history.select(
        "id",
        (col("num_earlier") + 1).cast("int").alias("version_no"),
        "valid_from",
        "valid_to",
        "reading.mag",
        col("previous.mag").alias("previous_mag"),
        "place",
        "status",
    )
