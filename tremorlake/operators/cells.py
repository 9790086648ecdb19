"""Conversion between views and wide-column store cells (one binary value per key and column)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, make_valid_utf8, max_by, nullif, when

from tremorlake.functions.binary import (
    decode_long,
    double_from_bits,
    encode_double,
    encode_long,
)
from tremorlake.functions.fields import region_of_key, year_of_key
from tremorlake.schemas import COUNTER_COLUMNS, STATS_COLUMNS

# Column family of both stores. A cell is named after its column, as in "q:num_quakes".
COLUMN_FAMILY = "q"

_LABEL_COLUMNS = ["region", "year"]
_DOUBLE_COLUMNS = ["avg_mag", "max_mag"]


def _qualified_column_name(column: str) -> str:
    return f"{COLUMN_FAMILY}:{column}"


def _encode(column: str) -> Column:
    if column in _LABEL_COLUMNS:
        return col(column).cast("binary")
    if column in _DOUBLE_COLUMNS:
        # Add zero to normalize -0.0 to 0.0, since which one max() returns depends on row order.
        return encode_double(col(column) + 0.0)
    return encode_long(col(column))


def export_cells(view: DataFrame, columns: list[str] = STATS_COLUMNS) -> DataFrame:
    """Unpivot a keyed view into `row_key`, `column_name` and `value`, omitting null values."""
    encoded = view.select(
        col("region_year").alias("row_key"),
        *[_encode(column).alias(_qualified_column_name(column)) for column in columns],
    )
    cells = encoded.unpivot("row_key", None, "column_name", "value")
    return cells.filter(col("value").isNotNull())


def export_speed_cells(speed_view: DataFrame) -> DataFrame:
    """Export the speed view as cells, omitting `num_strong_quakes` where it is zero."""
    sparse = speed_view.withColumn(
        "num_strong_quakes", nullif("num_strong_quakes", lit(0))
    )
    return export_cells(sparse, COUNTER_COLUMNS)


def import_cells(cells: DataFrame, columns: list[str] = STATS_COLUMNS) -> DataFrame:
    """Pivot a cell dump into one typed row per key, using the latest version of each cell.

    Missing cells and numeric values that are not eight bytes long become null. Unknown columns are
    ignored. A dump without `written_at` is assumed to hold a single version.
    """
    written_at = col("written_at") if "written_at" in cells.columns else lit(0)

    def latest_value(column: str) -> Column:
        value = col("value" if column in _LABEL_COLUMNS else "bits")
        version = when(col("column_name") == _qualified_column_name(column), written_at)
        return max_by(value, version).alias(column)

    def decode(column: str) -> Column:
        if column in _LABEL_COLUMNS:
            return make_valid_utf8(col(column).cast("string"))
        return (
            double_from_bits(col(column)) if column in _DOUBLE_COLUMNS else col(column)
        )

    return (
        cells.withColumn("bits", decode_long(col("value")))
        .groupBy(col("row_key").alias("region_year"))
        .agg(*[latest_value(column) for column in columns])
        .select("region_year", *[decode(column).alias(column) for column in columns])
    )


def import_speed_cells(cells: DataFrame) -> DataFrame:
    """Convert a speed store dump into counter rows. Region and year are stored only in the key."""
    key = col("region_year")
    return import_cells(cells, COUNTER_COLUMNS).select(
        key,
        region_of_key(key).alias("region"),
        year_of_key(key).alias("year"),
        *COUNTER_COLUMNS,
    )
