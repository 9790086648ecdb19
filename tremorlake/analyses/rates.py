"""Expected earthquakes per year on a half-degree grid, smoothed from historical epicenters."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asin,
    col,
    cos,
    exp,
    flatten,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    radians,
    sequence,
    sin,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from tremorlake.functions.evaluation import evaluate_once
from tremorlake.functions.fields import flag_strong
from tremorlake.functions.sphere import EARTH_RADIUS_KM

CELLS_PER_DEGREE = 2
_ROWS = 180 * CELLS_PER_DEGREE
_COLUMNS = 360 * CELLS_PER_DEGREE


def compute_rate_map(
    quakes: DataFrame,
    first_year: int = 2015,
    last_year: int = 2024,
    bandwidth_km: float = 50,
    radius_km: float = 150,
) -> DataFrame:
    """Compute `yearly_rate` and `strong_rate` for cells within `radius_km` of a located earthquake.

    Each event distributes a weight of 1 over the cells whose centers lie within `radius_km`, in
    proportion to cell area and the Gaussian kernel exp(-(distance / bandwidth_km)^2), so the rates
    sum to the number of events per year. Weights are normalized within each event's row, so no
    join is needed and only partial sums per cell are shuffled.
    """
    if radius_km < math.radians(1 / CELLS_PER_DEGREE) * EARTH_RADIUS_KM:
        raise ValueError(
            "the reach must be at least one cell, or some events would reach none"
        )
    radius_rad = radius_km / EARTH_RADIUS_KM
    events = quakes.filter(
        col("year").cast("int").between(first_year, last_year)
    ).select(
        flag_strong(col("mag")).alias("is_strong"),
        evaluate_once(
            _grid_rows_in_radius(radius_rad).alias("rows"),
            _grid_columns_in_radius(radius_rad).alias("columns"),
        ),
    )
    event_cells = events.select(
        "is_strong",
        evaluate_once(_weighted_cells(bandwidth_km, radius_rad).alias("cells")),
    )
    total_weight = aggregate("cells", lit(0.0), lambda acc, cell: acc + cell["weight"])
    cell_weights = event_cells.select(
        "*", evaluate_once(total_weight.alias("total"))
    ).select("*", inline("cells"))
    rate = col("weight") / col("total") / (last_year - first_year + 1)
    return cell_weights.groupBy("lat_cell", "lon_cell").agg(
        F.sum(rate).alias("yearly_rate"),
        F.sum(when(col("is_strong"), rate).otherwise(0.0)).alias("strong_rate"),
    )


def _cell_center(cell: Column) -> Column:
    return (cell + 0.5) / CELLS_PER_DEGREE


def _cell_index(degrees: Column) -> Column:
    return floor(degrees * CELLS_PER_DEGREE).cast("int")


def _haversine(degrees: Column) -> Column:
    return F.pow(sin(radians(degrees) / 2), 2)


def _grid_rows_in_radius(radius_rad: float) -> Column:
    """Return the grid rows around an epicenter, with their haversine terms."""
    latitude = col("latitude")
    first_row = greatest(
        _cell_index(latitude - math.degrees(radius_rad)), lit(-_ROWS // 2)
    )
    last_row = least(
        _cell_index(latitude + math.degrees(radius_rad)), lit(_ROWS // 2 - 1)
    )

    def compute_terms(cell: Column) -> Column:
        area = cos(radians(_cell_center(cell)))
        return struct(
            cell.alias("cell"),
            area.alias("area"),
            _haversine(_cell_center(cell) - latitude).alias("term"),
            (area * cos(radians(latitude))).alias("scale"),
        )

    return transform(sequence(first_row, last_row), compute_terms)


def _grid_columns_in_radius(radius_rad: float) -> Column:
    """Return the grid columns around an epicenter, with their haversine terms.

    Columns wrap at the antimeridian. All columns are included if a pole is within the radius.
    """
    longitude = col("longitude")
    sine = try_divide(lit(math.sin(radius_rad)), cos(radians("latitude")))
    has_pole = F.abs("latitude") + math.degrees(radius_rad) >= 90
    half_width = when(has_pole, 180.0).otherwise(F.degrees(asin(least(sine, lit(1.0)))))
    first_column = _cell_index(longitude - half_width)
    last_column = least(
        _cell_index(longitude + half_width), first_column + _COLUMNS - 1
    )

    def compute_terms(cell: Column) -> Column:
        wrapped = pmod(cell + _COLUMNS // 2, lit(_COLUMNS)) - _COLUMNS // 2
        return struct(
            wrapped.alias("cell"),
            _haversine(_cell_center(cell) - longitude).alias("term"),
        )

    return transform(sequence(first_column, last_column), compute_terms)


def _weighted_cells(bandwidth_km: float, radius_rad: float) -> Column:
    """Return the cells of `rows` and `columns` centered within the radius, with their weights."""

    def build_row_cells(row: Column) -> Column:
        def haversine(column: Column) -> Column:
            return row["term"] + row["scale"] * column["term"]

        def build_weighted_cell(column: Column) -> Column:
            distance_km = 2 * EARTH_RADIUS_KM * asin(sqrt(haversine(column)))
            return struct(
                row["cell"].alias("lat_cell"),
                column["cell"].alias("lon_cell"),
                (exp(-F.pow(distance_km / bandwidth_km, 2)) * row["area"]).alias(
                    "weight"
                ),
            )

        nearby_columns = F.filter(
            "columns", lambda column: haversine(column) <= math.sin(radius_rad / 2) ** 2
        )
        return transform(nearby_columns, build_weighted_cell)

    return flatten(transform("rows", build_row_cells))
