"""Imputation of missing event regions from coordinates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    floor,
    inline,
    lit,
    min_by,
    shiftright,
    struct,
    when,
)

from tremorlake.functions.fields import is_year, is_non_empty
from tremorlake.operators.earthquakes import has_epicenter
from tremorlake.operators.joins import lookup_join
from tremorlake.sources.scratch import materialize

_CELLS_PER_DEGREE = 4
# Level n has cells of 2 ** n quarter degrees. A cell at the last level covers the globe.
_LEVELS = [0, 1, 2, 3, 4, 5, 6, 7, 11]
# Cells smaller than two degrees are used only if they have at least _MIN_VOTES training events.
_FINE_LEVELS, _MIN_VOTES = 3, 10
_CELL_COLUMNS = ["row", "column"]
_AREA_COLUMNS = ["level", "area_row", "area_column"]


def _cell_index(coordinate: str) -> Column:
    return floor(col(coordinate) * _CELLS_PER_DEGREE) + 2 ** (_LEVELS[-1] - 1)


def _enclosing_areas() -> Column:
    """Explode a level-0 cell into one row per level, holding its enclosing cell at that level."""
    areas = [
        struct(
            lit(level).alias("level"),
            *[
                shiftright(index, level).alias(f"area_{index}")
                for index in _CELL_COLUMNS
            ],
        )
        for level in _LEVELS
    ]
    return inline(array(*areas))


def impute_regions(events: DataFrame, first_test_year: int = 2023) -> DataFrame:
    """Predict the region for events that lack one or date from `first_test_year` or later.

    The prediction is the most frequent training region in the smallest enclosing grid cell with
    enough training events. It is computed from per-cell counts, with no pairwise event comparisons.
    """
    label = when(is_non_empty(col("region")), col("region"))
    dataset = materialize(
        events.filter(is_year(col("year")) & has_epicenter()).select(
            "id",
            label.alias("actual_region"),
            (label.isNotNull() & (col("year") < f"{first_test_year:04d}")).alias(
                "is_training"
            ),
            _cell_index("latitude").alias("row"),
            _cell_index("longitude").alias("column"),
        )
    )
    top_regions = (
        dataset.filter(col("is_training"))
        .groupBy(*_CELL_COLUMNS, "actual_region")
        .count()
        .select(_enclosing_areas(), "actual_region", "count")
        .groupBy(*_AREA_COLUMNS, "actual_region")
        .agg(F.sum("count").alias("votes"))
        .groupBy(*_AREA_COLUMNS)
        .agg(
            F.min(struct(-col("votes"), "actual_region"))["actual_region"].alias(
                "winner"
            ),
            F.sum("votes").alias("votes"),
        )
        .filter((col("level") >= _FINE_LEVELS) | (col("votes") >= _MIN_VOTES))
    )
    inference_df = dataset.filter(~col("is_training"))
    cell_predictions = (
        inference_df.select(*_CELL_COLUMNS)
        .distinct()
        .select(*_CELL_COLUMNS, _enclosing_areas())
        .join(top_regions, _AREA_COLUMNS)
        .groupBy(*_CELL_COLUMNS)
        .agg(min_by("winner", "level").alias("predicted_region"))
    )
    event_predictions = lookup_join(
        inference_df, cell_predictions, _CELL_COLUMNS, "left"
    )
    return event_predictions.select("id", "actual_region", "predicted_region")
