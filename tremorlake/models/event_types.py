"""Classifier that separates blasts and other non-earthquake events from earthquakes."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    cos,
    greatest,
    least,
    lit,
    log,
    lower,
    pmod,
    sin,
    when,
)

from tremorlake.functions.fields import is_non_empty
from tremorlake.functions.instants import DAY_MILLIS
from tremorlake.models.logistic import fit_probability
from tremorlake.operators.earthquakes import EARTHQUAKE
from tremorlake.sources.scratch import materialize

_LOCAL_SCALES = ["ml", "md"]


def _clamp(column: str, low: float, high: float, default: float) -> Column:
    return greatest(least(coalesce(column, lit(default)), lit(high)), lit(low))


def _build_features() -> dict[str, Column]:
    """Build the feature columns, keyed by name.

    Blasts tend to be small and shallow, occur in daytime and be recorded by nearby stations.
    """
    day_fraction = pmod("millis", lit(DAY_MILLIS)) / DAY_MILLIS
    longitude = when(col("longitude").between(-180, 180), col("longitude"))
    solar_angle = 2 * math.pi * (day_fraction + longitude / 360)
    features = {
        "surface_depth": _clamp("depth", -2, 5, default=5),
        "log_depth": log(_clamp("depth", 5, 700, default=10)),
        "no_depth": col("depth").isNull(),
        "size": _clamp("mag", 2, 6, default=3.5),
        "sun_cos": coalesce(cos(solar_angle), lit(0)),
        "sun_sin": coalesce(sin(solar_angle), lit(0)),
        "local_scale": coalesce(lower("magtype").isin(_LOCAL_SCALES), lit(False)),
        "log_stations": log(_clamp("nst", 1, 1_000, default=30)),
        "station_gap": _clamp("gap", 0, 360, default=120),
    }
    return {name: value.cast("double") for name, value in features.items()}


def non_earthquake_scores(events: DataFrame, first_test_year: int = 2023) -> DataFrame:
    """Train on labelled events before `first_test_year` and score the remaining events.

    `score` is the probability that the event is not an earthquake. `is_other` is the label, or null
    for unlabelled events.
    """
    features = _build_features()
    is_other = when(is_non_empty(col("type")), col("type") != EARTHQUAKE)
    is_training = is_other.isNotNull() & (col("year") < f"{first_test_year:04d}")
    dataset = materialize(
        events.filter(col("millis").isNotNull()).select(
            "id",
            is_other.alias("is_other"),
            is_training.alias("is_training"),
            *[value.alias(name) for name, value in features.items()],
        )
    )
    score = fit_probability(
        dataset.filter(col("is_training")), list(features), "is_other"
    )
    return dataset.filter(~col("is_training")).select(
        "id", "is_other", score.alias("score")
    )
