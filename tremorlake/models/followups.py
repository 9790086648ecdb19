"""Probability that a strong earthquake is soon followed by another one nearby."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, greatest, lit, log1p, when

from tremorlake.analyses.aftershocks import AFTERSHOCK_RADIUS_KM
from tremorlake.functions.fields import flag_strong
from tremorlake.functions.instants import DAY_MILLIS, SECOND_MILLIS, WEEK_MILLIS
from tremorlake.models.logistic import fit_probability
from tremorlake.operators.neighbours import (
    Reach,
    Summary,
    as_points,
    find_neighbours,
    in_one_bin,
)
from tremorlake.sources.scratch import materialize

_HISTORY_MILLIS = 30 * DAY_MILLIS


def followup_probabilities(quakes: DataFrame, first_test_year: int = 2023) -> DataFrame:
    """Return the follow-up probability and outcome of strong earthquakes from `first_test_year` on.

    A follow-up is another strong earthquake within 50 km and one week. The model is trained on
    earlier years, using each event's magnitude and prior nearby activity as features.
    """
    is_strong = flag_strong(col("mag"))
    points = materialize(
        as_points(quakes, is_strong.cast("bigint").alias("num_strong"))
    )
    summary = Summary(
        {"mag": F.max("mag"), "num_strong": F.sum("num_strong")},
        even_in_time=in_one_bin("min_lag", "max_lag", [-DAY_MILLIS - 1, -1, 0]),
    )
    search_bounds = Reach(AFTERSHOCK_RADIUS_KM, -_HISTORY_MILLIS, WEEK_MILLIS)
    neighbours = find_neighbours(
        points.filter(is_strong), points, search_bounds, summary
    ).matches

    lag = col("max_lag")
    is_prior = lag < 0
    in_prior_day = lag.between(-DAY_MILLIS, -1)

    def log_count(condition: Column, column: str) -> Column:
        return log1p(F.sum(when(condition, col(column)).otherwise(0)))

    features = {
        "own_mag": F.max("probe_mag"),
        "last_day": log_count(in_prior_day, "size"),
        "last_month": log_count(is_prior, "size"),
        "strong_last_month": log_count(is_prior, "num_strong"),
        "mag_last_day": greatest(F.max(when(in_prior_day, col("mag"))), lit(4.0)),
    }
    # Every strong event matches itself as a neighbour, so none is dropped here.
    dataset = materialize(
        neighbours.groupBy(col("probe_id").alias("id"), "probe_millis").agg(
            bool_or((lag > 0) & (col("num_strong") > 0)).alias("was_followed"),
            *[value.alias(name) for name, value in features.items()],
        )
    )
    test_start = (
        int(datetime(first_test_year, 1, 1, tzinfo=UTC).timestamp()) * SECOND_MILLIS
    )
    is_training = col("probe_millis") < test_start
    probability = fit_probability(
        dataset.filter(is_training), list(features), "was_followed"
    )
    return dataset.filter(~is_training).select(
        "id", "was_followed", probability.alias("probability")
    )
