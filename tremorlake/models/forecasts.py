"""Forecasts of next year's event count per region."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    col,
    explode,
    floor,
    lit,
    reverse,
    struct,
    when,
)

from tremorlake.analyses.rankings import compute_yearly_counts
from tremorlake.sources.scratch import materialize

# Weight of a year relative to the next one. 0 repeats the last year; 1 gives the unweighted mean.
DECAYS = [0.0, 0.2, 0.35, 0.5, 0.65, 0.8, 1.0]
BACKTEST_YEARS = 4


def _forecast(history: Column, decay: Column) -> Column:
    """Return the approximate Poisson median at the exponentially weighted rate of `history`.

    The median, about floor(rate + 1/3), minimizes absolute error and is 0 for a region with no
    events in most years. A region with no events in the last two years also gets 0, regardless of
    its earlier rate, because its name is assumed to be obsolete.
    """
    zero = lit(0.0)
    weighted_sum = aggregate(history, zero, lambda acc, count: acc * decay + count)
    total_weight = aggregate(history, zero, lambda acc, _: acc * decay + 1)
    is_inactive = array_max(F.slice(reverse(history), 1, 2)) == 0
    return when(is_inactive, zero).otherwise(floor(weighted_sum / total_weight + 1 / 3))


def forecast_counts(
    stats: DataFrame, first_year: int = 2015, target_year: int = 2024
) -> DataFrame:
    """Return forecast and actual counts for `target_year`, using the history since `first_year`.

    The decay factor is chosen by backtesting on the most recent history years across all regions.
    """
    history_length = target_year - first_year
    if history_length < 2:
        raise ValueError("a forecast needs at least two earlier years")
    counts = col("counts")
    history = F.slice(counts, 1, history_length)
    regions = materialize(
        compute_yearly_counts(stats, first_year, target_year).filter(
            array_max(history) > 0
        )
    )
    cutoff = col("years_used")
    best_decay = (
        regions.withColumn("decay", explode(lit(DECAYS)))
        .withColumn(
            "years_used", explode(lit(list(range(1, history_length))[-BACKTEST_YEARS:]))
        )
        .withColumn("forecast", _forecast(F.slice(counts, 1, cutoff), col("decay")))
        .groupBy("decay")
        .agg(F.sum(F.abs(col("forecast") - counts[cutoff])).alias("error"))
        .agg(F.min(struct("error", "decay"))["decay"])
    )
    return regions.select(
        "region",
        counts[history_length - 1].alias("last_year_quakes"),
        counts[history_length].alias("actual_quakes"),
        _forecast(history, lit(best_decay.first()[0]).cast("double")).alias(
            "forecast_quakes"
        ),
    )
