"""Conversion of older magnitude scales to moment magnitude."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    covar_pop,
    greatest,
    lit,
    lower,
    regr_intercept,
    regr_slope,
    sqrt,
    struct,
    var_pop,
    when,
)

from tremorlake.functions.evaluation import evaluate_once
from tremorlake.functions.fields import derive_magnitude, is_non_empty
from tremorlake.operators.earthquakes import MAX_MAGNITUDE, MIN_MAGNITUDE

SOURCE_SCALES = ["ml", "md", "mb"]
MOMENT_SCALES = ["mww", "mwr"]
MIN_PAIRS = 3


def scale_conversions(raw: DataFrame) -> DataFrame:
    """Fit a least-squares linear regression from each source scale to moment magnitude.

    Uses events with versions in both scales, taking the latest version in each.
    """
    scale = col("scale")
    readings = (
        raw.filter(is_non_empty(col("id")))
        .select(
            "id",
            "updated",
            lower("magtype").alias("scale"),
            evaluate_once(derive_magnitude(col("mag")).alias("mag")),
        )
        .filter(scale.isin(SOURCE_SCALES + MOMENT_SCALES))
        .filter(col("mag").between(MIN_MAGNITUDE, MAX_MAGNITUDE))
    )

    def latest_magnitude(scales: list[str]):
        return F.max(when(scale.isin(scales), struct("updated", "mag")))["mag"]

    pairs = (
        readings.groupBy("id")
        .agg(
            latest_magnitude(MOMENT_SCALES).alias("moment"),
            *[latest_magnitude([name]).alias(name) for name in SOURCE_SCALES],
        )
        .unpivot("moment", SOURCE_SCALES, "magtype", "source")
        .dropna()
    )
    slope = regr_slope("moment", "source")
    residual_variance = var_pop("moment") - slope * covar_pop("moment", "source")
    can_fit = (count("*") >= MIN_PAIRS) & (F.min("source") < F.max("source"))
    return pairs.groupBy("magtype").agg(
        count("*").alias("num_pairs"),
        when(can_fit, slope).alias("slope"),
        when(can_fit, regr_intercept("moment", "source")).alias("intercept"),
        when(can_fit, sqrt(greatest(residual_variance, lit(0.0)))).alias("rmse"),
    )
