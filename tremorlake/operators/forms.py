"""Validation of earthquake report forms submitted by the public."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tremorlake.functions.evaluation import evaluate_once
from tremorlake.functions.fields import is_non_empty
from tremorlake.functions.numbers import (
    leading_integer,
    leading_number,
    extract_leading_number,
)


def validate_submissions(forms: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a batch or streaming DataFrame of forms into valid events and rejected forms.

    A valid form has a region, which is never trimmed, and a year and a magnitude that start with
    a number. There are no range checks. Valid events hold the parsed `year` and `magnitude`, plus
    the magnitude's numeric prefix as `magnitude_text`. Rejected forms are unchanged, and their
    `reason` names the first invalid field.
    """
    year = col("parsed_year")
    magnitude = col("parsed_magnitude")
    parsed = forms.select(
        "*",
        evaluate_once(
            leading_integer(col("year")).alias("parsed_year"),
            leading_number(col("magnitude")).alias("parsed_magnitude"),
        ),
    )
    reason = (
        when(~is_non_empty(col("region")), "region")
        .when(year.isNull(), "year")
        .when(magnitude.isNull(), "magnitude")
    )
    events = parsed.filter(reason.isNull()).select(
        *[name for name in forms.columns if name not in ("year", "magnitude")],
        year.alias("year"),
        magnitude.alias("magnitude"),
        extract_leading_number(col("magnitude")).alias("magnitude_text"),
    )
    rejects = parsed.filter(reason.isNotNull()).select(
        *forms.columns, reason.alias("reason")
    )
    return events, rejects
