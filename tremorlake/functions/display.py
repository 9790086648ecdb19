"""Number formatting for the result page."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, floor, lit, lpad, reflect, when

from tremorlake.functions.numbers import is_finite

MISSING_VALUE_TEXT = "N/A"


def to_fixed(number: Column, decimal_places: int) -> Column:
    """Format a double with 1 to 6 decimals, rounding its exact binary value half away from zero.

    4.125 is an exact tie and gives "4.13"; 4.545 is stored just below a tie and gives "4.54".
    Spark's `round`, `format_string` and `format_number` each get one of the two wrong.
    """
    scale = 10**decimal_places
    abs_value = F.abs(number)
    fraction = abs_value % 1
    truncated = floor(fraction * scale)
    # Split the fraction into high and low parts, each with few enough bits to scale exactly.
    high_part = fraction.cast("float").cast("double")
    midpoint_diff = (high_part * scale - (truncated + 0.5)) + (
        fraction - high_part
    ) * scale
    decimals = truncated + (midpoint_diff >= 0).cast("bigint")
    integer_part = abs_value - fraction + (decimals == scale).cast("double")

    bigint_digits = when(
        integer_part < 2.0**63, integer_part.cast("bigint").cast("string")
    )
    # Spark's built-in conversions keep only 17 digits of a double beyond the bigint range.
    exact_digits = reflect(lit("scala.math.BigDecimal"), lit("exact"), integer_part)
    formatted = concat(
        when(number < 0, "-").otherwise(""),
        bigint_digits.otherwise(exact_digits),
        lit("."),
        lpad((decimals % scale).cast("string"), decimal_places, "0"),
    )
    return (
        when(number.isNull(), MISSING_VALUE_TEXT)
        .when(is_finite(number), formatted)
        .otherwise(number.cast("string"))
    )
