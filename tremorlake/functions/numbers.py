"""Parse numbers from strings. Invalid input returns null instead of failing, even in ANSI mode."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    greatest,
    least,
    length,
    lit,
    ltrim,
    regexp_extract,
    rpad,
    rtrim,
    when,
)

# Spark's cast also accepts "NaN", "4.5f" and hexadecimal, so validate the format first.
_INTEGER_PATTERN = r"[+-]?\d++"
_DECIMAL_PATTERN = r"[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?"
_NUMBER_PARTS_PATTERN = (
    r"^\s*+([+-]?)(?=\.?\d)(\d*+)\.?(\d*+)(?:[eE]([+-]?\d++))?\s*+\z"
)

# Reserve two digits of precision so that sums and small multiples keep all 20 decimal places.
_DECIMAL_SCALE = 20
EXACT_DECIMAL_TYPE = f"decimal(36, {_DECIMAL_SCALE})"


def is_finite(number: Column) -> Column:
    """Return false for NaN and +/-infinity. Spark orders NaN above infinity."""
    return F.abs(number) < math.inf


def parse_number(text: Column) -> Column:
    """Parse `text` as a finite double, allowing a sign, an exponent and surrounding whitespace."""
    number = text.try_cast("double")
    return when(
        text.rlike(rf"^\s*+{_DECIMAL_PATTERN}\s*+\z") & is_finite(number), number
    )


def parse_integer(text: Column) -> Column:
    """Parse `text` as a 32-bit integer, allowing a sign and surrounding whitespace."""
    return when(text.rlike(rf"^\s*+{_INTEGER_PATTERN}\s*+\z"), text.try_cast("int"))


def parse_decimal(text: Column) -> Column:
    """Parse a valid numeric string as a decimal, for exact arithmetic on values such as 4.3.

    Digits past the 19th decimal place are never rounded up: if any is nonzero, they are replaced
    by a 5 in the 20th place. This preserves comparisons with numbers that have fewer decimal
    places. Returns null for absolute values of 1e16 or more.
    """
    can_cast_directly = (length(text) < _DECIMAL_SCALE) & ~text.rlike("[eE]")
    return (
        when(can_cast_directly, text)
        .otherwise(_shorten_number_text(text))
        .try_cast(EXACT_DECIMAL_TYPE)
    )


def _shorten_number_text(text: Column) -> Column:
    sign, int_part, frac_part, exponent = (
        regexp_extract(text, _NUMBER_PARTS_PATTERN, n) for n in (1, 2, 3, 4)
    )
    all_digits = concat(int_part, frac_part)
    digits = ltrim(all_digits, lit("0"))
    # Clamping is safe: no string is long enough to offset an exponent of 1e10.
    shift = coalesce(exponent.try_cast("double"), lit(0))
    shift = greatest(least(shift, lit(1e10)), lit(-1e10))
    n_int_digits = length(digits) - length(frac_part) + shift
    n_output_digits = greatest(
        least(n_int_digits, lit(_DECIMAL_SCALE)) + _DECIMAL_SCALE - 1, lit(0)
    ).cast("int")
    sticky_digit = when(
        length(rtrim(digits, lit("0"))) > n_output_digits, "5"
    ).otherwise("0")
    truncated = concat(
        sign,
        rpad(digits, n_output_digits, "0"),
        sticky_digit,
        lit(f"E-{_DECIMAL_SCALE}"),
    )
    return when(
        text.rlike(_NUMBER_PARTS_PATTERN), when(digits == "", "0").otherwise(truncated)
    )


def leading_integer(text: Column) -> Column:
    """Parse the integer prefix of `text` if it fits in 32 bits: "2019.9" returns 2019."""
    return regexp_extract(text, rf"^\s*+({_INTEGER_PATTERN})", 1).try_cast("int")


def extract_leading_number(text: Column) -> Column:
    """Return the longest numeric prefix of `text` as a string, or an empty string if none."""
    return regexp_extract(text, rf"^\s*+({_DECIMAL_PATTERN})", 1)


def leading_number(text: Column) -> Column:
    """Parse the numeric prefix of `text` as a finite double: "4.8 Mw" is 4.8 and "5,8" is 5."""
    number = extract_leading_number(text).try_cast("double")
    return when(is_finite(number), number)
