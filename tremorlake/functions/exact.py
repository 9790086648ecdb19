"""Order-independent summation of doubles, exact to six decimal places at any magnitude.

Each double is split into a decimal coefficient times a power of 16. Coefficients with the same
exponent are summed exactly. All but very large values have exponent 0.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_max,
    concat,
    conv,
    format_string,
    length,
    lit,
    log2,
    ltrim,
    map_keys,
    pmod,
    sequence,
    struct,
    transform,
    try_element_at,
    when,
    zeroifnull,
)

_TERM, _SUM = "decimal(28, 6)", "decimal(38, 6)"
_MANTISSA_BITS = 53
# Hex digit counts: enough to hold any sum of terms, and few enough to fit a bigint, respectively.
_SUM_DIGITS, _SHORT_DIGITS = 28, 15


def split_by_exponent(number: Column) -> tuple[Column, Column]:
    """Split a finite double into a base-16 exponent and a decimal coefficient."""
    is_large = F.abs(number) >= 2.0**_MANTISSA_BITS
    excess_hex_digits = ((log2(F.abs(number)) - _MANTISSA_BITS) / 4).cast("int")
    exponent = when(is_large, excess_hex_digits).otherwise(0)
    scaled = (number / F.pow(16.0, exponent)).cast("bigint").cast(_TERM)
    return exponent, when(is_large, scaled).otherwise(number.cast(_TERM))


def sum_to_nearest_double(partial_sums: Column) -> Column:
    """Total a map of exponents to coefficient sums, rounding to the nearest double."""
    max_exponent = array_max(map_keys(partial_sums))

    def build_state(carry: Column, digits: Column) -> Column:
        return struct(carry.cast(_SUM).alias("carry"), digits.alias("digits"))

    def try_sum_with_sign(sign: Column) -> Column:
        """Build the total in hex and round it by casting; return null if its sign is not `sign`."""

        def get_term(exponent: Column) -> Column:
            return sign * zeroifnull(try_element_at(partial_sums, exponent))

        def prepend_digit(acc: Column, exponent: Column) -> Column:
            value = acc["carry"] + get_term(exponent)
            digit = pmod(value, lit(16))
            return build_state(
                (value - digit) / 16, concat(F.hex(digit.cast("int")), acc["digits"])
            )

        def round_to_double(acc: Column) -> Column:
            digits = acc["digits"]
            fraction = pmod(get_term(lit(0)), lit(1))
            fits_bigint = length(ltrim(digits, lit("0"))) <= _SHORT_DIGITS
            small_total = (conv(digits, 16, 10).cast(_SUM) + fraction).cast("double")
            # At this magnitude, the fraction can only break a rounding tie.
            large_total = format_string(
                "0x%s.%sp0", digits, (fraction > 0).cast("int")
            ).cast("double")
            return when(
                acc["carry"] == 0,
                sign * when(fits_bigint, small_total).otherwise(large_total),
            )

        exponents = sequence(lit(0), max_exponent + _SUM_DIGITS)
        return aggregate(
            exponents, build_state(lit(0), lit("")), prepend_digit, round_to_double
        )

    total = array_compact(transform(lit([1, -1]), try_sum_with_sign))[0]
    return when(max_exponent == 0, partial_sums[0].cast("double")).otherwise(total)
