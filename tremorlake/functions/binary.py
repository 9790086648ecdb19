"""Numbers as the eight big-endian bytes that a wide-column store holds."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    conv,
    greatest,
    length,
    lit,
    lpad,
    reflect,
    shiftright,
    unhex,
    when,
)

# Layout of an IEEE 754 double.
_FRACTION_BITS = 52
_EXPONENT_MASK = 0x7FF
_EXPONENT_BIAS = 1023


def encode_long(number: Column) -> Column:
    """A signed integer as eight bytes."""
    return unhex(lpad(F.hex(number), 16, "0"))


def decode_long(value: Column) -> Column:
    """Eight bytes as a signed integer; null for any other length."""
    return when(length(value) == 8, conv(F.hex(value), 16, -10).cast("bigint"))


def encode_double(number: Column) -> Column:
    """A double as eight bytes."""
    bits = reflect(lit("java.lang.Double"), lit("doubleToLongBits"), number)
    return when(number.isNotNull(), encode_long(bits.cast("bigint")))


def double_from_bits(bits: Column) -> Column:
    """The double whose bit pattern is the integer `bits`.

    Plain arithmetic, which is exact here. `reflect` counts as non-deterministic and would keep
    key filters from reaching the scan.
    """
    exponent = shiftright(bits, _FRACTION_BITS).bitwiseAND(_EXPONENT_MASK)
    fraction = bits.bitwiseAND(2**_FRACTION_BITS - 1)
    significand = when(exponent == 0, fraction).otherwise(fraction + 2**_FRACTION_BITS)
    scale = F.pow(2.0, greatest(exponent, lit(1)) - (_EXPONENT_BIAS + _FRACTION_BITS))
    size = (
        when(exponent < _EXPONENT_MASK, significand * scale)
        .when(fraction == 0, math.inf)
        .otherwise(math.nan)
    )
    return when(bits < 0, -size).when(bits >= 0, size)
