import math
import random
import struct
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest
from pyspark.sql.functions import col, lit

from tests.support import at, create_df
from tremorlake.functions import binary, fields, instants, numbers
from tremorlake.functions.display import to_fixed


def apply(spark, column_fn, values, data_type="string"):
    df = create_df(spark, list(enumerate(values)), f"n int, value {data_type}")
    results = df.select("n", column_fn(col("value")).alias("result")).collect()
    return [row.result for row in sorted(results, key=lambda row: row.n)]


def check(spark, column_fn, cases, data_type="string"):
    assert dict(zip(cases, apply(spark, column_fn, list(cases), data_type))) == cases


def test_parse_number_accepts_only_finite_decimal_strings(spark):
    valid = {"4.5": 4.5, " \t+4.5\x0b\r\n": 4.5, "5.": 5.0, "-.5": -0.5, "0.52E+1": 5.2}
    valid["1e-999"] = 0.0
    invalid = [
        None,
        "",
        " ",
        ".",
        "NaN",
        "Infinity",
        "1e999",
        "4,5",
        "M4.5",
        "4.5f",
        "4.5d",
        "1e",
    ]
    invalid += ["0x1p3", "４", "\xa04", "\x004", "4 5", "--4", "1" * 5000 + "x"]
    check(spark, numbers.parse_number, valid | dict.fromkeys(invalid))


def test_parse_integer_accepts_only_32_bit_integers(spark):
    valid = {" +007 ": 7, "-2147483648": -(2**31), "0" * 30 + "1": 1}
    invalid = [None, "", "12.5", "12.", "1e2", "2147483648", "-"]
    check(spark, numbers.parse_integer, valid | dict.fromkeys(invalid))


def test_parse_decimal_is_exact(spark):
    cases = {
        " 4.3 ": Decimal("4.3"),
        "43e-1": Decimal("4.3"),
        "0e-999999999": 0,
        "1e16": None,
    }
    check(
        spark, numbers.parse_decimal, cases | {"1e999999999999": None, "x" * 30: None}
    )


def test_parse_decimal_preserves_ordering_against_lower_precision_values(spark):
    cases = {
        "4." + "9" * 22: Decimal("4." + "9" * 19 + "5"),
        "-4." + "0" * 3000 + "1": Decimal("-4." + "0" * 19 + "5"),
        "0" * 50 + "4.5" + "0" * 50: Decimal("4.5"),
        "45" + "0" * 50 + "e-51": Decimal("4.5"),
        "-1e-999999999": Decimal("-5e-20"),
    }
    check(spark, numbers.parse_decimal, cases)


def test_to_fixed_formats_large_numbers_with_all_digits(spark):
    values = [2.0**63, 1e23, -1e23, 1.7976931348623157e308, 2.0**63 - 1024]
    formatted = apply(spark, lambda value: to_fixed(value, 2), values, "double")
    assert formatted == [f"{value:.2f}" for value in values]


def test_parses_numeric_prefixes(spark):
    years = {"2022abc": 2022, " 2022.9": 2022, "-7": -7, "02019": 2019, "2e3": 2}
    check(
        spark,
        numbers.leading_integer,
        years | dict.fromkeys(["", "abc", "99999999999", None]),
    )
    magnitudes = {
        "5.8 Mw": 5.8,
        "5,8": 5.0,
        "\t.5": 0.5,
        "1e1": 10.0,
        "2.7e": 2.7,
        "5.": 5.0,
    }
    check(
        spark,
        numbers.leading_number,
        magnitudes | dict.fromkeys(["M4", "Infinity", "1e999"]),
    )


def test_derive_region_extracts_text_after_last_comma(spark):
    cases = {
        "10 km N of Town, Arda": "Arda",
        "Town, District,  Arda ": "Arda",
        "Town,\t\nArda\t": "Arda\t",
        "a,b\nc, d": "d",
        " \tArda region ": "\tArda region",
        "Town,\xa0Arda": "\xa0Arda",
        "Town, ": "",
        None: None,
    }
    check(spark, fields.derive_region, cases)


def test_row_keys_split_at_last_underscore(spark):
    keys = ["Tarn_Hollow_2019", "_2019", "Île_", "plain"]
    assert apply(spark, fields.region_of_key, keys) == ["Tarn_Hollow", "", "Île", None]
    assert apply(spark, fields.year_of_key, keys) == ["2019", "2019", "", None]
    check(
        spark,
        lambda region: fields.derive_row_key(region, lit(7)),
        {"": "_7", None: None},
    )


def test_parse_instant_accepts_only_valid_utc_timestamps(spark):
    valid = {
        "1970-01-01T00:00:00.001Z": 1,
        "1969-12-31T23:59:59.999Z": -1,
        "2020-02-29T00:00:00.000Z": 1_582_934_400_000,
        "1582-10-10T00:00:00.000Z": -12_219_724_800_000,
    }
    invalid = [
        "2019-02-29T00:00:00.000Z",
        "2019-13-01T00:00:00.000Z",
        "2019-01-01T24:00:00.000Z",
        "2019-01-01T00:00:60.000Z",
        "2019-01-01T00:00:00Z",
        "2019-01-01T00:00:00.000Z\n",
        "2019-01-01",
        None,
    ]
    check(spark, instants.parse_instant, valid | dict.fromkeys(invalid))


def test_utc_days_and_time_buckets_ignore_session_time_zone(spark):
    days = apply(
        spark, instants.utc_day, [at(-0.000001), at(0), at(86_399.999999)], "timestamp"
    )
    assert [day.isoformat() for day in days] == [
        "2025-02-28",
        "2025-03-01",
        "2025-03-01",
    ]
    floor_div_cases = {-11: -2, -10: -1, -1: -1, 0: 0, 19: 1}
    check(spark, lambda n: instants.floor_div(n, 10), floor_div_cases, "long")


def test_longs_round_trip_as_eight_bytes(spark):
    values = [0, 1, -1, 2033, 2**63 - 1, -(2**63)]
    packed = [struct.pack(">q", value) for value in values]
    assert apply(spark, binary.encode_long, values + [None], "long") == packed + [None]
    wrong_length = [b"", b"\0" * 7, b"\0" * 9]
    assert (
        apply(spark, binary.decode_long, packed + wrong_length, "binary")
        == values + [None] * 3
    )


def test_doubles_round_trip_bit_for_bit(spark):
    rng = random.Random(1)
    values = [
        0.0,
        -0.0,
        4.54,
        5e-324,
        2.2250738585072014e-308,
        1.7976931348623157e308,
        -math.inf,
    ]
    values += [struct.unpack(">d", rng.randbytes(8))[0] for _ in range(3000)]
    values = [value for value in values if not math.isnan(value)] + [math.nan]
    packed = [struct.pack(">d", value) for value in values]
    assert apply(spark, binary.encode_double, values + [None], "double") == packed + [
        None
    ]
    bits = apply(spark, binary.decode_long, packed, "binary")
    decoded = apply(spark, binary.double_from_bits, bits, "long")
    assert [struct.pack(">d", value) for value in decoded] == packed


@pytest.mark.parametrize("digits", [1, 2])
def test_to_fixed_rounds_exact_binary_value(spark, digits):
    rng = random.Random(digits)
    ties = [n / 10 ** (digits + 1) for n in range(-2005, 10_000, 10)]
    values = ties + [
        math.nextafter(tie, direction)
        for tie in ties
        for direction in (-math.inf, math.inf)
    ]
    values += [rng.uniform(-1, 1) * 10 ** rng.randint(-9, 18) for _ in range(2000)]
    values += [0.0, 9.999, 0.29, 1e-300]
    step = Decimal(1).scaleb(-digits)
    context = Context(prec=60, rounding=ROUND_HALF_UP)
    expected = [
        f"{Decimal(value).quantize(step, context=context):f}" for value in values
    ]
    assert (
        apply(spark, lambda value: to_fixed(value, digits), values, "double")
        == expected
    )


def test_to_fixed_formats_edge_cases_and_non_finite_values(spark):
    values = [4.125, 4.545, -0.001, -0.0, 1e20, math.nan, math.inf, -math.inf, None]
    assert apply(spark, lambda value: to_fixed(value, 2), values, "double") == [
        "4.13",
        "4.54",
        "-0.00",
        "0.00",
        "100000000000000000000.00",
        "NaN",
        "Infinity",
        "-Infinity",
        "N/A",
    ]
