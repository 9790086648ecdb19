"""A small synthetic test dataset consisting mostly of edge cases."""

import json
import random
import struct

from tests.support import at, format_timestamp, make_raw_row

REGIONS = ["Velmora"] * 3 + [
    "velmora",
    " Velmora",
    "Tarn_Hollow",
    "Tarn",
    "Île",
    "😀",
    "\uffff",
]
YEARS = ["2019", "2019", "2024", "02019", "Hollow_2019"]
MAGNITUDES = "4.3|4.4|4.5|4.55|4.99|5|5.0| 6.1 |+0.52e1|-0.55|10|-9.99".split("|")
UPDATE_TIMESTAMPS = [
    "2021-12-31T23:59:59.999Z",
    "2022-01-01T00:00:00.000Z",
    "2025-03-04T05:06:07.089Z",
    "2022-01-01",
]
DAY_MILLIS = 86_400_000
BASE_TIMES_MILLIS = [1_546_300_800_000, 1_735_689_599_999, -30_636_403_200_000]


def make_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    rng = random.Random(seed)

    def sample_value(common: list, rare: list = ()):
        return rng.choice(common if rng.random() < 0.88 else [None, "", *rare])

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        rows = rows + rng.choices(rows, k=len(rows) // 5)
        return rng.sample(rows, len(rows))

    def make_event() -> tuple:
        offsets_millis = [0, 1, 16_000, DAY_MILLIS, 7 * DAY_MILLIS]
        event_times = [
            format_timestamp(base + rng.choice(offsets_millis))
            for base in BASE_TIMES_MILLIS
        ]
        place_prefixes = [
            "25 km N of Town,",
            "26km SSW of  Town ,\t",
            "3 km N of ,",
            "a, b,",
            '"x", ',
            "",
        ]
        return make_raw_row(
            id=sample_value([f"e{rng.randint(0, 150)}"], ["hot"] * 20),
            updated=sample_value(UPDATE_TIMESTAMPS),
            event_time=sample_value(
                event_times, ["time", "2019-02-30T00:00:00.000Z", "2019", "２０19"]
            ),
            latitude=sample_value(
                ["90", "10", "10.05", "10.5", "-0.01"], ["91", "NaN"]
            ),
            longitude=sample_value(["180", "-180", "179.95", "20"], ["181"]),
            depth=sample_value(["-1", "70", "300"], ["deep"]),
            mag=sample_value(MAGNITUDES, ["NaN", "1e999", "4,5", "4.5f"]),
            magtype=sample_value(["ml", "Ml", "mb", "mww", "mwr"]),
            nst=sample_value(["12", " +7 "], ["12.5", "99999999999"]),
            net=sample_value(["aa", "AA"]),
            place=sample_value(
                [rng.choice(place_prefixes) + rng.choice(REGIONS)], ["Town, "]
            ),
            type=sample_value(["earthquake"], ["quarry blast"]),
            status=sample_value(["reviewed", "automatic"]),
        )

    def make_csv_line() -> str:
        fields = [
            '"' + (field or "").replace('"', '""') + '"' for field in make_event()
        ]
        line = ",".join(fields)
        return (
            sample_value([line], [line[: rng.randint(0, len(line))], line + ",x", "  "])
            or ""
        )

    def make_timestamp():
        # Sample around the cutover, at or near 10-second, 5-minute and hourly window boundaries.
        base = 14 * 86_400 + rng.choice([-3_600, -300, 0, 0, 0, 300])
        return at(base + rng.choice([0, 10, 20, 300]) + rng.choice([0, 0, 1e-6, -1e-6]))

    def make_message() -> str | None:
        event = {
            "region": sample_value(REGIONS, [42]),
            "year": sample_value([2019, 2019, 2024], [-7, 2019.5, "2019"]),
            "magnitude": sample_value([4.3, 5, 5.0, 7.2, 7.3], ["5"]),
        }
        return sample_value([json.dumps(event)], ["{bad", "[]", "null"])

    def make_cells(columns: list[str]) -> list[tuple]:
        values_by_column = {
            "region": [b"Velmora", "Île".encode(), b""],
            "year": [b"2019", b""],
            "avg_mag": [struct.pack(">d", x) for x in (4.125, 4.545, 0.0, -0.001)]
            + [b"4.5"],
            "max_mag": [struct.pack(">d", x) for x in (4.25, 7.2, 5.0, -0.25)] + [b""],
        }
        counter_values = [struct.pack(">q", n) for n in (0, 3, 2033, -1)] + [b"\0" * 4]
        row_keys = {f"{region}_{year}" for region in REGIONS for year in YEARS[1:3]}
        row_keys |= {"plain", "_", ""}
        return [
            (
                row_key,
                f"q:{column}",
                rng.choice(values_by_column.get(column, counter_values)),
                at(version),
            )
            for row_key in sorted(row_keys)
            for column in columns
            for version in range(rng.choice([0, 1, 1, 2]))
        ]

    counter_columns = ["num_quakes", "num_strong_quakes", "note"]
    offsets = sorted(rng.sample(range(65_400, 65_660), 200))
    return {
        "quake_catalog": add_duplicates(
            [make_event() for _ in range(500)] + [(None,) * 22]
        ),
        "catalog_lines": [
            (name, n, make_csv_line())
            for name in ("a.csv", "b c+é%.csv")
            for n in range(1, 90)
        ],
        "quake_submissions": [
            (
                n,
                make_timestamp(),
                rng.choice([1, 1, 2, None]),
                sample_value(REGIONS[2:4]),
                sample_value(YEARS[:3], ["02019.5", "x", "99999999999"]),
                sample_value(["4.4", "4.2 Mw", "5,8"], ["1e30", "1e999", "4.6000001"]),
            )
            for n in rng.sample(range(400), 400)
        ],
        "quake_messages": add_duplicates(
            [(p, o, make_timestamp(), make_message()) for p in (0, 1) for o in offsets]
        ),
        "lookup_requests": [
            (
                n,
                make_timestamp(),
                rng.choice([1, 2, None]),
                sample_value(REGIONS, ["Velmor"]),
                sample_value(YEARS),
            )
            for n in range(200)
        ],
        "stats_cells": add_duplicates(
            make_cells(["region", "year", "avg_mag", "max_mag", *counter_columns])
        ),
        "speed_cells": add_duplicates(make_cells(counter_columns)),
        "region_aliases": [
            ("velmora", "Tarn"),
            ("velmora", "Velmora"),
            ("Tarn", "Tarn_Hollow"),
            ("Île", "😀"),
            ("😀", "Île"),
            ("Velmora", "Velmora"),
            (None, "Tarn"),
        ],
    }
