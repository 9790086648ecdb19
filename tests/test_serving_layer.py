import struct

import pytest
from pyspark.errors import AnalysisException

from tests.support import at, create_df, make_raw_row, collect_sorted_rows, write_rows
from tremorlake.jobs.cutover import cut_over, read_views, resume_speed_view
from tremorlake.jobs.serving import serve_report, serve_reports
from tremorlake.operators.cells import (
    export_cells,
    export_speed_cells,
    import_cells,
    import_speed_cells,
)
from tremorlake.operators.lookups import merge_views
from tremorlake.schemas import (
    CELL_SCHEMA,
    MESSAGE_SCHEMA,
    RAW_SCHEMA,
    SERVING_SCHEMA,
    SPEED_SCHEMA,
    STATS_COLUMNS,
)
from tremorlake.sources import scratch
from tremorlake.sources.views import load_keyed_view
from tremorlake.streaming.sinks import AVAILABLE_NOW_TRIGGER, await_all

SERVING_ROWS = [
    ("Arda_2019", "Arda", "2019", 2033, 4.54, 7.2, 284),
    ("Cir_2015", "Cir", "2015", 2, 4.5, 5.0, 1),
    ("Tarn_Hollow_2019", "Tarn_Hollow", "2019", 1, 4.125, 4.25, 0),
    ("Zero_2020", "Zero", "2020", 1, 0.0, 0.0, 0),
]
SPEED_ROWS = [
    ("Arda_2019", "Arda", "2019", 12, 3),
    ("Bel_2022", "Bel", "2022", 1, None),
]
EXPECTED_REPORTS = {
    ("Arda", "2019"): ("Arda", "2019", 2045, "4.54", "7.2", 287),
    ("Cir", "2015"): ("Cir", "2015", 2, "4.50", "5.0", 1),
    ("Bel", "2022"): ("Bel", "2022", 1, "N/A", "N/A", 0),
    ("Zero", "2020"): ("Zero", "2020", 1, "0.00", "0.0", 0),
    ("Tarn", "Hollow_2019"): ("Tarn_Hollow", "2019", 1, "4.13", "4.3", 0),
    ("arda", "2019"): ("arda", "2019", 0, "N/A", "N/A", 0),
    ("Arda", "02019"): ("Arda", "02019", 0, "N/A", "N/A", 0),
}


@pytest.fixture(scope="module")
def stores(spark, tmp_path_factory):
    serving_path, speed_path = (
        str(tmp_path_factory.mktemp(name)) for name in ("serving", "speed")
    )
    load_keyed_view(create_df(spark, SERVING_ROWS, SERVING_SCHEMA), serving_path)
    load_keyed_view(create_df(spark, SPEED_ROWS, SPEED_SCHEMA), speed_path)
    return serving_path, speed_path


def test_each_valid_request_gets_a_report(spark, stores, tmp_path):
    invalid_requests = [("", "2019"), ("Arda", None)]
    requests = create_df(
        spark,
        [*EXPECTED_REPORTS, *EXPECTED_REPORTS, *invalid_requests],
        "region string, year string",
    )
    reports = serve_reports(spark, requests, *stores, str(tmp_path))
    assert collect_sorted_rows(reports.select(*STATS_COLUMNS)) == sorted(
        [*EXPECTED_REPORTS.values()] * 2
    )
    rejected_df = spark.read.parquet(str(tmp_path))
    assert collect_sorted_rows(rejected_df) == [
        ("", "2019", "region"),
        ("Arda", None, "year"),
    ]


@pytest.mark.parametrize("request_", [("Arda", "2019"), ("arda", "2019")])
def test_point_lookup_returns_expected_report(spark, stores, request_):
    assert collect_sorted_rows(serve_report(spark, *request_, *stores)) == [
        EXPECTED_REPORTS[request_]
    ]


@pytest.mark.parametrize("state", ["missing", "empty", "corrupt"])
def test_lookup_falls_back_to_batch_store_when_speed_store_is_unavailable(
    spark, stores, tmp_path, caplog, state
):
    if state == "corrupt":
        (tmp_path / "part.parquet").write_text("deliberately corrupted for the test")
    speed_path = str(tmp_path / "nothing" if state == "missing" else tmp_path)
    report = serve_report(spark, "Arda", "2019", stores[0], speed_path)
    assert collect_sorted_rows(report) == [("Arda", "2019", 2033, "4.54", "7.2", 284)]
    assert "is unavailable" in caplog.text


def test_lookup_fails_when_batch_store_is_missing(spark, stores, tmp_path):
    with pytest.raises(AnalysisException):
        serve_report(spark, "Arda", "2019", str(tmp_path / "nothing"), stores[1])


def test_cell_encoding_matches_store_format_and_round_trips(spark):
    cells = export_cells(create_df(spark, SERVING_ROWS, SERVING_SCHEMA))
    assert {
        column: value.hex()
        for key, column, value in collect_sorted_rows(cells)
        if key == "Arda_2019"
    } == {
        "q:region": "41726461",
        "q:year": "32303139",
        "q:num_quakes": "00000000000007f1",
        "q:avg_mag": "401228f5c28f5c29",
        "q:max_mag": "401ccccccccccccd",
        "q:num_strong_quakes": "000000000000011c",
    }
    assert collect_sorted_rows(import_cells(cells)) == SERVING_ROWS


def test_speed_cells_omit_zero_strong_quake_count(spark):
    speed_df = create_df(
        spark, [("A_1", "A", "1", 2, 0), ("B_C_1", "B_C", "1", 2, 1)], SPEED_SCHEMA
    )
    decoded_df = import_speed_cells(export_speed_cells(speed_df))
    assert collect_sorted_rows(decoded_df) == [
        ("A_1", "A", "1", 2, None),
        ("B_C_1", "B_C", "1", 2, 1),
    ]


def test_import_cells_uses_latest_version_even_if_malformed(spark, tmp_path):
    encoded_one = struct.pack(">q", 1)
    encoded_two = struct.pack(">q", 2)
    cells = [
        ("a", "q:num_quakes", encoded_two, at(1)),
        ("a", "q:num_quakes", encoded_one, at(2)),
        ("a", "q:num_quakes", encoded_one, at(2)),
        ("a", "q:num_strong_quakes", encoded_one, at(1)),
        ("a", "q:num_strong_quakes", b"1", at(2)),
        ("a", "q:region", b"", at(1)),
        ("a", "q:year", b"\xff", at(1)),
        ("b", "Q:num_quakes", encoded_one, at(1)),
    ]
    write_rows(tmp_path / "cells.parquet", cells, CELL_SCHEMA)
    assert collect_sorted_rows(import_cells(spark.read.parquet(str(tmp_path)))) == [
        ("a", "", "\ufffd", 1, None, None, None),
        ("b", None, None, None, None, None, None),
    ]


def test_merged_counts_do_not_depend_on_the_cutoff(spark, tmp_path):
    message_template = '{"region":"Arda","year":2019,"magnitude":%d}'
    messages = create_df(
        spark,
        [(0, n, at(n), message_template % n) for n in range(1, 8)],
        MESSAGE_SCHEMA,
    )
    for cutoff, batch_max in [(0, None), (4, 3.0), (4, 3.0), (99, 7.0)]:
        cut_over(create_df(spark, [], RAW_SCHEMA), messages, at(cutoff), str(tmp_path))
        (merged,) = merge_views(*read_views(spark, str(tmp_path))).collect()
        assert (merged.num_quakes, merged.num_strong_quakes, merged.max_mag) == (
            7,
            3,
            batch_max,
        )
    with pytest.raises(ValueError, match="time zone"):
        cut_over(
            create_df(spark, [], RAW_SCHEMA),
            messages,
            at(0).replace(tzinfo=None),
            str(tmp_path),
        )


def test_cutover_preserves_totals_and_point_lookup_avoids_scratch_writes(
    spark, tmp_path, monkeypatch
):
    message = '{"region":"Arda","year":2019,"magnitude":6}'
    records = [(0, 1, at(1), message), (0, 2, at(9), message)]
    views_path, speed_path, topic_path = (
        str(tmp_path / name) for name in ("views", "speed", "topic")
    )
    cut_over(
        create_df(spark, [make_raw_row(mag=4)], RAW_SCHEMA),
        create_df(spark, records, MESSAGE_SCHEMA),
        at(5),
        views_path,
    )
    write_rows(
        f"{topic_path}/0.parquet", [*records, (0, 3, at(10), message)], MESSAGE_SCHEMA
    )
    stream = spark.readStream.schema(MESSAGE_SCHEMA).parquet(topic_path)
    await_all(
        [resume_speed_view(stream, views_path, speed_path, AVAILABLE_NOW_TRIGGER)]
    )

    monkeypatch.delattr(scratch, "scratch_folder")
    reports = [
        serve_report(spark, "Arda", "2019", views_path, path).first()
        for path in (views_path, speed_path)
    ]
    assert [report[2:] for report in reports] == [
        (3, "5.00", "6.0", 2),
        (4, "5.00", "6.0", 3),
    ]
