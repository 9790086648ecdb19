import csv
import gzip
import io
import os
import random
import re
from pathlib import Path

import pytest
from pyspark.sql.functions import raise_error

from tests.support import (
    create_df,
    get_executed_plan,
    make_raw_row,
    collect_sorted_rows,
)
from tremorlake.operators.statistics import catalog_stats
from tremorlake.schemas import LINE_SCHEMA, RAW_SCHEMA
from tremorlake.sources.downloads import (
    HEADER_LINE,
    extract_catalog,
    land_lines,
    open_raw_table,
    read_raw_csv,
    register_raw_table,
    parse_download_lines,
    stream_downloads,
)
from tremorlake.sources.scratch import unique_name
from tremorlake.streaming.sinks import AVAILABLE_NOW_TRIGGER, await_all, start


def padded(fields: list[str]) -> tuple:
    return tuple(field or None for field in (fields + [""] * 22)[:22])


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=repr)


def land_files(spark, landing_dir, files: dict[str, list[str]], **options) -> str:
    rows = [
        (name, n, line)
        for name, lines in files.items()
        for n, line in enumerate(lines, 1)
    ]
    random.Random(0).shuffle(rows)
    land_lines(create_df(spark, rows, LINE_SCHEMA), str(landing_dir), **options)
    return str(landing_dir)


def test_complete_and_truncated_lines_match_python_csv_reader(spark, tmp_path):
    # Synthetic test lines, intentionally malformed.
    rng = random.Random(2)
    lines = []
    for _ in range(1500):
        fields = [
            "".join(rng.choices('ab ,"\\#é\t', k=rng.randint(0, 5)))
            for _ in range(rng.randint(1, 25))
        ]
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
        line = buffer.getvalue()
        lines.append(line[: rng.randint(0, len(line))] if rng.random() < 0.5 else line)
    path = land_files(
        spark, tmp_path / "raw", {"a.csv": ["header", *lines]}, rows_per_file=200
    )
    expected = [padded(next(csv.reader([line]))) for line in lines if line.strip(" ")]
    assert sort_rows(collect_sorted_rows(read_raw_csv(spark, path))) == sort_rows(
        expected
    )
    projected_df = read_raw_csv(spark, path, columns=["place", "event_time", "mag"])
    assert sort_rows(collect_sorted_rows(projected_df)) == sort_rows(
        (row[13], row[0], row[4]) for row in expected
    )


@pytest.mark.parametrize("escape", ['"', "\\"])
def test_column_pruning_matches_full_read_on_malformed_input(spark, tmp_path, escape):
    # Synthetic test lines, intentionally malformed with stray quotes and invalid UTF-8.
    rng = random.Random(4)
    tokens = [b",", b"a", b'"', b',"', b"\\", b"\r", b"\xe9", "é".encode()]
    weights = [12, 6, 1, 1, 1, 1, 1, 1]
    lines = [
        b"".join(rng.choices(tokens, weights, k=rng.randint(0, 50)))
        for _ in range(3000)
    ]
    (tmp_path / "a.csv").write_bytes(b"\r\n".join([b"header", b"caf\xe9", *lines]))
    columns = ["event_time", "mag", "place", "magsource"]
    expected = collect_sorted_rows(
        read_raw_csv(spark, str(tmp_path), escape=escape).select(columns)
    )
    assert (
        collect_sorted_rows(
            read_raw_csv(spark, str(tmp_path), escape=escape, columns=columns)
        )
        == expected
    )
    assert ("caf\ufffd", None, None, None) in expected


def test_skips_only_first_line_of_each_download(spark, tmp_path):
    files = {
        "header.csv": [HEADER_LINE, "a", "", "time,latitude", "b"],
        "no header.csv": ["lost", "c"],
        "blank/first%.csv": ["  ", "d", "e"],
        "tab first.csv": ["\t", "f", "\t"],
        "alone.csv": ["lost"],
    }
    path = land_files(spark, tmp_path / "raw", files, rows_per_file=2)
    first_fields = [row[0] for row in collect_sorted_rows(read_raw_csv(spark, path))]
    assert first_fields == ["\t", "a", "b", "c", "d", "e", "f", "time"]


def test_line_with_excess_fields_does_not_affect_other_rows(spark, tmp_path):
    path = land_files(
        spark, tmp_path / "raw", {"a.csv": ["header", "a" + ",x" * 200_000, "b"]}
    )
    expected = [padded(["a"] + ["x"] * 21), padded(["b"])]
    assert collect_sorted_rows(read_raw_csv(spark, path)) == expected


@pytest.mark.parametrize("is_landed", [False, True])
def test_malformed_lines_parse_identically_from_plain_and_landed_files(
    spark, tmp_path, settings, is_landed
):
    # Synthetic test lines, intentionally malformed.
    lines = [
        "",
        "first",
        "wide" + "," * 100_001,
        'a,"b\rc"',
        'cut,"',
        "  ",
        "\uffff,\x00,#",
    ]
    expected = [["first"], ["wide"], ["a", "b\rc"], ["cut"], ["\uffff", "\x00", "#"]]
    if is_landed:
        land_files(spark, tmp_path / "raw", {"a.csv": lines})
    else:
        (tmp_path / "raw").mkdir()
        (tmp_path / "raw" / "a.csv").write_bytes("\r\n".join(lines).encode())
    settings({"spark.sql.files.maxPartitionBytes": "30000"})
    path = str(tmp_path / "raw")
    for raw_df in (
        read_raw_csv(spark, path),
        register_raw_table(spark, unique_name("raw"), path),
    ):
        assert sort_rows(collect_sorted_rows(raw_df)) == sort_rows(
            map(padded, expected)
        )


@pytest.fixture
def many_files(tmp_path) -> tuple[str, list[tuple]]:
    """Write empty, small, compressed and large CSV files.

    Return their directory and the first two fields of each expected row.
    """
    (tmp_path / "raw").mkdir()
    expected = []
    for file_index, num_lines in enumerate(
        [0, 1, 2, 2, 3, 5, 8, 2, 4, 6, 9, 3, 9_000, 20_000]
    ):
        rows = [(str(file_index), str(line_index)) for line_index in range(num_lines)]
        content = "".join(
            f"{file_id},{line_id}\n" for file_id, line_id in rows
        ).encode()
        extension, content = (
            ("csv.gz", gzip.compress(content)) if file_index == 5 else ("csv", content)
        )
        (tmp_path / "raw" / f"{file_index}.{extension}").write_bytes(content)
        expected += rows[1:]
    return str(tmp_path / "raw"), sorted(expected)


@pytest.mark.parametrize(
    "later_settings",
    [
        {
            "spark.sql.leafNodeDefaultParallelism": "3",
            "spark.sql.files.openCostInBytes": "0",
        },
        {
            "spark.sql.files.maxPartitionNum": "1",
            "spark.sql.files.maxPartitionBytes": "1g",
        },
    ],
)
def test_parsed_rows_are_independent_of_parallelism(
    spark, many_files, settings, later_settings
):
    path, expected = many_files
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "30000",
            "spark.sql.files.maxPartitionNum": "2",
        }
    )
    table_name = unique_name("raw")
    csv_df = read_raw_csv(spark, path)
    register_raw_table(spark, table_name, path)
    settings(later_settings)
    assert csv_df.rdd.getNumPartitions() > 14
    for raw_df in (csv_df, csv_df.coalesce(1), spark.table(table_name)):
        assert collect_sorted_rows(raw_df.select("event_time", "latitude")) == expected
    assert csv_df.union(csv_df).filter("latitude <= '1'").count() == 2 * 12


def test_micro_batch_skips_first_line_of_each_file(spark, many_files, tmp_path):
    (path, expected), actual = many_files, []

    def collect_batch(batch_df, _):
        actual.extend(
            collect_sorted_rows(
                parse_download_lines(batch_df).select("event_time", "latitude")
            )
        )

    writer = stream_downloads(spark, path).writeStream.foreachBatch(collect_batch)
    await_all([start(writer, str(tmp_path / "checkpoint"), AVAILABLE_NOW_TRIGGER)])
    assert actual == expected


def test_batch_view_scans_once_and_unquotes_only_three_fields(spark, many_files):
    (path, _), table_name = many_files, unique_name("raw")
    register_raw_table(spark, table_name, path)
    for raw_df in (read_raw_csv(spark, path), spark.table(table_name)):
        plan = get_executed_plan(catalog_stats(raw_df))
        assert plan.count("FileScan") == plan.count("regexp_extract_all") == 1
        assert plan.count("Exchange") == 1 and "Join" not in plan
        assert set(re.findall(r"fields#\d+\[(\d+)\]", plan)) == {"0", "4", "13"}


def test_raw_table_opened_in_new_session_includes_new_files(spark, tmp_path):
    path = land_files(spark, tmp_path / "raw", {"a.csv": ["header", "a"]})
    table_name = unique_name("raw")
    register_raw_table(spark, f"default.{table_name}", path)
    land_files(spark, path, {"b.csv": ["", "b"]})
    new_session = spark.newSession()
    open_raw_table(new_session, table_name)
    assert collect_sorted_rows(
        new_session.sql(f"SELECT event_time FROM {table_name}")
    ) == [("a",), ("b",)]


def test_reads_plain_csv_with_typed_columns_and_backslash_escapes(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        b'header\r\n2019,1e1, 2 ,NaN,"4,5",mb,12.5,,,,"a\\"b"\r\n'
    )
    (row,) = read_raw_csv(spark, str(tmp_path), typed=True, escape="\\").collect()
    assert row[:7] == ("2019", 10.0, 2.0, None, None, "mb", None)
    assert row.net == 'a"b'
    projected_df = read_raw_csv(
        spark, str(tmp_path), typed=True, escape="\\", columns=["net", "latitude"]
    )
    assert projected_df.first() == ('a"b', 10.0)


def test_dropping_raw_table_preserves_files(spark, tmp_path):
    path = land_files(spark, tmp_path / "raw", {"a.csv": ["header", "a"]})
    table_name = unique_name("raw")
    register_raw_table(spark, table_name, path)
    assert collect_sorted_rows(
        register_raw_table(spark, table_name, os.path.relpath(path))
    ) == [padded(["a"])]
    spark.sql(f"DROP VIEW {table_name}")
    spark.sql(f"DROP TABLE {table_name}_lines")
    assert read_raw_csv(spark, path).count() == 1


def test_register_raw_table_does_not_replace_non_external_table(spark, tmp_path):
    table_name = unique_name("taken")
    spark.range(1).createTempView(table_name)
    with pytest.raises(ValueError, match="not an external table"):
        register_raw_table(spark, table_name, str(tmp_path))


def test_extract_preserves_text_and_replaces_year_partitions(spark, tmp_path):
    places = [
        " padded ",
        'say "a", b',
        "back\\slash\\",
        '\\"',
        "two\nlines",
        "cr\rlf\r\n",
        "#é\t",
    ]
    places += ['"', '""', "\x00", "\ufeffx", " "]
    valid_rows = [
        make_raw_row(place=place, magsource=place, mag=" 3e0") for place in places
    ]
    valid_rows += [make_raw_row(event_time="2024-12-31T23:59:59.999Z")] * 2 + [
        make_raw_row(event_time="2015")
    ]
    dropped_rows = [
        make_raw_row(event_time=time) for time in ("2014", "2025", "201x", "time", None)
    ]
    dropped_rows += [make_raw_row(mag="2.99"), make_raw_row(mag="NaN")]
    path = str(tmp_path / "slices")

    extract_catalog(
        create_df(spark, [make_raw_row(event_time="2016")], RAW_SCHEMA), path
    )
    result_df = extract_catalog(
        create_df(
            spark, valid_rows + dropped_rows + [make_raw_row(net="")], RAW_SCHEMA
        ),
        path,
    )

    expected = [(row[0][:4], *row) for row in valid_rows + [make_raw_row(net=None)]]
    assert sort_rows(collect_sorted_rows(result_df)) == sort_rows(expected)
    latest_run_dir = Path(path) / "run-000002"
    years = {
        partition_dir.name.removeprefix("year=")
        for partition_dir in latest_run_dir.glob("year=*")
    }
    assert years == {"2015", "2019", "2024"}
    assert all(
        f.read_text().startswith(HEADER_LINE + "\n")
        for f in latest_run_dir.glob("*/*.csv")
    )


def test_readers_use_last_successful_extract_and_no_files_are_deleted(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not ours\nand not a row")
    for year in ("2016", "2017"):
        extract_catalog(
            create_df(spark, [make_raw_row(event_time=year)], RAW_SCHEMA), str(tmp_path)
        )
    failing_df = create_df(spark, [make_raw_row()], RAW_SCHEMA).withColumn(
        "net", raise_error("lost").cast("string")
    )
    with pytest.raises(Exception, match="lost"):
        extract_catalog(failing_df, str(tmp_path))

    table_df = register_raw_table(spark, unique_name("raw"), str(tmp_path))
    assert collect_sorted_rows(
        read_raw_csv(spark, str(tmp_path))
    ) == collect_sorted_rows(table_df)
    assert collect_sorted_rows(table_df) == [make_raw_row(event_time="2017")]
    with pytest.raises(ValueError, match="single run"):
        stream_downloads(spark, str(tmp_path))
    assert (tmp_path / "notes.txt").exists() and list(
        tmp_path.glob("run-000001/year=2016/*.csv")
    )
