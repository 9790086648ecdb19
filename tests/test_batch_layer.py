import csv
import math
import random
import sys
from datetime import timedelta
from fractions import Fraction

import pytest
from pyspark.sql.functions import raise_error

from tests.support import (
    assert_same_rows,
    create_df,
    get_executed_plan,
    make_raw_row,
    collect_sorted_rows,
)
from tremorlake.jobs.batch import (
    CurrentEvents,
    IncrementalView,
    batch_pipeline,
    quarantine_dropped_rows,
    reload_year,
)
from tremorlake.operators.statistics import catalog_stats, top_region_years
from tremorlake.schemas import RAW_SCHEMA, STATS_SCHEMA
from tremorlake.sources import views
from tremorlake.sources.scratch import unique_name
from tremorlake.sources.views import (
    open_batch_view,
    publish_serving,
    replace_batch_year,
    save_batch_view,
)

VALID_ROWS = [
    make_raw_row(mag="4.5", place="10 km N of Town, Arda"),
    make_raw_row(mag="4.5", place="10 km N of Town, Arda"),
    make_raw_row(mag="5.0", place="Town, District,  Arda "),
    make_raw_row(event_time="2019garbage", mag=" 7.0 ", place="Town,\tArda"),
    make_raw_row(event_time="2020-01-01T00:00:00.000Z", mag="4.99"),
    make_raw_row(mag="4.0", place="Town, arda"),
    make_raw_row(mag="6.0", place="Fen region"),
    make_raw_row(event_time="0999-01-01T00:00:00.000Z", mag="-0.5", place="Town, A_B"),
]
DROPPED_ROWS_BY_REASON = {
    "header": [make_raw_row(event_time="time", mag="mag", place="place")],
    "no_time": [make_raw_row(event_time=None)],
    "bad_mag": [
        make_raw_row(mag=""),
        make_raw_row(mag="abc"),
        make_raw_row(mag="NaN", place=None),
    ],
    "bad_year": [make_raw_row(event_time="19-01-01", mag="abc")],
    "no_region": [make_raw_row(place="Town, "), make_raw_row(place=None)],
}
ALL_ROWS = VALID_ROWS + [
    row for rows in DROPPED_ROWS_BY_REASON.values() for row in rows
]
STATS_ROWS = [
    ("Arda", "2019", 4, 5.25, 7.0, 2),
    ("A_B", "0999", 1, -0.5, -0.5, 0),
    ("Arda", "2020", 1, 4.99, 4.99, 0),
    ("Fen region", "2019", 1, 6.0, 6.0, 1),
    ("arda", "2019", 1, 4.0, 4.0, 0),
]


def download(path, rows):
    path.parent.mkdir(exist_ok=True)
    with path.open("w", newline="") as file:
        csv.writer(file).writerows([["time"], *rows])


def counts(spark, **counts_by_region):
    return create_df(
        spark,
        [(region, "2019", n, 4.0, 4.0, 0) for region, n in counts_by_region.items()],
        STATS_SCHEMA,
    )


def test_computes_and_ranks_region_year_stats(spark):
    ranked_df = top_region_years(catalog_stats(create_df(spark, ALL_ROWS, RAW_SCHEMA)))
    assert [tuple(row) for row in ranked_df.collect()] == STATS_ROWS


def test_exact_avg_is_order_independent_and_handles_large_values(spark):
    rows = [make_raw_row(mag=mag) for mag in ("0.1", "0.2", "0.3")] + [
        make_raw_row(mag="1e30", place="B")
    ]
    for ordered_rows in (rows, rows[::-1]):
        stats_df = catalog_stats(
            create_df(spark, ordered_rows, RAW_SCHEMA), exact_avg=True
        )
        assert [row[3] for row in collect_sorted_rows(stats_df)] == [0.6 / 3, 1e30]


def test_exact_avg_avoids_cancellation_error_in_any_order(spark):
    groups = {
        "A": [1e30, 4.5, -1e30],
        "B": [-1e300, 3e299, -0.25],
        "C": [2.0**53, 1.0, -9e15],
    }
    rows = [
        make_raw_row(mag=mag, place=place)
        for place, mags in groups.items()
        for mag in mags
    ]
    expected = [float(sum(map(Fraction, mags))) / 3 for mags in groups.values()]
    for ordered_rows in (rows, rows[::-1]):
        stats_df = catalog_stats(
            create_df(spark, ordered_rows, RAW_SCHEMA), exact_avg=True
        )
        assert [row[3] for row in collect_sorted_rows(stats_df)] == expected


def test_exact_avg_rounds_sum_to_nearest_double_at_any_scale(spark):
    rng = random.Random(4)
    max_double = sys.float_info.max
    groups = [[2.0**60, 128.0, epsilon] for epsilon in (0.0, 1e-6, -1e-6)]
    groups += [
        [max_double, max_double, -max_double],
        [2.0**53, -(2.0**53)],
        [math.nextafter(2.0**57, 0)],
    ]
    for _ in range(150):
        max_exp = rng.choice([50, 55, 60, 70, 300, 1020])
        large_mags = [
            math.ldexp(rng.uniform(-1, 1), rng.randint(max_exp - 8, max_exp))
            for _ in range(3)
        ]
        large_mags = [float(round(mag)) for mag in large_mags]
        groups.append(
            [*large_mags, *[-mag for mag in large_mags[: rng.randint(0, 3)]], -4.123456]
        )
    rows = [
        make_raw_row(mag=mag, place=n) for n, mags in enumerate(groups) for mag in mags
    ]
    stats_df = catalog_stats(
        create_df(spark, rng.sample(rows, len(rows)), RAW_SCHEMA), exact_avg=True
    )
    assert dict(collect_sorted_rows(stats_df.select("region", "avg_mag"))) == {
        str(n): float(sum(round(Fraction(mag), 6) for mag in mags)) / len(mags)
        for n, mags in enumerate(groups)
    }
    assert get_executed_plan(stats_df).count("partial_sum") <= 3


def test_publish_serving_writes_only_changed_rows(spark, tmp_path):
    initial_counts = {f"r{n}": n**3 for n in range(10_000)}
    for region_counts in (
        initial_counts,
        initial_counts,
        {"r7": 2},
        initial_counts | {"r7": 2, "r8": 3, "new": 1},
    ):
        serving_df = publish_serving(counts(spark, **region_counts), str(tmp_path))
    change_counts = [
        views.get_keyed_view(spark, str(tmp_path)).changes(n).count() for n in (1, 2, 3)
    ]
    assert change_counts == [0, 1, 2] and len(list(tmp_path.glob("base/step=*"))) == 1
    assert (
        dict(collect_sorted_rows(serving_df.select("region", "num_quakes")))
        == region_counts
    )


def test_repeated_full_loads_retain_bounded_number_of_versions(spark, tmp_path):
    for load_index in range(10):
        stats_df = counts(spark, A=load_index, B=load_index).coalesce(1)
        serving_df = publish_serving(stats_df, str(tmp_path), retention=timedelta(0))
        assert len(list(tmp_path.glob("*/step=*"))) <= 5
    assert collect_sorted_rows(serving_df.select("num_quakes")) == [(9,), (9,)]


def test_dropped_rows_are_quarantined_idempotently(spark, tmp_path):
    for _ in range(2):
        raw_df = create_df(spark, ALL_ROWS, RAW_SCHEMA)
        outcomes_df = quarantine_dropped_rows(
            raw_df, str(tmp_path / "dropped"), run_id="first"
        )
    row_counts = {
        reason: len(rows) for reason, rows in DROPPED_ROWS_BY_REASON.items()
    } | {"kept": len(VALID_ROWS)}
    assert collect_sorted_rows(outcomes_df) == sorted(
        (outcome, n, n / len(ALL_ROWS)) for outcome, n in row_counts.items()
    )
    quarantined_rows = collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "dropped"))
    )
    assert len(quarantined_rows) == len(ALL_ROWS) - len(VALID_ROWS)
    assert set(quarantined_rows) == {
        (*row, reason)
        for reason, rows in DROPPED_ROWS_BY_REASON.items()
        for row in rows
    }


def test_batch_view_is_overwritten_and_serving_table_is_upserted(spark, tmp_path):
    table_name = unique_name("stats")
    serving_path = str(tmp_path / "serving")
    for stats_df in (
        counts(spark, A=1, B=1),
        counts(spark, B=2, C=2),
        counts(spark, B=2, C=2),
    ):
        view_df = save_batch_view(stats_df, table_name, str(tmp_path / "view"))
        serving_df = publish_serving(view_df, serving_path)
    assert collect_sorted_rows(view_df.select("region", "num_quakes")) == [
        ("B", 2),
        ("C", 2),
    ]
    assert collect_sorted_rows(serving_df.select("region_year", "num_quakes")) == [
        ("A_2019", 1),
        ("B_2019", 2),
        ("C_2019", 2),
    ]
    assert publish_serving(view_df, serving_path, mode="replace").count() == 2
    with pytest.raises(ValueError, match="mode"):
        publish_serving(view_df, serving_path, mode="append")


def test_refresh_preserves_view_on_failure_and_never_deletes_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not ours")
    table_name = unique_name("stats")
    initial_files = save_batch_view(
        counts(spark, A=1), table_name, str(tmp_path)
    ).inputFiles()
    failing_df = counts(spark, B=1).withColumn(
        "max_mag", raise_error("lost").cast("double")
    )
    with pytest.raises(Exception, match="lost"):
        save_batch_view(failing_df, table_name, str(tmp_path))
    assert spark.table(table_name).first().region == "A"
    assert (
        save_batch_view(counts(spark, C=1), table_name, str(tmp_path)).first().region
        == "C"
    )
    assert (tmp_path / "notes.txt").exists() and spark.read.orc(
        initial_files
    ).count() == 1


@pytest.mark.parametrize(
    "step", ["latest_run", "matching", "point_view", "drop_external_table"]
)
def test_interrupted_refresh_is_atomic(spark, tmp_path, monkeypatch, step):
    def raise_interrupted(*_):
        raise InterruptedError

    table_name = unique_name("stats")
    save_batch_view(counts(spark, A=1), table_name, str(tmp_path))
    monkeypatch.setattr(views, step, raise_interrupted)
    with pytest.raises(InterruptedError):
        save_batch_view(counts(spark, B=1), table_name, str(tmp_path))
    expected = "B" if step == "drop_external_table" else "A"
    assert [row.region for row in spark.table(table_name).collect()] == [expected]


def test_view_reopened_from_path_includes_reloaded_years(spark, tmp_path):
    table_name = unique_name("stats")
    path = str(tmp_path / "view")
    with pytest.raises(FileNotFoundError):
        open_batch_view(spark, table_name, path)
    save_batch_view(create_df(spark, STATS_ROWS, STATS_SCHEMA), table_name, path)
    replace_batch_year(counts(spark, Old=1), table_name, "2019")
    reloaded_rows = collect_sorted_rows(
        replace_batch_year(counts(spark, New=1), table_name, "2019")
    )
    assert (
        collect_sorted_rows(open_batch_view(spark, unique_name("unknown"), path))
        == reloaded_rows
    )


def test_batch_pipeline_is_idempotent(spark, tmp_path):
    download(tmp_path / "raw" / "a.csv", ALL_ROWS)
    paths = [str(tmp_path / name) for name in ("raw", "serving", "view")]
    table_name = unique_name("stats")
    for _ in range(2):
        serving_df = batch_pipeline(spark, paths[0], table_name, *paths[1:])
        assert collect_sorted_rows(serving_df) == sorted(
            (f"{row[0]}_{row[1]}", *row) for row in STATS_ROWS
        )


def test_reload_year_preserves_other_years(spark, tmp_path):
    table_name = unique_name("stats")
    save_batch_view(
        create_df(spark, STATS_ROWS, STATS_SCHEMA),
        table_name,
        str(tmp_path / "the view"),
    )
    download(
        tmp_path / "raw" / "a.csv",
        [make_raw_row(place="New"), make_raw_row(event_time="2021")],
    )
    other_year_rows = [row for row in STATS_ROWS if row[1] != "2019"]
    for _ in range(2):
        view_df = reload_year(spark, str(tmp_path / "raw"), table_name, "2019")
        assert collect_sorted_rows(view_df) == sorted(
            other_year_rows + [("New", "2019", 1, 4.5, 4.5, 0)]
        )
    reload_year(spark, str(tmp_path / "raw"), table_name, "2021")
    without_2020_df = reload_year(spark, str(tmp_path / "raw"), table_name, "2020")
    assert [row[1] for row in collect_sorted_rows(without_2020_df)] == [
        "0999",
        "2021",
        "2019",
    ]
    with pytest.raises(ValueError, match="four-digit"):
        replace_batch_year(without_2020_df, table_name, "2019') --")


def test_incremental_view_ingests_each_download_once(spark, tmp_path):
    view = IncrementalView(spark, str(tmp_path / "view"))
    raw_dir = tmp_path / "raw"
    for file_name, rows in [("a.csv", ALL_ROWS[2:5]), ("b.csv", ALL_ROWS[5:])]:
        view.create(create_df(spark, ALL_ROWS[:2], RAW_SCHEMA))
        download(raw_dir / file_name, rows)
        view.add_downloads(str(raw_dir))
        view.add_downloads(str(raw_dir))
    expected = [
        (*row, row[2] - 2 * (row[:2] == ("Arda", "2019"))) for row in STATS_ROWS
    ]
    assert_same_rows(collect_sorted_rows(view.read()), sorted(expected))


def test_merge_updates_event_only_for_strictly_newer_revision(spark, tmp_path):
    def create_revisions_df(*rows):
        return create_df(
            spark,
            [make_raw_row(id=i, updated=u, mag=m) for i, u, m in rows],
            RAW_SCHEMA,
        )

    events = CurrentEvents(spark, str(tmp_path))
    events.create(
        create_revisions_df(
            ("tie", "2", "1"), ("old", "2", "1"), ("undated", None, "1"), ("", "1", "1")
        )
    )
    updates_df = create_revisions_df(
        ("tie", "2", "9"),
        ("old", None, "9"),
        ("undated", "", "9"),
        ("new", None, "8"),
        ("new", None, "9"),
    )
    for _ in range(2):
        events.merge(updates_df)
        assert collect_sorted_rows(events.read().select("id", "mag", "action")) == [
            ("new", "9", "inserted"),
            ("old", "1", "kept"),
            ("tie", "1", "kept"),
            ("undated", "9", "updated"),
        ]
