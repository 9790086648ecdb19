import time
from datetime import timedelta
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, raise_error, xxhash64

from tests.support import create_df, collect_sorted_rows
from tremorlake.operators import joins
from tremorlake.sources import tables
from tremorlake.sources.folders import matching
from tremorlake.sources.scratch import (
    materialize,
    run_in_stages,
    get_checkpoint_root,
    temporary_steps,
)
from tremorlake.sources.tables import AppendTable, KeyedTable

ZERO_RETENTION_OPTIONS = {"retention": timedelta(0)}


def create_key_value_df(spark, **values):
    return create_df(spark, list(values.items()), "key string, value int")


def test_upserts_replace_rows_and_old_versions_stay_readable(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.replace(create_key_value_df(spark, a=1, b=1))
    table.commit(create_key_value_df(spark, b=2, c=2))
    table.commit(create_key_value_df(spark, c=None))
    assert collect_sorted_rows(table.read()) == [("a", 1), ("b", 2), ("c", None)]
    assert collect_sorted_rows(table.read(before=2)) == [("a", 1), ("b", 2), ("c", 2)]
    assert collect_sorted_rows(table.changes(1)) == [("b", 2), ("c", 2)]


def test_versions_are_sorted_numerically(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    for version in (1, 9, 10):
        table.commit(create_key_value_df(spark, a=version), version)
    assert (
        collect_sorted_rows(table.read()),
        collect_sorted_rows(table.changes(1)),
    ) == ([("a", 10)], [("a", 1)])


def test_commit_is_idempotent_per_version(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path))
    table.commit(create_key_value_df(spark, a=1), version=1)
    table.commit(create_key_value_df(spark, a=2), version=1)
    table.commit(create_key_value_df(spark), version=2)
    assert (table.version(), collect_sorted_rows(table.read())) == (2, [("a", 1)])


def test_failed_write_is_not_visible_and_can_be_retried(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(create_key_value_df(spark, a=1))
    failing_df = spark.range(2).select(
        lit("a").alias("key"), raise_error("lost").cast("int")
    )
    with pytest.raises(Exception, match="lost"):
        table.replace(failing_df.toDF("key", "value"))
    assert collect_sorted_rows(table.read()) == [("a", 1)]
    table.replace(create_key_value_df(spark, b=2))
    assert collect_sorted_rows(table.read()) == [("b", 2)]


def test_compaction_preserves_data_and_deletes_only_owned_folders(spark, tmp_path):
    KeyedTable(spark, str(tmp_path), ["key"]).replace(create_key_value_df(spark, old=0))
    # Simulate a base written by another process.
    tables._owned_folders.clear()
    table = KeyedTable(
        spark, str(tmp_path), ["key"], max_deltas=1, **ZERO_RETENTION_OPTIONS
    )
    for version in range(1, 7):
        table.commit(
            create_key_value_df(spark, last=version, **{f"k{version}": version})
        )
    assert dict(collect_sorted_rows(table.read())) == {"old": 0, "last": 6} | {
        f"k{n}": n for n in range(1, 7)
    }
    assert dict(collect_sorted_rows(table.read(before=6)))["last"] == 5
    folders = {
        path.parent.name + path.name[len("step=")] for path in tmp_path.glob("*/step=*")
    }
    assert folders == {"base0", "base4", "delta5", "delta6", "base6"}
    assert (
        len(table.expired()) == 4
        and not KeyedTable(spark, str(tmp_path), ["key"]).expired()
    )


def test_snapshot_stays_readable_across_commits_until_retention_expires(
    spark, tmp_path, monkeypatch
):
    table = KeyedTable(spark, str(tmp_path), ["id"], retention=timedelta(minutes=30))

    def commit_values(*values: int) -> None:
        for value in values:
            table.commit(spark.sql(f"SELECT {value % 3} AS id, {value} AS n"))

    commit_values(*range(16))
    snapshot_df, (file, *_) = table.read(), table.read().inputFiles()
    commit_values(*range(16, 116))
    assert collect_sorted_rows(snapshot_df) == [(0, 15), (1, 13), (2, 14)]
    future_clock = SimpleNamespace(time=lambda: time.time() + 30 * 60)
    monkeypatch.setattr("tremorlake.sources.folders.time", future_clock)
    commit_values(116)
    assert not matching(spark, file) and len(list(tmp_path.glob("*/step=*"))) <= 18
    assert collect_sorted_rows(table.read()) == [(0, 114), (1, 115), (2, 116)]


def test_concurrent_rewrite_and_compaction_preserve_both_changes(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), max_deltas=3, **ZERO_RETENTION_OPTIONS)

    def commit_versions(*versions: int) -> None:
        for version in versions:
            table.commit(spark.range(version, version + 1, numPartitions=1), version)

    commit_versions(1, 2)
    snapshot_df, snapshot_version = table.snapshot()
    commit_versions(3, 4)
    table.rewrite(snapshot_df.filter("id = 2"), snapshot_version)
    assert collect_sorted_rows(table.read()) == [(2,), (3,), (4,)]
    commit_versions(5, 6, 7, 8)
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(spark.range(2, 9))


def test_rewrite_completed_during_listing_is_not_treated_as_superseded(spark, tmp_path):
    writer, rewriter = (
        AppendTable(spark, str(tmp_path), **ZERO_RETENTION_OPTIONS) for _ in range(2)
    )
    writer.commit(spark.range(2), 1)

    def list_with_concurrent_rewrite():
        stale_listing = AppendTable._listed(writer)
        rewriter.rewrite(spark.range(1), 1)
        return stale_listing

    writer._listed = list_with_concurrent_rewrite
    writer.commit(spark.range(5, 6), 2)
    assert collect_sorted_rows(rewriter.read()) == [(0,), (5,)]


def test_increments_accumulate_on_base_across_compactions(spark, tmp_path):
    def create_counts_df(**counts):
        rows = [(key, key.upper(), n) for key, n in counts.items()]
        return create_df(spark, rows, "key string, label string, n bigint").coalesce(1)

    table = KeyedTable(spark, str(tmp_path), ["key"], max_deltas=2)
    table.replace(create_counts_df(a=10, old=1))
    for version in (1, 2, 2, 3, 4, 5):
        table.add(create_counts_df(a=1, b=version), version)
    assert collect_sorted_rows(table.read()) == [
        ("a", "A", 15),
        ("b", "B", 15),
        ("old", "OLD", 1),
    ]
    with pytest.raises(ValueError, match="both"):
        table.commit(create_counts_df(a=0))


def create_range_df(spark, num_rows):
    return spark.range(num_rows, numPartitions=1).select(
        "id", xxhash64("id").alias("value")
    )


def test_small_commits_do_not_rewrite_large_table(spark, tmp_path):
    table, expected = (
        KeyedTable(
            spark, str(tmp_path), ["id"], max_deltas=2, **ZERO_RETENTION_OPTIONS
        ),
        {},
    )
    table.replace(create_range_df(spark, 50_000))
    for version in range(1, 11):
        expected_before = dict(expected)
        changes = {0: version, version % 4: version, 49_995 + version: version}
        table.commit(
            create_df(spark, list(changes.items()), "id bigint, value bigint").coalesce(
                1
            )
        )
        expected |= changes
        assert len(list(tmp_path.glob("delta/step=*"))) <= 5
    assert len(list(tmp_path.glob("base/step=*"))) == 1

    def collect_changes(df):
        return dict(collect_sorted_rows(df.filter(col("value") != xxhash64("id"))))

    reopened = KeyedTable(spark, str(tmp_path), ["id"], max_deltas=2)
    assert (
        collect_changes(reopened.read()) == expected
        and reopened.read().count() == 50_006
    )
    assert (
        collect_changes(reopened.read(before=10)) == expected_before
        and collect_changes(reopened.changes(10)) == changes
    )

    reopened.commit(create_range_df(spark, 30_000))
    assert len(list(tmp_path.glob("base/step=*"))) == 2
    assert collect_changes(reopened.read()) == {
        key: version for key, version in expected.items() if key >= 30_000
    }


@pytest.mark.parametrize("filter_keys", [1, joins.FILTER_KEYS])
def test_filter_by_keys_matches_rows_via_filter_or_join(
    spark, monkeypatch, filter_keys
):
    monkeypatch.setattr(joins, "FILTER_KEYS", filter_keys)
    df = create_df(
        spark, [(1, "a"), (2, "b"), (3, "c"), (4, None)], "value int, key string"
    )
    keys_df = create_df(spark, [("a",), ("a",), ("c",), ("z",), (None,)], "key string")
    assert collect_sorted_rows(joins.filter_by_keys(df, keys_df, "key")) == [
        (1, "a"),
        (3, "c"),
    ]
    assert collect_sorted_rows(joins.filter_by_keys(df, keys_df.limit(0), "key")) == []


def test_rows_scanned_for_few_keys_is_independent_of_table_size(spark, tmp_path):
    def count_scanned_rows(num_rows):
        table = KeyedTable(spark, str(tmp_path / str(num_rows)), ["id"])
        table.replace(create_range_df(spark, num_rows))
        matched_df = joins.filter_by_keys(
            table.read(), spark.range(5, 30_000, 20_000), "id"
        )
        assert len(matched_df.collect()) == 2
        scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    assert count_scanned_rows(40_000) == count_scanned_rows(800_000) < 40_000


def test_supports_paths_with_spaces_and_special_characters(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "a b+c%20=d"), ["key"])
    table.replace(create_key_value_df(spark, a=1))
    table.commit(create_key_value_df(spark, a=2))
    assert collect_sorted_rows(table.read()) == [("a", 2)]


def test_materialize_writes_to_checkpoint_root(spark):
    file, *_ = materialize(spark.range(3)).inputFiles()
    assert get_checkpoint_root(spark).removeprefix("file:") in file


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(SimpleNamespace(conf={}, sparkContext=context))


def test_append_table_compaction_bounds_folder_count_and_preserves_rows(
    spark, tmp_path
):
    table = AppendTable(
        spark, str(tmp_path), ["id"], max_deltas=4, **ZERO_RETENTION_OPTIONS
    )
    folder_counts = []
    for version in range(1, 53):
        table.commit(spark.range(version, version + 1, numPartitions=1), version)
        folder_counts.append(len(list(tmp_path.glob("delta/step=*"))))
    assert max(folder_counts) <= 18
    assert collect_sorted_rows(
        AppendTable(spark, str(tmp_path)).read()
    ) == collect_sorted_rows(spark.range(1, 53))
    assert (
        collect_sorted_rows(table.changes(52)) == [(52,)]
        and table.read(before=52).count() == 51
    )


def test_temporary_steps_deletes_only_results_created_in_scope(spark):
    retained_df = materialize(spark.range(3))
    with temporary_steps(spark):
        temp_files = materialize(spark.range(3)).inputFiles()
    assert (
        temp_files and not matching(spark, temp_files[0]) and retained_df.count() == 3
    )


def test_run_in_stages_retains_only_input_and_final_result(spark):
    files, source_df = [], materialize(spark.range(3))

    def double_ids(df):
        doubled_df = materialize(df.selectExpr("2 * id AS id"))
        files.extend([df.inputFiles()[0], doubled_df.inputFiles()[0]])
        return doubled_df

    assert collect_sorted_rows(run_in_stages(source_df, [double_ids] * 3)) == [
        (0,),
        (16,),
        (8,),
    ]
    assert [bool(matching(spark, file)) for file in files] == [True] + [False] * 5


def test_commit_skips_success_marker_checks_in_superseded_folders(
    spark, tmp_path, monkeypatch
):
    table = AppendTable(spark, str(tmp_path))
    success_markers = []
    table.commit(spark.range(2), version=400)
    # Simulate a compaction of 400 versions, followed by an interrupted compaction.
    next(tmp_path.glob("delta/*")).rename(tmp_path / "delta/step=400-1-merged")
    for version in range(1, 401):
        (tmp_path / f"delta/step={version}-{version}-single").mkdir()
        (tmp_path / f"delta/step={version}-{version}-single/_SUCCESS").touch()
    (tmp_path / "delta/step=400-0-stopped").mkdir()

    def spy_on_matching(*args):
        paths = matching(*args)
        success_markers.extend(path for path in paths if path.endswith("_SUCCESS"))
        return paths

    monkeypatch.setattr(tables, "matching", spy_on_matching)
    table.commit(spark.range(2, 3))
    assert (
        collect_sorted_rows(table.read()) == [(0,), (1,), (2,)]
        and table.expired() == []
    )
    assert len(success_markers) < 10
    assert (
        len(AppendTable(spark, str(tmp_path), **ZERO_RETENTION_OPTIONS).expired())
        == 400
    )
