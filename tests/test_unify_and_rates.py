"""Tests for the unified catalog and the rate map, using synthetic events."""

import random
import re

import pytest

from tests.support import (
    create_df,
    format_timestamp,
    make_raw_row,
    collect_sorted_rows,
)
from tremorlake.jobs.unify import (
    read_preferred_ids,
    read_unified_catalog,
    unify_catalog,
)
from tremorlake.operators.statistics import catalog_stats
from tremorlake.schemas import RAW_SCHEMA, RAW_COLUMNS

START_MILLIS = 1_546_300_800_000


def test_transitive_duplicates_merge_into_preferred_entry(spark, tmp_path):
    def make_entry(event_id: str, net: str, seconds: int, **fields) -> tuple:
        return make_raw_row(
            id=event_id,
            net=net,
            event_time=format_timestamp(START_MILLIS + 1000 * seconds),
            **fields,
        )

    rows = [
        make_entry("a", "aa", 0, updated="2030"),
        make_entry("b", "bb", 16, status="reviewed", updated=None),
        make_entry("c", "aa", 32, status="reviewed"),
        make_entry("d", "bb", 48, status="reviewed"),
        make_entry("same network", "bb", 64),
        make_entry("no network", "", 0),
    ]
    unify_catalog(create_df(spark, rows, RAW_SCHEMA), str(tmp_path))
    events = read_unified_catalog(spark, str(tmp_path))
    assert events.columns == [*RAW_COLUMNS, "num_entries"]
    unmatched_ids = ["no network", "same network"]
    assert collect_sorted_rows(events.select("id", "num_entries")) == [
        ("c", 4),
        *[(event_id, 1) for event_id in unmatched_ids],
    ]
    assert collect_sorted_rows(read_preferred_ids(spark, str(tmp_path))) == [
        *[(event_id, "c") for event_id in "abcd"],
        *[(event_id, event_id) for event_id in unmatched_ids],
    ]
    assert catalog_stats(events).first().num_quakes == 3


def test_unify_catalog_handles_duplicates_missing_values_and_empty_input(
    spark, tmp_path
):
    rows = [
        make_raw_row(id="a", updated=None),
        make_raw_row(id="b", net="bb", place=None),
        make_raw_row(id="no network", net=None),
        make_raw_row(id="no epicenter", net="cc", latitude=None),
        make_raw_row(id="blast", net="cc"),
        make_raw_row(id="blast", net="cc", updated="2030", type="explosion"),
        make_raw_row(id=None, net="cc"),
        make_raw_row(id="", net="cc"),
    ]
    path = str(tmp_path)
    unify_catalog(create_df(spark, rows * 2, RAW_SCHEMA), path)
    assert set(collect_sorted_rows(read_unified_catalog(spark, path))) == {
        (*rows[1], 2),
        (*rows[2], 1),
    }
    expected_ids = [("a", "b"), ("b", "b"), ("no network", "no network")]
    assert collect_sorted_rows(read_preferred_ids(spark, path)) == expected_ids

    unify_catalog(create_df(spark, [], RAW_SCHEMA), path)
    assert (
        read_unified_catalog(spark, path).isEmpty()
        and read_preferred_ids(spark, path).isEmpty()
    )
    assert read_preferred_ids(spark, path).columns == ["id", "preferred_id"]
