"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql.functions import col, lit, when

from tests.support import create_df, get_executed_plan, count_scanned_rows
from tremorlake.jobs.serving import answer_requests
from tremorlake.operators.lookups import (
    bulk_lookup,
    merge_views,
    point_lookup,
    validate_requests,
)
from tremorlake.operators.messages import decode_events
from tremorlake.operators.statistics import catalog_stats, top_region_years
from tremorlake.operators.versions import latest_versions
from tremorlake.plans import catalog, estimates, serving
from tremorlake.schemas import SERVING_SCHEMA, SPEED_SCHEMA, STATS_COLUMNS
from tremorlake.sources import scratch
from tremorlake.sources.dataset import read_catalog, read_table
from tremorlake.sources.views import get_keyed_view, load_keyed_view, publish_serving

SINGLE_KEY_ROWS = [("A_1", "A", "1", 1, 4.0, 4.0, 0)]


@pytest.fixture(autouse=True)
def whole_plan_text(settings):
    settings({"spark.sql.maxMetadataStringLength": "2000"})


def get_scanned_columns(plan: str) -> list[str]:
    return re.findall(r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", plan)[1])


def test_batch_view_prunes_columns_and_shuffles_partial_aggregates_once(
    spark, data_dir
):
    plan = get_executed_plan(
        top_region_years(catalog_stats(read_catalog(spark, data_dir)))
    )
    assert get_scanned_columns(plan) == ["event_time", "mag", "place"]
    assert plan.count("Exchange") == 1
    assert "partial_count" in plan and "TakeOrderedAndProject" in plan
    assert plan.count("substring_index") == 1


def test_latest_versions_uses_partial_aggregation(spark, data_dir):
    plan = get_executed_plan(
        latest_versions(read_catalog(spark, data_dir), through="place")
    )
    assert "partial_max" in plan and len(get_scanned_columns(plan)) == 14


def test_decode_events_parses_json_once(spark, data_dir):
    plan = get_executed_plan(
        decode_events(read_table(spark, data_dir, "quake_messages"))
    )
    assert len(re.findall("from_json|JsonToStructs", plan)) == 1


def test_key_filter_is_pushed_down_to_all_merged_table_scans(spark, tmp_path):
    serving_df = load_keyed_view(
        create_df(spark, SINGLE_KEY_ROWS, SERVING_SCHEMA), f"{tmp_path}/a"
    )
    speed_table = get_keyed_view(spark, f"{tmp_path}/b")
    counters = create_df(spark, [("A_1", "A", "1", 1, 0)], SPEED_SCHEMA)
    speed_table.replace(counters)
    speed_table.commit(counters)
    plan = get_executed_plan(
        point_lookup(merge_views(serving_df, speed_table.read()), "A", 1)
    )
    assert plan.count("EqualTo(region_year,A_1)") == plan.count("FileScan") >= 3


def test_small_request_batch_prunes_row_groups_without_scratch_writes(
    spark, tmp_path, settings, monkeypatch
):
    stats = spark.range(400_000).selectExpr("string(id)", "'1'", "id", "4d", "4d", "0L")
    store_paths = [f"{tmp_path}/{name}" for name in ("serving", "speed")]
    for path in store_paths:
        publish_serving(stats.toDF(*STATS_COLUMNS), path)
    settings({"spark.sql.adaptive.enabled": "false"})
    monkeypatch.delattr(scratch, "scratch_folder")
    requested_ids = range(7, 400_000, 40_000)
    requests = create_df(
        spark, [(str(n), "1") for n in requested_ids], "region string, year string"
    )
    result = answer_requests(spark, requests, *store_paths)
    assert sorted(row.num_quakes for row in result.collect()) == [
        2 * n for n in requested_ids
    ]
    # Each request scans at most one 10,000-row row group per store.
    assert count_scanned_rows(result) <= 10 + 2 * 10 * 10_000


def test_key_filter_is_pushed_down_to_cell_dump_scans(spark, data_dir):
    plan = get_executed_plan(
        point_lookup(serving.build_merged_view(spark, data_dir), "A", 1)
    )
    assert plan.count("EqualTo(row_key,A_1)") == 2


@pytest.mark.parametrize(
    "plan",
    [
        catalog.strongest_events,
        catalog.top_regions_per_year,
        estimates.catalog_stratified_sample,
    ],
)
def test_rankings_apply_window_group_limit_before_shuffle(spark, data_dir, plan):
    assert re.search(
        r"WindowGroupLimit .*Partial", get_executed_plan(plan(spark, data_dir))
    )


def test_bulk_lookup_uses_skew_join_for_hot_key(spark, settings):
    settings(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1000",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1000",
        }
    )
    region = when(col("id") % 100 > 0, "A").otherwise(col("id").cast("string"))
    requests = spark.range(20_000, numPartitions=8).select(
        "id", region.alias("region"), lit("1").alias("year")
    )
    merged = merge_views(
        create_df(spark, SINGLE_KEY_ROWS, SERVING_SCHEMA),
        create_df(spark, [], SPEED_SCHEMA),
    )
    result = bulk_lookup(validate_requests(requests)[0], merged)
    assert len(result.collect()) == 20_000
    assert "skew=true" in get_executed_plan(result)
