"""Tests for every plan on the sample, edge-case and empty datasets."""

import inspect
import threading
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from tests.odd_data import make_edge_case_tables
from tests.support import (
    assert_matches_sql,
    get_executed_plan,
    write_dataset,
    write_rows,
)
from tremorlake.plans import all_plans
from tremorlake.plans.expected import names_with_sql
from tremorlake.schemas import MESSAGE_SCHEMA
from tremorlake.sources.dataset import table_path

PLANS = all_plans()
UNSCALABLE_OPERATORS = [
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
]
CASES = [(name, "sample") for name in names_with_sql()]
CASES += [(name, dataset) for dataset in ("odd", "empty") for name in PLANS]

# Physical plans of the intermediate results materialized by the current thread.
stored_steps = threading.local()


def check(spark, name: str, dataset: str, folder: str) -> None:
    stored_steps.plans = []
    result = PLANS[name](spark, folder)
    plan_text = "\n".join([*stored_steps.plans, get_executed_plan(result)])
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan_text]
    if dataset == "empty":
        assert len(result.collect()) == (22 if name == "catalog_column_profile" else 0)
    elif name in names_with_sql():
        num_rows = assert_matches_sql(result, name, folder)
        assert num_rows > 0 or dataset == "odd"
    else:
        result.collect()


@pytest.fixture(scope="module")
def checks(request, spark, data_dir, tmp_path_factory):
    """Run the selected cases on four threads, since each mostly waits for small Spark jobs."""
    dataset_dirs = {
        "sample": data_dir,
        "odd": write_dataset(tmp_path_factory.mktemp("odd"), **make_edge_case_tables()),
        "empty": write_dataset(tmp_path_factory.mktemp("empty")),
    }
    selected_tests = [
        item for item in request.session.items if "checks" in item.fixturenames
    ]
    cases = [
        (item.callspec.params["name"], item.callspec.params["dataset"])
        for item in selected_tests
    ]
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **options):
        if hasattr(stored_steps, "plans"):
            stored_steps.plans.append(get_executed_plan(writer._df))
        original_parquet(writer, *args, **options)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
        pool = ThreadPoolExecutor(4)
        yield {
            case: pool.submit(check, spark, *case, dataset_dirs[case[1]])
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


def test_assert_matches_sql_detects_wrong_values_and_missing_rows(spark, data_dir):
    result = PLANS["stats_rollup"](spark, data_dir)
    for incorrect_df in (
        result.withColumn("avg_mag", result.avg_mag + 1e-6),
        result.offset(1),
    ):
        with pytest.raises(AssertionError):
            assert_matches_sql(incorrect_df, "stats_rollup", data_dir)


def test_reads_table_from_directory_of_parquet_files(spark, tmp_path):
    messages = make_edge_case_tables()["quake_messages"]
    table_dir = table_path(str(tmp_path / "split"), "quake_messages")
    for part in range(3):
        write_rows(f"{table_dir}/{part}.parquet", messages[part::3], MESSAGE_SCHEMA)
    single_file_dataset = write_dataset(tmp_path / "whole", quake_messages=messages)
    result = PLANS["speed_view_stream"](spark, str(tmp_path / "split"))
    assert_matches_sql(result, "speed_view_stream", single_file_dataset)
