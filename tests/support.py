"""Test helpers for building small tables and comparing results."""

import math
import os
import threading
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tremorlake.plans.expected import expected_sql
from tremorlake.schemas import RAW_COLUMNS
from tremorlake.sources.dataset import TABLE_SCHEMAS, table_path

MARCH_START = datetime(2025, 3, 1, tzinfo=UTC)


def at(seconds: float) -> datetime:
    return MARCH_START + timedelta(seconds=seconds)


def format_timestamp(epoch_millis: int) -> str:
    """Format epoch milliseconds as the ISO 8601 string used in the catalog."""
    timestamp = datetime(1970, 1, 1) + timedelta(milliseconds=epoch_millis)
    return timestamp.isoformat(timespec="milliseconds") + "Z"


def make_raw_row(**fields) -> tuple:
    """Build a raw catalog row for a typical earthquake, overriding defaults with `fields`."""
    row = {
        "event_time": "2019-01-01T00:00:00.000Z",
        "latitude": "10",
        "longitude": "20",
        "depth": "10",
        "mag": "4.5",
        "net": "aa",
        "id": "e1",
        "updated": "2019-02-01T00:00:00.000Z",
        "place": "10 km N of Town, Arda",
        "type": "earthquake",
    } | fields
    return tuple(
        None if row.get(name) is None else str(row[name]) for name in RAW_COLUMNS
    )


def _to_arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(rows, schema))


def write_rows(path, rows: list[tuple], schema: str) -> None:
    """Write the rows to a single Parquet file."""
    os.makedirs(os.path.dirname(path), exist_ok=True)
    pq.write_table(_to_arrow_table(rows, schema), path)


def write_dataset(folder, **tables: list[tuple]) -> str:
    """Write a dataset directory, leaving any table not given in `tables` empty."""
    for name, schema in TABLE_SCHEMAS.items():
        write_rows(table_path(str(folder), name), tables.get(name, []), schema)
    return str(folder)


def _to_sorted_tuples(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        non_float_keys = [
            (value is None, str(value)) for value in row if not isinstance(value, float)
        ]
        return [
            non_float_keys,
            [f"{value:.6e}" for value in row if isinstance(value, float)],
        ]

    def normalize_timezone(value):
        return value.astimezone(UTC) if isinstance(value, datetime) else value

    columns = [
        [normalize_timezone(value) for value in column.to_pylist()]
        for column in table.columns
    ]
    return sorted(zip(*columns), key=sort_key)


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order."""
    return _to_sorted_tuples(df.toArrow())


def run_duckdb_query(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against a dataset directory."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def query_with_common_ctes(data_dir: str, sql: str) -> list[tuple]:
    """Run a query that can reference the CTEs shared by the plans' SQL."""
    statement = expected_sql("batch_view_refresh")
    return _to_sorted_tuples(
        run_duckdb_query(
            data_dir, statement[: statement.rindex("SELECT * FROM (")] + sql
        )
    )


def _values_equal(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-8, abs_tol=1e-7) or (
            math.isnan(a) and math.isnan(b)
        )
    return type(a) is type(b) and a == b


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, plan_name: str, data_dir: str) -> int:
    """Assert that the columns and rows match the plan's reference SQL, and return the row count."""
    expected = run_duckdb_query(data_dir, expected_sql(plan_name))
    assert df.columns == expected.column_names
    assert_same_rows(collect_sorted_rows(df), _to_sorted_tuples(expected))
    return expected.num_rows


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_scanned_rows(df: DataFrame) -> int:
    """Return the number of rows scanned by a collected DataFrame. Requires AQE to be disabled."""
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(n).metrics().apply("numOutputRows").value()
        for n in range(scans.size())
    )


@contextmanager
def losing_shuffle_output(spark: SparkSession) -> Iterator[None]:
    """Simulate executor loss by unregistering all shuffle output once per job.

    Fails unless at least one stage is retried.
    """
    status_tracker = spark.sparkContext.statusTracker()
    map_output_tracker = spark._jsc.sc().env().mapOutputTracker()
    stop_event = threading.Event()
    affected_job_ids = set()

    def drop_shuffle_output() -> None:
        while not stop_event.wait(0.002):
            if new_job_ids := set(status_tracker.getActiveJobsIds()) - affected_job_ids:
                map_output_tracker.removeOutputsOnExecutor("driver")
                affected_job_ids.update(new_job_ids)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(drop_shuffle_output)
        try:
            yield
        finally:
            stop_event.set()
        future.result()
    jobs = filter(None, map(status_tracker.getJobInfo, affected_job_ids))
    stages = filter(
        None,
        (
            status_tracker.getStageInfo(stage_id)
            for job in jobs
            for stage_id in job.stageIds
        ),
    )
    assert any(stage.currentAttemptId for stage in stages)
