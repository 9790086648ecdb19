"""Storage for the views: the catalog-registered batch view and the keyed serving and speed tables."""

import logging
import re
from collections.abc import Callable
from datetime import timedelta

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tremorlake.operators.cells import import_cells
from tremorlake.operators.joins import collect_keys_if_small
from tremorlake.operators.lookups import merge_views
from tremorlake.operators.statistics import with_row_key
from tremorlake.schemas import (
    COUNTER_COLUMNS,
    SERVING_COLUMNS,
    STATS_SCHEMA,
    STATS_COLUMNS,
)
from tremorlake.sources.folders import (
    drop_external_table,
    has_completed_runs,
    latest_run,
    write_success_marker,
    writer_with_success_marker,
    matching,
    next_run_path,
    point_view,
    writer_without_success_marker,
)
from tremorlake.sources.scratch import unique_name
from tremorlake.sources.tables import RETENTION, KeyedTable

log = logging.getLogger(__name__)

# A load can be as large as the base table, so limit the number of uncompacted deltas.
_MAX_SEPARATE_LOADS = 2


def _resolve_view_path(spark: SparkSession, table: str, path: str | None) -> str:
    return path or f"{spark.conf.get('spark.sql.warehouse.dir')}/{table}"


def _get_table_detail(spark: SparkSession, table: str, entry: str) -> str | None:
    details = spark.sql(
        "DESCRIBE TABLE EXTENDED IDENTIFIER(:table)", args={"table": table}
    )
    return next(
        (row.data_type for row in details.collect() if row.col_name == entry), None
    )


def _get_backing_table(spark: SparkSession, table: str) -> str | None:
    """Return the name of the ORC table backing a batch view, or None if there is none."""
    view_sql = (
        _get_table_detail(spark, table, "View Text")
        if spark.catalog.tableExists(table)
        else None
    )
    match = re.fullmatch(
        rf"SELECT \* FROM ({re.escape(table)}_[0-9a-f]{{32}})", view_sql or ""
    )
    return match and match[1]


def _set_year_partition_location(
    spark: SparkSession, stored: str, year: str, folder: str
) -> None:
    partition_spec = f"PARTITION (year = '{year}')"
    for clause in (f"ADD IF NOT EXISTS {partition_spec}", f"{partition_spec} SET"):
        spark.sql(
            f"ALTER TABLE {stored} {clause} LOCATION :folder", args={"folder": folder}
        )


def save_batch_view(
    stats: DataFrame,
    table: str,
    path: str | None = None,
    audit: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """Atomically replace the named ORC table with `stats` and return its rows.

    Files are written to a new directory under `path` (by default, under the warehouse), partitioned
    by year. Even if the write is interrupted, readers see either all old rows or all new rows.
    `audit` receives the written rows before they are published and can raise to abort the swap.
    """
    spark = stats.sparkSession
    run_path = next_run_path(spark, _resolve_view_path(spark, table, path))
    output_df = stats.select(*STATS_COLUMNS).hint("rebalance", "year")
    writer_without_success_marker(output_df).orc(run_path, partitionBy="year")
    if audit:
        audit(spark.read.schema(STATS_SCHEMA).orc(run_path).select(*STATS_COLUMNS))
    write_success_marker(spark, run_path)
    return open_batch_view(spark, table, path)


def open_batch_view(
    spark: SparkSession, table: str, path: str | None = None
) -> DataFrame:
    """Register the latest batch view under `path` as `table`, including reloaded year partitions.

    This also restores a view that is missing from the session's catalog. The backing ORC table is
    created under a unique name, and `table` is then switched to it atomically.
    """
    path = _resolve_view_path(spark, table, path)
    if not has_completed_runs(spark, path):
        raise FileNotFoundError(f"no batch view was saved in {path}")
    run_path = latest_run(spark, path)
    backing_table = unique_name(table)
    previous_table = _get_backing_table(spark, table)
    spark.sql(
        f"CREATE TABLE {backing_table} ({STATS_SCHEMA}) USING orc PARTITIONED BY (year) LOCATION :folder",
        args={"folder": run_path},
    )
    spark.catalog.recoverPartitions(backing_table)
    for reload_path in matching(spark, f"{run_path}-reloads/[0-9][0-9][0-9][0-9]"):
        if has_completed_runs(spark, reload_path):
            _set_year_partition_location(
                spark, backing_table, reload_path[-4:], latest_run(spark, reload_path)
            )
    point_view(spark, table, f"SELECT * FROM {backing_table}")
    if previous_table:
        drop_external_table(spark, previous_table)
    return read_batch_view(spark, table)


def unregister_batch_view(spark: SparkSession, table: str) -> None:
    """Drop a batch view from the catalog, keeping its files so it can be reopened."""
    if not (backing_table := _get_backing_table(spark, table)):
        raise ValueError(f"{table} is not a saved batch view")
    spark.sql(f"DROP VIEW {table}")
    drop_external_table(spark, backing_table)


def read_batch_view(spark: SparkSession, table: str) -> DataFrame:
    """Return the rows of a saved batch view."""
    return spark.table(table).select(*STATS_COLUMNS)


def replace_batch_year(stats: DataFrame, table: str, year: str) -> DataFrame:
    """Overwrite one year partition of a saved batch view with that year's rows from `stats`.

    The rows are written to a new directory next to the table's, and the partition location is
    updated. If `stats` has no rows for the year, the partition becomes empty.
    """
    if not re.fullmatch(r"[0-9]{4}", year):
        raise ValueError(f"not a four-digit year: {year!r}")
    spark = stats.sparkSession
    if not (backing_table := _get_backing_table(spark, table)):
        raise ValueError(f"{table} is not a saved batch view")
    run_path = next_run_path(
        spark, f"{_get_table_detail(spark, backing_table, 'Location')}-reloads/{year}"
    )
    year_df = stats.select(*STATS_COLUMNS).filter(stats["year"] == year)
    writer_with_success_marker(year_df.drop("year")).orc(run_path)
    _set_year_partition_location(spark, backing_table, year, run_path)
    return read_batch_view(spark, table)


def get_keyed_view(spark: SparkSession, path: str, **upkeep) -> KeyedTable:
    """Return the serving or speed table at `path`. Writers may set `retention` and `max_deltas`."""
    return KeyedTable(spark, path, ["region_year"], **upkeep)


def load_keyed_view(
    df: DataFrame, path: str, mode: str = "upsert", retention: timedelta = RETENTION
) -> DataFrame:
    """Load rows keyed by `region_year` into a keyed table and return its contents.

    'upsert' keeps existing keys that are missing from `df` and writes only new or changed rows.
    'replace' drops those keys and rewrites the table in key order. Superseded data stays readable
    for `retention`.
    """
    if mode not in ("upsert", "replace"):
        raise ValueError(f"mode must be 'upsert' or 'replace', not {mode!r}")
    table = get_keyed_view(
        df.sparkSession, path, max_deltas=_MAX_SEPARATE_LOADS, retention=retention
    )
    if mode == "upsert" and table.exists():
        existing_df = table.read().select(df.columns)
        if (keys := collect_keys_if_small(df, "region_year")) is not None:
            existing_df = existing_df.filter(col("region_year").isin(keys))
        table.commit(df.subtract(existing_df))
    else:
        table.replace(df.repartitionByRange(*table.key))
    return table.read()


def publish_serving(
    stats: DataFrame, path: str, mode: str = "upsert", retention: timedelta = RETENTION
) -> DataFrame:
    """Add row keys to a batch view, load it into the serving table and return the table's rows."""
    return load_keyed_view(with_row_key(stats), path, mode, retention).select(
        *SERVING_COLUMNS
    )


def open_store(
    spark: SparkSession, path: str, columns: list[str] = STATS_COLUMNS
) -> DataFrame:
    """Read a keyed table or a Parquet dump of wide-column cells. Any other format raises an error.

    A cutover table contains both views. Its speed rows are returned if `columns` is
    `COUNTER_COLUMNS`, and its batch rows otherwise.
    """
    table = get_keyed_view(spark, path)
    if not table.exists():
        return import_cells(spark.read.parquet(path), columns)
    df = table.read()
    if "is_batch" in df.columns:
        df = df.filter(col("is_batch") == (columns != COUNTER_COLUMNS))
    return df.select("region_year", *columns)


def load_merged_view(
    spark: SparkSession, serving_path: str, speed_path: str
) -> DataFrame:
    """Merge both stores, falling back to the batch store if the speed store cannot be opened.

    Stale results are acceptable, but results without the batch store would be incorrect, so a
    missing batch store is an error.
    """
    serving = open_store(spark, serving_path)
    try:
        speed = open_store(spark, speed_path, COUNTER_COLUMNS)
    except (PySparkException, Py4JJavaError) as error:
        cause = str(error).splitlines()[0]
        log.warning(
            "speed store %s is unavailable, using the batch store: %s",
            speed_path,
            cause,
        )
        speed = serving.limit(0)
    return merge_views(serving, speed)
