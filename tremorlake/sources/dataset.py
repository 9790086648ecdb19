"""Read and replay a dataset directory of captured inputs for all layers, one Parquet table each."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tremorlake import schemas
from tremorlake.sources.downloads import land_lines
from tremorlake.sources.folders import ensure_folder
from tremorlake.sources.scratch import scratch_folder

TABLE_SCHEMAS = {
    "quake_catalog": schemas.RAW_SCHEMA,
    "catalog_lines": schemas.LINE_SCHEMA,
    "quake_submissions": schemas.FORM_SCHEMA,
    "quake_messages": schemas.MESSAGE_SCHEMA,
    "lookup_requests": schemas.REQUEST_SCHEMA,
    "stats_cells": schemas.CELL_SCHEMA,
    "speed_cells": schemas.CELL_SCHEMA,
    "region_aliases": schemas.ALIAS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def table_glob(data_dir: str, name: str) -> str:
    """Return a glob matching only this table. File streams need a glob to read a single file."""
    return f"{data_dir}/{name}.{{parquet}}"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw catalog."""
    return read_table(spark, data_dir, "quake_catalog")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Replay a whole table as a stream."""
    return spark.readStream.schema(TABLE_SCHEMAS[name]).parquet(
        table_glob(data_dir, name)
    )


def land_downloads(spark: SparkSession, data_dir: str) -> str:
    """Write the captured download lines as CSV files to a new directory and return its path."""
    path = scratch_folder(spark, "downloads")
    land_lines(read_table(spark, data_dir, "catalog_lines"), path)
    return path


class TableReplayer:
    """Replay a captured table as a stream, one time interval at a time, in chronological order.

    The `time` column determines when each row is emitted and must not be null.
    """

    def __init__(self, df: DataFrame, time: str):
        self._rows = df
        self._time = col(time)
        self._was_due = lit(False)
        spark = df.sparkSession
        self._inbox = ensure_folder(spark, scratch_folder(spark, "inbox"))
        self.stream = spark.readStream.schema(df.schema).parquet(self._inbox)

    def deliver(self, until: datetime | None = None) -> None:
        """Emit the pending rows earlier than `until`, or all remaining rows if it is None."""
        is_due = lit(True) if until is None else self._time < until
        self._rows.filter(is_due & ~self._was_due).write.mode("append").parquet(
            self._inbox
        )
        self._was_due = is_due
