"""Directory utilities for any Hadoop-compatible file system.

Output is replaced by writing a new numbered run directory next to the old ones, never by deleting
a path. Readers of the old output are unaffected, and a mistyped path cannot cause data loss.
"""

import time
from datetime import timedelta
from itertools import compress

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

SUCCESS_MARKER = "_SUCCESS"

_SUCCESS_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
_RUN_PREFIX, _RUN_DIGITS = "run-", 6
_RUN_PATTERN = _RUN_PREFIX + "[0-9]" * _RUN_DIGITS


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `Path` and `FileSystem` for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path, hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())


def _qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path. Tables resolve relative paths against the warehouse."""
    hadoop_path, file_system = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def matching(
    spark: SparkSession, pattern: str, min_age: timedelta | None = None
) -> list[str]:
    """Return the sorted paths matching a glob, excluding any modified within `min_age`."""
    hadoop_path, file_system = resolve_hadoop_path(spark, pattern)
    if not (statuses := file_system.globStatus(hadoop_path)):
        return []
    # Fetch the paths as one string, since each value fetched from the JVM costs a round trip.
    jvm_paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        statuses
    )
    paths = (
        getattr(spark._jvm, "scala.Predef")
        .genericWrapArray(jvm_paths)
        .mkString("\0")
        .split("\0")
    )
    if not min_age:
        return sorted(paths)
    cutoff_ms = 1000 * (time.time() - min_age.total_seconds())
    return sorted(
        compress(
            paths, (status.getModificationTime() <= cutoff_ms for status in statuses)
        )
    )


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of all files under `path`."""
    hadoop_path, file_system = resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def writer_with_success_marker(df: DataFrame) -> DataFrameWriter:
    """Return a writer that creates the `_SUCCESS` marker even if the cluster disables it."""
    return df.write.option(_SUCCESS_MARKER_OPTION, "true")


def writer_without_success_marker(df: DataFrame) -> DataFrameWriter:
    """Return a writer whose output stays uncommitted until `write_success_marker` is called."""
    return df.write.option(_SUCCESS_MARKER_OPTION, "false")


def write_success_marker(spark: SparkSession, output_dir: str) -> None:
    """Create the `_SUCCESS` marker, atomically making a run visible to readers."""
    marker, file_system = resolve_hadoop_path(spark, f"{output_dir}/{SUCCESS_MARKER}")
    file_system.create(marker).close()


def ensure_folder(spark: SparkSession, path: str) -> str:
    """Create `path` if it is missing, so that a stream can start before its first file arrives."""
    hadoop_path, file_system = resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    return path


def next_run_path(spark: SparkSession, path: str) -> str:
    """Return the next run path under `path`, numbered after all existing runs, complete or not."""
    run_numbers = [
        int(run[-_RUN_DIGITS:]) for run in matching(spark, f"{path}/{_RUN_PATTERN}")
    ]
    return _qualify_path(
        spark, f"{path}/{_RUN_PREFIX}{max(run_numbers, default=0) + 1:0{_RUN_DIGITS}d}"
    )


def _list_completed_runs(spark: SparkSession, path: str) -> list[str]:
    markers = matching(spark, f"{path}/{_RUN_PATTERN}/{SUCCESS_MARKER}")
    return [marker.removesuffix(f"/{SUCCESS_MARKER}") for marker in markers]


def has_completed_runs(spark: SparkSession, path: str) -> bool:
    """Return whether `path` contains a completed run."""
    return bool(_list_completed_runs(spark, path))


def latest_run(spark: SparkSession, path: str) -> str:
    """Return the latest completed run directory under `path`, or `path` itself if it has none."""
    return (_list_completed_runs(spark, path) or [_qualify_path(spark, path)])[-1]


def point_view(spark: SparkSession, name: str, query: str) -> None:
    """Define `name` as a view of `query`. An existing view is updated atomically."""
    is_view = (
        spark.catalog.tableExists(name)
        and spark.catalog.getTable(name).tableType == "VIEW"
    )
    if not is_view:
        drop_external_table(spark, name)
    spark.sql(f"{'ALTER' if is_view else 'CREATE'} VIEW {name} AS {query}")


def drop_external_table(spark: SparkSession, name: str) -> None:
    """Drop an external table if it exists. Other table types are rejected to avoid data loss."""
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} exists and is not an external table")
        spark.sql("DROP TABLE IDENTIFIER(:name)", args={"name": name})
