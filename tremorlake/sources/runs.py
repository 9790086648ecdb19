"""Idempotent appends keyed by run ID, so that retrying a run does not duplicate rows.

Each attempt first stages all its rows in its own hidden directory inside the destination. The first
attempt of a run to finish staging is committed, and its files are moved to the destination one by
one. Any other attempt, whether later or concurrent, only moves the remaining files. Rows are not
deduplicated by content: identical rows in two runs are appended twice.

Any number of runs may append to one directory concurrently. An attempt commits with a rename, so
where renames are not atomic, as on S3, two attempts of one run must not finish simultaneously.
"""

import hashlib
import time
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from tremorlake.sources.folders import resolve_hadoop_path, ensure_folder, matching
from tremorlake.sources.scratch import unique_name

# Called with the current attempt's delivered and total file counts.
ProgressCallback = Callable[[int, int], None]


def to_folder_name(name: str) -> str:
    """Hash an arbitrary string into a safe directory name."""
    return hashlib.sha256(name.encode()).hexdigest()[:32]


def _remove_own(spark: SparkSession, path: str) -> None:
    hadoop_path, file_system = resolve_hadoop_path(spark, path)
    file_system.delete(hadoop_path, True)


def _get_committed_attempt(spark: SparkSession, run_dir: str) -> str | None:
    claims = matching(spark, f"{run_dir}/chosen/attempt_*")
    return claims[0].rpartition("/")[2] if claims else None


def _write_and_commit_attempt(
    rows: DataFrame, run_dir: str, **write_options: str
) -> str:
    """Stage `rows` and try to commit them. Return the ID of the attempt that committed first."""
    spark = rows.sparkSession
    attempt_id = unique_name("attempt")
    claim_dir = f"{run_dir}/{unique_name('claim')}"
    rows.write.save(f"{run_dir}/{attempt_id}", **write_options)
    ensure_folder(spark, f"{claim_dir}/{attempt_id}")
    # The first rename wins. A later one either fails or is nested inside the first claim.
    source, file_system = resolve_hadoop_path(spark, claim_dir)
    file_system.rename(source, resolve_hadoop_path(spark, f"{run_dir}/chosen")[0])
    if not (committed_id := _get_committed_attempt(spark, run_dir)):
        raise OSError(f"could not claim {run_dir}")
    if committed_id != attempt_id:
        _remove_own(spark, f"{run_dir}/{attempt_id}")
    return committed_id


def _stage_pending_files(
    rows: DataFrame, run_dir: str, **write_options: str
) -> list[str]:
    committed_id = _get_committed_attempt(
        rows.sparkSession, run_dir
    ) or _write_and_commit_attempt(rows, run_dir, **write_options)
    return matching(rows.sparkSession, f"{run_dir}/{committed_id}/part-*")


def _move_file_if_needed(spark: SparkSession, file: str, path: str) -> None:
    """Move `file` into `path` unless another attempt has already moved it."""
    source, file_system = resolve_hadoop_path(spark, file)
    target, _ = resolve_hadoop_path(spark, f"{path}/{source.getName()}")
    cause = None
    try:
        # Refresh the modification time: streams ignore files much older than those already seen.
        file_system.setTimes(source, int(time.time() * 1000), -1)
        if file_system.exists(target) or file_system.rename(source, target):
            return
    except Py4JJavaError as error:
        cause = error
    if not file_system.exists(target):
        raise OSError(f"could not move {file} into {path}") from cause


def append_run(
    rows: DataFrame,
    path: str,
    run_id: str | None = None,
    progress: ProgressCallback | None = None,
    format: str = "parquet",
    **options: str,
) -> None:
    """Append `rows` to `path` exactly once per `run_id`, or on every call if it is None."""
    spark = rows.sparkSession
    if matching(spark, f"{path}/_spark_metadata"):
        raise ValueError(
            f"{path} is a stream's file sink, whose readers would miss these rows"
        )
    run_dir = f"{path}/_runs/{unique_name('unnamed') if run_id is None else to_folder_name(run_id)}"
    pending_files = _stage_pending_files(rows, run_dir, format=format, **options)
    for moved_count, file in enumerate(pending_files, 1):
        _move_file_if_needed(spark, file, path)
        if progress:
            progress(moved_count, len(pending_files))
    if run_id is None:
        _remove_own(spark, run_dir)


def send_run(
    rows: DataFrame,
    send: Callable[[DataFrame], None],
    sent_path: str,
    run_id: str,
    progress: ProgressCallback | None = None,
) -> None:
    """Send `rows` to a non-transactional sink, one batch of staged files at a time.

    Sent files are moved to the Parquet directory `sent_path`. A retry resumes from there and
    resends at most the batch that was in flight. Attempts of one run must not be concurrent.
    """
    spark = rows.sparkSession
    pending_files = _stage_pending_files(
        rows, f"{sent_path}/_runs/{to_folder_name(run_id)}", format="parquet"
    )
    for start in range(
        0, len(pending_files), batch_size := spark.sparkContext.defaultParallelism
    ):
        batch_files = pending_files[start : start + batch_size]
        send(spark.read.schema(rows.schema).parquet(*batch_files))
        for file in batch_files:
            _move_file_if_needed(spark, file, sent_path)
        if progress:
            progress(start + len(batch_files), len(pending_files))
