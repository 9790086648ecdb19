"""Materialize intermediate results in the shared checkpoint directory to survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tremorlake.sources.folders import resolve_hadoop_path

_scoped_step_paths: ContextVar[list[str] | None] = ContextVar(
    "steps_in_scope", default=None
)


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may go without one."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="tremorlake-"))
    return context.getCheckpointDir()


def unique_name(label: str) -> str:
    """Generate a unique directory or table name prefixed with `label`."""
    return f"{label}_{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_root(spark)}/tremorlake/{unique_name(label)}"


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to the checkpoint directory as Parquet and read it back.

    This truncates the lineage like a checkpoint, but also gives downstream steps accurate size
    statistics and column pruning.
    """
    spark = df.sparkSession
    path = scratch_folder(spark, "step")
    if (step_paths := _scoped_step_paths.get()) is not None:
        step_paths.append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_steps(spark: SparkSession) -> Iterator[list[str]]:
    """Track the directories that `materialize` creates in this context and delete them on exit."""
    step_paths: list[str] = []
    token = _scoped_step_paths.set(step_paths)
    try:
        yield step_paths
    finally:
        _scoped_step_paths.reset(token)
        for path in step_paths:
            hadoop_path, file_system = resolve_hadoop_path(spark, path)
            file_system.delete(hadoop_path, True)


def run_in_stages(
    df: DataFrame, stages: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply `stages` in order, materializing the output of each.

    Once a stage's output is written, its intermediate results and the previous output are deleted.
    """
    previous_paths: list[str] = []
    for stage in stages:
        with temporary_steps(df.sparkSession) as cleanup_paths:
            df = materialize(stage(df))
            output_path = cleanup_paths.pop()
            cleanup_paths += previous_paths
        previous_paths = [output_path]
    return df


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize `df` and return it with its row count, which needs only Parquet metadata."""
    materialized_df = materialize(df)
    return materialized_df, materialized_df.count()


def materialize_measured(df: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Materialize `df` and return it with the aggregate `metric` observed during the write."""
    observation = Observation()
    materialized_df = materialize(df.observe(observation, metric.alias("measure")))
    return materialized_df, observation.get["measure"]
