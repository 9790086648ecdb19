"""Helpers for starting streaming queries and writing to tables with exactly-once semantics.

A stream stores its checkpoint in its output directory, since the two are only valid together.
"""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tremorlake.session import LARGE_STATE_SETTINGS
from tremorlake.sources.folders import matching
from tremorlake.sources.scratch import temporary_steps
from tremorlake.sources.tables import AppendTable

DEFAULT_TRIGGER = "10 seconds"
# Playback does not need to wait for new data between micro-batches.
LOW_LATENCY_TRIGGER = "100 milliseconds"
# Sentinel used in place of an interval: process all available data, then stop.
AVAILABLE_NOW_TRIGGER = "available-now"


def get_checkpoint_path(path: str) -> str:
    """Return the checkpoint directory of the stream that writes to `path`."""
    return f"{path}/_checkpoint"


def start(writer: DataStreamWriter, checkpoint: str, trigger: str) -> StreamingQuery:
    """Start a stream with a trigger interval such as "10 seconds", or `AVAILABLE_NOW_TRIGGER`."""
    trigger_kwargs = (
        {"availableNow": True}
        if trigger == AVAILABLE_NOW_TRIGGER
        else {"processingTime": trigger}
    )
    return (
        writer.option("checkpointLocation", checkpoint)
        .trigger(**trigger_kwargs)
        .start()
    )


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB instead of the on-heap state store for streams started in this context.

    A stream copies the session config at startup, so the config is restored on exit. Values set by
    the caller are not overridden, and an existing checkpoint keeps its original state store.
    """
    unset_keys = [
        key for key in LARGE_STATE_SETTINGS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, LARGE_STATE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def append_parquet_stream(stream: DataFrame, path: str, trigger: str) -> StreamingQuery:
    """Append a stream to a Parquet directory using Spark's exactly-once file sink."""
    writer = stream.writeStream.format("parquet").option("path", path)
    return start(writer, get_checkpoint_path(path), trigger)


def for_each_batch(
    stream: DataFrame,
    table: AppendTable,
    process_batch: Callable[[DataFrame, int], None],
    trigger: str,
    checkpoint: str | None = None,
) -> StreamingQuery:
    """Call `process_batch` with each micro-batch's changed rows and its commit version.

    `process_batch` must commit to `table`. Versions start at 1, reserving 0 for an initial load. A
    replayed micro-batch gets the same version, so tables that already committed it skip it.
    Data stored with `materialize` is cleaned up when `process_batch` returns.
    """
    checkpoint = checkpoint or get_checkpoint_path(table.path)
    if table.version() and not matching(table.spark, f"{checkpoint}/offsets"):
        raise ValueError(
            f"{table.path} was written with another checkpoint than {checkpoint}"
        )

    def process_in_order(batch_df: DataFrame, batch_id: int) -> None:
        if (table.version() or 0) not in (batch_id, batch_id + 1):
            raise ValueError(
                f"{table.path} is not at micro-batch {batch_id} of {checkpoint}"
            )
        with temporary_steps(table.spark):
            process_batch(batch_df, batch_id + 1)

    writer = stream.writeStream.outputMode("update").foreachBatch(process_in_order)
    return start(writer, checkpoint, trigger)


def commit_batches(
    stream: DataFrame,
    table: AppendTable,
    trigger: str,
    prepare: Callable[[DataFrame], DataFrame] | None = None,
    after: Callable[[int], None] | None = None,
    checkpoint: str | None = None,
) -> StreamingQuery:
    """Commit each micro-batch to `table` exactly once, optionally transformed by `prepare`.

    `after` is a post-commit hook that receives the version and also runs for replayed
    micro-batches. A failed write stops the stream, and the micro-batch is retried on restart.
    """

    def commit_batch(batch_df: DataFrame, version: int) -> None:
        if table.version() == version:
            # Force evaluation: Spark only saves streaming state when the micro-batch is computed.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.commit(prepare(batch_df) if prepare else batch_df, version)
        if after:
            after(version)

    return for_each_batch(stream, table, commit_batch, trigger, checkpoint)


def await_all(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in active_queries:
            query.stop()
