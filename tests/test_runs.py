"""Tests for run IDs: every submitted form is a new event, and retries are idempotent."""

import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from functools import partial

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import lit, raise_error, spark_partition_id, when

from tests.support import create_df, collect_sorted_rows
from tremorlake.jobs.serving import publish_forms
from tremorlake.plans.drills import SimulatedFailure, stop
from tremorlake.sources.runs import append_run
from tremorlake.sources.scratch import unique_name
from tremorlake.sources.topic import Topic, publish_events, read_messages
from tremorlake.sources.views import get_keyed_view, load_keyed_view
from tremorlake.streaming.sinks import AVAILABLE_NOW_TRIGGER, await_all
from tremorlake.streaming.speed import start_speed_pipeline

FORM_SCHEMA = "region string, year string, magnitude string"
FORM = ("Arda", "2019", "4.8")
REJECT = ("Arda", "", "4.8")


@pytest.mark.parametrize(
    "run_ids, n_copies",
    [([None, None], 2), (["a", "b"], 2), (["a", "a"], 1), (["../*"] * 2, 1)],
)
def test_publish_forms_is_idempotent_per_run_id(spark, tmp_path, run_ids, n_copies):
    topic = Topic.folder(str(tmp_path / "topic"))
    rejects_path = str(tmp_path / "rejects")
    for run_id in run_ids:
        publish_forms(
            create_df(spark, [FORM, REJECT], FORM_SCHEMA), topic, rejects_path, run_id
        )
    assert (
        read_messages(spark, topic).count()
        == spark.read.parquet(rejects_path).count()
        == n_copies
    )


def test_run_publishes_to_each_topic_and_writes_rejects_once(spark, tmp_path):
    topics = [Topic.folder(str(tmp_path / name)) for name in "ab"]
    rejects_path = str(tmp_path / "bad")
    for topic in topics * 2:
        publish_forms(
            create_df(spark, [FORM, FORM, REJECT], FORM_SCHEMA),
            topic,
            rejects_path,
            "run",
        )
    assert [read_messages(spark, topic).count() for topic in topics] == [2, 2]
    assert collect_sorted_rows(spark.read.parquet(rejects_path)) == [(*REJECT, "year")]


def test_consumer_counts_each_form_exactly_once_despite_producer_failures(
    spark, tmp_path
):
    topic = Topic.folder(str(tmp_path / "topic"))
    rejects_path = str(tmp_path / "rejects")
    forms = spark.range(6, numPartitions=3).select(*map(lit, FORM))
    forms = forms.toDF("region", "year", "magnitude")

    def consume_and_get_count() -> int:
        speed_path = str(tmp_path / "speed")
        quarantine_path = str(tmp_path / "quarantine")
        await_all(
            start_speed_pipeline(
                spark, topic, speed_path, quarantine_path, AVAILABLE_NOW_TRIGGER
            )
        )
        return get_keyed_view(spark, speed_path).read().first().num_quakes

    failing_expr = when(spark_partition_id() == 2, raise_error("lost")).otherwise(
        "Arda"
    )
    with pytest.raises(Exception, match="lost"):
        publish_events(forms.withColumn("region", failing_expr), topic, "run")
    assert read_messages(spark, topic).isEmpty()
    for expected in (2, 4):
        with pytest.raises(SimulatedFailure):
            publish_forms(forms, topic, rejects_path, "run", progress=stop)
        assert consume_and_get_count() == expected
    publish_forms(forms.coalesce(1), topic, rejects_path, "run")
    assert consume_and_get_count() == 6


def test_kafka_retry_publishes_only_remaining_batches(spark, tmp_path, monkeypatch):
    sent_rows = []
    original_save = DataFrameWriter.save

    def save_or_capture(writer, path=None, **options):
        return (
            original_save(writer, path, **options)
            if path
            else sent_rows.extend(collect_sorted_rows(writer._df))
        )

    monkeypatch.setattr(DataFrameWriter, "save", save_or_capture)
    # The broker address is a placeholder; no connection is opened.
    first_topic, second_topic = (
        Topic.kafka(name, {"KAFKA_BROKERS": "a:1"}) for name in "ab"
    )
    n_rows = spark.sparkContext.defaultParallelism + 2
    events = spark.range(n_rows, numPartitions=n_rows).selectExpr(
        "'Arda' AS region", "id AS year", "5.0 AS magnitude"
    )
    with pytest.raises(SimulatedFailure):
        publish_events(events, first_topic, "run", str(tmp_path), stop)
    assert len(sent_rows) == n_rows - 2
    for topic, expected in [
        (first_topic, n_rows),
        (first_topic, n_rows),
        (second_topic, 2 * n_rows),
    ]:
        publish_events(events, topic, "run", str(tmp_path))
        assert len(sent_rows) == expected and len(set(sent_rows)) == n_rows
    with pytest.raises(ValueError, match="ledger"):
        publish_events(events, first_topic, "run")


def test_append_run_rejects_streaming_file_sink_directory(spark, tmp_path):
    (tmp_path / "_spark_metadata").mkdir()
    with pytest.raises(ValueError, match="file sink"):
        append_run(spark.range(1), str(tmp_path))


@contextmanager
def held_in_mid_write(rows, write, folder):
    """Run `write(rows)` in a thread, blocking its tasks after their last row until the context exits."""
    blocked_marker = folder / unique_name("reached")
    release_marker = folder / unique_name("released")

    def block_until_released(batches):
        yield from batches
        blocked_marker.touch()
        while not release_marker.exists():
            time.sleep(0.05)

    with ThreadPoolExecutor(1) as pool:
        write_future = pool.submit(
            write, rows.mapInArrow(block_until_released, rows.schema)
        )
        while not blocked_marker.exists() and not write_future.done():
            time.sleep(0.05)
        try:
            yield
        finally:
            release_marker.touch()
        write_future.result()


@pytest.mark.parametrize(
    "run_ids, n_copies",
    [([None, None], 2), (["a", "b"], 2), (["a", None], 2), (["a", "a"], 1)],
)
def test_concurrent_appends_are_deduplicated_by_run_id(
    spark, tmp_path, run_ids, n_copies
):
    df = spark.range(5, numPartitions=1)
    path = str(tmp_path / "rows")
    with held_in_mid_write(
        df, partial(append_run, path=path, run_id=run_ids[0]), tmp_path
    ):
        append_run(df, path, run_ids[1])
        assert spark.read.parquet(path).count() == 5
    assert collect_sorted_rows(spark.read.parquet(path)) == sorted(
        collect_sorted_rows(df) * n_copies
    )
    assert not list((tmp_path / "rows" / "_runs").rglob("part-*"))


def test_concurrent_retry_finishing_last_adds_no_duplicates(spark, tmp_path):
    df = spark.range(5, numPartitions=1)
    path = str(tmp_path / "rows")
    write_fn = partial(append_run, path=path, run_id="a")
    with ExitStack() as retry_stack, held_in_mid_write(df, write_fn, tmp_path):
        retry_stack.enter_context(held_in_mid_write(df, write_fn, tmp_path))
    assert collect_sorted_rows(spark.read.parquet(path)) == collect_sorted_rows(df)


def test_retry_can_publish_files_staged_by_slow_attempt(spark, tmp_path):
    df = spark.range(6, numPartitions=3)
    path = str(tmp_path / "rows")
    append_run(df, path, "a", progress=lambda *_: append_run(df, path, "a"))
    assert collect_sorted_rows(spark.read.parquet(path)) == collect_sorted_rows(df)


def test_concurrent_write_conflict_raises_without_data_loss(spark, tmp_path):
    def make_batch(key: str):
        return create_df(spark, [(key, 1)], "region_year string, num_quakes bigint")

    table = get_keyed_view(spark, str(tmp_path / "table"))
    load_keyed_view(make_batch("first"), table.path)
    with pytest.raises(RuntimeError, match="another writer"):
        with held_in_mid_write(make_batch("slow"), table.commit, tmp_path):
            load_keyed_view(make_batch("quick"), table.path)
    assert collect_sorted_rows(table.read()) == [("first", 1), ("quick", 1)]
    assert (
        len(collect_sorted_rows(load_keyed_view(make_batch("slow"), table.path))) == 3
    )
