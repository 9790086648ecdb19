"""Tests for moving messages between stores: cutovers, quarantine replays and reopened views."""

import json
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from functools import partial

import pytest

from tests.support import at, create_df, collect_sorted_rows, write_rows
from tremorlake.jobs.layers import Layers
from tremorlake.operators.messages import quarantine_events, repair_events
from tremorlake.schemas import MEASURE_COLUMNS, MESSAGE_SCHEMA, STATS_SCHEMA
from tremorlake.sources.dataset import TableReplayer
from tremorlake.sources.tables import AppendTable, KeyedTable
from tremorlake.sources.views import (
    unregister_batch_view,
    open_batch_view,
    save_batch_view,
)
from tremorlake.streaming.replay import RecoveringSpeedLayer
from tremorlake.streaming.sinks import (
    AVAILABLE_NOW_TRIGGER,
    LOW_LATENCY_TRIGGER,
    await_all,
)

DAY_SECONDS = 86_400
STORED_ROWS = [("Arda", "2019", 2, 4.0, 4.5, 0)]


def make_message(year=2019, magnitude=5, region="Arda") -> str:
    return json.dumps({"region": region, "year": year, "magnitude": magnitude})


def stop(*arguments):
    raise InterruptedError


def test_interrupted_cutover_counts_each_message_exactly_once(
    spark, tmp_path, monkeypatch
):
    layers = Layers(spark, str(tmp_path / "layers"))
    layers.create(create_df(spark, STORED_ROWS, STATS_SCHEMA))

    def ingest_messages(file_name: str, *timed_magnitudes: tuple[float, int]) -> None:
        rows = [
            (0, 0, at(seconds), make_message(magnitude=mag))
            for seconds, mag in timed_magnitudes
        ]
        write_rows(tmp_path / "topic" / file_name, rows, MESSAGE_SCHEMA)
        stream = spark.readStream.schema(MESSAGE_SCHEMA).parquet(
            str(tmp_path / "topic")
        )
        await_all([layers.count(stream, AVAILABLE_NOW_TRIGGER)])

    def get_merged_stats() -> tuple:
        (row,) = collect_sorted_rows(layers.merged().select(*MEASURE_COLUMNS))
        return row

    ingest_messages(
        "1.parquet", (DAY_SECONDS - 1e-6, 7), (DAY_SECONDS, 1), (2 * DAY_SECONDS, 9)
    )
    assert get_merged_stats() == (5, 4.0, 4.5, 2)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(AppendTable, "rewrite", stop)
        layers.cut_over(date(2025, 3, 2))
    assert (get_merged_stats(), layers.speed.read().count()) == ((5, 5.0, 7.0, 2), 3)

    for _ in range(2):
        layers.cut_over(date(2025, 3, 2))
        assert (get_merged_stats(), layers.speed.read().count()) == (
            (5, 5.0, 7.0, 2),
            2,
        )
    assert layers.serving.version() == 1

    layers.cut_over(date(2025, 3, 3))
    assert (get_merged_stats(), layers.speed.read().count()) == ((5, 4.0, 7.0, 2), 1)

    # Late-arriving message: its day has already been cut over.
    ingest_messages("2.parquet", (0, 9))
    assert get_merged_stats() == (6, 4.0, 7.0, 3)
    layers.cut_over(date(2025, 3, 1))
    assert (get_merged_stats(), layers.speed.read().count()) == ((6, 5.0, 9.0, 3), 1)


def test_cutovers_during_streaming_do_not_duplicate_or_drop_messages(spark, tmp_path):
    layers = Layers(spark, str(tmp_path))
    n_messages = 20
    layers.create(create_df(spark, STORED_ROWS, STATS_SCHEMA))
    rows = [(0, n, at(n), make_message()) for n in range(n_messages)]
    replayer = TableReplayer(
        create_df(spark, rows, MESSAGE_SCHEMA).coalesce(1), "sent_at"
    )
    processed_counts = [0]

    def produce_messages() -> None:
        for n in range(1, n_messages + 1):
            replayer.deliver(at(n))
            query.processAllAvailable()
            processed_counts.append(n)

    query = layers.count(replayer.stream, LOW_LATENCY_TRIGGER)
    snapshots = []
    try:
        with ThreadPoolExecutor(1) as pool:
            producer_future = pool.submit(produce_messages)
            while not producer_future.done():
                for step in (partial(layers.absorb, date(2025, 3, 2)), layers.trim):
                    step()
                    snapshots.append(
                        (
                            processed_counts[-1],
                            layers.merged(),
                            processed_counts[-1] + 1,
                        )
                    )
            producer_future.result()
    finally:
        query.stop()
    layers.cut_over(date(2025, 3, 2))
    for min_count, merged, max_count in snapshots[-8:]:
        assert min_count <= merged.first().num_quakes - 2 <= max_count
    assert layers.speed.read().isEmpty()
    assert layers.serving.read().first().num_quakes == 2 + n_messages


def test_rewrite_replaces_data_without_incrementing_version(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.commit(spark.range(1), version=1)
    for n in range(1, 7):
        table.rewrite(spark.range(n, n + 1), version=1)
        assert collect_sorted_rows(table.read()) == [(n,)]
    table.commit(spark.range(1))
    assert (table.version(), collect_sorted_rows(table.read())) == (2, [(0,), (6,)])


def test_repair_events_accepts_only_valid_quoted_numbers(spark):
    # Synthetic malformed messages.
    repairable = [
        make_message("2019", 5),
        make_message(2019, "5.1"),
        make_message("-0", "-1E+1", region=42),
    ]
    years = [
        "2019.5",
        "2019.0",
        "2e3",
        "02019",
        "+2019",
        "2147483648",
        "２０19",
        "",
        2019.0,
        None,
    ]
    magnitudes = [
        " 5",
        "5\n",
        "5,1",
        ".5",
        "5.",
        "05",
        "1e999",
        "NaN",
        "5f",
        True,
        ["5"],
        None,
    ]
    unrepairable = [make_message(year, "5") for year in years] + [
        make_message("2019", m) for m in magnitudes
    ]
    unrepairable += [
        make_message("2019", region=None),
        make_message("2019") + " x",
        "{bad",
        None,
    ]
    messages_df = create_df(
        spark, [(value,) for value in repairable + unrepairable], "value string"
    )

    repaired_df, rejected_df = repair_events(quarantine_events(messages_df))
    assert collect_sorted_rows(repaired_df) == [
        ("42", 0, -10.0),
        ("Arda", 2019, 5.0),
        ("Arda", 2019, 5.1),
    ]
    assert {row.value for row in rejected_df.collect()} == set(unrepairable)


def test_repeated_or_interrupted_replay_is_idempotent(spark, tmp_path):
    values = [
        make_message(),
        make_message("2019"),
        make_message("2019"),
        make_message(2020, "4"),
        "{bad",
    ]
    write_rows(
        tmp_path / "topic/1.parquet",
        [(0, 0, at(0), value) for value in values],
        MESSAGE_SCHEMA,
    )
    stream = spark.readStream.schema(MESSAGE_SCHEMA).parquet(str(tmp_path / "topic"))
    layer = RecoveringSpeedLayer(spark, str(tmp_path / "layer"))

    def consume_and_get_counts() -> list[tuple]:
        await_all(layer.start(stream, AVAILABLE_NOW_TRIGGER))
        return collect_sorted_rows(layer.read().drop("region", "year"))

    assert consume_and_get_counts() == [("Arda_2019", 1, 1, 0)]
    layer.replay()
    # Simulate a crash after the replay writes its data files but before it commits them.
    for log_dir in ("_checkpoint/commits", "_spark_metadata"):
        for entry in (tmp_path / "layer/recovered" / log_dir).iterdir():
            entry.unlink()
    for _ in range(2):
        layer.replay()
        assert consume_and_get_counts() == [
            ("Arda_2019", 3, 3, 2),
            ("Arda_2020", 1, 0, 1),
        ]
    assert collect_sorted_rows(layer.unrepairable().select("value", "reason")) == [
        ("{bad", "not a JSON object")
    ]


def test_batch_view_is_not_published_when_audit_fails(spark, tmp_path):
    audited_rows = []
    new_rows = [("Bel", "2020", 1, 5.0, 5.0, 1)]

    def fail_audit(staged_df):
        audited_rows.extend(collect_sorted_rows(staged_df))
        stop()

    save_batch_view(
        create_df(spark, STORED_ROWS, STATS_SCHEMA), "audited", str(tmp_path)
    )
    with pytest.raises(InterruptedError):
        save_batch_view(
            create_df(spark, new_rows, STATS_SCHEMA),
            "audited",
            str(tmp_path),
            audit=fail_audit,
        )
    assert audited_rows == new_rows

    unregister_batch_view(spark, "audited")
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("audited")
    ]
    assert (
        collect_sorted_rows(
            open_batch_view(spark.newSession(), "audited", str(tmp_path))
        )
        == STORED_ROWS
    )
