"""Streaming results must match the plan's SQL despite late data, restarts and crashes."""

import random
import time
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, StreamingQueryException

from tests.odd_data import make_edge_case_tables
from tests.support import (
    assert_matches_sql,
    at,
    create_df,
    query_with_common_ctes,
    collect_sorted_rows,
    write_dataset,
    write_rows,
)
from tremorlake.operators import sketches
from tremorlake.operators.cells import import_cells
from tremorlake.operators.messages import decode_keyed_events
from tremorlake.plans.drills import stop
from tremorlake.schemas import (
    LINE_SCHEMA,
    MEASURE_COLUMNS,
    MESSAGE_SCHEMA,
    RECORD_KEY,
    SERVING_SCHEMA,
    SPEED_SCHEMA,
)
from tremorlake.sources.dataset import TABLE_SCHEMAS, read_table, table_path
from tremorlake.sources.downloads import land_lines, stream_downloads
from tremorlake.sources.tables import AppendTable, KeyedTable
from tremorlake.sources.topic import Topic, read_event_stream
from tremorlake.sources.views import get_keyed_view, load_keyed_view, load_merged_view
from tremorlake.streaming import activity, forms, lookups, records, speed
from tremorlake.streaming.catalog import FileIngestor
from tremorlake.streaming.sinks import AVAILABLE_NOW_TRIGGER, await_all

ROWS = make_edge_case_tables()
AVAILABLE_NOW_OPTIONS = {"trigger": AVAILABLE_NOW_TRIGGER}
MESSAGE = '{"region":"Arda","year":2019,"magnitude":6}'


@pytest.fixture(scope="module")
def whole(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("whole"), **ROWS)


@pytest.fixture(autouse=True)
def few_state_stores(settings):
    settings({"spark.sql.shuffle.partitions": "3"})


def delete_last_commits(folder: Path) -> None:
    """Simulate a crash between writing a micro-batch and committing it to the checkpoint."""
    for commits_dir in folder.rglob("commits"):
        batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        for file in [
            commits_dir / str(batch_id),
            *commits_dir.glob(f".{batch_id}.crc"),
        ]:
            file.unlink()


class StreamFeeder:
    """Feeds tables to a streaming job in four random splits, restarting the job along the way."""

    def __init__(self, spark, folder: Path, *tables: str):
        self.spark = spark
        self.folder = folder
        self.out = str(folder / "out")
        self.rows = {n: random.Random(n).sample(ROWS[n], len(ROWS[n])) for n in tables}

    def inbox(self, table: str) -> str:
        return str(self.folder / table)

    def stream(self, table: str):
        reader = self.spark.readStream.schema(TABLE_SCHEMAS[table]).option(
            "maxFilesPerTrigger", 1
        )
        return reader.parquet(self.inbox(table))

    def deliver(self, *parts: int) -> None:
        for name, rows in self.rows.items():
            for part in parts:
                write_rows(
                    f"{self.inbox(name)}/{part}.parquet",
                    rows[part::4],
                    TABLE_SCHEMAS[name],
                )

    def run(self, start_job) -> None:
        def process_available():
            queries = start_job()
            await_all(queries if isinstance(queries, list) else [queries])

        self.deliver(0)
        process_available()
        process_available()
        self.deliver(1)
        process_available()
        delete_last_commits(self.folder)
        self.deliver(2, 3)
        process_available()


def test_speed_layer_matches_sql(spark, tmp_path, whole):
    feeder = StreamFeeder(spark, tmp_path, "quake_messages")
    topic = Topic.capture(feeder.inbox("quake_messages"), maxFilesPerTrigger="1")
    quarantine_path = str(tmp_path / "quarantine")
    feeder.run(
        lambda: speed.start_speed_pipeline(
            spark, topic, feeder.out, quarantine_path, **AVAILABLE_NOW_OPTIONS
        )
    )
    assert_matches_sql(
        get_keyed_view(spark, feeder.out).read(), "speed_view_stream", whole
    )
    quarantined_df = spark.read.parquet(quarantine_path).select(
        *RECORD_KEY, "value", "reason"
    )
    assert_matches_sql(quarantined_df, "message_quarantine", whole)


def test_form_submissions_update_speed_counters(spark, tmp_path, whole):
    feeder = StreamFeeder(spark, tmp_path, "quake_submissions")
    topic = Topic.folder(str(tmp_path / "topic"))
    producer_path, rejects_path, quarantine_path = (
        f"{tmp_path}/{name}" for name in ("sent", "rejects", "bad")
    )

    def start_job():
        submissions = feeder.stream("quake_submissions")
        await_all(
            speed.publish_form_stream(
                submissions, topic, producer_path, rejects_path, **AVAILABLE_NOW_OPTIONS
            )
        )
        return speed.start_speed_pipeline(
            spark, topic, feeder.out, quarantine_path, **AVAILABLE_NOW_OPTIONS
        )

    feeder.run(start_job)
    assert_matches_sql(
        get_keyed_view(spark, feeder.out).read(), "forms_to_speed_view", whole
    )
    rejected_df = spark.read.parquet(rejects_path).drop("received_at", "visitor_id")
    assert_matches_sql(rejected_df, "submission_rejects", whole)


@pytest.mark.parametrize(
    "name, table, write, read",
    [
        (
            "stream_hourly_activity",
            "quake_messages",
            activity.write_hourly_activity,
            activity.read_hourly_activity,
        ),
        (
            "stream_surge_alerts",
            "quake_messages",
            activity.write_surge_alerts,
            activity.read_surge_alerts,
        ),
        (
            "stream_report_bursts",
            "quake_messages",
            activity.write_bursts,
            activity.read_bursts,
        ),
        (
            "stream_double_submit_filter",
            "quake_submissions",
            forms.write_single_forms,
            forms.read_single_forms,
        ),
    ],
)
def test_late_data_updates_previous_output(
    spark, tmp_path, whole, name, table, write, read
):
    feeder = StreamFeeder(spark, tmp_path, table)
    feeder.run(lambda: write(feeder.stream(table), feeder.out, **AVAILABLE_NOW_OPTIONS))
    assert assert_matches_sql(read(spark, feeder.out), name, whole) > 0


def test_deduplicated_stats_ignore_redelivered_messages(spark, tmp_path, whole):
    feeder = StreamFeeder(spark, tmp_path, "quake_messages")
    feeder.rows["quake_messages"] += ROWS["quake_messages"]
    feeder.run(
        lambda: speed.write_deduplicated_stats(
            feeder.stream("quake_messages"), feeder.out, **AVAILABLE_NOW_OPTIONS
        )
    )
    assert_matches_sql(
        get_keyed_view(spark, feeder.out).read(), "stream_deduplicated_stats", whole
    )
    assert "RocksDB" in Path(feeder.out, "_checkpoint/offsets/0").read_text()
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_live_answers_reflect_speed_table_updates_without_restart(spark, tmp_path):
    serving_path, speed_path, input_path, output_path = (
        str(tmp_path / name) for name in ("a", "b", "inbox", "out")
    )
    serving_rows = [("Arda_2019", "Arda", "2019", 2033, 4.54, 7.2, 284)]
    load_keyed_view(create_df(spark, serving_rows, SERVING_SCHEMA), serving_path)
    schema = TABLE_SCHEMAS["lookup_requests"]
    write_rows(f"{input_path}/1.parquet", [(1, at(1), None, "Arda", "2019")], schema)
    requests = spark.readStream.schema(schema).parquet(input_path)
    query = lookups.write_live_answers(
        requests, serving_path, speed_path, output_path, "100 milliseconds"
    )
    try:
        query.processAllAvailable()
        load_keyed_view(
            create_df(spark, [("Arda_2019", "Arda", "2019", 12, 3)], SPEED_SCHEMA),
            speed_path,
        )
        write_rows(tmp_path / "2.parquet", [(2, at(2), None, "Arda", "2019")], schema)
        (tmp_path / "2.parquet").rename(f"{input_path}/2.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    answers = lookups.read_live_answers(spark, output_path).select(
        "request_id", "num_quakes"
    )
    assert collect_sorted_rows(answers) == [(1, 2033), (2, 2045)]


@pytest.mark.parametrize(
    "write", [speed.write_deduplicated_stats, activity.write_hourly_activity]
)
def test_jobs_requiring_offsets_or_timestamps_reject_text_source(
    spark, tmp_path, write
):
    text_stream = read_event_stream(spark, Topic.folder(str(tmp_path)))
    with pytest.raises(AnalysisException, match="partition_id|sent_at"):
        write(text_stream, str(tmp_path / "out"), **AVAILABLE_NOW_OPTIONS)


def test_streaming_counter_sketch_matches_batch(spark, tmp_path, whole):
    feeder = StreamFeeder(spark, tmp_path, "quake_messages")
    feeder.run(
        lambda: speed.write_counter_sketch(
            feeder.stream("quake_messages"), feeder.out, **AVAILABLE_NOW_OPTIONS
        )
    )
    events = decode_keyed_events(read_table(spark, whole, "quake_messages"))
    batch_sketch = sketches.build_count_min_sketch(events, "region_year")
    assert collect_sorted_rows(
        speed.read_counter_sketch(spark, feeder.out)
    ) == collect_sorted_rows(batch_sketch)


@pytest.mark.parametrize(
    "name, write, read",
    [
        (
            "stream_record_alerts",
            records.write_record_alerts,
            records.read_record_alerts,
        ),
        (
            "stream_live_leaderboard",
            records.write_leaderboard,
            records.read_leaderboard,
        ),
    ],
)
def test_streams_using_batch_store_match_sql(spark, tmp_path, whole, name, write, read):
    feeder = StreamFeeder(spark, tmp_path, "quake_messages")
    serving_df = import_cells(read_table(spark, whole, "stats_cells"))
    feeder.run(
        lambda: write(
            feeder.stream("quake_messages"),
            serving_df,
            feeder.out,
            **AVAILABLE_NOW_OPTIONS,
        )
    )
    assert assert_matches_sql(read(spark, feeder.out), name, whole) > 0


def test_each_lookup_is_answered_exactly_once(spark, tmp_path, whole):
    feeder = StreamFeeder(spark, tmp_path, "lookup_requests")
    rejects_path = str(tmp_path / "rejects")
    store_paths = [table_path(whole, name) for name in ("stats_cells", "speed_cells")]
    merged_view = load_merged_view(spark, *store_paths)
    sink_paths = (feeder.out, rejects_path)
    feeder.run(
        lambda: lookups.write_lookup_answers(
            feeder.stream(*feeder.rows),
            merged_view,
            *sink_paths,
            **AVAILABLE_NOW_OPTIONS,
        )
    )
    answers = spark.read.parquet(feeder.out).select(
        "request_id", "region_year", *MEASURE_COLUMNS
    )
    assert_matches_sql(answers, "stream_lookup_answers", whole)
    assert answers.count() + spark.read.parquet(rejects_path).count() == len(
        ROWS["lookup_requests"]
    )


def test_detects_stale_lookups_when_either_stream_is_late(spark, tmp_path, whole):
    tables = ("lookup_requests", "quake_messages")
    feeder = StreamFeeder(spark, tmp_path, *tables)
    feeder.run(
        lambda: lookups.write_stale_lookups(
            *map(feeder.stream, tables), feeder.out, **AVAILABLE_NOW_OPTIONS
        )
    )
    stale_df = lookups.read_stale_lookups(spark, feeder.out)
    assert assert_matches_sql(stale_df, "stream_stale_lookups", whole) > 0


def test_each_file_is_ingested_exactly_once(spark, tmp_path, whole):
    input_path = str(tmp_path / "inbox")
    ingestor = FileIngestor(spark, str(tmp_path / "out"))
    for file_name in sorted({row[0] for row in ROWS["catalog_lines"]}):
        lines = [row for row in ROWS["catalog_lines"] if row[0] == file_name]
        land_lines(create_df(spark, lines, LINE_SCHEMA), input_path, rows_per_file=40)
        await_all(
            [
                ingestor.start(
                    stream_downloads(spark, input_path, max_files=2),
                    **AVAILABLE_NOW_OPTIONS,
                )
            ]
        )
        delete_last_commits(tmp_path)
    assert_matches_sql(ingestor.load_log(), "stream_catalog_file_ingest", whole)
    counts_sql = (
        "SELECT count(*) FILTER (is_counted), count(*) FILTER (NOT is_counted) "
    )
    counts_sql += "FROM download_rows"
    actual_counts = (ingestor.events.read().count(), ingestor.quarantine.read().count())
    assert [actual_counts] == query_with_common_ctes(whole, counts_sql)


def test_plain_downloads_are_logged_by_file_name(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "a b+c%.csv").write_text("header\nerror\n")
    ingestor = FileIngestor(spark, str(tmp_path / "out"))
    await_all(
        [
            ingestor.start(
                stream_downloads(spark, str(tmp_path / "inbox")),
                **AVAILABLE_NOW_OPTIONS,
            )
        ]
    )
    assert collect_sorted_rows(ingestor.load_log()) == [("a b+c%.csv", 0, 1, None)]


@pytest.fixture
def speed_layer(spark, tmp_path):
    """Return a function that optionally writes a one-message file, then starts the speed layer."""

    def start_job(file_name: str | None = None, speed_name: str = "speed", **options):
        if file_name:
            write_rows(
                tmp_path / "topic" / file_name, [(0, 0, at(0), MESSAGE)], MESSAGE_SCHEMA
            )
        paths = [str(tmp_path / name) for name in ("topic", speed_name, "quarantine")]
        return speed.start_speed_pipeline(
            spark,
            Topic.capture(paths[0]),
            *paths[1:],
            **AVAILABLE_NOW_OPTIONS | options,
        )

    return start_job


def test_failed_write_stops_job_without_data_loss(
    spark, tmp_path, speed_layer, monkeypatch
):
    def fail_write(*_):
        raise OSError("disk full")

    await_all(speed_layer("a"))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="disk full"
    ):
        patch.setattr(AppendTable, "_write", fail_write)
        await_all(speed_layer("b"))
    assert not spark.streams.active
    await_all(speed_layer())
    assert collect_sorted_rows(get_keyed_view(spark, str(tmp_path / "speed")).read())[
        0
    ][3:] == (2, 2)


def test_reads_topic_once_and_recovers_from_failure_between_sinks(
    spark, tmp_path, speed_layer, monkeypatch
):
    # Synthetic messages, two of them deliberately malformed.
    messages = [(0, 0, at(0), value) for value in (MESSAGE, "{bad", "{bad")]
    write_rows(tmp_path / "topic" / "a", messages, MESSAGE_SCHEMA)
    (query,) = speed_layer()
    await_all([query])
    assert [progress.numInputRows for progress in query.recentProgress] == [3]

    write_rows(tmp_path / "topic" / "b", messages, MESSAGE_SCHEMA)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Stop"
    ):
        patch.setattr(KeyedTable, "add", stop)
        await_all(speed_layer())
    assert spark.read.parquet(str(tmp_path / "quarantine")).count() == 4
    await_all(speed_layer())
    quarantined_df = spark.read.parquet(str(tmp_path / "quarantine")).drop("reason")
    assert collect_sorted_rows(quarantined_df) == messages[1:] * 2
    assert collect_sorted_rows(get_keyed_view(spark, str(tmp_path / "speed")).read())[
        0
    ][3:] == (2, 2)

    await_all(speed_layer(speed_name="shares the quarantine"))
    assert spark.read.parquet(str(tmp_path / "quarantine")).count() == 8


def test_rejects_resume_from_mismatched_checkpoint(tmp_path, speed_layer):
    await_all(speed_layer("a"))
    (tmp_path / "other").mkdir()
    (tmp_path / "speed" / "_checkpoint").rename(tmp_path / "other" / "_checkpoint")
    with pytest.raises(ValueError, match="another checkpoint"):
        speed_layer("b")
    with pytest.raises(StreamingQueryException, match="is not at micro-batch"):
        await_all(speed_layer(speed_name="other"))


def test_speed_table_updates_while_stream_is_running(spark, tmp_path, speed_layer):
    queries = speed_layer("a", trigger="200 milliseconds")
    table = get_keyed_view(spark, str(tmp_path / "speed"))
    try:
        write_rows(tmp_path / "next", [(0, 1, at(1), MESSAGE)], MESSAGE_SCHEMA)
        (tmp_path / "next").rename(tmp_path / "topic" / "b")
        deadline = time.monotonic() + 60
        while not (table.exists() and table.read().first().num_quakes == 2):
            assert time.monotonic() < deadline
            time.sleep(0.2)
        assert all(query.isActive for query in queries)
    finally:
        for query in queries:
            query.stop()
