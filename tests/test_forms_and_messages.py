import json
import time

import pytest

from tests.support import at, create_df, collect_sorted_rows
from tremorlake.jobs.serving import publish_forms
from tremorlake.operators.forms import validate_submissions
from tremorlake.operators.messages import (
    decode_events,
    quarantine_events,
    repair_events,
    running_counters,
)
from tremorlake.sources.topic import Topic, from_kafka, read_messages

FORM_SCHEMA = "region string, year string, magnitude string"
ACCEPTED_FORMS = {
    ("Arda", "2019", "4.8"): ("Arda", 2019, 4.8),
    ("Bel", "2022abc", "5.8 Mw"): ("Bel", 2022, 5.8),
    (" Bel ", " 2022.9", "5,8"): (" Bel ", 2022, 5.0),
    (" ", "-7", "1e1"): (" ", -7, 10.0),
    ('"é\r\n\\😀 ', "02019", "1e300"): ('"é\r\n\\😀 ', 2019, 1e300),
}
REJECTED_FORMS = {
    ("", "abc", ""): "region",
    (None, "2019", "5"): "region",
    ("Cir", "abc", None): "year",
    ("Cir", "99999999999", "5"): "year",
    ("Cir", "2019", ""): "magnitude",
    ("Cir", "2019", "Infinity"): "magnitude",
}

VALID_MESSAGES = {
    '{"region": "Arda", "year": 2019, "magnitude": 5.8}': ("Arda", 2019, 5.8),
    ' {"x":{"year":1},\n"magnitude":5,"year":2019,"region":"\\u0041rda"}\r\n': (
        "Arda",
        2019,
        5.0,
    ),
    '{"region":"","year":-7,"magnitude":0.49e1}': ("", -7, 4.9),
    '{"region":42,"year":2022,"magnitude":-1}': ("42", 2022, -1.0),
}
# Synthetic test data: the invalid messages below are intentionally malformed.
SAMPLE_MESSAGE = '{"region":"Bel","year":2022,"magnitude":5}'
INVALID_MESSAGES = {
    None: "empty",
    "": "empty",
    " ": "not a JSON",
    "null": "not a JSON",
    "{bad": "not a JSON",
    SAMPLE_MESSAGE[:-1]: "not a JSON",
    SAMPLE_MESSAGE + " trailing": "not a JSON",
    SAMPLE_MESSAGE + "}": "not a JSON",
    SAMPLE_MESSAGE + "]": "not a JSON",
    SAMPLE_MESSAGE + ",{}]": "not a JSON",
    '{"region":"Bel","year":2022,"magnitude":5},{"year":60}] junk': "not a JSON",
    SAMPLE_MESSAGE + ',{"region":"Bel"}]': "not a JSON",
    f"{SAMPLE_MESSAGE},{SAMPLE_MESSAGE}": "not a JSON",
    f"[{SAMPLE_MESSAGE}]": "not a JSON",
    SAMPLE_MESSAGE.replace('"', "'"): "not a JSON",
    SAMPLE_MESSAGE.replace("5}", "NaN}"): "not a JSON",
    SAMPLE_MESSAGE.replace("region", "Region"): "region",
    SAMPLE_MESSAGE.replace('"Bel"', "null"): "region",
    SAMPLE_MESSAGE.replace("2022", '"2022"'): "year",
    SAMPLE_MESSAGE.replace("2022", "2022.0"): "year",
    SAMPLE_MESSAGE.replace("2022", "2147483648"): "year",
    SAMPLE_MESSAGE.replace("5}", '"5"}'): "magnitude",
    SAMPLE_MESSAGE.replace("5}", '"Infinity"}'): "magnitude",
    SAMPLE_MESSAGE.replace("5}", "1e999}"): "magnitude",
    '{"region":"Bel","year":2022}': "magnitude",
}


def test_every_form_is_accepted_or_rejected(spark):
    events_df, rejected_df = validate_submissions(
        create_df(spark, [*ACCEPTED_FORMS, *REJECTED_FORMS], FORM_SCHEMA)
    )
    assert collect_sorted_rows(
        events_df.select("region", "year", "magnitude")
    ) == sorted(ACCEPTED_FORMS.values())
    assert {
        row[:3]: row[3] for row in collect_sorted_rows(rejected_df)
    } == REJECTED_FORMS


def test_published_forms_round_trip_through_topic(spark, tmp_path):
    topic = Topic.folder(str(tmp_path / "topic"))
    forms_df = create_df(
        spark, [*ACCEPTED_FORMS, *ACCEPTED_FORMS, *REJECTED_FORMS], FORM_SCHEMA
    )
    publish_forms(forms_df, topic, str(tmp_path / "rejects"))

    messages_df = read_messages(spark, topic)
    for row in messages_df.collect():
        assert list(json.loads(row.value)) == ["region", "year", "magnitude"]
    decoded_df = decode_events(messages_df).select("region", "year", "magnitude")
    assert collect_sorted_rows(decoded_df) == sorted([*ACCEPTED_FORMS.values()] * 2)
    assert spark.read.parquet(str(tmp_path / "rejects")).count() == len(REJECTED_FORMS)


def test_every_message_is_decoded_or_quarantined(spark):
    messages_df = create_df(
        spark,
        [(value,) for value in [*VALID_MESSAGES, *INVALID_MESSAGES]],
        "value string",
    )
    assert set(collect_sorted_rows(decode_events(messages_df))) == set(
        VALID_MESSAGES.values()
    )
    reasons = dict(collect_sorted_rows(quarantine_events(messages_df)))
    assert reasons.keys() == INVALID_MESSAGES.keys()
    assert {
        value: reasons[value][: len(prefix)]
        for value, prefix in INVALID_MESSAGES.items()
    } == INVALID_MESSAGES


def test_decodes_messages_with_long_numbers_and_deeply_nested_fields(spark):
    payloads = [
        SAMPLE_MESSAGE.replace("5}", "5." + "0" * 1200 + "1}"),
        SAMPLE_MESSAGE.replace("5}", '5,"extra":' + "7" * 1200 + "}"),
        SAMPLE_MESSAGE.replace("5}", '5,"extra":' + "[" * 1200 + "]" * 1200 + "}"),
    ]
    messages_df = create_df(spark, [(value,) for value in payloads], "value string")
    assert collect_sorted_rows(decode_events(messages_df)) == [("Bel", 2022, 5.0)] * 3


def test_non_string_region_is_decoded_as_json_text(spark):
    regions = {
        "1.50": "1.50",
        "-1e999": "-1e999",
        "true": "true",
        '{ "region" : [1, {"a": "} ,\\""}] }': '{"region":[1,{"a":"} ,\\""}]}',
    }
    expected = {
        SAMPLE_MESSAGE.replace('"Bel"', region): text
        for region, text in regions.items()
    }
    expected['{"x":{"region":1},"year":1,"magnitude":5,"\\u0072egi\\u006Fn":\n[ ]}'] = (
        "[]"
    )
    expected[
        '{"x":{"region":1},"a\\"region":2,"year":1,"magnitude":5,"region":"null"}'
    ] = "null"
    # Synthetic test messages, intentionally malformed.
    invalid_payloads = [
        SAMPLE_MESSAGE.replace('"Bel"', region)
        for region in ("[1,]", "01", "[[1]", "{1:2}")
    ]
    invalid_payloads.append(
        SAMPLE_MESSAGE.replace('"region":"Bel"', '"x":{"region":1}')
    )
    messages_df = create_df(
        spark,
        [(v, v) for v in [*expected, *invalid_payloads]],
        "id string, value string",
    )
    assert (
        dict(collect_sorted_rows(decode_events(messages_df).select("id", "region")))
        == expected
    )


def test_deeply_nested_and_long_regions_decode_in_linear_time(spark):
    def run_timed(transform, *payloads: str) -> tuple[list[tuple], float]:
        result_df = transform(
            create_df(spark, [(value,) for value in payloads], "value string")
        )
        start_time = time.monotonic()
        return collect_sorted_rows(result_df), time.monotonic() - start_time

    digits = "7" * 900_000
    run_timed(decode_events, SAMPLE_MESSAGE)
    for region in ("[" * 2000 + "]" * 2000, digits, f'{{"a":[{digits}]}}'):
        rows, elapsed_seconds = run_timed(
            decode_events, SAMPLE_MESSAGE.replace('"Bel"', region)
        )
        assert rows == [(region, 2022, 5.0)] and elapsed_seconds < 3
    overflow_payloads = [
        SAMPLE_MESSAGE.replace("2022", digits),
        SAMPLE_MESSAGE.replace("5}", digits + "}"),
    ]
    rows, elapsed_seconds = run_timed(
        lambda df: repair_events(quarantine_events(df))[1], *overflow_payloads
    )
    assert len(rows) == 2 and elapsed_seconds < 5


def test_running_counters_count_duplicates_and_use_inclusive_threshold(spark):
    messages_df = create_df(
        spark,
        [(value,) for value in [*VALID_MESSAGES, *VALID_MESSAGES]],
        "value string",
    )
    assert collect_sorted_rows(running_counters(decode_events(messages_df))) == [
        ("42_2022", "42", "2022", 2, 0),
        ("Arda_2019", "Arda", "2019", 4, 4),
        ("_-7", "", "-7", 2, 0),
    ]


def test_kafka_topic_starts_at_earliest_offset_and_hides_password_in_repr():
    # Dummy credentials for testing.
    settings = {
        "KAFKA_BROKERS": "a:1",
        "KAFKA_USERNAME": "ann",
        "KAFKA_PASSWORD": 'se"cr\\et',
    }
    topic = Topic.kafka("quakes", settings)
    assert topic.options["startingOffsets"] == "earliest"
    assert topic.options["subscribe"] == topic.options["topic"] == "quakes"
    assert topic.options["kafka.sasl.jaas.config"].endswith(
        '"ann" password="se\\"cr\\\\et";'
    )
    assert "cr" not in repr(topic)
    assert (
        "kafka.sasl.mechanism"
        not in Topic.kafka("quakes", {"KAFKA_BROKERS": "a:1"}).options
    )
    with pytest.raises(ValueError, match="KAFKA_BROKERS"):
        Topic.kafka("quakes", {})


def test_from_kafka_converts_records_to_messages(spark):
    schema = "key binary, value binary, partition int, offset long, timestamp timestamp"
    records_df = create_df(
        spark, [(None, SAMPLE_MESSAGE.encode(), 3, 17, at(5))], schema
    )
    assert collect_sorted_rows(from_kafka(records_df)) == [
        (3, 17, at(5), SAMPLE_MESSAGE)
    ]
