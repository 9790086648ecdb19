"""JSON serialization and validation of events, for batch and streaming DataFrames."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_join,
    coalesce,
    col,
    concat,
    from_json,
    get,
    lit,
    regexp_extract_all,
    regexp_replace,
    struct,
    to_json,
    transform,
    when,
)

from tremorlake.functions.evaluation import evaluate_once
from tremorlake.functions.fields import STRONG_MAGNITUDE, row_key
from tremorlake.functions.numbers import is_finite
from tremorlake.operators.statistics import count_aggregates
from tremorlake.schemas import COUNTER_COLUMNS, RECORD_KEY

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    # No message is long enough to reach these limits.
    **dict.fromkeys(["maxNumLen", "maxStringLen", "maxNestingDepth"], str(2**31 - 1)),
}
# Patterns for JSON integer and number literals.
_JSON_INTEGER = r"-?(?:0|[1-9]\d*+)"
_JSON_NUMBER = _JSON_INTEGER + r"(?:\.\d++)?(?:[eE][+-]?\d++)?"
_JSON_TOKEN = r'"(?:[^"\\]++|\\.)*+"|[\[\]{},:]|[^\s"\[\]{},:]++'
# Sentinel field name, randomized so that producers cannot forge it.
_END_MARKER = f"end_{uuid.uuid4().hex[:16]}"


def encode_events(events: DataFrame) -> DataFrame:
    """Serialize each event's region, year and magnitude as a JSON object in `value`."""
    return events.select(to_json(struct("region", "year", "magnitude")).alias("value"))


def _key_pattern(*names: str) -> str:
    """Build a regex that matches any of `names` as a JSON key, including Unicode escapes."""
    patterns = (
        "".join(rf"(?:{c}|\\u(?i:{ord(c):04x}))" for c in name) for name in names
    )
    return f'"(?:{"|".join(patterns)})"'


def _member_text(name: str) -> Column:
    """Extract a non-null member of the valid JSON object in `value` as minified JSON text."""

    def make_state(
        position: Column, depth: Column, start: Column, size: Column
    ) -> Column:
        schema = "struct<at int, depth int, start int, size int>"
        return struct(position, depth, start, size).cast(schema)

    def extract_member(tokens: Column) -> Column:
        def consume_token(state: Column, token: Column) -> Column:
            position, depth, start, size = (
                state[field] for field in ("at", "depth", "start", "size")
            )
            is_start = (
                (depth == 1)
                & (token == ":")
                & tokens[position - 2].rlike("^" + _key_pattern(name))
            )
            is_end = (depth == 1) & token.isin(",", "}") & (size < 0)
            return make_state(
                position + 1,
                depth
                + token.isin("[", "{").cast("int")
                - token.isin("]", "}").cast("int"),
                when(is_start, position + 1).otherwise(start),
                when(is_start, -1).when(is_end, position - start).otherwise(size),
            )

        def join_tokens(state: Column) -> Column:
            return array_join(F.slice(tokens, state["start"], state["size"]), "")

        return aggregate(
            tokens, make_state(*map(lit, (1, 0, 1, 0))), consume_token, join_tokens
        )

    # Wrap in a single-element array so that tokenization runs once, not once per reference.
    tokens = array(regexp_extract_all("value", lit(_JSON_TOKEN), 0))
    return get(array_except(transform(tokens, extract_member), lit(["", "null"])), 0)


def _with_parsed_event(messages: DataFrame, **field_types: str) -> DataFrame:
    """Add an `event` struct with the given fields. It is null unless `value` is one JSON object.

    A number, array or object in a string field is extracted as raw JSON text. The parser only
    validates and skips it, because converting it takes quadratic time or fails on deep nesting.
    """
    string_fields = [
        name for name, data_type in field_types.items() if data_type == "string"
    ]
    masked_json = regexp_replace(
        "value", _key_pattern(*string_fields) + r"(?=\s*+:\s*+[-\d\[{])", '""'
    )
    # `from_json` ignores trailing content after the first object. Wrapped in an array that ends
    # with a sentinel, the message only parses if it is exactly one JSON value.
    wrapped_json = concat(lit("["), masked_json, lit(f',{{"{_END_MARKER}":true}}]'))
    schema = ", ".join(map(" ".join, [*field_types.items(), (_END_MARKER, "boolean")]))
    items = from_json(wrapped_json, f"array<struct<{schema}>>", _STRICT_JSON).alias(
        "items"
    )
    is_single_value = (F.size("items") == 2) & get("items", 1)[_END_MARKER]

    def extract_field(name: str) -> Column:
        parsed = get("items", 0)[name]
        return (
            coalesce(parsed, _member_text(name)) if name in string_fields else parsed
        ).alias(name)

    event = when(
        is_single_value & get("items", 0).isNotNull(),
        struct(*map(extract_field, field_types)),
    )
    return messages.select("*", evaluate_once(items)).select(
        *messages.columns, evaluate_once(event.alias("event"))
    )


def validate_messages(messages: DataFrame) -> DataFrame:
    """Parse each message once, adding an `event` struct and a rejection `reason` (null if valid).

    A message must be one strict JSON object with a region, an unquoted integer year and an
    unquoted finite magnitude. Extra fields are ignored. A non-string region is converted to its
    JSON text, regardless of length or nesting depth.
    """
    event = col("event")
    reason = (
        when(coalesce("value", lit("")) == "", "empty message")
        .when(event.isNull(), "not a JSON object")
        .when(event["region"].isNull(), "region is missing")
        .when(event["year"].isNull(), "year is missing or not a 32-bit integer")
        .when(
            ~is_finite(event["magnitude"]).eqNullSafe(True),
            "magnitude is missing or not finite",
        )
    )
    parsed = _with_parsed_event(
        messages, region="string", year="int", magnitude="double"
    )
    return parsed.withColumn("reason", reason)


def split_validated_messages(validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split validated messages into decoded events and rejected rows with their `reason`."""
    passthrough_columns = validated.drop("value", "event", "reason").columns
    valid = validated.filter("reason IS NULL")
    rejected = validated.filter("reason IS NOT NULL")
    return valid.select(*passthrough_columns, "event.*"), rejected.drop("event")


def decode_events(messages: DataFrame) -> DataFrame:
    """Decode `value` to `region`, `year` and `magnitude`; drop rows failing `validate_messages`."""
    return split_validated_messages(validate_messages(messages))[0]


def quarantine_events(messages: DataFrame) -> DataFrame:
    """Return the original messages that `decode_events` drops, with a rejection `reason`."""
    return split_validated_messages(validate_messages(messages))[1]


def repair_events(quarantined: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split quarantined messages into repaired events and unrecoverable rows.

    A message is repaired if its only error is a quoted year or magnitude, such as "5.1". The
    quoted text must be exactly a valid literal, so " 5" and "5,1" are still rejected.
    """

    def parse_numeric_field(name: str, pattern: str, data_type: str) -> Column:
        text = col("event")[name]
        return when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type)).alias(name)

    region = col("event")["region"].alias("region")
    year = parse_numeric_field("year", _JSON_INTEGER, "int")
    magnitude = parse_numeric_field("magnitude", _JSON_NUMBER, "double")
    is_repaired = (
        region.isNotNull() & year.isNotNull() & is_finite(magnitude).eqNullSafe(True)
    )
    parsed = _with_parsed_event(
        quarantined, region="string", year="string", magnitude="string"
    )
    return (
        parsed.filter(is_repaired).select(region, year, magnitude),
        parsed.filter(~is_repaired).drop("event"),
    )


def decode_keyed_events(messages: DataFrame) -> DataFrame:
    """Decode events and add the `region_year` row key."""
    return decode_events(messages).select("*", row_key())


def deduplicate_records(messages: DataFrame) -> DataFrame:
    """Deduplicate a captured topic, returning each record's key, send time and magnitude."""
    records = decode_keyed_events(messages).select(
        *RECORD_KEY, "region_year", "sent_at", "magnitude"
    )
    return records.distinct()


def running_counters(
    events: DataFrame, threshold: float = STRONG_MAGNITUDE
) -> DataFrame:
    """Build the speed view: total and strong event counts per region and year.

    On a stream this is a stateful aggregation. There is no watermark because the year is an
    ordinary grouping key: a 2019 event that arrives today must still be counted.
    """
    return (
        events.groupBy("region", "year")
        .agg(*count_aggregates("magnitude", threshold))
        .select(row_key(), "region", col("year").cast("string"), *COUNTER_COLUMNS)
    )
