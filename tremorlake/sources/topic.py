"""Read and publish earthquake messages on a topic backed by Kafka (in production) or by files."""

import os
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader

from tremorlake.operators.messages import encode_events
from tremorlake.schemas import MESSAGE_SCHEMA
from tremorlake.sources.runs import (
    ProgressCallback,
    append_run,
    to_folder_name,
    send_run,
)


@dataclass(frozen=True)
class Topic:
    """A Spark source and sink format with its options, which may contain a password."""

    format: str
    options: Mapping[str, str] = field(repr=False)

    @classmethod
    def kafka(
        cls, name: str, settings: Mapping[str, str] = os.environ, **extra_options: str
    ) -> "Topic":
        """Configure a Kafka topic, read from the earliest offset. Requires Spark's Kafka connector.

        `settings` must contain KAFKA_BROKERS, plus KAFKA_USERNAME and KAFKA_PASSWORD if the brokers
        require SCRAM authentication. `extra_options` are passed to the connector, for example
        `maxOffsetsPerTrigger` to avoid processing a backlog in a single micro-batch.
        """
        if not settings.get("KAFKA_BROKERS"):
            raise ValueError("set KAFKA_BROKERS to the brokers' addresses")
        options = {
            "kafka.bootstrap.servers": settings["KAFKA_BROKERS"],
            "subscribe": name,
            "topic": name,
            "startingOffsets": "earliest",
        }
        if "KAFKA_USERNAME" in settings:
            options |= {
                "kafka.security.protocol": "SASL_SSL",
                "kafka.sasl.mechanism": "SCRAM-SHA-512",
                "kafka.sasl.jaas.config": (
                    "org.apache.kafka.common.security.scram.ScramLoginModule required "
                    f"username={_quote_string(settings['KAFKA_USERNAME'])} "
                    f"password={_quote_string(settings['KAFKA_PASSWORD'])};"
                ),
            }
        return cls("kafka", options | extra_options)

    @classmethod
    def folder(cls, path: str, **options: str) -> "Topic":
        """Configure a topic backed by a directory of text files with one message per line."""
        return cls("text", {"path": path, **options})

    @classmethod
    def capture(cls, path: str, **options: str) -> "Topic":
        """Configure a topic of captured Parquet records with partition, offset and timestamp."""
        return cls("parquet", {"path": path, **options})


def _quote_string(text: str) -> str:
    return '"' + text.replace("\\", "\\\\").replace('"', '\\"') + '"'


def from_kafka(records_df: DataFrame) -> DataFrame:
    """Map Kafka records to the columns `partition_id`, `msg_offset`, `sent_at` and `value`."""
    return records_df.select(
        col("partition").cast("bigint").alias("partition_id"),
        col("offset").alias("msg_offset"),
        col("timestamp").alias("sent_at"),
        col("value").cast("string"),
    )


def _load(reader: DataFrameReader | DataStreamReader, topic: Topic) -> DataFrame:
    reader = reader.format(topic.format).options(**topic.options)
    if topic.format == "kafka":
        return from_kafka(reader.load())
    return (
        reader.load()
        if topic.format == "text"
        else reader.schema(MESSAGE_SCHEMA).load()
    )


def read_event_stream(spark: SparkSession, topic: Topic) -> DataFrame:
    """Read the topic as a stream of messages.

    Text topics have only a `value` column, so jobs that need an offset or timestamp reject them.
    """
    return _load(spark.readStream, topic)


def read_messages(spark: SparkSession, topic: Topic) -> DataFrame:
    """Read the topic's current messages as a batch DataFrame."""
    return _load(spark.read, topic)


def publish_events(
    events_df: DataFrame,
    topic: Topic,
    run_id: str | None = None,
    ledger_path: str | None = None,
    progress: ProgressCallback | None = None,
) -> None:
    """Append one keyless JSON message per event to the topic.

    Without a `run_id`, every call publishes. With one, the run is committed once per topic: a retry
    sends only pending messages, and `progress` is called after each file or batch. File-based
    topics store this state in their own directory. Kafka topics need `ledger_path` for it, and
    since Spark's Kafka sink is not transactional, a retry resends the batch that was in flight.
    """

    def write_to_topic(messages_df: DataFrame) -> None:
        messages_df.write.mode("append").format(topic.format).options(
            **topic.options
        ).save()

    messages_df = encode_events(events_df)
    if "path" in topic.options:
        append_run(
            messages_df,
            run_id=run_id,
            progress=progress,
            format=topic.format,
            **topic.options,
        )
    elif run_id is None:
        write_to_topic(messages_df)
    elif ledger_path is None:
        raise ValueError("a named run needs a ledger folder to publish to a broker")
    else:
        topic_address = (
            f"{topic.options['kafka.bootstrap.servers']}/{topic.options['topic']}"
        )
        send_run(
            messages_df,
            write_to_topic,
            f"{ledger_path}/{to_folder_name(topic_address)}",
            run_id,
            progress,
        )
