"""A speed layer that can replay repairable messages from the quarantine."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from tremorlake.functions.fields import row_key
from tremorlake.operators.messages import decode_events, repair_events
from tremorlake.operators.statistics import count_aggregates
from tremorlake.schemas import COUNTER_COLUMNS, EVENT_SCHEMA
from tremorlake.sources.folders import ensure_folder
from tremorlake.sources.views import get_keyed_view
from tremorlake.streaming.sinks import (
    AVAILABLE_NOW_TRIGGER,
    DEFAULT_TRIGGER,
    append_parquet_stream,
    await_all,
)
from tremorlake.streaming.speed import write_quarantine, write_speed_view


class RecoveringSpeedLayer:
    """Manages the speed table and quarantine under `path`, with replay of quarantined messages.

    Repaired events are written to a directory that the aggregation stream reads alongside the
    topic. The speed table therefore keeps a single writer, and a replay can run concurrently.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.speed_path = f"{path}/speed"
        self.quarantine_path = f"{path}/quarantine"
        self._recovered_path = f"{path}/recovered"

    def start(
        self, messages: DataFrame, trigger: str = DEFAULT_TRIGGER
    ) -> list[StreamingQuery]:
        """Start or resume counting valid and recovered messages and quarantining invalid ones."""
        recovered_path = ensure_folder(self._spark, self._recovered_path)
        recovered_df = self._spark.readStream.schema(EVENT_SCHEMA).parquet(
            recovered_path
        )
        valid_df = decode_events(messages).select(*recovered_df.columns)
        totals = (
            valid_df.withColumn("is_recovered", lit(False))
            .unionByName(recovered_df.withColumn("is_recovered", lit(True)))
            .groupBy("region", "year")
            .agg(
                *count_aggregates("magnitude"),
                count_if("is_recovered").alias("num_recovered"),
            )
            .select(
                row_key(),
                "region",
                col("year").cast("string"),
                *COUNTER_COLUMNS,
                "num_recovered",
            )
        )
        return [
            write_speed_view(totals, self.speed_path, trigger=trigger),
            write_quarantine(messages, self.quarantine_path, trigger),
        ]

    def replay(self) -> None:
        """Send repairable quarantined messages to the aggregation stream without reading the topic.

        Each quarantined row is processed exactly once, even across reruns and interruptions.
        """
        quarantined_df = self._spark.readStream.schema("value string").parquet(
            self.quarantine_path
        )
        await_all(
            [
                append_parquet_stream(
                    repair_events(quarantined_df)[0],
                    self._recovered_path,
                    AVAILABLE_NOW_TRIGGER,
                )
            ]
        )

    def read(self) -> DataFrame:
        """Return the counters per key. `num_recovered` counts the repaired events in `num_quakes`."""
        return get_keyed_view(self._spark, self.speed_path).read()

    def unrepairable(self) -> DataFrame:
        """Return quarantined messages that cannot be repaired, with their payload and reason."""
        return repair_events(self._spark.read.parquet(self.quarantine_path))[1]
