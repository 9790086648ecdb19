"""SparkSession factory with the settings that the jobs are tuned for."""

from pyspark.sql import SparkSession

# These settings do not affect results. Lookups on hot keys rely on AQE skew joins for performance.
SPARK_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Streaming queries with per-record or per-event state start with these to keep that state on disk.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    name: str = "tremorlake", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `settings` overrides the defaults in `SPARK_SETTINGS`."""
    return (
        SparkSession.builder.appName(name)
        .config(map=SPARK_SETTINGS | (settings or {}))
        .getOrCreate()
    )
