"""Spark DDL schemas and column lists shared across layers."""

# The 22 fields of the catalog feed in file order, with their declared types.
RAW_TYPES = {
    "event_time": "string",
    "latitude": "double",
    "longitude": "double",
    "depth": "double",
    "mag": "double",
    "magtype": "string",
    "nst": "int",
    "gap": "double",
    "dmin": "double",
    "rms": "double",
    "net": "string",
    "id": "string",
    "updated": "string",
    "place": "string",
    "type": "string",
    "horizontalerror": "double",
    "deptherror": "double",
    "magerror": "double",
    "magnst": "int",
    "status": "string",
    "locationsource": "string",
    "magsource": "string",
}
RAW_COLUMNS = list(RAW_TYPES)
RAW_SCHEMA = ", ".join(f"{name} string" for name in RAW_COLUMNS)

# Name of the first column in the feed's CSV header.
HEADER_TIME_COLUMN = "time"

COUNTER_COLUMNS = ["num_quakes", "num_strong_quakes"]
MEASURE_COLUMNS = ["num_quakes", "avg_mag", "max_mag", "num_strong_quakes"]
STATS_COLUMNS = ["region", "year", *MEASURE_COLUMNS]
SERVING_COLUMNS = ["region_year", *STATS_COLUMNS]

STATS_SCHEMA = (
    "region string, year string, num_quakes bigint, avg_mag double, max_mag double, "
    "num_strong_quakes bigint"
)
SERVING_SCHEMA = f"region_year string, {STATS_SCHEMA}"
SPEED_SCHEMA = "region_year string, region string, year string, num_quakes bigint, num_strong_quakes bigint"

EVENT_SCHEMA = "region string, year int, magnitude double"
# Partition and offset identify a record in the topic. A redelivered record has the same key.
RECORD_KEY = ["partition_id", "msg_offset"]
MESSAGE_SCHEMA = (
    "partition_id bigint, msg_offset bigint, sent_at timestamp, value string"
)

LINE_SCHEMA = "file_name string, line_no bigint, line string"
FORM_SCHEMA = (
    "submission_id bigint, received_at timestamp, visitor_id bigint, "
    "region string, year string, magnitude string"
)
REQUEST_SCHEMA = "request_id bigint, requested_at timestamp, visitor_id bigint, region string, year string"
CELL_SCHEMA = "row_key string, column_name string, value binary, written_at timestamp"
ALIAS_SCHEMA = "alias_name string, target_name string"
