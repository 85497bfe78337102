"""Explicit schemas for the input tables and the detail table. Input schemas are never inferred."""

RAW_TYPES = {
    "block_id": "string",
    "speed": "double",
    "golen": "double",
    "time_stamp": "bigint",
    "period": "int",
    "exponent": "double",
    "go_time": "double",
}

DETAIL_TYPES = {
    "block_id": "string",
    "speed": "double",
    "golen": "double",
    "period": "int",
    "exponent": "double",
    "go_time": "double",
    "event_time": "timestamp_ntz",
    "hour": "int",
    "weekday": "int",
    "weekday_name": "string",
    "is_weekend": "boolean",
    "time_slot": "string",
    "congestion_level": "string",
    "dt": "string",
    "quarter_hour": "int",
}

RAW_COLUMNS = list(RAW_TYPES)
DETAIL_COLUMNS = list(DETAIL_TYPES)

# Natural key and measure columns of a reading. The raw table does not enforce key uniqueness.
# The timestamp comes first because Spark sorts fastest when the leading column has high cardinality.
READING_KEY = ["time_stamp", "block_id", "period"]
MEASURES = ["speed", "golen", "exponent", "go_time"]

RAW_SCHEMA = ", ".join(f"{name} {data_type}" for name, data_type in RAW_TYPES.items())
DETAIL_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in DETAIL_TYPES.items()
)

INPUT_SCHEMAS = {
    "readings": RAW_SCHEMA,
    "refetched_readings": f"batch_no int, {RAW_SCHEMA}",
    "reading_feed": f"delivery_id bigint, arrived_at timestamp_ntz, {RAW_SCHEMA}",
    "api_pages": (
        "response_id bigint, run_id bigint, page_no int, page_size int, "
        "fetched_at timestamp_ntz, status_code int, body string"
    ),
    "csv_lines": "file_id bigint, line_no bigint, line_text string",
}
