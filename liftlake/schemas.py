"""Column names and SQL types. Every schema is declared here; none is inferred from data."""

from __future__ import annotations

from collections.abc import Mapping

ColumnTypes = Mapping[str, str]

INTEGRAL_DECIMAL = "decimal(38,0)"
TIMESTAMP = "timestamp_ntz"

# Export fields in file order, mapped to their types in the bronze layer.
FIELD_TYPES = {
    "title": "string",
    "start_time": TIMESTAMP,
    "end_time": TIMESTAMP,
    "description": "string",
    "exercise_title": "string",
    "superset_id": "string",
    "exercise_notes": "string",
    "set_index": INTEGRAL_DECIMAL,
    "set_type": "string",
    "weight_lbs": INTEGRAL_DECIMAL,
    "reps": INTEGRAL_DECIMAL,
    "distance_miles": "double",
    "duration_seconds": INTEGRAL_DECIMAL,
    "rpe": INTEGRAL_DECIMAL,
}
FIELDS = list(FIELD_TYPES)

# Exports have no row ID, so the raw string values of these fields form the natural key.
KEY_FIELDS = ["start_time", "exercise_title", "set_index"]

# Key columns for each entity.
ATHLETE_KEY = ["athlete_id"]
FILE_KEY = ["athlete_id", "path"]
FILE_VERSION_KEY = ["athlete_id", "path", "size_bytes", "modified_at"]
RUN_KEY = ["athlete_id", "dt"]
LOAD_KEY = ["athlete_id", "dt", "_loaded_at"]
SET_KEY = ["athlete_id", "set_pk"]
SESSION_KEY = ["athlete_id", "session_start_time", "session_end_time", "title"]
EXERCISE_KEY = ["athlete_id", "exercise_title"]
WEEK_KEY = ["athlete_id", "week_start"]

# Source upload ID of a streamed row, used as a tiebreaker between uploads with the same timestamp.
STREAMED_UPLOAD_ID = "streamed_upload_id"

EXPORT = dict.fromkeys(FIELDS, "string")
UPLOADS = {
    "upload_id": "bigint",
    "athlete_id": "bigint",
    "path": "string",
    "modified_at": TIMESTAMP,
    "content": "string",
}
FILE_VERSIONS = {
    "athlete_id": "bigint",
    "path": "string",
    "size_bytes": "bigint",
    "modified_at": TIMESTAMP,
}
LOAD_HISTORY = {**FILE_VERSIONS, "loaded_at": TIMESTAMP}
LOAD_METADATA = {"dt": "date", "_loaded_at": TIMESTAMP}
RAW_SETS = {"athlete_id": "bigint", **EXPORT, **LOAD_METADATA}
TYPED_SETS = {"athlete_id": "bigint", "set_pk": "string", **FIELD_TYPES}
WATERMARK_STATE = {
    "last_watermark_ts": TIMESTAMP,
    "last_run_ts": TIMESTAMP,
    "rows_loaded_last_run": "bigint",
}
LOAD_CONTROL = {"athlete_id": "bigint", **WATERMARK_STATE}
TASK_RUNS = {
    "attempt_id": "bigint",
    "athlete_id": "bigint",
    "dt": "date",
    "task": "string",
    "attempt": "int",
    "state": "string",
    "started_at": TIMESTAMP,
    "ended_at": TIMESTAMP,
}
EVENTS = {
    "user_id": "bigint",
    "event_type": "string",
    "event_id": "bigint",
    "ts": TIMESTAMP,
    "value": "double",
    "props": "string",
}


def to_ddl(columns: ColumnTypes) -> str:
    """Return the columns as a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in columns.items())
