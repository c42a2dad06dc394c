"""Warehouse table definitions and their data quality checks."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column

from liftlake import schemas
from liftlake.functions.slices import by_athlete, by_key_month, by_start_text
from liftlake.operators.checks import NOT_NULL, UNIQUE, Check
from liftlake.schemas import TIMESTAMP, INTEGRAL_DECIMAL, ColumnTypes

LAYERS = ("raw", "bronze", "gold")


@dataclass(frozen=True)
class Table:
    """A table's location, schema, upsert key and physical layout.

    It is partitioned by the ``partition_by`` columns, or by the integer ``slice_by`` expression with each
    partition sorted by ``sort_by``. Rows with the same key must share a slice or be in the default partition.
    """

    layer: str
    name: str
    columns: ColumnTypes
    key: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    slice_by: Callable[[], Column] | None = None
    sort_by: Sequence[str] = ()

    @property
    def full_name(self) -> str:
        return f"{self.layer}.{self.name}"

    @property
    def folder(self) -> str:
        """The table's path relative to the warehouse root."""
        return f"{self.layer}/{self.name}"

    @property
    def label(self) -> str:
        """The table name used in reports and SQL."""
        return f"{self.layer}_{self.name}"


_CARDIO_TOTALS_SCHEMA = {
    "total_cardio_duration_seconds": INTEGRAL_DECIMAL,
    "total_cardio_distance_miles": "double",
}
_OVERFLOW_FLAGS_SCHEMA = {"volume_overflow": "boolean", "duration_overflow": "boolean"}
_CHECK_RESULTS_SCHEMA = {
    "athlete_id": "bigint",
    "table_name": "string",
    "check_name": "string",
    "column_name": "string",
    "row_count": "bigint",
    "failing_rows": "bigint",
    "passed": "boolean",
}

LANDED_FILES = Table(
    "raw",
    "landed_files",
    {
        **schemas.FILE_VERSIONS,
        "upload_id": "bigint",
        "location": "string",
        "content_md5": "string",
        "written_ms": "bigint",
    },
    key=schemas.FILE_KEY,
)
# An export is mostly historical data. The few rows past the high-water mark get their own partition for merges to read.
# A ``withdrawn`` row was rolled back or found misdated. It is retained, but excluded from bronze and the high-water mark.
RAW_SETS = Table(
    "raw",
    "sets",
    {
        **schemas.RAW_SETS,
        "upload_id": "bigint",
        schemas.STREAMED_UPLOAD_ID: "bigint",
        "past_mark": "boolean",
        "withdrawn": "boolean",
    },
    partition_by=["dt", "past_mark"],
)
LOAD_HISTORY = Table(
    "raw", "load_history", {**schemas.LOAD_HISTORY, "streamed": "boolean"}
)
REJECTED_FILES = Table(
    "raw",
    "rejected_files",
    {**schemas.FILE_VERSIONS, "upload_id": "bigint", "reason": "string"},
    key=[*schemas.FILE_VERSION_KEY, "upload_id"],
)
QUARANTINED_FILES = Table(
    "raw",
    "quarantined_files",
    {**schemas.FILE_VERSIONS, "location": "string"},
    key=schemas.FILE_VERSION_KEY,
)
UNREAD_RECORDS = Table(
    "raw",
    "unread_records",
    {
        "athlete_id": "bigint",
        "path": "string",
        "record_number": "bigint",
        "left_out": "string",
    },
)
LOAD_MONITOR = Table(
    "raw",
    "load_monitor",
    {
        "window_start": TIMESTAMP,
        "row_count": "bigint",
        "past_mark": "bigint",
        "no_key": "bigint",
        "bad_time": "bigint",
        "max_end_time": TIMESTAMP,
    },
    key=["window_start"],
)
COMPACTED_SETS = Table(
    "raw",
    "compacted_sets",
    {
        "athlete_id": "bigint",
        **schemas.EXPORT,
        "copies": "bigint",
        "loads": "bigint",
        "first_dt": "date",
        "last_dt": "date",
        "last_loaded_at": TIMESTAMP,
    },
)

# Each row carries its load metadata, so streams can determine which version of a set is newer.
BRONZE_SETS = Table(
    "bronze",
    "sets",
    {
        **schemas.TYPED_SETS,
        **schemas.LOAD_METADATA,
        schemas.STREAMED_UPLOAD_ID: "bigint",
    },
    key=schemas.SET_KEY,
    slice_by=by_key_month,
    sort_by=["start_time"],
)
KEYLESS_SETS = Table("bronze", "keyless_sets", schemas.RAW_SETS)
NEW_SETS = Table(
    "bronze",
    "new_sets",
    {
        "athlete_id": "bigint",
        **dict.fromkeys(schemas.KEY_FIELDS, "string"),
        "set_pk": "string",
    },
    slice_by=by_start_text,
)
LOAD_CONTROL = Table(
    "bronze", "load_control", schemas.LOAD_CONTROL, key=schemas.ATHLETE_KEY
)
FEED_CONTROL = Table(
    "bronze",
    "feed_control",
    {"feed": "string", **schemas.WATERMARK_STATE},
    key=["feed"],
)
RUN_OUTCOMES = Table(
    "bronze",
    "run_outcomes",
    {
        "athlete_id": "bigint",
        "run_time": TIMESTAMP,
        "status": "string",
        "failed_stage": "string",
    },
)
TASK_RUNS = Table("bronze", "task_runs", schemas.TASK_RUNS)
BRONZE_RESULTS = Table(
    "bronze", "test_results", _CHECK_RESULTS_SCHEMA, slice_by=by_athlete
)
PASSING_SETS = Table("bronze", "passing_sets", schemas.TYPED_SETS)
QUARANTINED_SETS = Table(
    "bronze",
    "quarantined_sets",
    {
        **schemas.TYPED_SETS,
        "null_key": "boolean",
        "null_start": "boolean",
        "null_end": "boolean",
        "repeated_key": "boolean",
    },
)
SET_VERSIONS = Table(
    "bronze",
    "set_versions",
    {
        "athlete_id": "bigint",
        "set_pk": "string",
        "version": "int",
        "weight_lbs": INTEGRAL_DECIMAL,
        "reps": INTEGRAL_DECIMAL,
        "distance_miles": "double",
        "duration_seconds": INTEGRAL_DECIMAL,
        "rpe": INTEGRAL_DECIMAL,
        "valid_from": TIMESTAMP,
        "valid_to": TIMESTAMP,
        "ended_by": "string",
    },
)
REPLAY_LOG = Table(
    "bronze",
    "replay_log",
    {
        "athlete_id": "bigint",
        **schemas.LOAD_METADATA,
        "status": "string",
        "mark_before": TIMESTAMP,
        "new_rows": "bigint",
        "inserted": "bigint",
        "replaced": "bigint",
        "mark_after": TIMESTAMP,
        "bronze_rows": "bigint",
    },
)

SESSION_VOLUME = Table(
    "gold",
    "session_volume",
    {
        "athlete_id": "bigint",
        "session_start_time": TIMESTAMP,
        "session_end_time": TIMESTAMP,
        "title": "string",
        "total_sets": "bigint",
        "total_volume_lbs": INTEGRAL_DECIMAL,
        "total_reps": INTEGRAL_DECIMAL,
        **_CARDIO_TOTALS_SCHEMA,
        **_OVERFLOW_FLAGS_SCHEMA,
        "reps_overflow": "boolean",
    },
    key=schemas.SESSION_KEY,
    slice_by=by_athlete,
)
PERSONAL_RECORDS = Table(
    "gold",
    "personal_records",
    {
        "athlete_id": "bigint",
        "exercise_title": "string",
        "pr_weight_lbs": INTEGRAL_DECIMAL,
        "pr_reps": INTEGRAL_DECIMAL,
        "achieved_at": TIMESTAMP,
    },
    key=schemas.EXERCISE_KEY,
    slice_by=by_athlete,
)
WEEKLY_TOTALS = Table(
    "gold",
    "weekly_totals",
    {
        "athlete_id": "bigint",
        "week_start": TIMESTAMP,
        "num_workouts": "bigint",
        "total_volume_lbs": INTEGRAL_DECIMAL,
        "total_sets": "bigint",
        **_CARDIO_TOTALS_SCHEMA,
        **_OVERFLOW_FLAGS_SCHEMA,
    },
    key=schemas.WEEK_KEY,
    slice_by=by_athlete,
    sort_by=schemas.WEEK_KEY,
)
GOLD_RESULTS = Table("gold", "test_results", _CHECK_RESULTS_SCHEMA, slice_by=by_athlete)
MODEL_ERRORS = Table(
    "gold",
    "model_errors",
    {
        "model": "string",
        "held_out_from": TIMESTAMP,
        "measure": "string",
        "value": "double",
    },
    key=["model", "held_out_from", "measure"],
)

BRONZE_CHECKS = (
    Check(BRONZE_SETS.label, "set_pk", UNIQUE),
    Check(BRONZE_SETS.label, "set_pk", NOT_NULL),
    Check(BRONZE_SETS.label, "start_time", NOT_NULL),
    Check(BRONZE_SETS.label, "end_time", NOT_NULL),
)
GOLD_CHECKS = (
    Check(SESSION_VOLUME.label, "session_start_time", UNIQUE),
    Check(SESSION_VOLUME.label, "session_start_time", NOT_NULL),
    Check(PERSONAL_RECORDS.label, "exercise_title", UNIQUE),
    Check(PERSONAL_RECORDS.label, "exercise_title", NOT_NULL),
    Check(WEEKLY_TOTALS.label, "week_start", UNIQUE),
    Check(WEEKLY_TOTALS.label, "week_start", NOT_NULL),
)
