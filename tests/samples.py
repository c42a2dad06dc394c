"""Builders for small test inputs. All athletes and workouts are synthetic."""

from datetime import date, datetime, time
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from liftlake import Warehouse, schemas
from liftlake.queries.snapshot import TABLE_SCHEMAS
from liftlake.tables import Table

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    schemas.TIMESTAMP: pa.timestamp("us"),
    schemas.INTEGRAL_DECIMAL: pa.decimal128(38, 0),
}


def arrow_table(schema: schemas.ColumnTypes, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the given schema, filling missing fields with null."""
    return pa.Table.from_pylist(
        rows,
        pa.schema(
            [(name, _ARROW_TYPES[data_type]) for name, data_type in schema.items()]
        ),
    )


def create_df(spark, schema: schemas.ColumnTypes, rows: list[dict]):
    return spark.createDataFrame(arrow_table(schema, rows), schemas.to_ddl(schema))


def collect_sorted(df, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def format_export_time(timestamp: datetime) -> str:
    return f"{timestamp:%b} {timestamp.day}, {timestamp.year}, {timestamp.hour % 12 or 12}:{timestamp:%M %p}"


def make_set_record(workout_date: date, index: int = 0, **overrides) -> dict:
    """Build an export record for a workout from 6 to 7 PM on the given date."""
    record = dict.fromkeys(schemas.FIELDS) | {
        "title": "Legs",
        "start_time": format_export_time(datetime.combine(workout_date, time(18))),
        "end_time": format_export_time(get_workout_end_time(workout_date)),
        "exercise_title": "Squat",
        "set_index": str(index),
        "set_type": "normal",
        "weight_lbs": "100",
        "reps": "5",
    }
    return record | overrides


def make_raw_rows(athlete_id: int, run_date: date, records: list[dict]) -> list[dict]:
    """Convert export records to raw rows loaded at 3 AM on the run date."""
    load_metadata = {
        "athlete_id": athlete_id,
        "dt": run_date,
        "_loaded_at": datetime.combine(run_date, time(3)),
    }
    return [record | load_metadata for record in records]


def typed_set(athlete_id: int, workout_date: date, index: int = 0, **overrides) -> dict:
    """Build a bronze row for a workout from 6 to 7 PM on the given date."""
    row = {
        "athlete_id": athlete_id,
        "set_pk": f"{workout_date}-{index}",
        "title": "Legs",
        "start_time": datetime.combine(workout_date, time(18)),
        "end_time": get_workout_end_time(workout_date),
        "exercise_title": "Squat",
        "set_index": Decimal(index),
        "set_type": "normal",
        "weight_lbs": 100,
        "reps": 5,
    }
    return row | overrides


def format_csv_line(values) -> str:
    return ",".join(
        "" if value is None else '"' + value.replace('"', '""') + '"'
        for value in values
    )


def make_export_csv(
    records: list[dict], header=schemas.FIELDS, line_end: str = "\n"
) -> str:
    lines = [
        ",".join(header),
        *(format_csv_line(record.get(name) for name in header) for record in records),
    ]
    return line_end.join(lines) + line_end


def make_upload(
    athlete_id: int, run_date: date, content: list[dict] | str, hour: int = 2
) -> dict:
    """Build an upload row for the athlete's run-date partition from records or raw file text."""
    return {
        "upload_id": int(f"{athlete_id}{run_date:%m%d}{hour:02d}"),
        "athlete_id": athlete_id,
        "path": f"dt={run_date}/export.csv",
        "modified_at": datetime.combine(run_date, time(hour)),
        "content": content if isinstance(content, str) else make_export_csv(content),
    }


def uploads(spark, *files: dict):
    return create_df(spark, schemas.UPLOADS, list(files))


def append_rows(warehouse: Warehouse, table: Table, rows: list[dict]) -> None:
    """Append rows to a table as a single file."""
    with warehouse.transaction() as tx:
        tx.append(table, create_df(warehouse.spark, table.columns, rows).coalesce(1))


def make_watermark_row(athlete_id: int, workout_date: date) -> dict:
    """Build a load control row whose watermark is the default workout end time on the given date."""
    return {
        "athlete_id": athlete_id,
        "last_watermark_ts": get_workout_end_time(workout_date),
        "rows_loaded_last_run": 1,
    }


def get_workout_end_time(workout_date: date) -> datetime:
    return datetime.combine(workout_date, time(19))


def write_snapshot(output_dir: Path, **tables: list[dict]) -> str:
    """Write the rows as a Parquet snapshot and return its path. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            arrow_table(schema, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
