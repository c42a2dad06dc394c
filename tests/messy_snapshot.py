"""Generate a small, random test snapshot with deliberately corrupted synthetic data.

Values are drawn from short lists so that keys collide, ties are common and rows fall exactly on a
watermark. Some athletes have clean data so that some runs succeed; the rest get every kind of corruption.
"""

import hashlib
import random
from datetime import date, datetime, timedelta
from pathlib import Path

from liftlake.plans.runs import TASKS
from liftlake.queries.snapshot import TABLE_SCHEMAS
from liftlake.schemas import FIELDS, KEY_FIELDS
from tests.samples import make_export_csv, format_export_time, write_snapshot

NUM_ATHLETES = 120
START_TIMES = [
    datetime(2025, 12, 28, 23, 59),
    datetime(2025, 12, 29, 0, 0),
    datetime(2026, 1, 6, 12, 0),
    datetime(2026, 1, 6, 13, 0),
    # This time does not exist in New York because of the DST transition.
    datetime(2026, 3, 8, 2, 30),
    datetime(2026, 5, 4, 0, 0),
    datetime(2026, 5, 18, 0, 0),
    datetime(2026, 6, 1, 0, 0),
    datetime(2026, 6, 29, 0, 0),
    datetime(2027, 2, 1, 9, 5),
]
END_TIMES = [start + timedelta(hours=1) for start in START_TIMES]
RUN_DATES = [date(2026, 7, 5), date(2026, 7, 12), date(2026, 7, 19), date(2026, 7, 26)]
LOAD_TIMES = [
    datetime(2026, 3, 8, 2, 15),
    datetime(2026, 7, 12, 3, 14, 59, 999999),
    datetime(2026, 7, 12, 3, 15),
    datetime(2026, 8, 23, 3, 0),
    datetime(2026, 11, 1, 1, 30),
]
EXERCISES = ["Squat", "Row", "Press", "Run", "Curl", "Dip"]
TEXT_VALUES = [
    *(
        None,
        "",
        " ",
        "a,b",
        'say "hi"',
        '"',
        "two\nlines",
        "cr\r\nlf",
        "\\N",
        "\\",
        " pad ",
    ),
    *("\N{FIRE}", "\N{FULLWIDTH TILDE}"),
]
TITLES = [
    *(
        None,
        "",
        " ",
        "squat",
        "Squat ",
        "Sqat",
        "Squats",
        "Sqaut",
        "S  quat",
        "Row|1",
        "R\N{FIRE}w",
        "x",
        "y",
    ),
    *(
        "D\N{LATIN SMALL LETTER E WITH ACUTE}p",
        "De\N{COMBINING ACUTE ACCENT}p",
        "\tDip\x0b",
    ),
]
TIMESTAMP_STRINGS = [
    *(
        None,
        "",
        "Feb 30, 2026, 1:00 PM",
        "jan 06, 2026, 01:00 pm",
        "Jan 6, 2026, 13:00 PM",
        "Jan 6, 2026, 0:30 AM",
    ),
    *(
        "Jan 6, 2026, 1:00\N{NARROW NO-BREAK SPACE}PM",
        " Jan 6, 2026, 1:00 PM",
        "Jan 6, 2026, 1:00 PM\n",
    ),
    *(
        "6 jan 2026, 13:00",
        "31 Apr 2026, 13:00",
        "6 Jan 2026, 24:00",
        "2026-03-08 02:30:00",
        "2026-13-01 00:00:00",
    ),
    *(
        "Dec 31, 1899, 11:59 PM",
        "Jan 1, 1900, 12:00 AM",
        "Feb 29, 2024, 12:00 PM",
        "Foo 1, 2026, 1:00 PM",
    ),
]
NUMERIC_STRINGS = [
    *(
        None,
        "",
        " ",
        "92.5",
        "-92.5",
        "0.005",
        "5.",
        ".5",
        "+7",
        " 8 ",
        "1e2",
        "2.5E-1",
        "-0",
        "0",
    ),
    *(
        "1,000",
        "NaN",
        "inf",
        "1.5d",
        "\t5",
        "5\n",
        ".",
        "1e",
        "1e400",
        "\N{ARABIC-INDIC DIGIT THREE}",
    ),
]
DIRTY_EXPORT_VALUES = dict.fromkeys(FIELDS, NUMERIC_STRINGS) | dict.fromkeys(
    ("title", "description", "superset_id", "exercise_notes"), TEXT_VALUES
)
DIRTY_EXPORT_VALUES |= {
    "start_time": TIMESTAMP_STRINGS,
    "end_time": TIMESTAMP_STRINGS,
    "exercise_title": TITLES,
    "set_type": [None, "warmup", "Warmup"],
}
DIRTY_STORED_VALUES = {
    "set_pk": [None, "gone"],
    "title": TEXT_VALUES,
    "start_time": [None, *START_TIMES],
    "end_time": [None, *END_TIMES, END_TIMES[2] + timedelta(microseconds=1)],
    "exercise_title": TITLES,
    "set_type": [None, "warmup"],
    "weight_lbs": [None, 0, -20, 300, 1000],
    "reps": [None, 0, -1, 12],
    "distance_miles": [0.0, -1.5, 2.25, float("inf"), float("nan")],
    "duration_seconds": [None, 0, 600],
    "rpe": [0, 7, 8, 11],
}
EDGE_CASE_PATHS = [
    *(
        "export.csv",
        "dt=2026-07-05/Export.CSV",
        "dt=2026-07-05/export.csv.bak",
        "dt=2026-07-05/export.csv\n",
    ),
    *(
        "dt=latest/export.csv",
        "dt=2026-02-30/export.csv",
        "old/dt=2026-07-12/export.csv",
        "dt=/export.csv",
    ),
    *(
        "../../dt=2026-07-19/export.csv",
        "/_a b+c%41:*/dt=2026-07-05/export.csv",
        "dt=2026-07-05/export.csv/export.csv",
    ),
]
HEADERS = [
    FIELDS[::-1],
    [*FIELDS, "pulse"],
    FIELDS[:-1],
    [*FIELDS[:-1], "end_time"],
    ["finish", *FIELDS[3:], "a", "b"],
]
TASK_STATES = ["success"] * 12 + [
    "marked_success",
    "failed",
    "upstream_failed",
    "skipped",
    "running",
    None,
]


def write_messy_snapshot(output_dir: Path, seed: int) -> str:
    generator = _SnapshotGenerator(seed)
    for athlete_id in range(-2, NUM_ATHLETES):
        generator.add_athlete(athlete_id)
    for rows in generator.tables.values():
        generator.shuffle(rows)
    return write_snapshot(output_dir, **generator.tables)


class _SnapshotGenerator(random.Random):
    def __init__(self, seed: int):
        super().__init__(seed)
        self.tables = {name: [] for name in TABLE_SCHEMAS}
        self.athlete_id, self.dirt = 0, 0.0

    def add_athlete(self, athlete_id: int) -> None:
        self.athlete_id, self.dirt = athlete_id, self.choice([0, 0, 0.05, 0.5])
        history = [
            self.typed_set(start, exercise, set_index)
            for start in sorted(self.sample(START_TIMES, self.randint(1, 6)))
            for exercise in self.sample(EXERCISES[:4], 2)
            for set_index in range(self.randint(1, 3))
        ]
        for add_rows in (
            self.add_loads,
            self.add_stored,
            self.add_control,
            self.add_uploads,
        ):
            if self.chance(0.9):
                add_rows(history)
        self.add_attempts()
        self.add_events()

    def chance(self, probability: float) -> bool:
        return self.random() < probability

    def add(self, table: str, **row) -> None:
        self.tables[table].append({"athlete_id": self.athlete_id} | row)

    def typed_set(self, start: datetime, exercise: str, set_index: int) -> dict:
        row = {
            "title": "Legs",
            "start_time": start,
            "end_time": start + timedelta(hours=1),
        }
        row |= {
            "exercise_title": exercise,
            "set_index": set_index,
            "set_type": "normal",
        }
        if exercise == "Run":
            return row | {
                "distance_miles": self.choice([1.5, 3.0]),
                "duration_seconds": self.choice([600, 900]),
            }
        return row | {
            "weight_lbs": self.choice([90, 100, 110]),
            "reps": self.choice([3, 5, 10]),
        }

    def soiled(self, rows: list[dict], dirty_values: dict) -> list[dict]:
        """Return copies of the rows with random drops, duplicates and corrupted values."""
        retained_rows = [row for row in rows if not self.chance(self.dirt / 4)]
        copies = [
            dict(row)
            for row in retained_rows
            + [row for row in retained_rows if self.chance(self.dirt / 2)]
        ]
        for row in copies:
            while self.chance(self.dirt):
                column = self.choice(list(dirty_values))
                row[column] = self.choice(dirty_values[column])
        return copies

    def export(self, history: list[dict]) -> list[dict]:
        records = [
            _to_export_record(row)
            for row in history[
                self.choice([0, 0, 2]) : self.randint(1, len(history) + 4)
            ]
        ]
        exercise_renames = {"Squat": self.choice(["Squat", "Squat", "Curl", "Dip"])}
        for record in records:
            record["exercise_title"] = exercise_renames.get(
                record["exercise_title"], record["exercise_title"]
            )
            if self.chance(0.1):
                record["rpe"] = "8.5"
            if self.chance(0.01):
                record["title"] = "Leg day"
        return self.soiled(records, DIRTY_EXPORT_VALUES)

    def add_loads(self, history: list[dict]) -> None:
        for _ in range(self.randint(1, 5)):
            load_metadata = {
                "dt": self.choice(RUN_DATES),
                "_loaded_at": self.choice(LOAD_TIMES),
            }
            invalid_fields = (
                self.choice([{"exercise_title": None}, {"end_time": "?"}])
                if self.chance(self.dirt / 4)
                else {}
            )
            for record in self.export(history):
                self.add("raw_sets", **record | load_metadata | invalid_fields)

    def add_stored(self, history: list[dict]) -> None:
        keyed_rows = [
            row
            | {
                "set_pk": hashlib.md5(
                    "|".join(
                        _to_export_record(row)[name] for name in KEY_FIELDS
                    ).encode()
                ).hexdigest()
            }
            for row in history[: self.randint(1, len(history) + 4)]
        ]
        for row in self.soiled(keyed_rows, DIRTY_STORED_VALUES):
            self.add("stored_sets", **row)

    def add_control(self, history: list[dict]) -> None:
        end = self.choice(history)["end_time"]
        watermark = self.choice(
            [
                end,
                end,
                history[0]["end_time"],
                end + timedelta(seconds=119.5),
                datetime(1900, 1, 1),
            ]
        )
        last_run = self.choice([None, *LOAD_TIMES])
        self.add(
            "load_control",
            last_watermark_ts=watermark,
            last_run_ts=last_run,
            rows_loaded_last_run=self.randrange(9),
        )

    def add_uploads(self, history: list[dict]) -> None:
        for _ in range(self.randint(1, 4)):
            path = (
                self.choice(EDGE_CASE_PATHS)
                if self.chance(0.25)
                else f"dt={self.choice(RUN_DATES)}/export.csv"
            )
            content = self.file_text(self.export(history))
            file_metadata = {"path": path, "modified_at": self.choice(LOAD_TIMES)}
            self.add(
                "landing_files",
                upload_id=len(self.tables["landing_files"]),
                content=content,
                **file_metadata,
            )
            for _ in range(self.choice([0, 0, 1, 2])):
                size = len(content.encode()) + self.choice([0, 0, 1])
                self.add(
                    "load_history",
                    size_bytes=size,
                    loaded_at=LOAD_TIMES[2],
                    **file_metadata,
                )

    def file_text(self, records: list[dict]) -> str:
        header = self.choice(HEADERS) if self.chance(0.1) else FIELDS
        text = make_export_csv(records, header, self.choice(["\n", "\r\n", "\n\r\n"]))
        if self.chance(0.12):
            truncated = text[: self.randrange(len(text))]
            text = self.choice(
                [
                    "",
                    "\n\n",
                    truncated,
                    text + "a,b\n",
                    text + " \n",
                    text + 'x"y\n',
                    '"a"b\n' + text,
                ]
            )
        prefix = self.choice(
            ["", "", "\N{BYTE ORDER MARK}", "\n", "\N{BYTE ORDER MARK}\r\n"]
        )
        body = text.rstrip("\r\n") if self.chance(0.3) else text
        return prefix + body.replace('"5"', "5").replace('"\\N",,', "\\N,,")

    def add_attempts(self) -> None:
        for run_date in RUN_DATES:
            for task in (*TASKS, "notify"):
                for _ in range(self.choice([0, *[1] * 12, 2, 3])):
                    self.add(
                        "task_runs",
                        attempt_id=len(self.tables["task_runs"]),
                        dt=run_date,
                        task=task,
                        attempt=self.randint(1, 2),
                        state=(
                            "marked_success"
                            if task == "upload" and self.chance(0.6)
                            else self.choice(TASK_STATES)
                        ),
                        started_at=self.choice([None, *LOAD_TIMES]),
                        ended_at=self.choice([None, *LOAD_TIMES]),
                    )

    def add_events(self) -> None:
        for _ in range(3):
            self.add(
                "events",
                event_id=self.randrange(3),
                user_id=self.choice([None, *range(20)]),
                event_type=self.choice([None, "view", "View", ""]),
                ts=self.choice(
                    [None, *(datetime(2024, 1, day) for day in (23, 24, 25))]
                ),
                value=self.choice([None, -1.0, 2.5]),
                props=self.choice([None, "", "{}"]),
            )


def _to_export_record(row: dict) -> dict:
    string_values = {
        name: format_export_time(value) if isinstance(value, datetime) else str(value)
        for name, value in row.items()
    }
    return dict.fromkeys(FIELDS) | string_values
