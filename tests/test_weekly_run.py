"""End-to-end tests of three weekly runs, including interruptions and restarts. The invalid exports are synthetic."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, datetime, time, timedelta
from pathlib import Path
from typing import NamedTuple

import pytest
from pyspark.sql import functions as F

from liftlake import Warehouse, tables
from liftlake.jobs import bronze, control, gold, land, load, weekly
from liftlake.plans.marks import INITIAL_WATERMARK
from liftlake.plans.runs import run_status
from liftlake.schemas import FIELDS
from liftlake.sources.warehouse import View
from tests.samples import (
    get_workout_end_time,
    make_export_csv,
    append_rows,
    make_set_record,
    make_watermark_row,
    make_raw_rows,
    format_export_time,
    collect_sorted,
    make_upload,
    uploads,
)

JUNE_24, JULY_1, JULY_8, JULY_15 = (
    date(2026, 6, 24) + timedelta(weeks=n) for n in range(4)
)
FIRST, SECOND, THIRD = (date(2026, 7, 5) + timedelta(weeks=n) for n in range(3))
WEEK_ONE = [make_set_record(JULY_1, 0), make_set_record(JULY_1, 1, weight_lbs="110")]
WEEK_TWO = [make_set_record(JULY_8, 0, weight_lbs="120"), *WEEK_ONE]

# Athlete IDs, named by test scenario, and each athlete's export per run date.
ALL_ATHLETE_IDS = (
    STEADY,
    RESTING,
    LATE,
    MISDATED,
    BAD_END,
    BAD_FILE,
    NO_KEY,
    BAD_START,
    TWO_TITLES,
) = range(1, 10)
EXPORTS = {
    FIRST: dict.fromkeys(ALL_ATHLETE_IDS, WEEK_ONE)
    | {BAD_FILE: make_export_csv(WEEK_ONE) + '"cut off'},
    SECOND: {
        STEADY: WEEK_TWO,
        RESTING: WEEK_ONE,
        LATE: [*WEEK_TWO, make_set_record(JUNE_24)],
        MISDATED: [
            make_set_record(
                JULY_8, end_time=format_export_time(datetime(2027, 7, 8, 19))
            ),
            *WEEK_ONE,
        ],
        BAD_END: [make_set_record(JULY_8, end_time="yesterday"), *WEEK_ONE],
        BAD_FILE: WEEK_TWO,
        # This export also moves the end_time of a committed set past the watermark.
        NO_KEY: [
            make_set_record(JULY_8, set_index=None),
            make_set_record(
                JULY_1, 0, end_time=format_export_time(get_workout_end_time(JULY_8))
            ),
        ],
        BAD_START: [make_set_record(JULY_8, start_time="at six"), *WEEK_ONE],
        TWO_TITLES: [make_set_record(JULY_8, 1, title="Second title"), *WEEK_TWO],
    },
    THIRD: {
        RESTING: [make_set_record(JULY_15), *WEEK_ONE],
        MISDATED: [
            make_set_record(JULY_15),
            make_set_record(
                JULY_8, end_time=format_export_time(datetime(2028, 7, 8, 19))
            ),
            *WEEK_ONE,
        ],
        NO_KEY: WEEK_TWO,
        BAD_START: WEEK_TWO,
        TWO_TITLES: [make_set_record(JULY_8, 1), *WEEK_TWO],
    },
}
STATE_TABLES = (
    tables.RAW_SETS,
    tables.LOAD_HISTORY,
    tables.BRONZE_SETS,
    tables.SESSION_VOLUME,
    tables.PERSONAL_RECORDS,
    tables.WEEKLY_TOTALS,
    tables.LOAD_CONTROL,
)


class WeeklyRunSnapshot(NamedTuple):
    """Per-athlete status, failed stage and watermark after a run, with a snapshot of the tables."""

    outcomes: dict[int, tuple]
    tables: View


class SimulatedInterruption(Exception):
    pass


def run_time(run_date: date) -> datetime:
    return datetime.combine(run_date, time(3))


def run(
    warehouse: Warehouse, run_date: date, athletes=ALL_ATHLETE_IDS, **options
) -> WeeklyRunSnapshot:
    files = [
        make_upload(athlete_id, run_date, content)
        for athlete_id, content in EXPORTS[run_date].items()
        if athlete_id in athletes
    ]
    result = weekly.run(
        warehouse, uploads(warehouse.spark, *files), run_time(run_date), **options
    )
    outcomes = collect_sorted(
        result.outcomes, "athlete_id", "status", "failed_stage", "last_watermark_ts"
    )
    return WeeklyRunSnapshot({row[0]: row[1:] for row in outcomes}, warehouse.view())


@contextmanager
def stopping_after(module, step: str) -> Iterator[None]:
    """Patch the step to raise after writing its files but before commit, and assert that the block is interrupted."""
    original_step = getattr(module, step)

    def run_then_interrupt(*args):
        original_step(*args)
        raise SimulatedInterruption

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedInterruption):
        patch.setattr(module, step, run_then_interrupt)
        yield


def get_athlete_rows(
    athlete_id: int, source: Warehouse | View, table: tables.Table, *columns: str
) -> list[tuple]:
    """Return an athlete's sorted rows, excluding the upload_id and modified_at metadata columns."""
    return collect_sorted(
        source.read(table)
        .filter(F.col("athlete_id") == athlete_id)
        .drop("upload_id", "modified_at"),
        *columns,
    )


def get_athlete_state(
    athlete_id: int, source: Warehouse | View
) -> dict[str, list[tuple]]:
    return {
        table.full_name: get_athlete_rows(athlete_id, source, table)
        for table in STATE_TABLES
    }


def restore_warehouse(snapshot: WeeklyRunSnapshot, warehouse_dir: Path) -> Warehouse:
    warehouse = Warehouse(snapshot.tables.spark, str(warehouse_dir))
    with warehouse.transaction() as tx:
        for table in STATE_TABLES:
            tx.attach(table, snapshot.tables)
    return warehouse


@pytest.fixture(scope="module")
def weeks(spark, tmp_path_factory) -> dict[date, WeeklyRunSnapshot]:
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("weeks")))
    return {run_date: run(warehouse, run_date) for run_date in EXPORTS}


@pytest.fixture
def lake(weeks, tmp_path) -> Warehouse:
    """Return a per-test warehouse restored from the first week's snapshot."""
    return restore_warehouse(weeks[FIRST], tmp_path)


def test_initial_run_builds_all_layers(weeks):
    first_view = weeks[FIRST].tables
    assert get_athlete_rows(
        STEADY, first_view, tables.SESSION_VOLUME, "total_sets", "total_volume_lbs"
    ) == [(2, 1050)]
    assert get_athlete_rows(STEADY, first_view, tables.LOAD_CONTROL) == [
        (STEADY, get_workout_end_time(JULY_1), run_time(FIRST), 2)
    ]


def test_incremental_run_loads_full_export_but_merges_only_new_rows(weeks):
    state = get_athlete_state(STEADY, weeks[SECOND].tables)
    assert (len(state["raw.sets"]), len(state["bronze.sets"])) == (2 + 3, 3)
    assert state["gold.personal_records"] == [
        (STEADY, "Squat", 120, 5, get_workout_end_time(JULY_8))
    ]
    assert state["gold.weekly_totals"] == [
        (STEADY, datetime(2026, 6, 29), 1, 1050, 2, None, None, False, False),
        (STEADY, datetime(2026, 7, 6), 1, 600, 1, None, None, False, False),
    ]
    assert state["bronze.load_control"] == [
        (STEADY, get_workout_end_time(JULY_8), run_time(SECOND), 1)
    ]


def test_athlete_without_new_export_is_skipped_and_unchanged(weeks):
    assert weeks[THIRD].outcomes[STEADY] == (
        "skipped",
        None,
        get_workout_end_time(JULY_8),
    )
    assert get_athlete_state(STEADY, weeks[THIRD].tables) == get_athlete_state(
        STEADY, weeks[SECOND].tables
    )


def test_export_without_new_workouts_is_skipped_and_loaded_on_next_run(weeks):
    assert weeks[SECOND].outcomes[RESTING] == (
        "skipped",
        None,
        get_workout_end_time(JULY_1),
    )
    assert get_athlete_state(RESTING, weeks[SECOND].tables) == get_athlete_state(
        RESTING, weeks[FIRST].tables
    )
    run_dates = get_athlete_rows(RESTING, weeks[THIRD].tables, tables.RAW_SETS, "dt")
    assert run_dates == [(FIRST,)] * 2 + [(SECOND,)] * 2 + [(THIRD,)] * 3


def test_failures_are_isolated_per_athlete_and_do_not_advance_watermarks(weeks):
    outcomes, second_view = weeks[SECOND]
    assert {
        athlete_id: outcome[1:]
        for athlete_id, outcome in outcomes.items()
        if outcome[0] == "failed"
    } == {
        BAD_END: ("gate", get_workout_end_time(JULY_1)),
        BAD_FILE: ("load", INITIAL_WATERMARK),
        NO_KEY: ("bronze", get_workout_end_time(JULY_1)),
        BAD_START: ("bronze", get_workout_end_time(JULY_1)),
        TWO_TITLES: ("gold", get_workout_end_time(JULY_1)),
    }
    assert collect_sorted(second_view.read(tables.KEYLESS_SETS), "athlete_id") == [
        (NO_KEY,)
    ]
    assert get_athlete_rows(
        BAD_START, second_view, tables.SESSION_VOLUME, "session_end_time"
    ) == [(get_workout_end_time(JULY_1),)]


def test_corrected_export_replaces_sets_from_failed_run(weeks):
    outcomes, third_view = weeks[THIRD]
    assert outcomes[TWO_TITLES] == ("succeeded", None, get_workout_end_time(JULY_8))
    assert get_athlete_rows(
        TWO_TITLES, third_view, tables.SESSION_VOLUME, "title", "total_sets"
    ) == [("Legs", 2), ("Legs", 2)]


def test_invalid_set_from_earlier_export_fails_runs_until_rolled_back(weeks, tmp_path):
    warehouse = restore_warehouse(weeks[THIRD], tmp_path)
    failed_athlete_ids = [NO_KEY, BAD_START]
    outcomes_df = weekly.rollback_and_rerun(
        warehouse, failed_athlete_ids, run_time(THIRD)
    ).outcomes
    assert collect_sorted(outcomes_df, "athlete_id", "status") == [
        (athlete_id, "succeeded") for athlete_id in failed_athlete_ids
    ]
    for athlete_id in failed_athlete_ids:
        assert weeks[THIRD].outcomes[athlete_id] == (
            "failed",
            "bronze",
            get_workout_end_time(JULY_1),
        )
        bronze_table = tables.BRONZE_SETS
        raw_table = tables.RAW_SETS
        assert get_athlete_rows(
            athlete_id, warehouse, bronze_table, *FIELDS
        ) == get_athlete_rows(STEADY, warehouse, bronze_table, *FIELDS)
        assert get_athlete_rows(
            athlete_id, warehouse, raw_table, *FIELDS
        ) == get_athlete_rows(athlete_id, weeks[THIRD].tables, raw_table, *FIELDS)
    assert get_athlete_state(RESTING, warehouse) == get_athlete_state(
        RESTING, weeks[THIRD].tables
    )


def test_outcomes_are_persisted_for_every_run(weeks):
    assert get_athlete_rows(
        TWO_TITLES,
        weeks[THIRD].tables,
        tables.RUN_OUTCOMES,
        "run_time",
        "status",
        "failed_stage",
    ) == [
        (run_time(FIRST), "succeeded", None),
        (run_time(SECOND), "failed", "gold"),
        (run_time(THIRD), "succeeded", None),
    ]


def test_run_log_matches_outcomes_and_is_append_only(weeks):
    outcomes, second_view = weeks[SECOND]
    logged_statuses = collect_sorted(
        run_status(second_view.read(tables.TASK_RUNS))
        .filter(F.col("dt") == SECOND)
        .drop("dt")
    )
    assert {row[0]: row[1:3] for row in logged_statuses} == {
        athlete_id: outcome[:2] for athlete_id, outcome in outcomes.items()
    }
    attempts = weeks[THIRD].tables.read(tables.TASK_RUNS).collect()
    assert set(second_view.read(tables.TASK_RUNS).collect()) < set(attempts)
    assert len({row.attempt_id for row in attempts}) == len(attempts)
    assert all(
        row.started_at <= row.ended_at
        for row in attempts
        if row.state in ("success", "failed")
    )


def test_rerun_recovers_from_interruption_at_any_step(weeks, lake):
    for step in [
        (load, "load_pending"),
        (bronze, "check"),
        (gold, "build"),
        (control, "commit_marks"),
    ]:
        with stopping_after(*step):
            run(lake, SECOND, [STEADY])
        assert get_athlete_rows(
            STEADY, lake, tables.LOAD_CONTROL, "last_watermark_ts"
        ) == [(get_workout_end_time(JULY_1),)]
    for status in ("succeeded", "skipped"):
        assert run(lake, SECOND, [STEADY]).outcomes == {
            STEADY: (status, None, get_workout_end_time(JULY_8))
        }
        assert get_athlete_state(STEADY, lake) == get_athlete_state(
            STEADY, weeks[SECOND].tables
        )


def test_restart_works_without_landing_files_and_is_resumable(weeks, lake, tmp_path):
    with stopping_after(bronze, "merge"):
        run(lake, SECOND, [STEADY])
    status_df = run_status(lake.read(tables.TASK_RUNS))
    assert collect_sorted(status_df, "dt", "status", "resume_at") == [
        (SECOND, "unfinished", "bronze")
    ]
    lake_without_landing = Warehouse(
        lake.spark, str(lake.root), landing_root=str(tmp_path / "nowhere")
    )
    with stopping_after(gold, "build"):
        weekly.restart(lake_without_landing, run_time(SECOND))
    restart_result = weekly.restart(lake_without_landing, run_time(SECOND))
    assert collect_sorted(
        restart_result.outcomes.filter("status != 'skipped'"), "athlete_id", "status"
    ) == [(STEADY, "succeeded")]
    assert get_athlete_state(STEADY, lake) == get_athlete_state(
        STEADY, weeks[SECOND].tables
    )
    assert collect_sorted(run_status(lake.read(tables.TASK_RUNS)), "dt", "status") == [
        (SECOND, "succeeded")
    ]


def test_restart_reports_athletes_without_rows_past_watermark_as_skipped(warehouse):
    append_rows(
        warehouse,
        tables.RAW_SETS,
        make_raw_rows(RESTING, FIRST, [make_set_record(JULY_1, past_mark=False)]),
    )
    assert collect_sorted(
        weekly.restart(warehouse).outcomes, "athlete_id", "status"
    ) == [(RESTING, "skipped")]


def test_initial_build_loads_and_validates_all_sets_but_commits_only_selected_athletes(
    warehouse,
):
    append_rows(warehouse, tables.LOAD_CONTROL, [make_watermark_row(RESTING, JULY_1)])
    append_rows(warehouse, tables.RAW_SETS, make_raw_rows(RESTING, FIRST, WEEK_TWO))
    with warehouse.transaction() as tx:
        land.land_uploads(
            tx,
            uploads(
                tx.spark,
                make_upload(STEADY, FIRST, WEEK_ONE),
                make_upload(RESTING, SECOND, WEEK_TWO),
            ),
        )
    before = get_athlete_state(RESTING, warehouse)
    weekly.backfill(warehouse, [STEADY])
    after = get_athlete_state(RESTING, warehouse)
    assert [name for name in after if after[name] != before[name]] == ["bronze.sets"]
    assert (
        get_athlete_rows(
            RESTING, warehouse, tables.BRONZE_RESULTS, "row_count", "passed"
        )
        == [(3, True)] * 4
    )


def test_late_arriving_workout_is_merged_only_with_lookback(weeks, lake):
    lookback_run = run(lake, SECOND, [LATE], lookback=timedelta(days=8))
    assert (get_workout_end_time(JUNE_24),) not in get_athlete_rows(
        LATE, weeks[SECOND].tables, tables.BRONZE_SETS, "end_time"
    )
    assert (get_workout_end_time(JUNE_24),) in get_athlete_rows(
        LATE, lookback_run.tables, tables.BRONZE_SETS, "end_time"
    )
    assert (
        lookback_run.outcomes[LATE]
        == weeks[SECOND].outcomes[LATE]
        == ("succeeded", None, get_workout_end_time(JULY_8))
    )


def test_backfill_loads_manually_landed_files_only_for_selected_athletes(
    weeks, lake, tmp_path
):
    for athlete_id in (STEADY, RESTING):
        export_path = (
            tmp_path / f"landing/athlete_id={athlete_id}/dt={SECOND}/export.csv"
        )
        export_path.parent.mkdir(parents=True)
        export_path.write_text(make_export_csv(WEEK_TWO))
    outcomes_df = weekly.backfill(lake, [STEADY], run_time(SECOND)).outcomes
    assert collect_sorted(outcomes_df, "athlete_id", "status") == [
        (STEADY, "succeeded")
    ]
    assert get_athlete_state(STEADY, lake) == get_athlete_state(
        STEADY, weeks[SECOND].tables
    )
    assert get_athlete_state(RESTING, lake) == get_athlete_state(
        RESTING, weeks[FIRST].tables
    )


def test_future_watermark_repair_recovers_skipped_workouts_and_survives_restart(
    weeks, tmp_path
):
    warehouse = restore_warehouse(weeks[THIRD], tmp_path)
    assert (get_workout_end_time(JULY_15),) not in get_athlete_rows(
        MISDATED, warehouse, tables.BRONZE_SETS, "end_time"
    )
    with warehouse.transaction() as tx:
        repairs_df = control.repair_future_watermarks(tx, run_time(THIRD))
    assert collect_sorted(repairs_df) == [
        (MISDATED, datetime(2028, 7, 8, 19), get_workout_end_time(JULY_1))
    ]
    sessions = get_athlete_rows(
        MISDATED, warehouse, tables.SESSION_VOLUME, "session_end_time"
    )
    assert sessions == [
        (get_workout_end_time(JULY_1),),
        (get_workout_end_time(JULY_15),),
    ]
    weekly.restart(warehouse, run_time(THIRD))
    assert get_athlete_rows(
        MISDATED, warehouse, tables.LOAD_CONTROL, "last_watermark_ts"
    ) == [(get_workout_end_time(JULY_15),)]
    raw_table = tables.RAW_SETS
    assert get_athlete_rows(
        MISDATED, warehouse, raw_table, *FIELDS
    ) == get_athlete_rows(MISDATED, weeks[THIRD].tables, raw_table, *FIELDS)
