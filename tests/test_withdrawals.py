"""Tests that rolled-back or withdrawn sets are excluded from later builds. The invalid sets are synthetic."""

from datetime import date, datetime, timedelta
from functools import partial

import pytest

from liftlake import Warehouse
from liftlake.jobs import bronze, control, replay
from liftlake.operators.joins import Lookup
from liftlake.plans.runs import TASKS
from liftlake.queries.bronze import lookback_coverage, merge_change_counts
from liftlake.schemas import ATHLETE_KEY
from liftlake.tables import BRONZE_SETS, LOAD_CONTROL, RAW_SETS, TASK_RUNS
from tests.samples import (
    get_workout_end_time,
    append_rows,
    make_set_record,
    make_watermark_row,
    make_raw_rows,
    format_export_time,
    collect_sorted,
)

COMMITTED = date(2026, 7, 1)
DELETED = date(2026, 7, 2)
HIDDEN = date(2026, 7, 8)
MISDATED = date(2027, 7, 3)
FIRST, SECOND, THIRD = (date(2026, 7, 5) + timedelta(weeks=n) for n in range(3))
NOW = datetime(2026, 7, 20)


@pytest.fixture(scope="module")
def mended(spark, tmp_path_factory):
    """Return a table snapshot after rolling back one set and withdrawing another that caused a future watermark."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("mended")))

    def load_export(run_date: date, new_days: list[date], old_days: list[date]) -> None:
        append_rows(
            warehouse,
            RAW_SETS,
            make_raw_rows(
                1,
                run_date,
                [
                    make_set_record(day, past_mark=day in new_days)
                    for day in new_days + old_days
                ],
            ),
        )

    def set_watermark(day: date) -> None:
        with warehouse.transaction() as tx:
            tx.replace(LOAD_CONTROL, tx.read(LOAD_CONTROL).limit(0))
        append_rows(warehouse, LOAD_CONTROL, [make_watermark_row(1, day)])

    load_export(FIRST, new_days=[COMMITTED, DELETED], old_days=[])
    load_export(SECOND, new_days=[MISDATED], old_days=[])
    set_watermark(COMMITTED)
    with warehouse.transaction() as tx:
        bronze.refresh(tx)
        bronze.roll_back(
            tx, Lookup.of(tx.read(LOAD_CONTROL).select(*ATHLETE_KEY), ATHLETE_KEY)
        )
    set_watermark(MISDATED)
    load_export(THIRD, new_days=[], old_days=[MISDATED, HIDDEN])
    with warehouse.transaction() as tx:
        control.repair_future_watermarks(tx, NOW)
    return warehouse.view()


@pytest.fixture
def warehouse(warehouse, mended) -> Warehouse:
    with warehouse.transaction() as tx:
        for table in (RAW_SETS, BRONZE_SETS, LOAD_CONTROL):
            tx.attach(table, mended)
    return warehouse


def get_stored_workout_dates(source) -> list[date]:
    return [
        end_time.date()
        for (end_time,) in collect_sorted(source.read(BRONZE_SETS), "end_time")
    ]


def test_watermark_repair_recovers_skipped_sets_but_not_rolled_back_sets(mended):
    assert get_stored_workout_dates(mended) == [COMMITTED, HIDDEN]
    assert mended.read(RAW_SETS).count() == 5


@pytest.mark.parametrize(
    "build",
    [
        pytest.param(partial(bronze.merge, lookback=timedelta(days=14)), id="lookback"),
        pytest.param(
            partial(bronze.merge_changes, lookback=timedelta(days=14)), id="changes"
        ),
        pytest.param(bronze.refresh, id="refresh"),
        pytest.param(partial(replay.replay_until, until=None), id="replay"),
    ],
)
def test_later_builds_do_not_restore_withdrawn_sets(warehouse, build):
    with warehouse.transaction() as tx:
        build(tx)
    assert get_stored_workout_dates(warehouse) == [COMMITTED, HIDDEN]


@pytest.mark.parametrize("report", [merge_change_counts, lookback_coverage])
def test_merge_preview_reports_exclude_withdrawn_rows(spark, warehouse, report):
    report_with_withdrawn = collect_sorted(report(spark, str(warehouse.root)))
    with warehouse.transaction() as tx:
        raw_df = tx.read(RAW_SETS)
        tx.replace(
            RAW_SETS,
            raw_df.filter(
                raw_df.end_time.isin(
                    [
                        format_export_time(get_workout_end_time(day))
                        for day in (COMMITTED, HIDDEN)
                    ]
                )
            ),
        )
    assert report_with_withdrawn == collect_sorted(report(spark, str(warehouse.root)))


def test_commit_passed_runs_does_not_restore_future_watermark(warehouse):
    successful_attempt = {
        "athlete_id": 1,
        "dt": THIRD,
        "attempt": 1,
        "state": "success",
    }
    append_rows(
        warehouse,
        TASK_RUNS,
        [
            successful_attempt | {"attempt_id": attempt_id, "task": task}
            for attempt_id, task in enumerate(TASKS[:-1])
        ],
    )
    with warehouse.transaction() as tx:
        control.commit_passed_runs(tx, tx.read(TASK_RUNS), NOW)
    assert collect_sorted(warehouse.read(LOAD_CONTROL), "last_watermark_ts") == [
        (get_workout_end_time(HIDDEN),)
    ]
