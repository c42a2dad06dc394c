"""Tests for reports and aggregates, using handwritten rows and manually computed expected values."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from liftlake import schemas
from liftlake.plans import gold
from liftlake.queries import bronze, landing, runs, training
from liftlake.reports import trends
from tests.samples import (
    make_export_csv,
    create_df,
    make_set_record,
    make_watermark_row,
    make_raw_rows,
    collect_sorted,
    typed_set,
    make_upload,
    write_snapshot,
)

JUNE_3 = date(2026, 6, 3)
JUNE_24 = date(2026, 6, 24)
JULY_1 = date(2026, 7, 1)
JULY_2 = date(2026, 7, 2)
FIRST = date(2026, 7, 5)
SECOND = date(2026, 7, 12)


def test_volume_overflow_nulls_and_flags_affected_totals(spark):
    huge_weight = {"weight_lbs": Decimal(10**37)}
    overrides_by_athlete = {
        1: [huge_weight | {"reps": 30}, {}],
        2: [huge_weight | {"reps": 6}] * 2,
        3: [{"reps": None}],
    }
    rows = [
        typed_set(athlete_id, JULY_1, **overrides)
        for athlete_id in overrides_by_athlete
        for overrides in overrides_by_athlete[athlete_id]
    ]
    sets_df = create_df(
        spark,
        schemas.TYPED_SETS,
        rows + [typed_set(athlete_id, JULY_2) for athlete_id in overrides_by_athlete],
    )
    sessions_df = gold.session_volume(sets_df)
    columns = ("athlete_id", "total_volume_lbs", "volume_overflow")
    first_day_df = sessions_df.filter("day(session_start_time) = 1")
    assert collect_sorted(first_day_df, *columns) == [
        (1, None, True),
        (2, None, True),
        (3, None, False),
    ]
    assert collect_sorted(gold.weekly_totals(sessions_df), *columns) == [
        (1, None, True),
        (2, None, True),
        (3, 500, False),
    ]
    yearly_df = trends.period_totals(sets_df).filter("grain = 'year'")
    assert collect_sorted(yearly_df, *columns[:2]) == [
        (None, None),
        (1, None),
        (2, None),
        (3, 500),
    ]
    assert collect_sorted(
        trends.weekly_series(sets_df), "athlete_id", "volume_lbs"
    ) == [(1, None), (2, None), (3, 500)]
    assert collect_sorted(
        sets_df.filter(gold.has_volume_overflow()), "athlete_id", "reps"
    ) == [(1, 30)]


def test_lookback_coverage_matches_merge_insert_count(spark, tmp_path):
    deleted_set_rows = make_raw_rows(1, FIRST, [make_set_record(JUNE_24, 1)])
    latest_export_rows = make_raw_rows(
        1, SECOND, [make_set_record(day) for day in (JUNE_3, JUNE_24, JULY_2)]
    )
    snapshot_dir = write_snapshot(
        tmp_path,
        raw_sets=deleted_set_rows + latest_export_rows,
        load_control=[make_watermark_row(1, JULY_1)],
    )
    assert collect_sorted(bronze.lookback_coverage(spark, snapshot_dir, [7, 14])) == [
        (7, 0, 0, 3, 0),
        (14, 2, 1, 1, 0),
    ]
    assert (
        bronze.merge_with_lookback(spark, snapshot_dir, timedelta(days=14))
        .filter("from_lookback")
        .count()
        == 2
    )


def test_records_resolve_spellings_transitively_and_keep_null_titles(spark, tmp_path):
    lifts = [
        *[("Squat", 100)] * 3,
        *[("Squats", 300)] * 2,
        ("Squatss", 20),
        (None, 50),
        ("Dip", 10),
    ]
    rows = [
        typed_set(1, JULY_1, exercise_title=title, weight_lbs=weight)
        for title, weight in lifts
    ]
    records_df = training.records_across_spellings(
        spark, write_snapshot(tmp_path, stored_sets=rows)
    )
    assert collect_sorted(records_df, "exercise_title", "pr_weight_lbs") == [
        (None, 50),
        ("Dip", 10),
        ("Squat", 300),
    ]


@pytest.mark.parametrize(
    "hour, minute, missed",
    [(0, 30, []), (3, 0, []), (3, 1, [(1, SECOND, SECOND, 1, True)])],
)
def test_run_is_reported_missed_only_after_due_time(
    spark, tmp_path, hour, minute, missed
):
    snapshot_dir = write_snapshot(
        tmp_path, task_runs=[{"athlete_id": 1, "dt": FIRST, "task": "gate"}]
    )
    assert (
        collect_sorted(
            runs.missed_runs(spark, snapshot_dir, datetime(2026, 7, 12, hour, minute))
        )
        == missed
    )


def test_header_drift_includes_files_truncated_after_header(spark, tmp_path):
    # Synthetic corrupt downloads.
    contents = [
        make_export_csv([]) + '"cut off',
        'reps,pulse\n"cut off',
        'reps,"cut off',
        "",
    ]
    snapshot_dir = write_snapshot(
        tmp_path,
        landing_files=[
            make_upload(athlete_id, FIRST, text)
            for athlete_id, text in enumerate(contents, 1)
        ],
    )
    headers = collect_sorted(
        landing.header_drift(spark, snapshot_dir), "header", "is_expected"
    )
    assert headers == [("reps,pulse", False), (",".join(schemas.FIELDS), True)]
