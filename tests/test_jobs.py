"""Tests for the warehouse output and idempotency of individual jobs."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from liftlake import Warehouse, schemas, tables
from liftlake.jobs import bronze, control, gold, rebuild, replay, upkeep
from liftlake.jobs.feed import Feed, run_feed
from liftlake.plans.bronze import current_sets
from liftlake.plans.gold import session_volume, weekly_totals
from liftlake.plans.loads import get_latest_loads
from liftlake.plans.marks import INITIAL_WATERMARK
from liftlake.queries.snapshot import RUN_TIME, WAREHOUSE_TABLES, Snapshot
from liftlake.reports import history
from liftlake.schemas import LOAD_KEY, SET_KEY, TYPED_SETS
from liftlake.tables import BRONZE_SETS, LOAD_CONTROL, RAW_SETS, Table
from tests.compare import assert_same_rows
from tests.messy_snapshot import LOAD_TIMES
from tests.samples import (
    get_workout_end_time,
    append_rows,
    create_df,
    make_set_record,
    make_watermark_row,
    make_raw_rows,
    collect_sorted,
)

JULY_1 = date(2026, 7, 1)
JULY_8 = date(2026, 7, 8)
FIRST = date(2026, 7, 5)
SECOND = date(2026, 7, 12)


@pytest.fixture
def messy(spark, messy_dir) -> Warehouse:
    return Snapshot(spark, messy_dir).warehouse(*WAREHOUSE_TABLES)


def run_job(warehouse: Warehouse, job, *args):
    with warehouse.transaction() as tx:
        return job(tx, *args)


def test_initialize_warehouse_creates_only_missing_state(warehouse, tmp_path):
    append_rows(warehouse, LOAD_CONTROL, [make_watermark_row(1, JULY_1)])
    append_rows(
        warehouse,
        RAW_SETS,
        make_raw_rows(1, FIRST, [make_set_record(JULY_1)])
        + make_raw_rows(2, FIRST, [make_set_record(JULY_1)] * 2),
    )
    for _ in range(2):
        assert collect_sorted(control.initialize_warehouse(warehouse)) == [
            (1, get_workout_end_time(JULY_1), None, 1),
            (2, INITIAL_WATERMARK, None, 0),
        ]
    assert all(
        (tmp_path / "lake" / layer).is_dir() for layer in ("raw", "bronze", "gold")
    )
    assert warehouse.find("raw", "sets").count() == 3
    assert warehouse.find("raw", "load_history").isEmpty()


def test_first_merge_runs_full_build_regardless_of_watermark(warehouse):
    append_rows(warehouse, LOAD_CONTROL, [make_watermark_row(1, JULY_8)])
    append_rows(
        warehouse,
        RAW_SETS,
        make_raw_rows(
            1,
            FIRST,
            [make_set_record(JULY_1), make_set_record(JULY_1, exercise_title=None)],
        ),
    )
    run_job(warehouse, bronze.merge)
    assert collect_sorted(warehouse.read(BRONZE_SETS), "exercise_title") == [("Squat",)]
    assert collect_sorted(warehouse.read(tables.KEYLESS_SETS), "exercise_title") == [
        (None,)
    ]


def test_merge_is_idempotent_and_preserves_watermarks(messy):
    watermarks = collect_sorted(messy.read(LOAD_CONTROL))
    run_job(messy, bronze.merge)
    after_first_merge = messy.view()
    assert collect_sorted(
        run_job(messy, bronze.merge).actions().select("action").distinct()
    ) == [("update",)]
    for table in (BRONZE_SETS, tables.KEYLESS_SETS):
        assert_same_rows(messy.read(table), after_first_merge.read(table))
    assert collect_sorted(messy.read(LOAD_CONTROL)) == watermarks


def test_decimal_scale_is_preserved_in_merges_and_gold(warehouse):
    append_rows(
        warehouse,
        RAW_SETS,
        make_raw_rows(1, FIRST, [make_set_record(JULY_1, weight_lbs="92.5")]),
    )
    run_job(warehouse, bronze.refresh, 2)
    append_rows(
        warehouse,
        RAW_SETS,
        make_raw_rows(1, SECOND, [make_set_record(JULY_8, weight_lbs="93.125")]),
    )
    run_job(warehouse, bronze.merge)
    run_job(warehouse, gold.build)
    assert collect_sorted(warehouse.read(tables.PERSONAL_RECORDS), "pr_weight_lbs") == [
        (Decimal("93.13"),)
    ]
    assert collect_sorted(warehouse.read(tables.WEEKLY_TOTALS), "total_volume_lbs") == [
        (462.5,),
        (Decimal("465.65"),),
    ]


def test_merge_changes_matches_regular_merge(spark, messy_dir, messy):
    lookback = timedelta(days=14)
    baseline = Snapshot(spark, messy_dir).warehouse(*WAREHOUSE_TABLES)
    assert not run_job(messy, bronze.merge_changes, lookback).isEmpty()
    assert run_job(messy, bronze.merge_changes, lookback).isEmpty()
    run_job(baseline, bronze.merge, None, lookback)
    assert_same_rows(
        messy.read(BRONZE_SETS).select(*TYPED_SETS), baseline.read(BRONZE_SETS)
    )


def test_bronze_matches_latest_loads_after_sync(messy):
    raw_df = messy.read(RAW_SETS)
    assert not run_job(messy, bronze.sync).isEmpty()
    assert run_job(messy, bronze.sync).isEmpty()
    synced_df = (
        messy.read(BRONZE_SETS)
        .filter("set_pk IS NOT NULL")
        .join(raw_df, "athlete_id", "left_semi")
    )
    assert_same_rows(
        synced_df.select(*TYPED_SETS),
        current_sets(get_latest_loads(raw_df).keep(raw_df)),
    )


def test_incremental_session_refresh_matches_full_rebuild(messy):
    with messy.transaction() as tx:
        gold.build(tx)
        gold.refresh_sessions(tx, bronze.merge(tx).moved())
    assert_same_rows(
        messy.read(tables.SESSION_VOLUME), session_volume(messy.read(BRONZE_SETS))
    )


def test_incremental_week_refresh_matches_full_rebuild(messy):
    affected_weeks_df = run_job(messy, gold.merge_and_refresh_weeks)
    weeks_df = messy.read(tables.WEEKLY_TOTALS)
    assert 0 < affected_weeks_df.count() < weeks_df.count()
    assert_same_rows(weeks_df, weekly_totals(session_volume(messy.read(BRONZE_SETS))))


def test_weekly_totals_are_sorted_within_each_file(messy):
    run_job(messy, gold.build)
    for file in messy.read(tables.WEEKLY_TOTALS).inputFiles():
        weeks_df = messy.spark.read.parquet(file).select(*schemas.WEEK_KEY)
        assert weeks_df.collect() == collect_sorted(weeks_df)


def test_rebuild_writes_selected_layers_and_preserves_watermarks(messy):
    before = messy.view()
    assert (
        rebuild.rebuild(messy, ["gold"])
        .select("table_name", "check_name")
        .distinct()
        .count()
        == 6
    )
    assert messy.read(BRONZE_SETS).inputFiles() == before.read(BRONZE_SETS).inputFiles()

    results_df = rebuild.rebuild(messy, ["gold", "bronze"])
    assert (
        results_df.select("table_name", "check_name", "column_name").distinct().count()
        == 10
    )
    assert_same_rows(
        messy.read(tables.SESSION_VOLUME),
        session_volume(current_sets(before.read(RAW_SETS))),
    )
    assert (
        messy.read(LOAD_CONTROL).inputFiles() == before.read(LOAD_CONTROL).inputFiles()
    )
    with pytest.raises(ValueError, match="choose layers"):
        rebuild.rebuild(messy, ["raw"])


def test_incremental_build_is_repeatable_and_preserves_watermarks(messy):
    watermark_files = messy.read(LOAD_CONTROL).inputFiles()
    bronze_results_df = rebuild.build(messy, with_gold=False)
    assert not messy.view().exists(tables.SESSION_VOLUME)
    results_df = rebuild.build(messy)
    assert_same_rows(
        bronze_results_df, results_df.filter(results_df.table_name == BRONZE_SETS.label)
    )
    assert (
        messy.read(tables.SESSION_VOLUME)
        .join(results_df.filter("outcome = 'skipped'"), "athlete_id")
        .isEmpty()
    )
    assert messy.read(LOAD_CONTROL).inputFiles() == watermark_files


def test_commit_passed_runs_is_idempotent(spark, messy_dir, messy):
    attempts_df = Snapshot(spark, messy_dir).read("task_runs")
    assert (
        not run_job(messy, control.commit_passed_runs, attempts_df, RUN_TIME)
        .filter("advanced")
        .isEmpty()
    )
    watermarks = collect_sorted(messy.read(LOAD_CONTROL))
    assert (
        run_job(
            messy, control.commit_passed_runs, attempts_df, RUN_TIME + timedelta(days=1)
        )
        .filter("advanced")
        .isEmpty()
    )
    assert collect_sorted(messy.read(LOAD_CONTROL)) == watermarks


def test_replay_matches_sequential_runs(warehouse):
    edited_record = make_set_record(JULY_1, reps="9")
    late_record = make_set_record(date(2026, 6, 1))
    append_rows(warehouse, RAW_SETS, make_raw_rows(1, FIRST, [make_set_record(JULY_1)]))
    append_rows(
        warehouse,
        RAW_SETS,
        make_raw_rows(1, SECOND, [make_set_record(JULY_8), edited_record, late_record]),
    )
    replay.replay(warehouse)
    assert collect_sorted(warehouse.read(BRONZE_SETS), "end_time", "reps") == [
        (get_workout_end_time(JULY_1), 5),
        (get_workout_end_time(JULY_8), 5),
    ]
    assert collect_sorted(warehouse.read(LOAD_CONTROL)) == [
        (1, get_workout_end_time(JULY_8), datetime(2026, 7, 12, 3), 1)
    ]


def test_interrupted_replay_resumes_after_last_committed_load(spark, messy_dir, messy):
    baseline = Snapshot(spark, messy_dir).warehouse(*WAREHOUSE_TABLES)
    replay.replay(baseline)
    run_job(messy, replay.replay_until, LOAD_TIMES[1])
    log_files = set(messy.read(tables.REPLAY_LOG).inputFiles())
    replay.replay(messy, commit_at=[LOAD_TIMES[3]])
    assert log_files < set(messy.read(tables.REPLAY_LOG).inputFiles())
    for table in (tables.REPLAY_LOG, BRONZE_SETS, LOAD_CONTROL):
        assert_same_rows(messy.read(table), baseline.read(table))


def test_quarantine_splits_bronze_into_invalid_and_valid_rows(messy):
    invalid_df = run_job(messy, upkeep.quarantine).select(*TYPED_SETS)
    valid_df = messy.read(tables.PASSING_SETS)
    assert_same_rows(invalid_df.union(valid_df), messy.read(BRONZE_SETS))
    assert_same_rows(
        valid_df,
        valid_df.dropna(subset=["set_pk", "start_time", "end_time"]).dropDuplicates(
            SET_KEY
        ),
    )


def test_reclustering_preserves_all_rows(messy):
    before_df = messy.read(BRONZE_SETS)
    run_job(messy, upkeep.recluster_bronze)
    assert_same_rows(messy.read(BRONZE_SETS), before_df)


def test_version_history_reconstructs_earlier_load(messy):
    as_of = LOAD_TIMES[2]
    raw_df = messy.read(RAW_SETS).filter(f"_loaded_at <= TIMESTAMP_NTZ '{as_of}'")
    versions_df = history.get_versions_as_of(
        run_job(messy, upkeep.write_set_versions), as_of
    )
    assert_same_rows(
        versions_df.select(*SET_KEY, *history.METRIC_COLUMNS),
        current_sets(get_latest_loads(raw_df).keep(raw_df)),
    )


def test_dropping_expirable_loads_does_not_change_full_refresh(messy):
    raw_df = messy.read(RAW_SETS)
    retained_df = raw_df.join(
        history.expirable_loads(raw_df).filter("expirable"), LOAD_KEY, "left_anti"
    )
    assert retained_df.count() < raw_df.count()
    assert_same_rows(current_sets(retained_df), current_sets(raw_df))


def test_history_reports_handle_years_of_loads(spark):
    run_dates = [FIRST + timedelta(weeks=n) for n in range(140)]
    rows = []
    for load_number, run_date in enumerate(run_dates, 1):
        intermittent_records = (
            []
            if load_number in (62, 128)
            else [make_set_record(JULY_1, 1, reps="5" if load_number < 100 else "6")]
        )
        rows += make_raw_rows(
            1,
            run_date,
            [make_set_record(JULY_1), make_set_record(JULY_1), *intermittent_records],
        )
    raw_df = create_df(spark, schemas.RAW_SETS, rows)
    assert collect_sorted(
        history.compact_raw_rows(raw_df), "set_index", "reps", "copies", "loads"
    ) == [
        ("0", "5", 280, 140),
        ("1", "5", 98, 98),
        ("1", "6", 40, 40),
    ]
    changes = {62: "removed", 63: "added", 100: "edited", 128: "removed", 129: "added"}
    assert collect_sorted(history.change_feed(raw_df), "dt", "change") == [
        (run_dates[n - 1], change_type) for n, change_type in changes.items()
    ]
    assert collect_sorted(
        history.set_versions(raw_df), "version", "reps", "ended_by"
    ) == [
        (1, 5, None),
        (1, 5, "removal"),
        (2, 5, "edit"),
        (3, 6, "removal"),
        (4, 6, None),
    ]


def test_feed_supports_custom_schema_and_stores_own_watermark(spark, warehouse):
    schema = {"sensor": "string", "seen": schemas.TIMESTAMP, "pulse": "int"}
    feed = Feed(
        Table("bronze", "pulses", schema, key=["sensor"]),
        mark_column="seen",
        tie_breakers=["pulse"],
    )
    noon = datetime(2026, 7, 1, 12)
    evening = datetime(2026, 7, 1, 20)

    def ingest_batch(*readings: tuple) -> list[tuple]:
        batch_df = create_df(
            spark, schema, [dict(zip(schema, reading)) for reading in readings]
        )
        return collect_sorted(
            run_feed(warehouse, feed, batch_df, RUN_TIME), "sensor", "action"
        )

    assert ingest_batch(("a", noon, 60), ("a", noon, 61), (None, evening, 0)) == [
        ("a", "insert")
    ]
    assert ingest_batch(
        ("a", evening, 70), ("b", evening, None), ("late", noon, 1)
    ) == [("a", "update"), ("b", "insert")]
    assert ingest_batch(("a", evening, 99)) == []
    assert collect_sorted(warehouse.read(feed.table)) == [
        ("a", evening, 70),
        ("b", evening, None),
    ]
    assert collect_sorted(warehouse.read(tables.FEED_CONTROL)) == [
        ("bronze_pulses", evening, RUN_TIME, 2)
    ]
