"""Tests that updates neither read nor rewrite the partitions of unaffected months and athletes."""

from datetime import date, datetime
from pathlib import Path

import pytest

from liftlake import Warehouse, tables
from liftlake.functions.slices import NUM_ATHLETE_PARTITIONS
from liftlake.jobs import bronze, control, gold
from liftlake.operators.joins import Lookup
from liftlake.plans.bronze import current_sets
from liftlake.schemas import ATHLETE_KEY, RAW_SETS, TASK_RUNS
from liftlake.streaming.bronze import upsert_batch
from liftlake.tables import BRONZE_SETS
from tests.samples import (
    append_rows,
    create_df,
    make_set_record,
    make_watermark_row,
    make_raw_rows,
    format_export_time,
    collect_sorted,
    typed_set,
)

MAY_6 = date(2026, 5, 6)
JUNE_3 = date(2026, 6, 3)
JULY_8 = date(2026, 7, 8)
FIRST = date(2026, 7, 12)
SECOND = date(2026, 7, 19)
JULY_PARTITIONS = {202607}


def corrupt_table_files(
    warehouse: Warehouse, table: tables.Table, excluded_partition: str
) -> set[str]:
    """Overwrite the table's files outside ``excluded_partition`` with invalid data so that reading them fails."""
    uris = {
        uri
        for uri in warehouse.read(table).inputFiles()
        if excluded_partition not in uri
    }
    for uri in uris:
        Path(uri.removeprefix("file:")).write_text("no Parquet")
    assert uris
    return uris


def merge(tx, raw) -> None:
    bronze.merge(tx)


def stream_batch(tx, raw) -> None:
    gold.refresh_sessions(tx, upsert_batch(tx, raw).moved())


@pytest.mark.parametrize("update", [merge, stream_batch])
def test_weekly_update_does_not_read_or_rewrite_older_partitions(
    spark, warehouse, tmp_path, update
):
    append_rows(warehouse, tables.LOAD_CONTROL, [make_watermark_row(1, JUNE_3)])
    append_rows(
        warehouse,
        tables.RAW_SETS,
        make_raw_rows(
            1, FIRST, [make_set_record(day) for day in (MAY_6, JUNE_3, JULY_8)]
        ),
    )
    with warehouse.transaction() as tx:
        bronze.refresh(tx)
        gold.build_sessions(tx)
    corrupted_files = corrupt_table_files(warehouse, BRONZE_SETS, "slice=202607")

    changed_rows = make_raw_rows(
        1, SECOND, [make_set_record(JULY_8, reps="9"), make_set_record(JULY_8, 1)]
    )
    append_rows(warehouse, tables.RAW_SETS, changed_rows)
    with warehouse.transaction() as tx:
        update(tx, create_df(spark, RAW_SETS, changed_rows))
    assert collect_sorted(
        warehouse.view().read(BRONZE_SETS, JULY_PARTITIONS), "set_index", "reps"
    ) == [(0, 9), (1, 5)]
    assert corrupted_files < set(warehouse.read(BRONZE_SETS).inputFiles())
    assert (
        ".parquet" not in max((tmp_path / "lake/_versions").glob("*.json")).read_text()
    )


def test_upsert_matches_key_when_stored_start_time_is_in_another_month(
    spark, warehouse
):
    start_time = format_export_time(datetime(2026, 7, 8, 18))
    records = [
        make_set_record(JULY_8, 0),
        make_set_record(JULY_8, 1),
        make_set_record(JULY_8, 2, exercise_title="a|b"),
    ]
    typed_df = current_sets(
        create_df(spark, RAW_SETS, make_raw_rows(1, FIRST, records))
    )
    keys = [key for _, key in collect_sorted(typed_df, "set_index", "set_pk")]
    append_rows(
        warehouse,
        BRONZE_SETS,
        [
            typed_set(1, JULY_8, 0, set_pk=keys[0]),
            typed_set(1, MAY_6, 1, set_pk=keys[1]),
        ],
    )
    assert collect_sorted(
        warehouse.view().read(BRONZE_SETS, slices=()), "set_index"
    ) == [(1,)]

    # The second load produces the third key from different field values, including an unparseable start_time.
    colliding_record = make_set_record(
        JULY_8, 2, start_time=f"{start_time}|a", exercise_title="b"
    )
    for batch in (
        make_raw_rows(1, FIRST, records),
        make_raw_rows(1, SECOND, [colliding_record]),
    ):
        with warehouse.transaction() as tx:
            upsert_batch(tx, create_df(spark, RAW_SETS, batch))
    assert collect_sorted(warehouse.read(BRONZE_SETS), "set_pk", "dt") == sorted(
        zip(keys, [FIRST, FIRST, SECOND])
    )


def test_gold_rebuild_for_one_athlete_rewrites_one_partition(spark, warehouse):
    append_rows(
        warehouse,
        BRONZE_SETS,
        [typed_set(athlete_id, JULY_8) for athlete_id in range(100)],
    )
    views = []
    for athletes in (None, Lookup.of(spark.range(1).toDF("athlete_id"), ATHLETE_KEY)):
        with warehouse.transaction() as tx:
            gold.build(tx, athletes)
        views.append(warehouse.view())
    for table in (
        tables.SESSION_VOLUME,
        tables.PERSONAL_RECORDS,
        tables.WEEKLY_TOTALS,
        tables.GOLD_RESULTS,
    ):
        before_df, after_df = (view.read(table) for view in views)
        assert len(set(before_df.inputFiles()) - set(after_df.inputFiles())) == 1
        assert len(before_df.inputFiles()) == NUM_ATHLETE_PARTITIONS
        assert collect_sorted(before_df) == collect_sorted(after_df)


def test_commit_reads_only_partitions_of_passed_runs(spark, warehouse):
    append_rows(warehouse, tables.LOAD_CONTROL, [make_watermark_row(1, MAY_6)])
    for run_date, day in ((FIRST, JUNE_3), (SECOND, JULY_8)):
        append_rows(
            warehouse,
            tables.RAW_SETS,
            make_raw_rows(1, run_date, [make_set_record(day)]),
        )
    corrupt_table_files(warehouse, tables.RAW_SETS, f"dt={FIRST}")
    passed_attempt = {
        "attempt_id": 1,
        "athlete_id": 1,
        "dt": FIRST,
        "attempt": 1,
        "state": "success",
    }
    attempts_df = create_df(
        spark,
        TASK_RUNS,
        [passed_attempt | {"task": task} for task in ("load", "bronze", "gold")],
    )
    with warehouse.transaction() as tx:
        assert collect_sorted(
            control.commit_passed_runs(tx, attempts_df, datetime(2026, 7, 19)),
            "advanced",
        ) == [(True,)]
