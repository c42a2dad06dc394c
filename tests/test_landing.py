"""Tests for landing files and loading them into the raw layer. The malformed files are synthetic."""

from datetime import date, datetime
from pathlib import Path

from pyspark.sql import functions as F

from liftlake import Warehouse
from liftlake.functions.times import now
from liftlake.jobs import land, load, recovery, weekly
from liftlake.schemas import FIELDS, RUN_KEY
from liftlake.tables import (
    LANDED_FILES,
    LOAD_CONTROL,
    LOAD_HISTORY,
    RAW_SETS,
    REJECTED_FILES,
    UNREAD_RECORDS,
)
from tests.samples import (
    make_export_csv,
    append_rows,
    make_set_record,
    make_watermark_row,
    make_raw_rows,
    collect_sorted,
    make_upload,
    uploads,
)

JULY_1 = date(2026, 7, 1)
JULY_8 = date(2026, 7, 8)
FIRST = date(2026, 7, 5)
SECOND = date(2026, 7, 12)
RUN_TIME = datetime(2026, 7, 12, 3)


def folder(warehouse: Warehouse) -> Path:
    return Path(str(warehouse.landing.root).removeprefix("file:"))


def read_landed_files(warehouse: Warehouse) -> dict[str, str]:
    root = folder(warehouse)
    return {
        str(file.relative_to(root)): file.read_bytes().decode()
        for file in root.rglob("*")
        if file.is_file()
    }


def land_files(warehouse: Warehouse, *files: dict):
    with warehouse.transaction() as tx:
        return land.land_uploads(tx, uploads(warehouse.spark, *files))


def load_pending(warehouse: Warehouse) -> load.LoadResult:
    with warehouse.transaction() as tx:
        return load.load_pending(tx, RUN_TIME)


def create_warehouse_from_listing(warehouse: Warehouse, tmp_path: Path) -> Warehouse:
    """Create a warehouse that shares the given one's landing area and discovers its files only by listing it."""
    new_warehouse = Warehouse(
        warehouse.spark, str(tmp_path / "fresh"), str(warehouse.landing.root)
    )
    with new_warehouse.transaction() as tx:
        land.register_external_files(tx)
    return new_warehouse


def test_landing_preserves_bytes_and_newer_upload_overwrites_only_its_date(warehouse):
    special_chars = '\N{BYTE ORDER MARK}a\r\n"\N{FIRE}'
    land_files(
        warehouse,
        make_upload(1, FIRST, special_chars),
        make_upload(1, SECOND, "early"),
        make_upload(2, SECOND, ""),
    )
    landed_df = land_files(
        warehouse,
        make_upload(1, SECOND, "late", hour=5),
        make_upload(1, SECOND, "between", hour=4),
    )
    assert read_landed_files(warehouse) == {
        "athlete_id=1/dt=2026-07-05/export.csv": special_chars,
        "athlete_id=1/dt=2026-07-12/export.csv": "late",
        "athlete_id=2/dt=2026-07-12/export.csv": "",
    }
    assert collect_sorted(landed_df, "uri") == [
        (f"{warehouse.landing.root}/athlete_id=1/dt=2026-07-12/export.csv",)
    ]
    assert land_files(
        warehouse,
        make_upload(1, SECOND, "early"),
        make_upload(1, SECOND, "late", hour=5),
    ).isEmpty()


def test_run_date_defaults_to_today(warehouse, tmp_path):
    file = tmp_path / "workouts.csv"
    file.write_text("a,b\n")
    start_date = now().date()
    with warehouse.transaction() as tx:
        land.land_file(tx, 1, str(file))
        land.land_file(tx, 2, str(file), FIRST)
    default_date_path, explicit_date_path = sorted(read_landed_files(warehouse))
    assert default_date_path in {
        f"athlete_id=1/dt={today}/export.csv" for today in (start_date, now().date())
    }
    assert explicit_date_path == "athlete_id=2/dt=2026-07-05/export.csv"


def test_paths_stay_within_athlete_directory_and_round_trip(spark, warehouse):
    paths = [
        "../athlete_id=2/dt=2026-07-05/export.csv",
        "a",
        "a/b",
        "a.b",
        "a.b/c",
        "/é +%41//",
    ]
    paths += ["", "..", ".path", "%", "x" * 300, "deep/" * 2000]
    warehouse.landing.write(
        uploads(spark, *[make_upload(1, FIRST, "") | {"path": path} for path in paths])
    ).collect()
    assert {name.split("/")[0] for name in read_landed_files(warehouse)} == {
        "athlete_id=1"
    }
    listing = collect_sorted(
        warehouse.landing.list(), "athlete_id", "path", "size_bytes"
    )
    assert listing == [(1, path, 0) for path in sorted(paths)]


def test_discovers_path_exceeding_file_system_limit(spark, warehouse, tmp_path):
    land_files(
        warehouse,
        make_upload(1, FIRST, [make_set_record(JULY_1)])
        | {"path": "x" * 300 + "/dt=2026-07-05/export.csv"},
    )
    assert collect_sorted(
        load_pending(create_warehouse_from_listing(warehouse, tmp_path)).rows, *RUN_KEY
    ) == [(1, FIRST)]


def test_externally_emptied_export_is_skipped(warehouse):
    land_files(warehouse, make_upload(1, FIRST, [make_set_record(JULY_1)]))
    (folder(warehouse) / "athlete_id=1/dt=2026-07-05/export.csv").write_text("")
    with warehouse.transaction() as tx:
        assert collect_sorted(
            land.register_external_files(tx, [1, 2]), "athlete_id", "size_bytes"
        ) == [(1, 0)]
    assert collect_sorted(weekly.check_new_rows(warehouse), "decision") == [
        ("skipped",)
    ]


def test_load_timestamps_advance_independently_per_athlete(warehouse):
    append_rows(
        warehouse,
        RAW_SETS,
        make_raw_rows(2, date(2027, 7, 5), [make_set_record(JULY_1)]),
    )
    land_files(
        warehouse,
        make_upload(1, FIRST, [make_set_record(JULY_1)]),
        make_upload(2, FIRST, [make_set_record(JULY_1)]),
    )
    load_timestamps = collect_sorted(
        load_pending(warehouse).rows, "athlete_id", "_loaded_at"
    )
    assert load_timestamps == [
        (1, RUN_TIME),
        (2, datetime(2027, 7, 5, 3, microsecond=1)),
    ]


def test_file_is_reloaded_only_when_modified(warehouse):
    land_files(
        warehouse,
        make_upload(1, FIRST, [make_set_record(JULY_1)] * 2),
        make_upload(1, SECOND, "a,b") | {"path": "test.txt"},
    )
    assert (
        collect_sorted(load_pending(warehouse).rows, "dt", "_loaded_at")
        == [(FIRST, RUN_TIME)] * 2
    )
    assert load_pending(warehouse).rows.isEmpty()

    land_files(
        warehouse, make_upload(1, FIRST, [make_set_record(JULY_1, reps="6")], hour=9)
    )
    (reloaded_row,) = load_pending(warehouse).rows.collect()
    assert reloaded_row.reps == "6" and reloaded_row._loaded_at > RUN_TIME
    assert (warehouse.read(RAW_SETS).count(), warehouse.read(LOAD_HISTORY).count()) == (
        3,
        2,
    )


def test_malformed_file_is_reported_and_aborts_only_its_athletes_load(warehouse):
    records = [make_set_record(JULY_1)]
    malformed_csv = make_export_csv(records) + "too,short\n"
    land_files(
        warehouse,
        make_upload(1, FIRST, records),
        make_upload(1, SECOND, malformed_csv),
        make_upload(2, SECOND, records),
    )
    load_pending(warehouse)
    for table in (RAW_SETS, LOAD_HISTORY):
        assert collect_sorted(warehouse.read(table), "athlete_id") == [(2,)]
    assert collect_sorted(
        warehouse.read(REJECTED_FILES), "athlete_id", "path", "reason"
    ) == [(1, "dt=2026-07-12/export.csv", "bad_width")]

    land_files(warehouse, make_upload(1, SECOND, records, hour=9))
    assert collect_sorted(load_pending(warehouse).rows, *RUN_KEY) == [
        (1, FIRST),
        (1, SECOND),
    ]


def test_externally_modified_file_loads_only_after_registration(warehouse):
    land_files(
        warehouse,
        make_upload(1, FIRST, [make_set_record(JULY_1)]),
        make_upload(2, FIRST, []),
    )
    file = folder(warehouse) / "athlete_id=1/dt=2026-07-05/export.csv"
    file.write_text(make_export_csv([make_set_record(JULY_1, reps="9")]))
    assert collect_sorted(load_pending(warehouse).rejected, "athlete_id", "reason") == [
        (1, "unreadable")
    ]

    with warehouse.transaction() as tx:
        assert collect_sorted(land.register_external_files(tx), "athlete_id") == [(1,)]
    assert collect_sorted(load_pending(warehouse).rows, "reps") == [("9",)]


def test_rows_past_watermark_load_into_separate_partition(warehouse):
    append_rows(warehouse, LOAD_CONTROL, [make_watermark_row(1, JULY_1)])
    records = [
        make_set_record(JULY_8, 0),
        make_set_record(JULY_1, 1),
        make_set_record(JULY_8, 2, end_time="later"),
    ]
    land_files(warehouse, make_upload(1, SECOND, records))
    assert collect_sorted(load_pending(warehouse).rows, "set_index", "past_mark") == [
        ("0", True),
        ("1", False),
        ("2", False),
    ]
    assert {
        Path(file).parent.name for file in warehouse.read(RAW_SETS).inputFiles()
    } == {
        "past_mark=true",
        "past_mark=false",
    }


def test_landing_scan_combines_exports_and_reports_rejected_files(spark, warehouse):
    record = make_set_record(JULY_1, description="")
    files = [
        make_upload(1, FIRST, make_export_csv([record], line_end="\n\r\n")),
        make_upload(1, SECOND, make_export_csv([record], FIELDS[::-1])),
        make_upload(2, FIRST, make_export_csv([record]) + '"cut off'),
        make_upload(2, SECOND, ""),
        make_upload(3, FIRST, [record]) | {"path": "old/dt=latest/export.csv"},
        make_upload(3, SECOND, "stray") | {"path": "notes.txt"},
    ]
    warehouse.landing.write(uploads(spark, *files)).collect()
    records_df, rejected_df = warehouse.landing.scan()
    assert collect_sorted(records_df) == [
        (1, FIRST, *record.values()),
        (3, None, *record.values()),
    ]
    assert collect_sorted(rejected_df) == [
        (1, files[1]["path"], "other_header"),
        (2, files[2]["path"], "bad_quoting"),
    ]
    assert collect_sorted(
        warehouse.landing.scan([1], [SECOND], check_header=False).rows, *RUN_KEY
    ) == [(1, SECOND)]


def test_recovery_quarantines_corrupt_file_and_loads_blocked_files_once(
    warehouse, tmp_path
):
    records = [make_set_record(JULY_1)]
    corrupt_bytes = b"\xff not even text"
    land_files(
        warehouse,
        make_upload(1, FIRST, records),
        make_upload(1, SECOND, ""),
        make_upload(2, FIRST, records),
    )
    (folder(warehouse) / "athlete_id=1/dt=2026-07-12/export.csv").write_bytes(
        corrupt_bytes
    )
    for expected_status in ("recovered", "loaded_before"):
        report = collect_sorted(
            recovery.recover_loads(warehouse, RUN_TIME).drop("size_bytes")
        )
        assert [row[2:] for row in report] == [
            (expected_status, 1),
            ("quarantined", None),
            ("waiting", 1),
        ]
        assert collect_sorted(warehouse.read(RAW_SETS), *RUN_KEY) == [(1, FIRST)]
    assert [
        file.read_bytes() for file in (tmp_path / "lake/quarantine").rglob("*.csv")
    ] == [corrupt_bytes]
    assert (
        collect_sorted(weekly.check_new_rows(warehouse), "decision") == [("run",)] * 2
    )
    assert load_pending(warehouse).rejected.isEmpty()


def test_salvage_reports_unparseable_records(spark, warehouse):
    files_df = uploads(
        spark,
        make_upload(1, FIRST, "reps,end_time\n5,soon\n6\n"),
        make_upload(2, FIRST, "<html>"),
    )
    with warehouse.transaction() as tx:
        assert collect_sorted(
            load.salvage_records(tx, files_df), "athlete_id", "reps"
        ) == [(1, "5")]
    assert collect_sorted(
        warehouse.read(UNREAD_RECORDS), "athlete_id", "record_number", "left_out"
    ) == [
        (1, 2, "bad_width"),
        (2, None, "no_end_time"),
    ]


def test_restored_exports_round_trip(warehouse):
    notes = [None, "", " pad ", 'a,"b"', "two\r\nlines", "back\\slash", "\N{FIRE}"]
    records = [make_set_record(JULY_1, exercise_notes=note) for note in notes] * 6
    append_rows(
        warehouse,
        RAW_SETS,
        make_raw_rows(1, FIRST, records) + make_raw_rows(1, SECOND, records[:1]),
    )
    original_rows = collect_sorted(warehouse.read(RAW_SETS), *RUN_KEY, *FIELDS)
    with warehouse.transaction() as tx:
        land.restore_exports(tx, RUN_TIME, rows_per_file=10)
    assert warehouse.read(LANDED_FILES).count() == 5 + 1

    # Restoring a date again, even with a higher rows_per_file, must not duplicate its rows or affect the other date.
    with warehouse.transaction() as tx:
        assert land.restore_exports(tx, RUN_TIME, [FIRST]).count() == 5
    assert (
        collect_sorted(load_pending(warehouse).rows, *RUN_KEY, *FIELDS) == original_rows
    )


def test_multipart_restore_is_read_as_one_export_until_replaced_by_upload(
    spark, warehouse, tmp_path
):
    append_rows(warehouse, RAW_SETS, make_raw_rows(1, FIRST, [make_set_record(JULY_1)]))
    with warehouse.transaction() as tx:
        numbered_df = tx.read(RAW_SETS).withColumn(
            "number", F.explode(F.sequence(F.lit(1), F.lit(25_000)))
        )
        tx.replace(
            RAW_SETS,
            numbered_df.withColumn("set_index", F.col("number").cast("string")),
        )
        land.restore_exports(tx, RUN_TIME)
    assert [
        name.startswith("athlete_id=1/dt=2026-07-05/")
        for name in read_landed_files(warehouse)
    ] == [True] * 3
    new_warehouse = create_warehouse_from_listing(warehouse, tmp_path)
    for current_warehouse in (warehouse, new_warehouse):
        assert collect_sorted(
            weekly.check_new_rows(current_warehouse), "path", "new_rows"
        ) == [("dt=2026-07-05/export.csv", 25_000)]
    assert warehouse.landing.scan().rows.count() == 25_000
    assert collect_sorted(
        load_pending(new_warehouse).rows.groupBy(*RUN_KEY, "_loaded_at").count()
    ) == [(1, FIRST, RUN_TIME, 25_000)]

    land_files(
        warehouse,
        make_upload(1, FIRST, [make_set_record(JULY_8)])
        | {"modified_at": datetime(2026, 8, 1)},
    )
    assert (
        warehouse.landing.scan().rows.count()
        == weekly.check_new_rows(warehouse).first().new_rows
        == 1
    )
