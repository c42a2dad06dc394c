"""Scalability tests: processing full histories and whole files avoids unnecessary shuffles and oversized batches."""

import re
from datetime import date, datetime, timedelta

import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from liftlake import Warehouse, schemas, tables
from liftlake.functions.bundles import pack_columns, unpack_columns
from liftlake.jobs import bronze, load, rebuild
from liftlake.operators.joins import Lookup
from liftlake.plans import workouts
from liftlake.plans.bronze import current_sets, current_sets_from_exports
from liftlake.queries.snapshot import Snapshot
from liftlake.reports import history, quality
from liftlake.sources import file_tasks
from liftlake.sources.landing import LandingArea
from liftlake.streaming.bronze import upsert_batch
from tests.samples import (
    append_rows,
    create_df,
    make_set_record,
    make_watermark_row,
    make_raw_rows,
    collect_sorted,
    typed_set,
    make_upload,
    uploads,
)

DAY = date(2026, 7, 8)
RUN_DATE = date(2026, 7, 12)
RAW_ROWS = make_raw_rows(
    1, RUN_DATE, [make_set_record(DAY, index) for index in (0, 1, 1)]
)


@pytest.fixture
def session(spark):
    """Return a session with automatic broadcast joins disabled, so only size-checked lookups are broadcast."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    return session


@pytest.fixture
def warehouse(session, tmp_path) -> Warehouse:
    warehouse = Warehouse(session, str(tmp_path / "lake"))
    append_rows(warehouse, tables.RAW_SETS, RAW_ROWS)
    return warehouse


@pytest.fixture
def plan_of(capsys):
    def get_plan(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return get_plan


@pytest.fixture
def plans_written(warehouse, monkeypatch, plan_of):
    """Return a function that concatenates the physical plans of Parquet writes whose path contains a substring."""
    writes = []
    original_write = DataFrameWriter.parquet

    def record_write(writer, path):
        writes.append((path, writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return lambda substring: "".join(
        plan_of(df) for path, df in writes if substring in path
    )


def get_shuffle_keys(plan: str) -> list[str]:
    """Return the first hash partitioning column of each shuffle, in reverse execution order."""
    return re.findall(r"Exchange hashpartitioning\((\w+)", plan)


def test_micro_batch_without_key_conflicts_shuffles_only_by_workout_and_month(
    warehouse, plans_written
):
    append_rows(warehouse, tables.BRONZE_SETS, [typed_set(2, DAY)])
    with warehouse.transaction() as tx:
        assert collect_sorted(
            upsert_batch(tx, tx.read(tables.RAW_SETS)).written, "set_index"
        ) == [(0,), (1,)]
    assert get_shuffle_keys(plans_written("/bronze/sets/")) == [
        "slice",
        "slice",
        workouts.WORKOUT_COLUMN,
    ]


def test_delimiter_key_collision_is_deduplicated_in_one_workout(spark):
    colliding_fields = [
        {"start_time": "x|a", "exercise_title": "b"},
        {"start_time": "x", "exercise_title": "a|b"},
    ]
    raw_df = create_df(
        spark,
        schemas.RAW_SETS,
        make_raw_rows(
            1, RUN_DATE, [make_set_record(DAY, **fields) for fields in colliding_fields]
        ),
    )
    assert collect_sorted(current_sets_from_exports(raw_df), "exercise_title") == [
        ("a|b",)
    ]


def test_skewed_workout_is_split_across_partitions_without_changing_results(
    spark, messy_dir, monkeypatch
):
    monkeypatch.setattr(workouts, "CROWDED_ROWS", 5)
    raw_df = Snapshot(spark, messy_dir).read("raw_sets")
    assert collect_sorted(current_sets_from_exports(raw_df)) == collect_sorted(
        current_sets(raw_df)
    )
    skewed_df = spark.range(0, 100, 1, 4).selectExpr(
        "1L AS athlete_id", "'x' AS start_time"
    )
    partition_ids_df = workouts.transform_by_workout(
        skewed_df, lambda df: df.select(F.spark_partition_id().alias("task"))
    )
    assert (
        collect_sorted(partition_ids_df.groupBy("task").count(), "count") == [(25,)] * 4
    )


def test_partition_count_scales_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(workouts, "ROWS_PER_TASK", 2)
    raw_df = spark.range(1000).selectExpr("id AS athlete_id", "'x' AS start_time")
    assert (
        workouts.transform_by_workout(raw_df, lambda df: df).rdd.getNumPartitions()
        == 500
    )


def test_delete_above_broadcast_threshold_does_not_shuffle_stored_rows(
    session, warehouse, plans_written
):
    session.conf.set("spark.liftlake.lookup.broadcastBytes", "50000")
    table = tables.Table("bronze", "numbers", {"id": "bigint"})
    with warehouse.transaction() as tx:
        tx.append(table, session.range(0, 20_000, 1, 2))
        deleted_df = tx.delete(table, session.range(20_000).filter("id % 3 > 0"))
    assert collect_sorted(warehouse.read(table)) == [
        (row_id,) for row_id in range(0, 20_000, 3)
    ]
    assert collect_sorted(deleted_df) == [
        (row_id,) for row_id in range(20_000) if row_id % 3
    ]
    assert get_shuffle_keys(plans_written("/bronze/numbers/")) == []


def test_streamed_load_does_not_shuffle_upload_content(
    session, warehouse, plans_written
):
    append_rows(warehouse, tables.LOAD_CONTROL, [make_watermark_row(1, DAY)])
    append_rows(
        warehouse, tables.LOAD_HISTORY, [{"athlete_id": 1, "path": "other.csv"}]
    )
    uploads_df = uploads(
        session,
        make_upload(
            1, RUN_DATE, [make_set_record(DAY), make_set_record(DAY + timedelta(1))]
        ),
    )
    with warehouse.transaction() as tx:
        assert collect_sorted(
            load.load_streamed(tx, uploads_df, datetime(2026, 7, 12)).rows, "past_mark"
        ) == [(False,), (True,)]
    assert get_shuffle_keys(plans_written("/raw/sets/")) == []


def test_full_refresh_shuffles_only_by_workout_and_month(warehouse, plans_written):
    with warehouse.transaction() as tx:
        assert collect_sorted(bronze.refresh(tx).written, "set_index") == [(0,), (1,)]
    assert get_shuffle_keys(plans_written("/bronze/sets/")) == [
        "slice",
        workouts.WORKOUT_COLUMN,
    ]


def test_full_rebuild_shuffles_sets_only_by_workout_and_month(warehouse, plans_written):
    assert collect_sorted(rebuild.rebuild(warehouse), "passed") == [(True,)] * 10
    assert get_shuffle_keys(plans_written("/bronze/sets/")) == [
        "slice",
        workouts.WORKOUT_COLUMN,
    ]


def test_refresh_with_decimals_shuffles_only_by_workout_and_month(
    warehouse, plans_written
):
    append_rows(
        warehouse,
        tables.RAW_SETS,
        make_raw_rows(
            1,
            RUN_DATE,
            [make_set_record(DAY, weight_lbs=weight) for weight in ("92.75", "92.5")],
        ),
    )
    with warehouse.transaction() as tx:
        assert collect_sorted(bronze.refresh(tx, decimals=2).written, "weight_lbs") == [
            (92.5,),
            (100,),
        ]
    assert get_shuffle_keys(plans_written("/bronze/sets/")) == [
        "slice",
        workouts.WORKOUT_COLUMN,
    ]


def test_pack_unpack_round_trip_preserves_bytes(spark):
    # Synthetic values include the packing format's control characters and both halves of a multibyte character (invalid UTF-8).
    values = [
        None,
        b"",
        b" ",
        b"a|b",
        "é💪".encode(),
        b"\x1e",
        b"\x1f",
        b"a\x1fb\x1e",
        b"\xc3",
        b"\xa9",
    ]
    pairs_df = spark.createDataFrame(
        [(a, b) for a in values for b in values], "a binary, b binary"
    )
    packed_df = pack_columns(
        pairs_df.selectExpr("string(a) AS a", "string(b) AS b"), ["a", "b"]
    ).distinct()
    unpacked_df = unpack_columns(packed_df, ["a", "b"])
    assert collect_sorted(unpacked_df.selectExpr("hex(a)", "hex(b)")) == collect_sorted(
        pairs_df.selectExpr("hex(a)", "hex(b)")
    )


def get_unpacked_shuffle_fields(plan: str) -> set[str]:
    """Return the export fields that pass through the workout shuffle as separate, unpacked columns."""
    post_shuffle_aggregate = plan.partition(
        f"Exchange hashpartitioning({workouts.WORKOUT_COLUMN}"
    )[0].rpartition("HashAggregate")[2]
    return set(re.findall(r"(\w+)#", post_shuffle_aggregate)) & set(schemas.FIELDS)


def test_rebuild_packs_raw_fields_before_shuffle(warehouse, plans_written):
    rebuild.rebuild(warehouse)
    assert get_unpacked_shuffle_fields(plans_written("/bronze/sets/")) == {"start_time"}


def test_refresh_with_decimals_packs_fields_and_ranks_numerically(
    warehouse, plans_written
):
    # The control character in exercise_notes is synthetic test data.
    conflicting_records = [
        make_set_record(DAY, weight_lbs="1e2"),
        make_set_record(DAY, weight_lbs="92.5", exercise_notes="a\x1fb"),
    ]
    append_rows(
        warehouse, tables.RAW_SETS, make_raw_rows(2, RUN_DATE, conflicting_records)
    )
    with warehouse.transaction() as tx:
        written_df = bronze.refresh(tx, decimals=2).written.filter("athlete_id = 2")
    assert collect_sorted(written_df, "weight_lbs", "exercise_notes") == [
        (92.5, "a\x1fb")
    ]
    assert get_unpacked_shuffle_fields(plans_written("/bronze/sets/")) == {"start_time"}


def test_initial_bronze_batch_shuffles_only_by_workout_and_month(
    warehouse, plans_written
):
    with warehouse.transaction() as tx:
        assert collect_sorted(
            upsert_batch(tx, tx.read(tables.RAW_SETS)).written, "set_index"
        ) == [(0,), (1,)]
    assert get_shuffle_keys(plans_written("/bronze/sets/")) == [
        "slice",
        workouts.WORKOUT_COLUMN,
    ]


def test_set_versions_uses_single_shuffle(warehouse, plan_of):
    assert get_shuffle_keys(
        plan_of(history.set_versions(warehouse.read(tables.RAW_SETS)))
    ) == [workouts.WORKOUT_COLUMN]


def test_change_feed_uses_single_shuffle(warehouse, plan_of):
    assert get_shuffle_keys(
        plan_of(history.change_feed(warehouse.read(tables.RAW_SETS)))
    ) == [workouts.WORKOUT_COLUMN]


def test_compaction_uses_single_shuffle(warehouse, plan_of):
    assert get_shuffle_keys(
        plan_of(history.compact_raw_rows(warehouse.read(tables.RAW_SETS)))
    ) == [workouts.WORKOUT_COLUMN]


def test_find_key_collisions_avoids_map_side_aggregation(warehouse, plan_of):
    collisions_df = quality.find_key_collisions(warehouse.read(tables.RAW_SETS))
    plan = plan_of(collisions_df)
    assert (
        get_shuffle_keys(plan) == [workouts.WORKOUT_COLUMN]
        and "Aggregate" not in plan.partition("Exchange")[2]
    )
    assert collect_sorted(collisions_df, "copies", "variants", "kind") == [
        (2, 1, "repeat")
    ]


def test_landing_write_limits_arrow_batch_size(session, tmp_path, monkeypatch):
    def measure_batch_sizes(root_uri, batches):
        for batch in batches:
            write_result = {
                "location": [""],
                "size_bytes": [batch.nbytes],
                "content_md5": [""],
                "written_ms": [0],
            }
            yield pa.record_batch(write_result)

    monkeypatch.setattr(file_tasks, "write_files", measure_batch_sizes)
    files_df = session.range(0, 400, 1, 1).selectExpr(
        "rpad(string(id), 100000, 'x') AS content"
    )
    batch_sizes = [
        size
        for (size,) in collect_sorted(
            LandingArea(session, str(tmp_path)).write(files_df), "size_bytes"
        )
    ]
    assert sum(batch_sizes) >= 400 * 100_000 and max(batch_sizes) < 10 * 2**20


def test_retract_future_sets_parses_only_rows_of_selected_athletes(
    session, warehouse, plans_written
):
    append_rows(
        warehouse,
        tables.RAW_SETS,
        make_raw_rows(2, RUN_DATE, [make_set_record(date(2027, 7, 8))]),
    )
    append_rows(
        warehouse,
        tables.BRONZE_SETS,
        [typed_set(1, DAY), typed_set(2, date(2027, 7, 8))],
    )
    with warehouse.transaction() as tx:
        selected_athletes = Lookup.of(
            session.range(2, 3).toDF("athlete_id"), schemas.ATHLETE_KEY
        )
        bronze.retract_future_sets(tx, selected_athletes, datetime(2026, 7, 20))
    assert collect_sorted(
        warehouse.read(tables.RAW_SETS).filter("withdrawn"), "athlete_id"
    ) == [(2,)]
    assert collect_sorted(warehouse.read(tables.BRONZE_SETS), "athlete_id") == [(1,)]
    assert "/raw/sets/" not in plans_written("/bronze/sets/")
