"""Tests that streaming output is independent of micro-batch boundaries and restarts."""

from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from liftlake import tables
from liftlake.functions.times import now
from liftlake.jobs import load, rebuild
from liftlake.plans.bronze import current_sets
from liftlake.queries import streams
from liftlake.streaming import bronze, gold, raw
from tests.compare import connect
from tests.samples import (
    make_set_record,
    collect_sorted,
    typed_set,
    make_upload,
    uploads,
    write_snapshot,
)

# Stream name -> (job, source, seed tables, target table).
STREAMS = {
    "stream_raw_load": (
        raw.load_uploads,
        "landing_files",
        ["load_history"],
        tables.RAW_SETS,
    ),
    "stream_load_monitor": (
        raw.monitor_loading,
        "raw_sets",
        ["load_control"],
        tables.LOAD_MONITOR,
    ),
    "stream_bronze_upsert": (
        bronze.upsert_sets,
        "raw_sets",
        ["stored_sets"],
        tables.BRONZE_SETS,
    ),
    "stream_new_sets": (
        bronze.announce_new_sets,
        "raw_sets",
        ["stored_sets"],
        tables.NEW_SETS,
    ),
    "stream_session_volume": (
        gold.total_sessions,
        "raw_sets",
        [],
        tables.SESSION_VOLUME,
    ),
    "stream_weekly_totals": (gold.total_weeks, "stored_sets", [], tables.WEEKLY_TOTALS),
    "stream_personal_records": (
        gold.track_records,
        "stored_sets",
        [],
        tables.PERSONAL_RECORDS,
    ),
    "stream_all_layers": (
        gold.follow_uploads,
        "landing_files",
        ["load_history", "stored_sets"],
        tables.WEEKLY_TOTALS,
    ),
}


@pytest.fixture(scope="module")
def small_session(spark):
    """Return a session with two state store partitions per stream, which is enough for these small inputs."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    return session


@pytest.mark.parametrize(
    "batches",
    [[[0, 1]], [[0], [1]], [[1], [0]]],
    ids=["together", "in order", "reversed"],
)
def test_corrected_upload_takes_precedence_regardless_of_arrival_order(
    warehouse, batches
):
    day = date(2026, 7, 1)
    original, corrected = (
        [make_set_record(day, weight_lbs=weight)] for weight in ("10", "100")
    )
    # Athlete 1's correction has a later timestamp; athlete 2's has the same timestamp and a higher upload_id.
    versions = [
        [
            make_upload(1, day, original),
            make_upload(2, day, original) | {"upload_id": 0},
        ]
    ]
    versions += [
        [
            make_upload(1, day, corrected, hour=9) | {"upload_id": 1},
            make_upload(2, day, corrected),
        ]
    ]
    for batch in batches:
        with warehouse.transaction() as tx:
            uploads_df = uploads(
                tx.spark, *[file for version in batch for file in versions[version]]
            )
            bronze.upsert_batch(tx, load.load_streamed(tx, uploads_df, now()).rows)
    for sets_df in (
        warehouse.read(tables.BRONZE_SETS),
        current_sets(warehouse.read(tables.RAW_SETS)),
    ):
        assert collect_sorted(sets_df, "athlete_id", "weight_lbs") == [
            (1, 100),
            (2, 100),
        ]


def test_personal_records_preserve_decimal_precision(small_session, tmp_path):
    max_decimal = Decimal(10**38 - 1)
    snapshot_dir = write_snapshot(
        tmp_path,
        stored_sets=[
            typed_set(1, date(2026, 7, 1), weight_lbs=max_decimal, reps=max_decimal)
        ],
    )
    records_df = streams.stream_personal_records(small_session, snapshot_dir)
    assert collect_sorted(records_df, "pr_weight_lbs", "pr_reps") == [
        (max_decimal, max_decimal)
    ]
