"""Queries that run a streaming job over all available input and return its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from liftlake import tables
from liftlake.jobs import rebuild
from liftlake.plans.gold import drop_overflow_flags
from liftlake.queries.snapshot import Snapshot
from liftlake.schemas import ATHLETE_KEY, FIELDS, TYPED_SETS
from liftlake.streaming import bronze, gold, raw


def stream_raw_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each upload into the raw layer once, as it arrives."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.warehouse("load_history")
    raw.load_uploads(warehouse, snapshot.stream("landing_files")).awaitTermination()
    return warehouse.read(tables.RAW_SETS).select(
        "upload_id", "athlete_id", "dt", *FIELDS
    )


def stream_load_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incoming, new and invalid raw rows in 15-minute windows."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.warehouse("load_control")
    raw.monitor_loading(warehouse, snapshot.stream("raw_sets")).awaitTermination()
    return warehouse.read(tables.LOAD_MONITOR)


def stream_bronze_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert raw rows into bronze, including late-arriving sets and edits."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.warehouse("stored_sets")
    bronze.upsert_sets(warehouse, snapshot.stream("raw_sets")).awaitTermination()
    return warehouse.read(tables.BRONZE_SETS).select(*TYPED_SETS)


def stream_new_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit sets that are not yet in bronze, deduplicated across exports."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.warehouse("stored_sets")
    bronze.announce_new_sets(warehouse, snapshot.stream("raw_sets")).awaitTermination()
    return warehouse.read(tables.NEW_SETS)


def stream_session_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update session totals from raw rows, counting only the latest version of each set."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.warehouse()
    gold.total_sessions(warehouse, snapshot.stream("raw_sets")).awaitTermination()
    return drop_overflow_flags(warehouse.read(tables.SESSION_VOLUME))


def stream_weekly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update weekly totals from bronze rows."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.warehouse()
    gold.total_weeks(warehouse, snapshot.stream("stored_sets")).awaitTermination()
    return drop_overflow_flags(warehouse.read(tables.WEEKLY_TOTALS))


def stream_personal_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update personal records from bronze rows."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.warehouse()
    gold.track_records(warehouse, snapshot.stream("stored_sets")).awaitTermination()
    return warehouse.read(tables.PERSONAL_RECORDS)


def stream_all_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process uploads through all layers and return weekly totals with each athlete's overall data test result."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.warehouse("load_history", "stored_sets")
    gold.follow_uploads(warehouse, snapshot.stream("landing_files")).awaitTermination()
    return drop_overflow_flags(warehouse.read(tables.WEEKLY_TOTALS)).join(
        rebuild.summarize_test_results(warehouse), ATHLETE_KEY
    )
