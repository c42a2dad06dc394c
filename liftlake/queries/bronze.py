"""Queries that build the bronze table, merge into it and audit the merges."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from liftlake.jobs import bronze
from liftlake.queries.snapshot import Snapshot
from liftlake.reports import audits
from liftlake.schemas import TYPED_SETS
from liftlake.tables import BRONZE_SETS


def bronze_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild bronze from all raw loads, run its data tests and return one typed row per set."""
    with Snapshot(spark, data_dir).warehouse("raw_sets").transaction() as tx:
        result = bronze.refresh(tx)
        bronze.check(tx)
        return result.written.select(*TYPED_SETS)


def bronze_with_fractions(
    spark: SparkSession, data_dir: str, decimals: int = 2
) -> DataFrame:
    """Build bronze with decimal weight and RPE values, so that 92.5 lb is not rounded to 93."""
    with Snapshot(spark, data_dir).warehouse("raw_sets").transaction() as tx:
        return bronze.refresh(tx, decimals).written.select(*TYPED_SETS)


def bronze_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the raw rows past each athlete's watermark and return the full bronze table."""
    with Snapshot(spark, data_dir).warehouse(
        "raw_sets", "stored_sets", "load_control"
    ).transaction() as tx:
        bronze.merge(tx)
        return tx.read(BRONZE_SETS).select(*TYPED_SETS)


def merge_with_lookback(
    spark: SparkSession, data_dir: str, lookback: timedelta = timedelta(days=14)
) -> DataFrame:
    """Merge with a lookback window before the watermark and return the changed rows."""
    with Snapshot(spark, data_dir).warehouse(
        "raw_sets", "stored_sets", "load_control"
    ).transaction() as tx:
        return bronze.merge_changes(tx, lookback).select(
            *TYPED_SETS, "action", "from_lookback"
        )


def snapshot_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync bronze to each athlete's latest load and return the applied inserts, updates and deletes."""
    with Snapshot(spark, data_dir).warehouse(
        "raw_sets", "stored_sets"
    ).transaction() as tx:
        return bronze.sync(tx).select(*TYPED_SETS, "action")


def merge_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows that a merge filters, rejects, supersedes, inserts or updates, per athlete."""
    snapshot = Snapshot(spark, data_dir)
    return audits.count_merge_outcomes(
        snapshot.mergeable_raw(), snapshot.read("stored_sets"), snapshot.marks()
    )


def late_rows_missed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find late-arriving sets that are missing from bronze and will never pass the watermark filter."""
    snapshot = Snapshot(spark, data_dir)
    return audits.find_late_rows(
        snapshot.read("raw_sets"), snapshot.read("stored_sets"), snapshot.marks()
    )


def lookback_coverage(
    spark: SparkSession, data_dir: str, days: Sequence[int] = (1, 7, 14, 28, 91, 364)
) -> DataFrame:
    """Count the missed sets that each lookback window would recover and the sets it would reprocess."""
    snapshot = Snapshot(spark, data_dir)
    return audits.lookback_coverage(
        snapshot.mergeable_raw(), snapshot.read("stored_sets"), snapshot.marks(), days
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile weekly totals between the latest export and bronze, and report the differences."""
    snapshot = Snapshot(spark, data_dir)
    return audits.reconcile_layers(
        snapshot.read("raw_sets"), snapshot.read("stored_sets")
    )
