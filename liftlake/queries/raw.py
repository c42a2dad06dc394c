"""Audit, profiling, history and maintenance queries for the raw table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from liftlake.jobs import upkeep
from liftlake.queries.snapshot import Snapshot
from liftlake.reports import audits, history, profiles
from liftlake.schemas import SET_KEY


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each load against the previous one for size, duplicates, missing history and ordering."""
    return audits.load_audit(Snapshot(spark, data_dir).read("raw_sets"))


def cast_failure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that cast to null per run date and column, and report the most common one."""
    return profiles.profile_cast_failures(Snapshot(spark, data_dir).read("raw_sets"))


def approx_raw_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the populated value count, maximum length and approximate distinct count per run date and column."""
    return profiles.profile_columns(Snapshot(spark, data_dir).read("raw_sets"))


def time_text_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamp strings that bronze cannot parse, with their repaired values."""
    return profiles.repair_timestamps(Snapshot(spark, data_dir).read("raw_sets"))


def raw_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deduplicated raw rows, recording how often and when each was seen."""
    with Snapshot(spark, data_dir).warehouse("raw_sets").transaction() as tx:
        return upkeep.compact_raw(tx)


def export_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff successive full exports into a change feed of added, removed and edited sets."""
    return history.change_feed(Snapshot(spark, data_dir).read("raw_sets"))


def set_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every version of each set's metrics with its validity period (SCD Type 2)."""
    with Snapshot(spark, data_dir).warehouse("raw_sets").transaction() as tx:
        return upkeep.write_set_versions(tx)


def sets_as_of(
    spark: SparkSession, data_dir: str, moment: datetime = datetime(2026, 7, 20)
) -> DataFrame:
    """Return each set's exported metrics as of ``moment``, ignoring later edits and deletions."""
    raw = Snapshot(spark, data_dir).read("raw_sets")
    return history.get_exported_sets_as_of(raw, moment).select(
        *SET_KEY, *history.METRIC_COLUMNS
    )


def expirable_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the loads that a full refresh no longer needs because newer loads contain all their sets."""
    return history.expirable_loads(Snapshot(spark, data_dir).read("raw_sets"))
