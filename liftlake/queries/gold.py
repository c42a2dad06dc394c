"""Queries that build the gold tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from liftlake.jobs import gold
from liftlake.plans.gold import session_volume, drop_overflow_flags
from liftlake.queries.snapshot import Snapshot
from liftlake.tables import BRONZE_SETS


def gold_session_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the strength and cardio totals of each workout session."""
    with Snapshot(spark, data_dir).warehouse("stored_sets").transaction() as tx:
        return drop_overflow_flags(gold.build_sessions(tx))


def gold_personal_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each athlete's heaviest set per exercise."""
    with Snapshot(spark, data_dir).warehouse("stored_sets").transaction() as tx:
        return gold.build_records(tx)


def gold_weekly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write workout counts and totals per athlete and week, rolled up from sessions."""
    with Snapshot(spark, data_dir).warehouse("stored_sets").transaction() as tx:
        return drop_overflow_flags(
            gold.build_weeks(tx, session_volume(tx.read(BRONZE_SETS)))
        )


def gold_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all three gold tables and return each athlete's six data test results and ``may_commit`` flag."""
    with Snapshot(spark, data_dir).warehouse("stored_sets").transaction() as tx:
        return gold.build(tx).withColumnRenamed("passed", "may_commit")


def weekly_totals_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge, refresh only the affected weeks, and return their totals and previous set counts."""
    with Snapshot(spark, data_dir).warehouse(
        "raw_sets", "stored_sets", "load_control"
    ).transaction() as tx:
        return drop_overflow_flags(gold.merge_and_refresh_weeks(tx))
