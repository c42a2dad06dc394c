"""Data quality tests and reports for diagnosing their failures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from liftlake.jobs import bronze, upkeep
from liftlake.plans import exports, files
from liftlake.queries.snapshot import Snapshot
from liftlake.reports import matching, quality


def bronze_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the four bronze data tests per athlete and report whether the gold build can proceed."""
    with Snapshot(spark, data_dir).warehouse("stored_sets").transaction() as tx:
        return (
            bronze.check(tx)
            .drop("table_name", "row_count")
            .withColumnRenamed("passed", "may_continue")
        )


def bronze_failing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the bronze rows that fail a data test and return them with their failure reasons."""
    with Snapshot(spark, data_dir).warehouse("stored_sets").transaction() as tx:
        return upkeep.quarantine(tx)


def session_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the start times that fail the session uniqueness test and report which fields conflict."""
    return quality.find_session_conflicts(Snapshot(spark, data_dir).read("stored_sets"))


def key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys that occur more than once in a load, which a merge deduplicates to a single row."""
    return quality.find_key_collisions(Snapshot(spark, data_dir).read("raw_sets"))


def collision_free_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build keys that distinguish repeated exercises in each athlete's latest loadable export."""
    loadable = files.get_current_exports(
        Snapshot(spark, data_dir).read("landing_files")
    ).filter(exports.is_loadable())
    return quality.build_collision_free_keys(
        exports.read_by_position(files.get_latest_exports(loadable))
    )


def overlapping_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find workouts in the same account that overlap in time and inflate its totals."""
    return quality.overlapping_sessions(Snapshot(spark, data_dir).read("stored_sets"))


def weight_outliers(spark: SparkSession, data_dir: str, factor: float = 3) -> DataFrame:
    """Find weights far above the athlete's median for the exercise, which could produce false personal records."""
    return quality.find_weight_outliers(
        Snapshot(spark, data_dir).read("stored_sets"), factor
    )


def exercise_rename_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve renamed exercises to their current title by following renames across exports."""
    return matching.resolve_rename_chains(Snapshot(spark, data_dir).read("raw_sets"))


def exercise_title_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match each exercise title to the most frequent title with a similar spelling."""
    return matching.suggest_titles(Snapshot(spark, data_dir).read("stored_sets"))


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of accounts that share duplicate workouts."""
    return matching.find_linked_accounts(Snapshot(spark, data_dir).read("stored_sets"))
