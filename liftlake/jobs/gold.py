"""Build and test the gold tables, either in full or incrementally from bronze changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftlake.functions.slices import month_partition, collect_partitions
from liftlake.jobs import bronze
from liftlake.operators.checks import run_checks
from liftlake.operators.joins import Lookup, join_null_safe, summarise_in_scope
from liftlake.plans import gold
from liftlake.schemas import ATHLETE_KEY, SESSION_KEY, WEEK_KEY
from liftlake.session import run_concurrently
from liftlake.sources.warehouse import Transaction
from liftlake.tables import (
    BRONZE_SETS,
    GOLD_CHECKS,
    GOLD_RESULTS,
    PERSONAL_RECORDS,
    SESSION_VOLUME,
    WEEKLY_TOTALS,
)


def build_sessions(tx: Transaction, athletes: Lookup | None = None) -> DataFrame:
    """Rebuild the session volume table from bronze, optionally only for ``athletes``."""
    sessions = summarise_in_scope(athletes, tx.read(BRONZE_SETS), gold.session_volume)
    return tx.replace(SESSION_VOLUME, sessions, athletes)


def build_records(tx: Transaction, athletes: Lookup | None = None) -> DataFrame:
    """Rebuild the personal records table from bronze, optionally only for ``athletes``."""
    records = summarise_in_scope(athletes, tx.read(BRONZE_SETS), gold.personal_records)
    return tx.replace(PERSONAL_RECORDS, records, athletes)


def build_weeks(
    tx: Transaction, sessions: DataFrame, athletes: Lookup | None = None
) -> DataFrame:
    """Rebuild the weekly totals table by aggregating ``sessions``, optionally only for ``athletes``."""
    return tx.replace(WEEKLY_TOTALS, gold.weekly_totals(sessions), athletes)


def build(tx: Transaction, athletes: Lookup | None = None) -> DataFrame:
    """Rebuild all three gold tables, run their data tests on the written rows, and return the results."""

    def build_sessions_and_weeks() -> tuple[DataFrame, DataFrame]:
        written = build_sessions(tx, athletes)
        return written, build_weeks(tx, written, athletes)

    (sessions, weeks), records = run_concurrently(
        tx.spark, build_sessions_and_weeks, lambda: build_records(tx, athletes)
    )
    tables = {
        SESSION_VOLUME.label: sessions,
        PERSONAL_RECORDS.label: records,
        WEEKLY_TOTALS.label: weeks,
    }
    return tx.replace(
        GOLD_RESULTS, run_checks(tables, GOLD_CHECKS, ATHLETE_KEY), athletes
    )


def refresh_sessions(tx: Transaction, changed_sets: DataFrame) -> None:
    """Recompute the sessions that ``changed_sets`` were added to or removed from, deleting empty sessions."""
    if not tx.exists(SESSION_VOLUME):
        build_sessions(tx)
        return
    affected = Lookup.of(
        gold.with_session_key(changed_sets).select(*SESSION_KEY).distinct(),
        SESSION_KEY,
        null_safe=True,
    )
    months = collect_partitions(affected.table, month_partition("session_start_time"))
    sets = affected.keep(gold.with_session_key(tx.read(BRONZE_SETS, months)))
    tx.replace(SESSION_VOLUME, gold.session_volume(sets), affected)


def get_affected_weeks(
    changed_rows: DataFrame, time_column: str = "start_time"
) -> Lookup:
    """Return a lookup of the distinct athlete-week keys in ``changed_rows``."""
    return Lookup.of(
        gold.with_week_start(changed_rows, time_column).select(*WEEK_KEY).distinct(),
        WEEK_KEY,
        null_safe=True,
    )


def merge_and_refresh_weeks(tx: Transaction) -> DataFrame:
    """Merge into bronze and recompute only the affected weeks. The resulting table matches a full rebuild.

    Returns the affected weeks, including those now empty, with their totals and ``sets_before``.
    The weekly table is built first if it does not exist.
    """
    if not tx.exists(WEEKLY_TOTALS):
        build_weeks(tx, gold.session_volume(tx.read(BRONZE_SETS)))
    before = tx.read(WEEKLY_TOTALS).select(
        *WEEK_KEY, F.col("total_sets").alias("sets_before")
    )
    affected = get_affected_weeks(bronze.merge(tx).moved())
    months = collect_partitions(
        affected.table,
        month_partition("week_start"),
        month_partition(F.date_add(F.to_date("week_start"), 6)),
    )
    after = replace_weeks(
        tx,
        gold.session_volume(
            affected.keep(gold.with_week_start(tx.read(BRONZE_SETS, months)))
        ),
        affected,
    )
    weeks = join_null_safe(
        join_null_safe(affected.table, after, WEEK_KEY, "left"),
        before,
        WEEK_KEY,
        "left",
    )
    return weeks.fillna(0, ["num_workouts", "total_sets", "sets_before"])


def replace_weeks(
    tx: Transaction, sessions: DataFrame, affected_weeks: Lookup
) -> DataFrame:
    """Overwrite the totals for ``affected_weeks``. ``sessions`` must contain every session in those weeks."""
    return tx.replace(WEEKLY_TOTALS, gold.weekly_totals(sessions), affected_weeks)
