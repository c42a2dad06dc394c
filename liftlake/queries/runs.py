"""Queries for end-to-end pipeline runs and the control table they update."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftlake.jobs import control, rebuild, replay, weekly
from liftlake.jobs.feed import Feed, run_feed
from liftlake.operators.changes import INSERT, UPDATE
from liftlake.operators.joins import Lookup
from liftlake.plans import runs
from liftlake.plans.gold import sum_or_null_on_overflow, drop_overflow_flags
from liftlake.queries.snapshot import STATE_TABLES, Snapshot
from liftlake.reports import audits, schedule
from liftlake.schemas import ATHLETE_KEY, EVENTS, RUN_KEY, TYPED_SETS
from liftlake.sources.warehouse import Warehouse
from liftlake.tables import (
    BRONZE_SETS,
    PERSONAL_RECORDS,
    TASK_RUNS,
    WEEKLY_TOTALS,
    Table,
)

LATEST_EVENTS = Feed(
    Table("bronze", "latest_events", EVENTS, key=["user_id", "event_type"]),
    mark_column="ts",
    tie_breakers=["event_id", "value", "props"],
)


def weekly_run(
    spark: SparkSession, data_dir: str, run_time: datetime | None = None
) -> DataFrame:
    """Land the uploads, run every stage and return each athlete's outcome, watermark and row counts."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.warehouse(*STATE_TABLES)
    run = weekly.run(warehouse, snapshot.read("landing_files"), snapshot.time(run_time))
    return run.outcomes.drop("last_run_ts").join(
        _get_table_stats(warehouse, run.successes), ATHLETE_KEY, "left"
    )


def weekly_run_log(
    spark: SparkSession, data_dir: str, run_time: datetime | None = None
) -> DataFrame:
    """Run the weekly pipeline and return the task attempts it adds to the run log."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.warehouse(*STATE_TABLES, "task_runs")
    prior_log = warehouse.read(TASK_RUNS)
    weekly.run(warehouse, snapshot.read("landing_files"), snapshot.time(run_time))
    return (
        warehouse.read(TASK_RUNS)
        .join(prior_log, "attempt_id", "left_anti")
        .select(*RUN_KEY, "task", "attempt", "state")
    )


def restart_after_stop(
    spark: SparkSession, data_dir: str, run_time: datetime | None = None
) -> DataFrame:
    """Resume the runs that stopped before committing and return each athlete's outcome and merge statistics."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.warehouse("raw_sets", "stored_sets", "load_control")
    run = weekly.restart(warehouse, snapshot.time(run_time))
    action = F.col("action")
    merge_stats = (
        run.merge.actions()
        .groupBy("athlete_id")
        .agg(
            F.count_if(action == INSERT).alias("inserted"),
            F.count_if(action == UPDATE).alias("replaced"),
        )
        .join(
            _get_table_stats(warehouse, run.successes).select(
                "athlete_id", "bronze_rows", "total_volume_lbs"
            ),
            ATHLETE_KEY,
        )
    )
    return run.outcomes.select("athlete_id", "status", "last_watermark_ts").join(
        merge_stats, ATHLETE_KEY, "left"
    )


def manual_backfill(
    spark: SparkSession, data_dir: str, run_time: datetime | None = None
) -> DataFrame:
    """Run the pipeline only for athletes whose latest export was uploaded manually, and return the merged sets."""
    snapshot = Snapshot(spark, data_dir)
    uploads = snapshot.read("landing_files")
    athletes = Lookup.of(
        runs.get_athletes_awaiting_backfill(uploads, snapshot.read("task_runs")),
        ATHLETE_KEY,
    )
    run = weekly.run(
        snapshot.warehouse(*STATE_TABLES), uploads, snapshot.time(run_time), athletes
    )
    return run.successes.keep(run.merge.actions()).select(*TYPED_SETS, "action")


def rebuild_all_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild bronze and gold from raw, returning the weekly totals and whether each athlete passed every test."""
    warehouse = Snapshot(spark, data_dir).warehouse("raw_sets")
    rebuild.rebuild(warehouse)
    return drop_overflow_flags(warehouse.read(WEEKLY_TOTALS)).join(
        rebuild.summarize_test_results(warehouse), ATHLETE_KEY
    )


def incremental_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge bronze and rebuild gold without advancing watermarks, returning all ten data test results per athlete."""
    warehouse = Snapshot(spark, data_dir).warehouse(
        "raw_sets", "stored_sets", "load_control"
    )
    return rebuild.build(warehouse).replace(
        BRONZE_SETS.label, BRONZE_SETS.layer, "table_name"
    )


def replay_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay every retained load in order, advancing the watermark, and return each load's result."""
    return replay.replay(Snapshot(spark, data_dir).warehouse("raw_sets"))


def layers_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create missing layers and tables, register every athlete and return the control table."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.warehouse("raw_sets", "stored_sets", "load_control")
    return control.initialize_warehouse(
        warehouse, newcomers=snapshot.read("landing_files")
    )


def control_advance(
    spark: SparkSession, data_dir: str, run_time: datetime | None = None
) -> DataFrame:
    """Commit the successful runs in the run log and return the control table, flagging the rows that advanced."""
    snapshot = Snapshot(spark, data_dir)
    with snapshot.warehouse("raw_sets", "load_control").transaction() as tx:
        return control.commit_passed_runs(
            tx, snapshot.read("task_runs"), snapshot.time(run_time)
        )


def run_status_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the status of every run in the run log and the task to resume it from."""
    return runs.run_status(Snapshot(spark, data_dir).read("task_runs"))


def mark_health(
    spark: SparkSession, data_dir: str, checked_at: datetime | None = None
) -> DataFrame:
    """Classify each watermark as current, behind, ahead, in the future or missing."""
    snapshot = Snapshot(spark, data_dir)
    return audits.mark_health(
        snapshot.read("raw_sets"),
        snapshot.read("load_control"),
        snapshot.time(checked_at),
    )


def mark_repair(
    spark: SparkSession, data_dir: str, checked_at: datetime | None = None
) -> DataFrame:
    """Roll back watermarks that a misdated workout moved into the future, and return the old and new values."""
    snapshot = Snapshot(spark, data_dir)
    with snapshot.warehouse(
        "raw_sets", "stored_sets", "load_control"
    ).transaction() as tx:
        return control.repair_future_watermarks(tx, snapshot.time(checked_at))


def missed_runs(
    spark: SparkSession, data_dir: str, checked_at: datetime | None = None
) -> DataFrame:
    """Find ranges of consecutive weeks in which an athlete's scheduled run never started."""
    snapshot = Snapshot(spark, data_dir)
    return schedule.find_missed_runs(
        snapshot.read("task_runs"), snapshot.time(checked_at)
    )


def task_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report failure counts, retry counts and durations per run date and task."""
    return schedule.summarise_task_durations(
        Snapshot(spark, data_dir).read("task_runs")
    )


def events_incremental_merge(
    spark: SparkSession, data_dir: str, mark: datetime = datetime(2024, 1, 24)
) -> DataFrame:
    """Load each user's latest event per type up to the watermark ``mark``, then merge the rest in a second run."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.warehouse()
    events = snapshot.read("events")
    key_columns = list(LATEST_EVENTS.table.key)
    run_feed(warehouse, LATEST_EVENTS, events, snapshot.time(), until=mark)
    actions = run_feed(warehouse, LATEST_EVENTS, events, snapshot.time()).select(
        *key_columns, "action"
    )
    return (
        warehouse.read(LATEST_EVENTS.table)
        .join(actions, key_columns, "left")
        .fillna({"action": "keep"})
    )


def _get_table_stats(warehouse: Warehouse, athletes: Lookup) -> DataFrame:
    """Return each athlete's bronze and gold row counts and total volume, all derived from the gold tables."""
    weeks = warehouse.read(WEEKLY_TOTALS).withColumn("is_week", F.lit(True))
    records = warehouse.read(PERSONAL_RECORDS).select(
        "athlete_id", F.lit(False).alias("is_week")
    )
    counts = {
        "bronze_rows": F.sum("total_sets"),
        "sessions": F.sum("num_workouts"),
        "records": F.count_if(~F.col("is_week")),
        "weeks": F.count_if("is_week"),
    }
    stats = (
        weeks.unionByName(records, allowMissingColumns=True)
        .groupBy("athlete_id")
        .agg(
            *[count.alias(name) for name, count in counts.items()],
            sum_or_null_on_overflow(
                F.col("total_volume_lbs"), F.col("volume_overflow")
            ).alias("total_volume_lbs"),
        )
    )
    return athletes.table.join(stats, ATHLETE_KEY, "left").fillna(0, list(counts))
