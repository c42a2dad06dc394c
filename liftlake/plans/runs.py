"""Queries over the run log, which has one row per task attempt in an athlete's weekly run."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftlake.functions.keys import all_of, any_of
from liftlake.plans.files import get_latest_exports, with_run_date
from liftlake.schemas import RUN_KEY

# Tasks in execution order. Done states let the next task start; failed states stop the run.
TASKS = ("scrape", "upload", "gate", "load", "bronze", "gold", "commit")
DONE_STATES = ("success", "marked_success", "skipped")
FAILED_STATES = ("failed", "upstream_failed")


def _pivot_task_states(
    attempts: DataFrame, tasks: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Pivot to one row per run, with a column per task holding the state of its latest attempt."""
    sort_key = F.struct("attempt", "attempt_id")
    states = [
        F.max_by("state", F.when(F.col("task") == task, sort_key)).alias(task)
        for task in tasks
    ]
    return (
        attempts.filter(F.col("task").isin(*tasks))
        .groupBy(*RUN_KEY)
        .agg(*states, *extra_aggs)
    )


def with_earlier_attempts(runs: DataFrame, attempts: DataFrame) -> DataFrame:
    """Add a struct column per task with its number of ``attempts`` so far in the run and a ``done`` flag."""
    attempt_struct = F.struct("attempt", "attempt_id", "state")
    latest_attempts = [
        F.max(F.when(F.col("task") == task, attempt_struct)).alias(task)
        for task in TASKS
    ]

    def build_summary(attempt: Column) -> Column:
        is_done = F.coalesce(
            attempt["state"].isin("success", "marked_success"), F.lit(False)
        )
        return F.struct(
            F.zeroifnull(attempt["attempt"]).alias("attempts"), is_done.alias("done")
        )

    runs_with_attempts = runs.join(
        attempts.groupBy(*RUN_KEY).agg(*latest_attempts), RUN_KEY, "left"
    )
    return runs_with_attempts.withColumns(
        {task: build_summary(F.col(task)) for task in TASKS}
    )


def run_status(attempts: DataFrame) -> DataFrame:
    """Return each run's status and the task a restart should resume from."""
    task_bit = F.coalesce(
        *[F.when(F.col("task") == task, 1 << index) for index, task in enumerate(TASKS)]
    )
    runs = _pivot_task_states(
        attempts,
        TASKS,
        (F.count("*") - F.bit_count(F.bit_or(task_bit))).alias("retries"),
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
    )
    status = (
        F.when(F.col("open.state").isin(*FAILED_STATES), "failed")
        .when(F.col("open").isNotNull(), "unfinished")
        .when(any_of(F.col(task) == "skipped" for task in TASKS), "skipped")
        .otherwise("succeeded")
    )
    return runs.withColumn(
        "open", F.coalesce(*map(_unfinished_task_state, TASKS))
    ).select(
        *RUN_KEY,
        status.alias("status"),
        F.col("open.task").alias("resume_at"),
        "retries",
        "started_at",
        "ended_at",
    )


def _unfinished_task_state(task: str) -> Column:
    """Return a struct of the task's name and state, or null if the task is done."""
    state = F.col(task)
    return F.when(
        state.isNull() | ~state.isin(*DONE_STATES),
        F.struct(F.lit(task).alias("task"), state.alias("state")),
    )


def get_successful_runs(attempts: DataFrame) -> DataFrame:
    """Return the runs whose load, bronze and gold tasks all succeeded. Manually marked successes do not count."""
    tasks = ("load", "bronze", "gold")
    return (
        _pivot_task_states(attempts, tasks)
        .filter(all_of(F.col(task) == "success" for task in tasks))
        .select(*RUN_KEY)
    )


def get_athletes_awaiting_backfill(files: DataFrame, attempts: DataFrame) -> DataFrame:
    """Return the athletes whose latest export was uploaded manually (its upload task is ``marked_success``)."""
    manual_uploads = _pivot_task_states(attempts, ["upload"]).filter(
        F.col("upload") == "marked_success"
    )
    return (
        with_run_date(get_latest_exports(files))
        .join(manual_uploads, RUN_KEY, "left_semi")
        .select("athlete_id")
    )
