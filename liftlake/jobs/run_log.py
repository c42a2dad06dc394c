"""Track each athlete's run state, persisted to the run log after each task."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from liftlake.functions.times import now, time_literal
from liftlake.operators.joins import Lookup, estimate_row_bytes
from liftlake.plans import marks
from liftlake.plans.runs import TASKS, with_earlier_attempts
from liftlake.schemas import ATHLETE_KEY, RUN_KEY
from liftlake.session import run_concurrently
from liftlake.sources.scratch import materialize_with_metrics
from liftlake.sources.warehouse import Transaction, Warehouse
from liftlake.tables import TASK_RUNS

log = logging.getLogger(__name__)

SUCCEEDED = "succeeded"
SKIPPED = "skipped"
FAILED = "failed"


class RunLog:
    """Track one run per athlete and ``dt`` in the gate's ``decisions``. Runs without a date are not logged.

    ``running`` holds the athletes who passed the gate and have no failed task since. Tasks in
    ``assumed`` are not executed, and are marked successful unless they are already complete.
    """

    def __init__(
        self, warehouse: Warehouse, decisions: DataFrame, assumed: Sequence[str]
    ):
        self._started = now()
        previous_attempts = warehouse.read(TASK_RUNS)
        should_run = F.col("decision") == marks.RUN
        runs = with_earlier_attempts(decisions, previous_attempts).withColumn(
            "number", F.monotonically_increasing_id()
        )
        self._athlete_bytes = estimate_row_bytes(decisions.select(*ATHLETE_KEY))
        (self._runs, size_bytes), self._first_id = run_concurrently(
            warehouse.spark,
            lambda: materialize_with_metrics(
                runs, F.sum(F.when(should_run, self._athlete_bytes))
            ),
            lambda: (previous_attempts.agg(F.max("attempt_id")).first()[0] or 0) + 1,
        )
        self.running = Lookup(
            self._runs.filter(should_run).select(*ATHLETE_KEY),
            ATHLETE_KEY,
            size_bytes or 0,
        )

        gate_failed = F.col("decision") == marks.ERROR
        self._failures = self._runs.filter(gate_failed).select(
            "athlete_id", F.lit("gate").alias("failed_stage")
        )
        attempts = {
            "gate": self._attempt(
                "gate",
                F.when(gate_failed, "failed").otherwise("success"),
                self._started,
            )
        }
        for task in assumed:
            attempts[task] = self._attempt(
                task, F.when(~F.col(task)["done"], "marked_success"), None
            )
        with warehouse.transaction() as tx:
            tx.append(TASK_RUNS, _build_log_rows(self._runs, *attempts.values()))

    def starts(self, task: str) -> bool:
        """Record the task's start time and return whether any athletes are still running."""
        self._started = now()
        log.info(
            "task %s: %s",
            task,
            "skipped, nobody is left" if self.running.is_empty else "starting",
        )
        return not self.running.is_empty

    def finish(
        self, tx: Transaction, task: str, failed: DataFrame | None = None
    ) -> None:
        """Log the task for every run in the task's own transaction. ``failed`` must list only running athletes."""
        failures = self._failures
        failed_stage = F.col("failed_stage")
        if failed is not None:
            failures = failures.union(
                failed.select("athlete_id", F.lit(task)).distinct()
            )
        state = (
            F.when(failed_stage == task, "failed")
            .when(failed_stage.isNotNull(), "upstream_failed")
            .when(F.col("decision") == marks.RUN, "success")
            .otherwise("skipped")
        )
        observation = Observation()
        size_bytes = F.sum(F.when(state == "success", self._athlete_bytes)).alias(
            "bytes"
        )
        runs = self._runs.join(failures, ATHLETE_KEY, "left").observe(
            observation, size_bytes
        )
        log_rows = tx.append(
            TASK_RUNS, _build_log_rows(runs, self._attempt(task, state, self._started))
        )
        if failed is not None:
            self._failures = self._failures.union(
                log_rows.filter("state = 'failed'").select("athlete_id", "task")
            )
            self.running = Lookup(
                log_rows.filter("state = 'success'").select(*ATHLETE_KEY),
                ATHLETE_KEY,
                observation.get["bytes"] or 0,
            )

    def unharmed(self) -> DataFrame:
        """Return the gate results for the athletes who are still running."""
        return self.running.keep(self._runs)

    def outcomes(self) -> DataFrame:
        """Return each athlete's ``status`` and ``failed_stage``, assuming no further failures."""
        status = (
            F.when(F.col("failed_stage").isNotNull(), FAILED)
            .when(F.col("decision") == marks.RUN, SUCCEEDED)
            .otherwise(SKIPPED)
        )
        runs = self._runs.join(self._failures, ATHLETE_KEY, "left")
        return runs.select("athlete_id", status.alias("status"), "failed_stage")

    def _attempt(self, task: str, state: Column, started_at: datetime | None) -> Column:
        was_executed = state.isin("success", "failed")
        return F.struct(
            (self._first_id + F.col("number") * len(TASKS) + TASKS.index(task)).alias(
                "attempt_id"
            ),
            F.lit(task).alias("task"),
            (F.col(task)["attempts"] + 1).alias("attempt"),
            state.alias("state"),
            F.when(was_executed, time_literal(started_at)).alias("started_at"),
            F.when(was_executed, time_literal(now())).alias("ended_at"),
        )


def _build_log_rows(runs: DataFrame, *attempts: Column) -> DataFrame:
    return runs.select(*RUN_KEY, F.inline(F.array(*attempts))).dropna(
        subset=["dt", "state"]
    )
