"""The weekly pipeline: gate, load, bronze, gold, commit.

Each stage processes all athletes together, but they succeed or fail independently. Every stage is a
single idempotent transaction, and the watermark is committed last. An interrupted run can therefore
be completed by rerunning it, and the run log records its progress.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftlake.functions.times import now, time_literal
from liftlake.jobs import bronze, control, gold, land, load
from liftlake.jobs.run_log import RunLog
from liftlake.operators.joins import Lookup, filter_to_scope
from liftlake.plans import files, marks
from liftlake.plans.runs import TASKS
from liftlake.schemas import ATHLETE_KEY
from liftlake.session import run_concurrently
from liftlake.sources.warehouse import Warehouse
from liftlake.tables import (
    BRONZE_SETS,
    KEYLESS_SETS,
    LOAD_CONTROL,
    RAW_SETS,
    RUN_OUTCOMES,
)


@dataclass(frozen=True)
class Run:
    """A completed run. ``outcomes`` contains each athlete's ``status``, ``failed_stage`` and control values."""

    outcomes: DataFrame
    successes: Lookup
    merge: bronze.MergeResult


def run(
    warehouse: Warehouse,
    uploads: DataFrame | None = None,
    run_time: datetime | None = None,
    athletes: Lookup | None = None,
    lookback: timedelta = timedelta(0),
) -> Run:
    """Land any ``uploads`` and run the pipeline for every athlete with an export, or only for ``athletes``.

    ``lookback`` sets how far before the watermark the merge starts.
    """
    run_time = run_time or now()
    if uploads is not None:
        with warehouse.transaction() as tx:
            land.land_uploads(tx, filter_to_scope(athletes, uploads))
    decisions = files.with_run_date(check_new_rows(warehouse, athletes))
    dated_decisions = decisions.withColumn(
        "dt", F.coalesce("dt", F.lit(run_time.date()))
    )
    run_log = RunLog(warehouse, dated_decisions, assumed=TASKS[: TASKS.index("gate")])
    with warehouse.transaction() as tx:
        run_log.finish(
            tx,
            "load",
            (
                load.load_pending(tx, run_time, run_log.running).rejected
                if run_log.starts("load")
                else None
            ),
        )
    return _run_post_load_stages(warehouse, run_log, run_time, lookback)


def backfill(
    warehouse: Warehouse, athlete_ids: Sequence[int], run_time: datetime | None = None
) -> Run:
    """Run the pipeline from the gate for athletes whose exports were manually placed in their date directories."""
    with warehouse.transaction() as tx:
        land.register_external_files(tx, athlete_ids)
    return run(
        warehouse,
        run_time=run_time,
        athletes=_build_athlete_lookup(warehouse, athlete_ids),
    )


def restart(
    warehouse: Warehouse,
    run_time: datetime | None = None,
    athletes: Lookup | None = None,
) -> Run:
    """Resume runs that loaded raw rows but did not commit. No export files are read."""
    run_time = run_time or now()
    raw = filter_to_scope(athletes, warehouse.read(RAW_SETS))
    decisions = marks.get_uncommitted_runs(
        raw, marks.Watermarks(warehouse.read(LOAD_CONTROL))
    )
    run_date = F.when(
        F.col("decision") == marks.RUN, F.coalesce("dt", F.lit(run_time.date()))
    )
    run_log = RunLog(
        warehouse,
        decisions.withColumn("dt", run_date),
        assumed=TASKS[: TASKS.index("bronze")],
    )
    return _run_post_load_stages(warehouse, run_log, run_time)


def rollback_and_rerun(
    warehouse: Warehouse, athlete_ids: Sequence[int], run_time: datetime | None = None
) -> Run:
    """Roll back the athletes' failed runs and rerun them using only their latest load."""
    athletes = _build_athlete_lookup(warehouse, athlete_ids)
    with warehouse.transaction() as tx:
        bronze.roll_back(tx, athletes)
    return restart(warehouse, run_time, athletes)


def check_new_rows(warehouse: Warehouse, athletes: Lookup | None = None) -> DataFrame:
    """Return the gate decision for each athlete's latest landed export, without writing anything."""
    view = warehouse.view()
    latest_exports = files.get_latest_export_files(
        filter_to_scope(athletes, land.get_landed_exports(view))
    )
    return marks.check_for_new_rows(
        warehouse.landing.read(
            marks.with_watermark(latest_exports, view.read(LOAD_CONTROL))
        )
    )


def _run_post_load_stages(
    warehouse: Warehouse,
    run_log: RunLog,
    run_time: datetime,
    lookback: timedelta = timedelta(0),
) -> Run:
    """Run the bronze, gold and commit stages. A stage with no remaining athletes is logged but not executed."""
    with warehouse.transaction() as tx:
        if run_log.starts("bronze"):
            # The initial build includes all athletes' sets, so test all of them.
            scope = run_log.running if tx.exists(BRONZE_SETS) else None
            merge_result = bronze.merge(tx, scope, lookback)
            failing = merge_result.failing(bronze.check(tx, scope))
            run_log.finish(
                tx, "bronze", failing if scope else run_log.running.keep(failing)
            )
        else:
            empty_sets = tx.read(BRONZE_SETS).limit(0)
            merge_result = bronze.MergeResult(
                empty_sets, empty_sets, tx.read(KEYLESS_SETS).limit(0)
            )
            run_log.finish(tx, "bronze")
    with warehouse.transaction() as tx:
        run_log.finish(
            tx,
            "gold",
            (
                gold.build(tx, run_log.running).filter(~F.col("passed"))
                if run_log.starts("gold")
                else None
            ),
        )
    with warehouse.transaction() as tx:
        outcomes = run_log.outcomes()
        should_commit = run_log.starts("commit")
        _, written_outcomes, _ = run_concurrently(
            tx.spark,
            lambda: should_commit
            and control.commit_marks(tx, run_log.unharmed(), run_time),
            lambda: tx.append(
                RUN_OUTCOMES, outcomes.withColumn("run_time", time_literal(run_time))
            ),
            lambda: run_log.finish(tx, "commit"),
        )
        return Run(
            marks.with_control_state(
                written_outcomes.drop("run_time"), tx.read(LOAD_CONTROL)
            ),
            run_log.running,
            merge_result,
        )


def _build_athlete_lookup(warehouse: Warehouse, athlete_ids: Sequence[int]) -> Lookup:
    return Lookup.of(
        warehouse.spark.createDataFrame(
            [(i,) for i in set(athlete_ids)], "athlete_id bigint"
        ),
        ATHLETE_KEY,
    )
