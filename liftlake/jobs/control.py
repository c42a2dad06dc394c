"""Jobs that initialize the warehouse layers and update the control table."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftlake.functions.times import time_literal
from liftlake.jobs import bronze, gold
from liftlake.operators.joins import Lookup
from liftlake.plans import marks, runs
from liftlake.schemas import ATHLETE_KEY
from liftlake.session import run_concurrently
from liftlake.sources.scratch import materialize_with_metrics
from liftlake.sources.warehouse import Transaction, Warehouse
from liftlake.tables import (
    BRONZE_SETS,
    LANDED_FILES,
    LAYERS,
    LOAD_CONTROL,
    LOAD_HISTORY,
    RAW_SETS,
)


def initialize_warehouse(
    warehouse: Warehouse, newcomers: DataFrame | None = None
) -> DataFrame:
    """Create any missing layers and tables, and return the control table. Existing data is unchanged.

    An initial control row is added for each unregistered athlete in the warehouse or in ``newcomers``.
    The bronze table is not created, because its absence triggers a full refresh on the first merge.
    """
    for layer in LAYERS:
        (warehouse.root / layer).make_folder()
    with warehouse.transaction() as tx:
        for table in (LANDED_FILES, RAW_SETS, LOAD_HISTORY, LOAD_CONTROL):
            tx.create(table)
        sources = [
            tx.read(LANDED_FILES),
            tx.read(RAW_SETS),
            tx.read(BRONZE_SETS),
            newcomers,
        ]
        athletes = reduce(
            DataFrame.union,
            [df.select("athlete_id") for df in sources if df is not None],
        )
        # Use a left join, because an anti join would be pushed below the distinct and shuffle every row.
        registered = tx.read(LOAD_CONTROL).withColumn("registered", F.lit(True))
        tx.append(
            LOAD_CONTROL,
            marks.with_control_state(athletes.distinct(), registered).filter(
                F.isnull("registered")
            ),
        )
        return tx.read(LOAD_CONTROL)


def commit_marks(
    tx: Transaction, successful_runs: DataFrame, run_time: datetime
) -> DataFrame:
    """Commit the watermark, run time and row count of successful runs, and return the control table.

    ``successful_runs`` has one row per athlete, with ``max_end_time`` and ``new_rows``. Watermarks only
    advance, so the commit is idempotent.
    """
    return tx.replace(
        LOAD_CONTROL,
        marks.advance_watermarks(tx.read(LOAD_CONTROL), successful_runs, run_time),
    )


def commit_passed_runs(
    tx: Transaction, attempts: DataFrame, run_time: datetime
) -> DataFrame:
    """Commit watermarks for registered athletes from the run log of an external scheduler that runs the stages.

    Returns the control table, with ``advanced`` set on the rows that changed.
    """
    control_before = tx.read(LOAD_CONTROL)
    registered_runs = runs.get_successful_runs(attempts).join(
        control_before.select("athlete_id"), ATHLETE_KEY
    )
    (successful_runs, run_dates), watermarks = run_concurrently(
        tx.spark,
        lambda: materialize_with_metrics(registered_runs, F.collect_set("dt")),
        lambda: marks.Watermarks(control_before),
    )
    raw = marks.exclude_withdrawn(tx.read(RAW_SETS)).filter(F.col("dt").isin(run_dates))
    control_after = commit_marks(
        tx, marks.get_runs_to_commit(raw, watermarks, successful_runs), run_time
    )
    joined = control_after.join(
        control_before.select(
            "athlete_id", F.col("last_watermark_ts").alias("old_mark")
        ),
        ATHLETE_KEY,
    )
    return joined.withColumn(
        "advanced", F.col("last_watermark_ts") > F.col("old_mark")
    ).drop("old_mark")


def repair_future_watermarks(tx: Transaction, checked_at: datetime) -> DataFrame:
    """Reset each watermark later than ``checked_at`` to the athlete's latest bronze end time at or before it.

    A single future-dated workout causes all valid workouts to be skipped until that date. It is withdrawn
    so that a restart cannot reuse its end time as the watermark. Skipped workouts already in raw are merged
    and validated, and gold is rebuilt for the athletes who pass; the next run advances their watermark.
    Returns the ``old_mark`` and ``new_mark`` of each affected athlete.
    """
    control = tx.read(LOAD_CONTROL)
    cutoff = time_literal(checked_at)
    future_watermarks = control.filter(F.col("last_watermark_ts") > cutoff)
    latest_valid_end_times = (
        tx.read(BRONZE_SETS)
        .filter(F.col("end_time") <= cutoff)
        .groupBy("athlete_id")
        .agg(F.max("end_time").alias("last_end"))
    )
    repairs = Lookup.of(
        future_watermarks.join(latest_valid_end_times, ATHLETE_KEY, "left").select(
            "athlete_id",
            F.col("last_watermark_ts").alias("old_mark"),
            F.greatest("last_end", time_literal(marks.INITIAL_WATERMARK)).alias(
                "new_mark"
            ),
        ),
        ATHLETE_KEY,
    )
    repaired = control.join(repairs.table, ATHLETE_KEY, "left")
    tx.replace(
        LOAD_CONTROL,
        repaired.withColumn(
            "last_watermark_ts", F.coalesce("new_mark", "last_watermark_ts")
        ),
    )
    if tx.exists(BRONZE_SETS) and not repairs.is_empty:
        athletes = repairs.by(ATHLETE_KEY)
        bronze.retract_future_sets(tx, athletes, checked_at)
        failed_athletes = bronze.merge(tx, athletes).failing(bronze.check(tx, athletes))
        gold.build(
            tx,
            Lookup.of(athletes.table.subtract(failed_athletes.distinct()), ATHLETE_KEY),
        )
    return repairs.table
