"""Weekly schedule adherence and task duration reports, built from the run log."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from liftlake.functions.times import weeks_between

# Runs are scheduled weekly on this day, at this offset from midnight. Missed runs are not backfilled.
RUN_DAY, DUE_AT = "Sunday", timedelta(hours=3)


def find_missed_runs(attempts: DataFrame, checked_at: datetime) -> DataFrame:
    """Return each range of consecutive missed runs between an athlete's first run and ``checked_at``.

    A scheduled date counts once its due time has passed. Any run in the seven days starting on it satisfies it.
    """
    cutoff_date = (checked_at - DUE_AT - timedelta.resolution).date()
    weeks_with_runs = (
        attempts.filter(F.col("dt") <= F.lit(checked_at.date()))
        .select("athlete_id", F.date_sub(F.next_day("dt", RUN_DAY), 7).alias("due"))
        .distinct()
    )
    next_run_week = F.lead("due").over(Window.partitionBy("athlete_id").orderBy("due"))
    gap_end = F.coalesce(next_run_week, F.next_day(F.lit(cutoff_date), RUN_DAY))
    return weeks_with_runs.select(
        "athlete_id",
        F.date_add("due", 7).alias("first_missed"),
        F.date_sub(gap_end, 7).alias("last_missed"),
        (weeks_between("due", gap_end) - 1).alias("runs_missed"),
        next_run_week.isNull().alias("ongoing"),
    ).filter(F.col("runs_missed") > 0)


def summarise_task_durations(attempts: DataFrame) -> DataFrame:
    """Aggregate attempts, failures, retries and durations in whole seconds per run date and task.

    Duration is null if either timestamp is missing or the end precedes the start. Spark keeps one
    count per distinct duration, so the exact percentiles need little memory.
    """
    duration = F.when(
        F.col("ended_at") >= F.col("started_at"),
        (F.col("ended_at") - F.col("started_at")).cast("bigint"),
    )
    percentiles = F.percentile(duration, [0.5, 0.95])
    return attempts.groupBy("dt", "task").agg(
        F.count("*").alias("attempts"),
        F.count_if(F.col("state") == "failed").alias("failures"),
        F.count_if(F.col("attempt") > 1).alias("retries"),
        percentiles[0].alias("median_seconds"),
        percentiles[1].alias("p95_seconds"),
        F.max(duration).alias("longest_seconds"),
    )
