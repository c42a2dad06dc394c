"""Replay loads in order using window functions instead of a loop.

The watermark after a load is the running maximum end time, and a key is inserted by the first load in
which it passes the watermark filter. Any number of loads can therefore be replayed in a fixed number of passes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from liftlake.functions.times import time_literal
from liftlake.operators.joins import join_null_safe
from liftlake.plans.loads import count_by_end_time, load_order_window
from liftlake.plans.marks import INITIAL_WATERMARK
from liftlake.schemas import ATHLETE_KEY, LOAD_KEY, SET_KEY


def get_pending_loads(raw: DataFrame, replay_log: DataFrame) -> DataFrame:
    """Return the loads not yet in ``replay_log``, numbered by ``step``, with the watermark before and after each.

    ``rows_before`` is the athlete's last logged bronze row count, or null if the athlete is not in the log.
    """
    resume_state = replay_log.groupBy("athlete_id").agg(
        F.max("mark_after").alias("resume_mark"),
        F.max("bronze_rows").alias("rows_before"),
    )
    loads = (
        count_by_end_time(raw)
        .groupBy(*LOAD_KEY)
        .agg(F.max("end_time").alias("last_end"))
    )
    pending = join_null_safe(
        loads, replay_log.select(*LOAD_KEY, "status"), LOAD_KEY, "left"
    ).filter(F.isnull("status"))
    previous_max_end = F.max("last_end").over(
        load_order_window().rowsBetween(Window.unboundedPreceding, -1)
    )
    watermark_before = F.greatest(
        previous_max_end, "resume_mark", time_literal(INITIAL_WATERMARK)
    )
    return pending.join(resume_state, ATHLETE_KEY, "left").select(
        *LOAD_KEY,
        F.row_number().over(load_order_window()).alias("step"),
        "rows_before",
        watermark_before.alias("mark_before"),
        F.greatest(watermark_before, "last_end").alias("mark_after"),
    )


def build_log_entries(
    loads: DataFrame, new_rows: DataFrame, bronze: DataFrame
) -> DataFrame:
    """Build a replay log entry per load from its typed ``new_rows`` and the state of ``bronze`` before the replay."""
    incoming_keys = new_rows.groupBy(*SET_KEY, "step").count()
    # Treat keys already in bronze as inserted at step 0.
    existing_keys = bronze.select(*SET_KEY).distinct().withColumn("step", F.lit(0))
    is_first = F.col("step") == F.min("step").over(Window.partitionBy(*SET_KEY))
    has_key = F.col("set_pk").isNotNull()
    counts = (
        incoming_keys.unionByName(existing_keys, allowMissingColumns=True)
        .withColumn("is_first", is_first)
        .groupBy("athlete_id", "step")
        .agg(
            F.sum("count").alias("new_rows"),
            F.count_if(has_key & F.col("is_first")).alias("inserted"),
            F.count_if(has_key & ~F.col("is_first")).alias("replaced"),
        )
    )
    return (
        loads.join(counts, ["athlete_id", "step"], "left")
        .fillna(0, ["rows_before", "new_rows", "inserted", "replaced"])
        .withColumn(
            "status", F.when(F.col("new_rows") > 0, "merged").otherwise("skipped")
        )
        .withColumn(
            "bronze_rows",
            F.col("rows_before") + F.sum("inserted").over(load_order_window()),
        )
    )


def build_control_rows(replay_log: DataFrame) -> DataFrame:
    """Derive the control table from the replay log, using each load's load time as its run time."""
    committed_watermark = F.when(F.col("new_rows") > 0, F.col("mark_after"))
    return replay_log.groupBy("athlete_id").agg(
        F.max("mark_after").alias("last_watermark_ts"),
        F.max_by("_loaded_at", committed_watermark).alias("last_run_ts"),
        F.coalesce(F.max_by("new_rows", committed_watermark), F.lit(0)).alias(
            "rows_loaded_last_run"
        ),
    )
