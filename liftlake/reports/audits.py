"""Audits of load and merge correctness, including rows that incremental merges miss."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftlake.functions.casts import safe_timestamp
from liftlake.functions.keys import fingerprint
from liftlake.functions.times import time_literal
from liftlake.operators.changes import INSERT, UNCHANGED, UPDATE, label_changes
from liftlake.operators.joins import summarise_in_scope
from liftlake.operators.ranking import first_per_group
from liftlake.plans import gold
from liftlake.plans.bronze import (
    current_sets,
    get_decimal_scale,
    has_key,
    set_key,
    cast_sets,
)
from liftlake.plans.loads import (
    count_by_end_time,
    load_order_window,
    latest_load_order,
    get_latest_loads,
    number_loads,
)
from liftlake.plans.marks import Watermarks
from liftlake.schemas import (
    ATHLETE_KEY,
    FIELDS,
    KEY_FIELDS,
    LOAD_KEY,
    SET_KEY,
    WEEK_KEY,
)


def load_audit(raw: DataFrame) -> DataFrame:
    """Compare each load with the previous one to detect exports with incomplete history."""
    distinct_rows = (
        raw.groupBy(*LOAD_KEY, "end_time", fingerprint(FIELDS))
        .count()
        .withColumn("end", safe_timestamp(F.col("end_time")))
    )
    load_stats = distinct_rows.groupBy(*LOAD_KEY).agg(
        F.sum("count").alias("row_count"),
        F.sum(F.col("count") - 1).alias("repeated_rows"),
        F.min("end").alias("first_end"),
        F.max("end").alias("last_end"),
    )
    window = load_order_window()
    return load_stats.withColumns(
        {
            "row_change": F.col("row_count") - F.lag("row_count").over(window),
            "lost_history": F.coalesce(
                F.col("first_end") > F.lag("first_end").over(window), F.lit(False)
            ),
            "out_of_order": F.max("dt").over(window) > F.col("dt"),
        }
    )


def mark_health(
    raw: DataFrame, load_control: DataFrame, checked_at: datetime
) -> DataFrame:
    """Compare each watermark with the latest load's maximum end time to detect stalled feeds."""
    max_end_times = (
        count_by_end_time(raw)
        .groupBy(*LOAD_KEY)
        .agg(F.max("end_time").alias("newest_end"))
    )
    watermark = F.col("last_watermark_ts")
    newest_end = F.col("newest_end")
    state = (
        F.when(watermark.isNull(), "unregistered")
        .when(watermark > time_literal(checked_at), "future")
        .when(newest_end.isNull(), "no_data")
        .when(watermark < newest_end, "behind")
        .when(watermark > newest_end, "ahead")
        .otherwise("current")
    )
    return (
        first_per_group(max_end_times, ATHLETE_KEY, latest_load_order())
        .join(load_control, ATHLETE_KEY, "full")
        .select(
            "athlete_id",
            watermark,
            newest_end,
            state.alias("state"),
            F.datediff(F.lit(checked_at.date()), "last_run_ts").alias("days_since_run"),
        )
    )


def find_late_rows(
    raw: DataFrame, bronze: DataFrame, watermarks: Watermarks
) -> DataFrame:
    """Return sets in each athlete's latest load that are missing from bronze and excluded by the watermark."""
    end_time = F.col("end_time")
    watermark = F.col("mark")
    reason = (
        F.when(end_time.isNull(), "no_end_time")
        .when(end_time == watermark, "at_mark")
        .otherwise("late")
    )
    missing_sets = _get_keys_behind_watermark(raw, bronze, watermarks).filter(
        ~F.col("is_stored")
    )
    return missing_sets.select(
        *SET_KEY, end_time, watermark, reason.alias("reason"), "minutes_behind"
    )


def lookback_coverage(
    raw: DataFrame,
    bronze: DataFrame,
    watermarks: Watermarks,
    lookback_days: Sequence[int],
) -> DataFrame:
    """Count the sets that each lookback window would recover, still miss or reprocess.

    As in a merge, rows are deduplicated across all loads. ``only_in_older_loads`` counts recovered sets
    that are absent from the athlete's latest load and may have been deleted at the source.
    """
    end_time = F.col("end_time")
    watermark = F.col("mark")
    is_missing = F.isnull("is_stored")

    def evaluate_lookback(days: int) -> Column:
        latest_version = F.max(
            F.when(
                end_time > watermark - F.lit(timedelta(days=days)),
                F.struct("load_number", end_time),
            )
        )
        return F.struct(
            F.lit(days).alias("lookback_days"),
            (latest_version["end_time"] <= watermark).alias("looked_back"),
        )

    versions = (
        number_loads(raw)
        .join(raw.filter(has_key()))
        .groupBy("athlete_id", *KEY_FIELDS, "end_time")
        .agg(
            F.max("load_number").alias("load_number"),
            F.bool_or("is_newest").alias("is_newest"),
        )
        .select(
            "athlete_id",
            set_key(),
            safe_timestamp(end_time).alias("end_time"),
            "load_number",
            "is_newest",
        )
    )
    sets = (
        watermarks.attach(versions)
        .groupBy(*SET_KEY, watermark)
        .agg(
            F.bool_or(end_time <= watermark).alias("behind"),
            F.bool_or("is_newest").alias("in_newest"),
            F.array(*map(evaluate_lookback, lookback_days)).alias("winners"),
        )
    )
    outcomes = {
        "recovered_sets": F.col("looked_back") & is_missing,
        "only_in_older_loads": F.col("looked_back") & is_missing & ~F.col("in_newest"),
        "still_missed_sets": F.isnull("looked_back") & is_missing,
        "remerged_sets": F.col("looked_back") & ~is_missing,
    }
    return (
        sets.filter("behind")
        .join(_get_stored_keys(bronze), SET_KEY, "left")
        .select("is_stored", "in_newest", F.inline("winners"))
        .groupBy("lookback_days")
        .agg(
            *[F.count_if(condition).alias(name) for name, condition in outcomes.items()]
        )
    )


def count_merge_outcomes(
    raw: DataFrame, bronze: DataFrame, watermarks: Watermarks
) -> DataFrame:
    """Count each athlete's raw rows by expected incremental merge outcome. The counts reconcile to ``raw_rows``."""
    end_time = F.col("end_time")
    watermark = F.col("mark")
    workouts = raw.groupBy("athlete_id", "end_time", has_key().alias("keyed")).count()
    filter_conditions = {
        "raw_rows": F.lit(True),
        "no_end_time": end_time.isNull(),
        "not_past_mark": end_time <= watermark,
        "no_key": (end_time > watermark) & ~F.col("keyed"),
        "competing": (end_time > watermark) & F.col("keyed"),
    }
    filter_counts = (
        watermarks.attach(workouts.withColumn("end_time", safe_timestamp(end_time)))
        .groupBy("athlete_id")
        .agg(
            *[
                F.sum(F.when(condition, F.col("count")).otherwise(0)).alias(name)
                for name, condition in filter_conditions.items()
            ]
        )
    )
    merge_actions = {"inserted": INSERT, "updated": UPDATE, "unchanged": UNCHANGED}
    action_counts = (
        label_changes(
            current_sets(watermarks.admit(raw), get_decimal_scale(bronze)),
            bronze,
            SET_KEY,
            FIELDS,
        )
        .groupBy("athlete_id")
        .agg(
            F.count("*").alias("kept"),
            *[
                F.count_if(F.col("action") == action).alias(name)
                for name, action in merge_actions.items()
            ],
        )
    )
    return (
        filter_counts.join(action_counts, ATHLETE_KEY, "left")
        .fillna(0)
        .select(
            "athlete_id",
            *filter_conditions,
            (F.col("competing") - F.col("kept")).alias("superseded"),
            *merge_actions,
        )
        .drop("competing")
    )


def reconcile_layers(raw: DataFrame, bronze: DataFrame) -> DataFrame:
    """Compare weekly set counts and volume between each athlete's latest load and bronze to detect drift."""

    def aggregate_weekly(sets: DataFrame, *group_cols: str) -> DataFrame:
        grouped = gold.with_week_start(sets).groupBy(*group_cols, "week_start")
        return grouped.agg(
            F.count("*").alias("sets"), gold.sum_volume().alias("volume")
        )

    export_totals = summarise_in_scope(
        get_latest_loads(raw),
        raw,
        lambda df: aggregate_weekly(
            cast_sets(df, get_decimal_scale(bronze)), *LOAD_KEY
        ),
    )
    bronze_totals = aggregate_weekly(bronze, *ATHLETE_KEY).withColumnsRenamed(
        {"sets": "stored_set_count", "volume": "stored_volume_lbs"}
    )
    comparison = (
        export_totals.withColumnsRenamed(
            {"sets": "export_sets", "volume": "export_volume_lbs"}
        )
        .unionByName(bronze_totals, allowMissingColumns=True)
        .groupBy(*WEEK_KEY)
        .agg(
            *[
                F.zeroifnull(F.max(name)).alias(name)
                for name in ("export_sets", "stored_set_count")
            ],
            *[
                F.max(name).alias(name)
                for name in ("export_volume_lbs", "stored_volume_lbs")
            ],
        )
    )
    same_volume = F.col("export_volume_lbs").eqNullSafe(F.col("stored_volume_lbs"))
    return comparison.withColumn(
        "state",
        F.when(F.col("stored_set_count") == 0, "export_only")
        .when(F.col("export_sets") == 0, "stored_only")
        .when(
            (F.col("export_sets") == F.col("stored_set_count")) & same_volume, "equal"
        )
        .otherwise("different"),
    )


def _get_keys_behind_watermark(
    raw: DataFrame, bronze: DataFrame, watermarks: Watermarks
) -> DataFrame:
    """Return keys in the latest loads that are not after the watermark, with ``minutes_behind`` and ``is_stored``."""
    end_time = F.col("end_time")
    watermark = F.col("mark")
    exported_keys = (
        get_latest_loads(raw)
        .keep(raw.filter(has_key()))
        .select("athlete_id", set_key(), "end_time")
        .groupBy(*SET_KEY)
        .agg(F.max(safe_timestamp(end_time)).alias("end_time"))
    )
    return (
        watermarks.attach(
            exported_keys.join(_get_stored_keys(bronze), SET_KEY, "left").fillna(
                {"is_stored": False}
            )
        )
        .filter(end_time.isNull() | (end_time <= watermark))
        .withColumn(
            "minutes_behind", F.floor((watermark - end_time).cast("bigint") / 60)
        )
    )


def _get_stored_keys(bronze: DataFrame) -> DataFrame:
    return bronze.select(*SET_KEY).distinct().withColumn("is_stored", F.lit(True))
