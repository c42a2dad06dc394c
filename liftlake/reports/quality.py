"""Data quality reports that diagnose rows that fail data tests or would distort aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from liftlake.functions.keys import any_of, surrogate_key
from liftlake.operators.intervals import merge_overlaps
from liftlake.operators.joins import Lookup
from liftlake.plans import gold
from liftlake.plans.bronze import has_key, set_key
from liftlake.plans.workouts import transform_by_workout, workout_partition_columns
from liftlake.schemas import (
    ATHLETE_KEY,
    EXERCISE_KEY,
    FIELDS,
    KEY_FIELDS,
    LOAD_KEY,
    SET_KEY,
)

# Minimum sample size for the median to represent an athlete's typical weight.
MIN_SETS_FOR_MEDIAN = 5


def flag_failures(sets: DataFrame) -> DataFrame:
    """Add a failure flag for each bronze data test, plus a ``fails`` column that is true if any test fails."""
    duplicate_keys = (
        sets.filter(F.col("set_pk").isNotNull())
        .groupBy(*SET_KEY)
        .count()
        .filter(F.col("count") > 1)
    )
    flags = {
        "null_key": F.isnull("set_pk"),
        "null_start": F.isnull("start_time"),
        "null_end": F.isnull("end_time"),
        "repeated_key": F.col("count").isNotNull(),
    }
    with_duplicate_counts = Lookup.of(duplicate_keys, SET_KEY).join(sets, "left")
    return with_duplicate_counts.withColumns(
        {**flags, "fails": any_of(flags.values())}
    ).drop("count")


def find_session_conflicts(sets: DataFrame) -> DataFrame:
    """Find each athlete's session start times that have more than one title or end time."""
    return (
        gold.session_volume(sets.filter(F.col("start_time").isNotNull()))
        .groupBy("athlete_id", "session_start_time")
        .agg(
            F.count("*").alias("sessions"),
            # Wrap in a struct so that null counts as a distinct value.
            F.count_distinct(F.struct("title")).alias("titles"),
            F.count_distinct(F.struct("session_end_time")).alias("end_times"),
            F.min("session_end_time").alias("earliest_end"),
            F.max("session_end_time").alias("latest_end"),
            F.sum("total_sets").alias("total_sets"),
        )
        .filter(F.col("sessions") > 1)
    )


def find_key_collisions(raw: DataFrame) -> DataFrame:
    """Find duplicate keys within a load and classify them as exact duplicates or collisions between different sets."""
    return transform_by_workout(raw.filter(has_key()), _find_duplicate_keys)


def _find_duplicate_keys(raw: DataFrame) -> DataFrame:
    key_cols = [*workout_partition_columns(raw), *LOAD_KEY, "set_pk"]
    return (
        raw.withColumn("set_pk", set_key())
        .groupBy(*key_cols, *FIELDS)
        .count()
        .groupBy(*key_cols)
        .agg(
            F.min("exercise_title").alias("exercise_title"),
            F.sum("count").alias("copies"),
            F.count("*").alias("variants"),
        )
        .filter(F.col("copies") > 1)
        .withColumn(
            "kind", F.when(F.col("variants") == 1, "repeat").otherwise("collision")
        )
    )


def build_collision_free_keys(records: DataFrame) -> DataFrame:
    """Build keys that distinguish repeated blocks of the same exercise within a workout.

    ``records`` must contain one export per athlete, with ``record_number``. The first block keeps its
    original keys, so only sets in later blocks are rekeyed.
    """
    workout_window = Window.partitionBy("athlete_id", "start_time").orderBy(
        "record_number"
    )
    exercise_window = Window.partitionBy(
        "athlete_id", "start_time", "exercise_title"
    ).orderBy("record_number")
    is_block_start = ~F.col("exercise_title").eqNullSafe(
        F.lag("exercise_title").over(workout_window)
    )
    occurrence_key = surrogate_key(*KEY_FIELDS, F.col("occurrence").cast("string"))
    # Use explode to drop records without a key. A filter would be pushed down and parse each record four times.
    exploded_key = F.explode(F.when(has_key(), F.array(set_key())))
    return (
        records.select(
            "athlete_id", "record_number", *KEY_FIELDS, exploded_key.alias("set_pk")
        )
        .withColumn("opens_block", is_block_start)
        .withColumn(
            "occurrence", F.count_if("opens_block").over(exercise_window).cast("int")
        )
        .select(
            "athlete_id",
            "record_number",
            "set_pk",
            "occurrence",
            F.when(F.col("occurrence") == 1, F.col("set_pk"))
            .otherwise(occurrence_key)
            .alias("new_set_pk"),
        )
    )


def overlapping_sessions(sets: DataFrame) -> DataFrame:
    """Return groups of an athlete's workouts that overlap in time, directly or transitively."""
    intervals = gold.session_volume(
        sets.filter(F.col("end_time") > F.col("start_time"))
    ).select(
        "athlete_id",
        F.col("session_start_time").alias("group_start"),
        F.col("session_end_time").alias("group_end"),
        F.lit(1).alias("sessions"),
        "total_sets",
    )
    groups = merge_overlaps(
        intervals, ATHLETE_KEY, "group_start", "group_end", ["sessions", "total_sets"]
    )
    return groups.filter(F.col("sessions") > 1)


def find_weight_outliers(sets: DataFrame, factor: float) -> DataFrame:
    """Find likely typos: sets heavier than ``factor`` times the athlete's median for the exercise.

    The exact median is computed from per-weight counts, so each window partition has only one row
    per distinct weight.
    """
    lifts = sets.filter(F.col("exercise_title").isNotNull() & (F.col("weight_lbs") > 0))
    exercise_window = Window.partitionBy(*EXERCISE_KEY)
    weight = F.col("weight_lbs")
    outlier_weights = (
        lifts.groupBy(*EXERCISE_KEY, "weight_lbs")
        .count()
        .withColumns(
            {
                "sets": F.sum("count").over(exercise_window),
                "median_lbs": F.percentile(
                    weight.cast("double"), 0.5, F.col("count")
                ).over(exercise_window),
                "is_record": weight == F.max(weight).over(exercise_window),
            }
        )
        .filter(
            (F.col("sets") >= MIN_SETS_FOR_MEDIAN)
            & (weight > factor * F.col("median_lbs"))
        )
    )
    outliers = Lookup.of(outlier_weights, [*EXERCISE_KEY, "weight_lbs"]).join(lifts)
    return outliers.select(
        *EXERCISE_KEY, "set_pk", "end_time", "weight_lbs", "median_lbs", "is_record"
    )
