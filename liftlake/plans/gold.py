"""The three gold tables: session totals, personal records and weekly totals.

Strength and cardio sets share one table and populate different columns. Sums therefore stay null
when all inputs are null: a cardio session has no lifting volume, which differs from a volume of 0.

A sum that overflows 38 digits is also null, so that one outlier cannot fail the job. An overflow
flag distinguishes the two cases, and makes every downstream sum null rather than partial.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftlake.functions.keys import all_not_null
from liftlake.functions.times import week_start
from liftlake.operators.ranking import first_per_group
from liftlake.schemas import EXERCISE_KEY, SESSION_KEY, WEEK_KEY

# Session totals that are rolled up by week, month and year.
ROLLUP_COLUMNS = (
    "total_sets",
    "total_volume_lbs",
    "total_cardio_duration_seconds",
    "total_cardio_distance_miles",
)
# Maps each total that can overflow to its flag column.
OVERFLOW_FLAGS = {
    "total_volume_lbs": "volume_overflow",
    "total_reps": "reps_overflow",
    "total_cardio_duration_seconds": "duration_overflow",
}


def set_volume() -> Column:
    """Return weight times repetitions, or null if the product overflows 38 digits."""
    return F.try_multiply("weight_lbs", "reps")


def has_volume_overflow() -> Column:
    """Return whether a single set's volume overflows."""
    return all_not_null(["weight_lbs", "reps"]) & set_volume().isNull()


def sum_volume() -> Column:
    """Sum the volume of a group of sets."""
    return sum_or_null_on_overflow(set_volume(), has_volume_overflow())


def sum_or_null_on_overflow(values: Column, overflowed: Column) -> Column:
    """Sum the values, returning null if the sum or any input overflowed."""
    return F.when(~F.bool_or(overflowed), F.try_sum(values))


def total(
    name: str, values: Column | None = None, overflowed: Column | None = None
) -> list[Column]:
    """Return aggregate expressions for the named total and its overflow flag, if it has one.

    Sums ``values`` if given, otherwise rolls up the subtotals in the column ``name``.
    """
    values = F.col(name) if values is None else values
    if name not in OVERFLOW_FLAGS:
        return [F.sum(values).alias(name)]
    overflowed = F.col(OVERFLOW_FLAGS[name]) if overflowed is None else overflowed
    overflow_flag = sum_or_null_on_overflow(values, overflowed).isNull() & F.bool_or(
        overflowed | values.isNotNull()
    )
    return [
        sum_or_null_on_overflow(values, overflowed).alias(name),
        overflow_flag.alias(OVERFLOW_FLAGS[name]),
    ]


def drop_overflow_flags(totals: DataFrame) -> DataFrame:
    return totals.drop(*OVERFLOW_FLAGS.values())


def with_session_key(sets: DataFrame) -> DataFrame:
    """Add the key columns that join a set to the session table."""
    return sets.withColumns(
        {
            "session_start_time": F.col("start_time"),
            "session_end_time": F.col("end_time"),
        }
    )


def with_week_start(df: DataFrame, time_col: str = "start_time") -> DataFrame:
    """Add ``week_start``, which is null for rows with a null timestamp."""
    return df.withColumn("week_start", week_start(time_col))


def session_volume(sets: DataFrame) -> DataFrame:
    """Aggregate strength and cardio totals by athlete, start time, end time and title."""
    return (
        with_session_key(sets)
        .groupBy(*SESSION_KEY)
        .agg(
            F.count("*").alias("total_sets"),
            *total("total_volume_lbs", set_volume(), has_volume_overflow()),
            *total("total_reps", F.col("reps"), F.lit(False)),
            *total(
                "total_cardio_duration_seconds", F.col("duration_seconds"), F.lit(False)
            ),
            F.sum("distance_miles").alias("total_cardio_distance_miles"),
        )
    )


def merge_session_totals(partial_totals: DataFrame) -> DataFrame:
    """Merge partial aggregates into session totals."""
    return partial_totals.groupBy(*SESSION_KEY).agg(
        *rollup_aggregates(), *total("total_reps")
    )


def rollup_aggregates() -> list[Column]:
    """Return aggregate expressions for ``ROLLUP_COLUMNS`` and their overflow flags, keeping the column names."""
    return [column for name in ROLLUP_COLUMNS for column in total(name)]


def weekly_totals(sessions: DataFrame) -> DataFrame:
    """Count sessions and sum their totals by athlete and the week they start in."""
    grouped = with_week_start(sessions, "session_start_time").groupBy(*WEEK_KEY)
    return grouped.agg(F.count("*").alias("num_workouts"), *rollup_aggregates())


def personal_records(sets: DataFrame) -> DataFrame:
    """Return each athlete's heaviest set per exercise, and when it was first achieved."""
    lifts = sets.filter(F.col("weight_lbs").isNotNull()).select(
        *EXERCISE_KEY,
        F.col("weight_lbs").alias("pr_weight_lbs"),
        F.col("reps").alias("pr_reps"),
        F.col("end_time").alias("achieved_at"),
    )
    return get_best_records(lifts)


def get_best_records(candidates: DataFrame) -> DataFrame:
    """Return the heaviest, then earliest, candidate record for each athlete and exercise.

    All sets of a workout share its end time, so ties are common; the highest rep count breaks them.
    """
    order_by = [
        F.desc("pr_weight_lbs"),
        F.asc_nulls_last("achieved_at"),
        F.desc_nulls_last("pr_reps"),
    ]
    return first_per_group(candidates, EXERCISE_KEY, order_by)
