"""Process full histories with a single, well-compressed shuffle by partitioning on workout.

A workout's sets are adjacent and share most of their text. Partitioning by set key scatters them, so
they compress poorly and each later aggregation shuffles them again. Partitioning by workout keeps them
co-located, with all duplicates and versions of a set in the same partition.
"""

from __future__ import annotations

from collections.abc import Callable
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftlake.operators.joins import Lookup

WORKOUT_COLUMN = "_workout"
# About 150 MB uncompressed. Tasks are sized by row count because compressed size is a poor predictor of this.
ROWS_PER_TASK = 400_000
# Skew threshold: a workout with more rows than this across all loads would cause a straggler task.
CROWDED_ROWS = 10_000


def transform_by_workout(
    raw: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Partition raw rows by workout and apply ``transform``, which must process each athlete's keys independently.

    No further shuffle is needed if its grouping and window keys include ``workout_partition_columns``. Rows
    are counted first to choose the number of partitions. Skewed workouts are not repartitioned: the
    transform's own shuffles distribute their keys and combine their duplicates map-side.
    """
    # The text before the first pipe is the same for all rows with a given key, regardless of field boundaries.
    df = raw.withColumn(
        WORKOUT_COLUMN,
        F.xxhash64("athlete_id", F.substring_index("start_time", "|", 1)),
    )
    row_counts = df.groupBy(WORKOUT_COLUMN).count()
    total_rows, max_workout_rows = (
        value or 0 for value in row_counts.agg(F.sum("count"), F.max("count")).first()
    )
    num_partitions = max(
        raw.sparkSession.sparkContext.defaultParallelism,
        ceil(total_rows / ROWS_PER_TASK),
    )
    if max_workout_rows <= CROWDED_ROWS:
        return transform(df.repartition(num_partitions, WORKOUT_COLUMN)).drop(
            WORKOUT_COLUMN
        )
    skewed_workouts = Lookup.of(
        row_counts.filter(F.col("count") > CROWDED_ROWS).select(WORKOUT_COLUMN),
        [WORKOUT_COLUMN],
    )
    repartitioned = skewed_workouts.exclude(df).repartition(
        num_partitions, WORKOUT_COLUMN
    )
    return (
        transform(repartitioned)
        .unionByName(transform(skewed_workouts.keep(df)))
        .drop(WORKOUT_COLUMN)
    )


def workout_partition_columns(df: DataFrame) -> list[str]:
    """Return the partition column added by ``transform_by_workout``, if present. Its value is constant per key."""
    return [name for name in df.columns if name == WORKOUT_COLUMN]
