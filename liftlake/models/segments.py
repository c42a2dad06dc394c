"""Training styles: athletes clustered by their mix of weighted, cardio and high-repetition sets."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftlake.sources.scratch import materialize

SHARE_COLUMNS = ["weighted_share", "cardio_share", "high_rep_share"]
HIGH_REP_THRESHOLD = 10
# The search ends when no centre moves further than this, or after so many steps.
TOLERANCE, MAX_STEPS = 0.005, 30

Centroid = tuple[float, ...]


def segment_athletes(sets: DataFrame, segments: int = 4) -> DataFrame:
    """Each athlete's three shares and the ``segment`` whose k-means centre is nearest to them.

    The start is chosen from the values alone and the means are summed as decimals, so neither the
    partitioning nor the size of the cluster changes a segment.
    """
    conditions = [
        F.col("weight_lbs").isNotNull(),
        F.col("distance_miles").isNotNull() | F.col("duration_seconds").isNotNull(),
        F.col("reps") >= HIGH_REP_THRESHOLD,
    ]
    athletes = materialize(
        sets.groupBy("athlete_id").agg(
            *[
                (F.count_if(meets) / F.count("*")).alias(name)
                for name, meets in zip(SHARE_COLUMNS, conditions)
            ]
        )
    )
    centres = _init_centroids(athletes, segments)
    for _ in range(MAX_STEPS):
        before = centres
        centres = _compute_centroids(athletes, _nearest_centroid(centres)) or centres
        if (
            len(before) == len(centres)
            and max(map(math.dist, before, centres)) <= TOLERANCE
        ):
            break
    return athletes.withColumn("segment", _nearest_centroid(sorted(centres)))


def _init_centroids(athletes: DataFrame, count: int) -> list[Centroid]:
    """The overall mean, then again and again the mix farthest from all centres so far; of several, the least."""
    centres = _compute_centroids(athletes, F.lit("all")) or [
        (0.0,) * len(SHARE_COLUMNS)
    ]
    for _ in range(count - 1):
        farthest = athletes.select(*SHARE_COLUMNS).orderBy(
            F.array_min(_squared_distances(centres)).desc(), *SHARE_COLUMNS
        )
        centres += map(tuple, farthest.take(1))
    return centres


def _compute_centroids(athletes: DataFrame, group: Column) -> list[Centroid]:
    means = [
        F.avg(F.col(name).cast("decimal(18,15)")).cast("double")
        for name in SHARE_COLUMNS
    ]
    return [row[1:] for row in sorted(athletes.groupBy(group).agg(*means).collect())]


def _squared_distances(centres: Sequence[Centroid]) -> Column:
    return F.array(
        *[
            sum((F.col(name) - at) ** 2 for name, at in zip(SHARE_COLUMNS, centre))
            for centre in centres
        ]
    )


def _nearest_centroid(centres: Sequence[Centroid]) -> Column:
    distances = _squared_distances(centres)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
