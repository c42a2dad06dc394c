"""Impute perceived effort (RPE) for the many sets that were logged without it.

Effort depends mostly on set type, position within the exercise and rep count, and each athlete
has their own rating bias. The model is a mean for each (type, position, rep band) cell plus a
per-athlete offset, each shrunk towards its parent level when data is sparse. It is fitted from
exact sums, so results are deterministic regardless of partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from liftlake.functions.times import time_literal
from liftlake.operators.joins import Lookup
from liftlake.schemas import ATHLETE_KEY

LOWEST, HIGHEST = 1, 10
SET_TYPES = ["warmup", "normal", "dropset", "failure"]
MAX_SET_POSITION = 5
REPS_PER_BAND, LAST_BAND = 3, 5
# The grid axes are set type, set position and rep band; the first two include an "other" bucket.
GRID_SHAPE = (len(SET_TYPES) + 1, MAX_SET_POSITION + 2, LAST_BAND + 1)
# Shrinkage pseudo-count: with this many ratings, the observed mean and its prior are weighted equally.
PRIOR_RATINGS = 3


def estimate_effort(sets: DataFrame, test_start: datetime) -> DataFrame:
    """Return the sets with non-null reps, each with its ``split`` and ``estimated_rpe``.

    Ratings from workouts starting on or after ``test_start`` are held out from training.
    """
    is_rated = F.col("rpe").between(LOWEST, HIGHEST)
    is_held_out = F.col("start_time") >= time_literal(test_start)
    split = (
        F.when(is_rated & is_held_out, "test")
        .when(is_rated, "train")
        .otherwise("unrated")
    )
    features = sets.filter(F.col("reps").isNotNull()).select(
        "athlete_id", "set_pk", "rpe", split.alias("split"), _cell_index().alias("cell")
    )
    train = features.filter(F.col("split") == "train")

    cell_stats = (
        train.groupBy("cell")
        .agg(F.sum("rpe").alias("total"), F.count("*").alias("ratings"))
        .collect()
    )
    cell_mean = F.lit(_compute_shrunken_means(cell_stats))[F.col("cell")]
    residual = (F.col("rpe") - cell_mean).cast("decimal(8,6)")
    athlete_offsets = train.groupBy("athlete_id").agg(
        (F.sum(residual).cast("double") / (F.count("*") + PRIOR_RATINGS)).alias(
            "offset"
        )
    )
    estimate = cell_mean + F.coalesce("offset", F.lit(0.0))
    return (
        Lookup.of(athlete_offsets, ATHLETE_KEY)
        .join(features, "left")
        .select(
            "athlete_id",
            "set_pk",
            "rpe",
            "split",
            _clamp(estimate, LOWEST, HIGHEST).alias("estimated_rpe"),
        )
    )


def compute_held_out_error(estimates: DataFrame) -> DataFrame:
    """Return one row with the test RMSE of the model and of a baseline that always predicts the training mean."""
    train_rpe, test_rpe = (
        F.when(F.col("split") == name, F.col("rpe").cast("double"))
        for name in ("train", "test")
    )
    return estimates.agg(
        F.count(train_rpe).alias("train_rows"),
        F.count(test_rpe).alias("test_rows"),
        F.sqrt(F.avg((test_rpe - F.col("estimated_rpe")) ** 2)).alias("model_rmse"),
        F.sqrt(F.var_pop(test_rpe) + (F.avg(test_rpe) - F.avg(train_rpe)) ** 2).alias(
            "baseline_rmse"
        ),
    )


def _clamp(value: Column, low: int, high: int) -> Column:
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def _cell_index() -> Column:
    """Return a set's index in the flattened ``GRID_SHAPE`` grid."""
    type_index = F.coalesce(
        F.array_position(F.lit(SET_TYPES), F.col("set_type")), F.lit(0)
    )
    position_index = F.coalesce(
        _clamp(F.col("set_index"), 0, MAX_SET_POSITION).cast("int") + 1, F.lit(0)
    )
    rep_band = F.floor(
        _clamp(F.col("reps"), 0, LAST_BAND * REPS_PER_BAND).cast("int") / REPS_PER_BAND
    )
    return (
        (type_index * GRID_SHAPE[1] + position_index) * GRID_SHAPE[2] + rep_band
    ).cast("int")


def _compute_shrunken_means(cell_stats: Sequence[Row]) -> np.ndarray:
    """Compute each cell's mean with hierarchical shrinkage: global mean, then set type, position and rep band."""
    totals = np.zeros(GRID_SHAPE)
    counts = np.zeros(GRID_SHAPE)
    for row in cell_stats:
        totals.flat[row["cell"]], counts.flat[row["cell"]] = (
            row["total"],
            row["ratings"],
        )
    means = np.array((LOWEST + HIGHEST) / 2)
    for pooled_axes in ((0, 1, 2), (1, 2), (2,), ()):
        smoothed_totals = totals.sum(pooled_axes, keepdims=True) + PRIOR_RATINGS * means
        means = smoothed_totals / (
            counts.sum(pooled_axes, keepdims=True) + PRIOR_RATINGS
        )
    return means.ravel()
