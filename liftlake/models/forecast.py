"""Forecast each athlete's lifting volume over the next four weeks.

The forecast is the athlete's level, an exponentially weighted mean of past volume, multiplied by
the actual-to-level ratio of athletes with the same number of idle weeks. The ratios are fitted on
several earlier cutoffs. They are weighted medians, which minimise the absolute error.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftlake.functions.times import time_literal
from liftlake.plans import gold
from liftlake.sources.scratch import materialize

HORIZON_WEEKS = 4
WEEKLY_DECAY = 0.8
# Training cutoffs, as week offsets from the forecast cutoff. Their horizons end before it, avoiding leakage.
TRAINING_CUTOFFS = [-4, -6, -8, -10]
# Caps applied to idle weeks, ratios and levels during training.
MAX_IDLE_WEEKS = 8
MAX_RATIO = 4.0
MAX_LEVEL = 1e8


def forecast_volume(sets: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the previous, actual and forecast four-week volume per athlete active before the cutoff."""
    features = materialize(_build_features_and_labels(sets, cutoff))
    level = F.col("level")
    ratio = F.round(
        F.greatest(F.least(F.col("actual_lbs") / level, F.lit(MAX_RATIO)), F.lit(0.0)),
        2,
    )
    median_ratios = (
        features.filter((F.col("cutoff") < 0) & (level >= 1)).groupBy("idle_weeks")
        # Weight by the square root of the level so that one shared account cannot dominate the median.
        .agg(
            F.percentile(
                ratio, 0.5, F.ceil(F.sqrt(F.least(level, F.lit(MAX_LEVEL))))
            ).alias("share")
        )
    )
    default_ratio = F.when(F.col("idle_weeks") < HORIZON_WEEKS, 1.0).otherwise(0.0)
    return (
        features.filter(F.col("cutoff") == 0)
        # Safe to broadcast: one row per idle week count, so at most MAX_IDLE_WEEKS + 1 rows.
        .join(F.broadcast(median_ratios), "idle_weeks", "left")
        .withColumn("forecast_lbs", level * F.coalesce("share", default_ratio))
        .select("athlete_id", "previous_lbs", "actual_lbs", "forecast_lbs")
    )


def forecast_error(forecasts: DataFrame) -> DataFrame:
    """Return one row with the mean absolute error of the model and of two baselines.

    The baselines predict the mean previous volume and each athlete's own previous volume.
    """
    previous = F.col("previous_lbs").cast("double")
    mean_previous = forecasts.agg(F.avg(previous)).first()[0]
    predictions = {
        "model_mae": F.col("forecast_lbs"),
        "baseline_mae": F.lit(mean_previous),
        "repeat_mae": previous,
    }
    return forecasts.agg(
        F.count("*").alias("athletes"),
        *[
            F.avg(F.abs(F.col("actual_lbs").cast("double") - pred)).alias(name)
            for name, pred in predictions.items()
        ],
    )


def _build_features_and_labels(sets: DataFrame, cutoff: datetime) -> DataFrame:
    """Compute pre-cutoff features and the post-cutoff volume label for each athlete and cutoff."""
    offset_seconds = (
        (F.col("start_time") - time_literal(cutoff))
        .cast("decimal(18,6)")
        .cast("double")
    )
    weekly_volume = (
        sets.filter(
            F.col("start_time") < time_literal(cutoff + timedelta(weeks=HORIZON_WEEKS))
        )
        .groupBy(
            "athlete_id",
            F.floor(offset_seconds / timedelta(weeks=1).total_seconds()).alias("week"),
        )
        .agg(
            *gold.total(
                "total_volume_lbs", gold.set_volume(), gold.has_volume_overflow()
            )
        )
        .withColumn("cutoff", F.explode(F.lit([0, *TRAINING_CUTOFFS])))
    )
    volume = F.col("total_volume_lbs")
    week_offset = F.col("week") - F.col("cutoff")
    age = F.when(week_offset < 0, -week_offset - 1)

    def sum_volume_between(first_week: int, last_week: int) -> Column:
        in_range = week_offset.between(first_week, last_week)
        return gold.sum_or_null_on_overflow(
            F.zeroifnull(F.when(in_range, volume)), in_range & F.col("volume_overflow")
        )

    # Sort first to make the floating-point sum deterministic. The list is bounded by the number of calendar weeks.
    terms = F.sort_array(
        F.collect_list(volume.cast("double") * F.pow(F.lit(WEEKLY_DECAY), age))
    )
    weighted_sum = F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)
    total_weight = (1 - F.pow(F.lit(WEEKLY_DECAY), F.max(age) + 1)) / (1 - WEEKLY_DECAY)
    return (
        weekly_volume.groupBy("athlete_id", "cutoff")
        .agg(
            F.count(age).alias("weeks_trained"),
            F.least(F.min(age), F.lit(MAX_IDLE_WEEKS)).alias("idle_weeks"),
            F.greatest(HORIZON_WEEKS * weighted_sum / total_weight, F.lit(0.0)).alias(
                "level"
            ),
            sum_volume_between(-HORIZON_WEEKS, -1).alias("previous_lbs"),
            sum_volume_between(0, HORIZON_WEEKS - 1).alias("actual_lbs"),
        )
        .filter(F.col("weeks_trained") > 0)
    )
