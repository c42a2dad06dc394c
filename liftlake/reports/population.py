"""Metrics across all athletes, using sketches to handle skew: one week or exercise may hold a third of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftlake.functions.keys import all_not_null
from liftlake.functions.sketches import distinct_sketch
from liftlake.functions.times import add_weeks
from liftlake.plans import gold

QUANTILES = {"p50_lbs": 0.5, "p90_lbs": 0.9, "p99_lbs": 0.99}
# The maximum relative rank error is 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def active_athletes(sets: DataFrame) -> DataFrame:
    """Estimate the number of active athletes per week and per trailing four-week window."""
    weekly_sketches = (
        gold.with_week_start(sets.filter(F.col("start_time").isNotNull()))
        .groupBy("week_start")
        .agg(F.count("*").alias("sets"), distinct_sketch("athlete_id").alias("sketch"))
    )
    # Explode each sketch across its own week and the next three to build the trailing windows.
    is_same_week = F.col("weeks_later") == 0
    return (
        weekly_sketches.withColumn("weeks_later", F.explode(F.lit([0, 1, 2, 3])))
        .groupBy(add_weeks("week_start", F.col("weeks_later")).alias("week_start"))
        .agg(
            F.max(F.when(is_same_week, F.col("sets"))).alias("total_sets"),
            F.max(F.when(is_same_week, F.hll_sketch_estimate("sketch"))).alias(
                "athletes"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("athletes_4_weeks"),
        )
        .filter(F.col("total_sets").isNotNull())
    )


def weight_percentiles(sets: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of weight lifted per exercise."""
    quantiles = F.percentile_approx(
        "weight_lbs", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        sets.filter(all_not_null(["exercise_title", "weight_lbs"]))
        .groupBy("exercise_title")
        .agg(
            F.count("*").alias("set_count"),
            *[quantiles[index].alias(name) for index, name in enumerate(QUANTILES)],
        )
    )
