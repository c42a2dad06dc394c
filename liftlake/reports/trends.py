"""Time series reports on training activity.

Each report aggregates sets by day or week before applying window functions, so window partition
size is bounded by the date range regardless of how many sets an athlete has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from liftlake.functions.keys import all_not_null
from liftlake.functions.times import add_weeks, weeks_between
from liftlake.plans import gold
from liftlake.schemas import EXERCISE_KEY, WEEK_KEY

MIN_TREND_POINTS = 3
PROJECTION_DAYS = 28


def exercise_progress(sets: DataFrame) -> DataFrame:
    """Return each exercise's weekly working sets, volume, mean RPE, top weight and its change since last trained."""
    working_sets = sets.filter(
        all_not_null(["start_time", "exercise_title"])
        & ~F.col("set_type").eqNullSafe("warmup")
    )
    weekly_stats = (
        gold.with_week_start(working_sets)
        .groupBy(*EXERCISE_KEY, "week_start")
        .agg(
            F.count("*").alias("working_sets"),
            gold.sum_volume().alias("volume_lbs"),
            F.max("weight_lbs").alias("top_weight_lbs"),
            F.avg(F.col("rpe").cast("double")).alias("mean_rpe"),
        )
    )
    previous_top_weight = F.lag("top_weight_lbs").over(
        Window.partitionBy(*EXERCISE_KEY).orderBy("week_start")
    )
    return weekly_stats.withColumn(
        "top_weight_change", F.try_subtract("top_weight_lbs", previous_top_weight)
    )


def period_totals(sets: DataFrame) -> DataFrame:
    """Return monthly and yearly session totals per athlete, plus overall totals with a null ``athlete_id``."""
    monthly_totals = (
        _dated_sessions(sets)
        .groupBy("athlete_id", F.trunc("session_start_time", "month").alias("month"))
        .agg(F.count("*").alias("num_workouts"), *gold.rollup_aggregates())
        .withColumn("year", F.trunc("month", "year"))
    )
    grouping_sets = [
        ["month", "athlete_id"],
        ["month"],
        ["year", "athlete_id"],
        ["year"],
    ]
    return (
        monthly_totals.groupingSets(grouping_sets, "month", "year", "athlete_id")
        .agg(F.sum("num_workouts").alias("num_workouts"), *gold.rollup_aggregates())
        .select(
            F.when(F.isnull("month"), "year").otherwise("month").alias("grain"),
            F.coalesce("month", "year").alias("period_start"),
            "athlete_id",
            "num_workouts",
            *gold.ROLLUP_COLUMNS,
        )
    )


def weekly_series(sets: DataFrame) -> DataFrame:
    """Return a gap-filled weekly series per athlete, with week-over-week volume change and a four-week rolling mean."""
    week_window = Window.partitionBy("athlete_id").orderBy("week_start")
    weeks_until_next = F.coalesce(
        weeks_between("week_start", F.lead("week_start").over(week_window)), F.lit(1)
    )
    is_active = F.col("weeks_later") == 0
    series = (
        gold.weekly_totals(_dated_sessions(sets))
        .withColumn("until_next", weeks_until_next)
        .withColumn(
            "weeks_later", F.explode(F.sequence(F.lit(0), F.col("until_next") - 1))
        )
        .select(
            "athlete_id",
            add_weeks("week_start", F.col("weeks_later")).alias("week_start"),
            F.when(is_active, F.col("num_workouts")).otherwise(0).alias("num_workouts"),
            F.when(~is_active, 0)
            .when(~F.col("volume_overflow"), F.zeroifnull("total_volume_lbs"))
            .alias("volume_lbs"),
        )
    )
    return series.withColumns(
        {
            "change_lbs": F.try_subtract(
                "volume_lbs", F.lag("volume_lbs").over(week_window)
            ),
            "mean_4_weeks_lbs": F.avg(F.col("volume_lbs").cast("double")).over(
                week_window.rowsBetween(-3, 0)
            ),
        }
    )


def find_weekly_streaks(sets: DataFrame) -> DataFrame:
    """Return each athlete's streaks of consecutive weeks with a workout, and the gaps between them."""
    athlete_window = Window.partitionBy("athlete_id")
    # Gaps and islands: subtracting the row number in weeks gives every week in a streak the same key.
    streak_key = add_weeks(
        "week_start", -F.row_number().over(athlete_window.orderBy("week_start"))
    )
    streaks = (
        gold.weekly_totals(_dated_sessions(sets))
        .select(*WEEK_KEY, "num_workouts", streak_key.alias("anchor"))
        .groupBy("athlete_id", "anchor")
        .agg(
            F.min("week_start").alias("first_week"),
            F.max("week_start").alias("last_week"),
            F.count("*").cast("int").alias("weeks"),
            F.sum("num_workouts").alias("num_workouts"),
        )
        .drop("anchor")
    )
    previous_end = F.lag("last_week").over(athlete_window.orderBy("first_week"))
    return streaks.withColumns(
        {
            "idle_weeks_before": weeks_between(previous_end, "first_week") - 1,
            "is_longest": F.row_number().over(
                athlete_window.orderBy(F.desc("weeks"), "first_week")
            )
            == 1,
        }
    )


def strength_trend(sets: DataFrame) -> DataFrame:
    """Fit a least-squares line to daily top weights per athlete and exercise, and project it four weeks ahead."""
    daily_top_weights = (
        sets.filter(all_not_null(["exercise_title", "start_time", "weight_lbs"]))
        .groupBy(*EXERCISE_KEY, F.unix_date(F.to_date("start_time")).alias("day"))
        .agg(F.max(F.col("weight_lbs").cast("double")).alias("top"))
    )
    slope = F.regr_slope("top", "day")
    return (
        daily_top_weights.groupBy(*EXERCISE_KEY)
        .agg(
            F.count("*").alias("points"),
            (7 * slope).alias("lbs_per_week"),
            (
                F.avg("top") + slope * (F.max("day") + PROJECTION_DAYS - F.avg("day"))
            ).alias("projected_lbs"),
        )
        .filter(F.col("points") >= MIN_TREND_POINTS)
    )


def _dated_sessions(sets: DataFrame) -> DataFrame:
    return gold.session_volume(sets.filter(F.col("start_time").isNotNull()))
