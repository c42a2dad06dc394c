"""Queries for personal records, training trends and population benchmarks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from liftlake.plans.gold import personal_records
from liftlake.queries.snapshot import Snapshot
from liftlake.reports import matching, population, records, trends


def new_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the personal records set by rows after the watermark."""
    snapshot = Snapshot(spark, data_dir)
    return records.find_new_records(
        snapshot.read("raw_sets"), snapshot.read("stored_sets"), snapshot.marks()
    )


def exercise_leaderboard(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Return the top athletes per exercise, ranked by personal record."""
    return records.build_leaderboard(_read_sets(spark, data_dir), places)


def record_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every personal record an athlete set, with its improvement and when it was superseded."""
    return records.progression(_read_sets(spark, data_dir))


def records_by_reps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sets on the Pareto frontier of weight and repetitions."""
    return records.by_reps(_read_sets(spark, data_dir))


def estimated_max_lifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each athlete's one-rep max, so that 5 x 200 can rank above 1 x 210."""
    return records.estimate_one_rep_max(_read_sets(spark, data_dir))


def records_across_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return personal records with spelling variants of an exercise merged into the most frequent title."""
    sets = _read_sets(spark, data_dir)
    return records.merge_title_variants(
        personal_records(sets), matching.suggest_titles(sets)
    )


def cardio_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distance, duration and speed records per athlete and cardio exercise."""
    return records.get_cardio_records(_read_sets(spark, data_dir))


def exercise_weekly_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly working sets, volume, top weight and effort per athlete and exercise."""
    return trends.exercise_progress(_read_sets(spark, data_dir))


def period_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly and yearly totals, per athlete and across all athletes."""
    return trends.period_totals(_read_sets(spark, data_dir))


def weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled weekly series per athlete, with week-over-week change and a four-week moving average."""
    return trends.weekly_series(_read_sets(spark, data_dir))


def training_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each athlete's streaks of consecutive weeks with a workout."""
    return trends.find_weekly_streaks(_read_sets(spark, data_dir))


def strength_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trend in each athlete's top weight per exercise, projected four weeks ahead."""
    return trends.strength_trend(_read_sets(spark, data_dir))


def approx_active_athletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of active athletes per week and per trailing four-week window."""
    return population.active_athletes(_read_sets(spark, data_dir))


def approx_weight_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of weight per exercise across all athletes."""
    return population.weight_percentiles(_read_sets(spark, data_dir))


def _read_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    return Snapshot(spark, data_dir).read("stored_sets")
