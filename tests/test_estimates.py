"""Test sketches against exact counts, and evaluate models against baselines on held-out data."""

import math
from collections import defaultdict
from datetime import date, datetime, time, timedelta
from decimal import Decimal

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from liftlake.cli import main
from liftlake.functions.times import time_literal
from liftlake.models import effort, forecast, segments
from liftlake.queries import models, raw, training
from liftlake.queries.models import HOLDOUT_START
from liftlake.queries.snapshot import Snapshot
from liftlake.reports import population
from liftlake.schemas import FIELDS, TYPED_SETS
from tests.samples import create_df, collect_sorted, typed_set, write_snapshot


@pytest.fixture(params=["sample", "messy"])
def data_dir(request, data_root, messy_dir) -> str:
    return str(data_root / "sf0.01") if request.param == "sample" else messy_dir


@pytest.fixture
def messy_sets(spark, messy_dir):
    return Snapshot(spark, messy_dir).read("stored_sets")


def stored(data_dir, table: str = "stored_sets") -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def approx_estimate(exact: int):
    return pytest.approx(exact, rel=0.05, abs=2 if exact else 0)


def test_active_athlete_estimates_are_close_to_exact_counts(spark, data_dir):
    athletes_by_week = defaultdict(list)
    for row in stored(data_dir):
        if start := row["start_time"]:
            athletes_by_week[
                datetime.combine(start - timedelta(start.weekday()), time())
            ].append(row["athlete_id"])
    expected = []
    for week, athletes in sorted(athletes_by_week.items()):
        recent_athletes = {
            athlete
            for lag in range(4)
            for athlete in athletes_by_week.get(week - timedelta(weeks=lag), [])
        }
        expected.append(
            (
                week,
                len(athletes),
                approx_estimate(len(set(athletes))),
                approx_estimate(len(recent_athletes)),
            )
        )
    assert collect_sorted(training.approx_active_athletes(spark, data_dir)) == expected


def test_active_athlete_estimates_stay_accurate_at_high_cardinality(spark):
    sets_df = spark.range(500_000).select(
        F.col("id").alias("athlete_id"), time_literal(HOLDOUT_START).alias("start_time")
    )
    assert collect_sorted(
        population.active_athletes(sets_df), "athletes", "athletes_4_weeks"
    ) == [(approx_estimate(500_000),) * 2]


def test_weight_percentiles_are_within_rank_error(spark, data_dir):
    weights_by_exercise = defaultdict(list)
    for row in stored(data_dir):
        if row["exercise_title"] is not None and row["weight_lbs"] is not None:
            weights_by_exercise[row["exercise_title"]].append(row["weight_lbs"])
    result = training.approx_weight_percentiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in result) == sorted(
        (title, len(weights)) for title, weights in weights_by_exercise.items()
    )
    for row in result:
        weights = weights_by_exercise[row.exercise_title]
        for name, quantile in population.QUANTILES.items():
            assert row[name] in weights
            assert (
                sum(weight < row[name] for weight in weights) / len(weights)
                <= quantile + 0.005
            )
            assert (
                sum(weight <= row[name] for weight in weights) / len(weights)
                >= quantile - 0.005
            )


def test_raw_profile_is_exact_except_for_distinct_counts(spark, data_dir):
    rows = stored(data_dir, "raw_sets")
    expected = []
    for run_date in sorted({row["dt"] for row in rows}):
        for name in sorted(FIELDS):
            values = [
                row[name]
                for row in rows
                if row["dt"] == run_date and row[name] is not None
            ]
            expected.append(
                (
                    run_date,
                    name,
                    len(values),
                    max(map(len, values), default=None),
                    approx_estimate(len(set(values))),
                )
            )
    assert collect_sorted(raw.approx_raw_profile(spark, data_dir)) == expected


def test_effort_model_beats_mean_baseline_on_held_out_workouts(spark, data_root):
    estimates_df = models.rpe_estimate(spark, str(data_root / "sf0.1"))
    rated_rows = estimates_df.filter("split != 'unrated'").collect()
    train_mean = np.mean([float(row.rpe) for row in rated_rows if row.split == "train"])
    actual, predicted = np.array(
        [
            (float(row.rpe), row.estimated_rpe)
            for row in rated_rows
            if row.split == "test"
        ]
    ).T
    model_rmse = np.sqrt(np.mean((actual - predicted) ** 2))
    baseline_rmse = np.sqrt(np.mean((actual - train_mean) ** 2))
    assert len(actual) >= 500 and model_rmse <= 0.8 * baseline_rmse
    assert effort.compute_held_out_error(estimates_df).first()[2:] == pytest.approx(
        (model_rmse, baseline_rmse)
    )


def test_every_set_with_reps_has_effort_estimate_in_range(spark, data_dir):
    def get_expected_split(row: dict) -> str:
        if row["rpe"] is None or not 1 <= row["rpe"] <= 10:
            return "unrated"
        return (
            "test"
            if row["start_time"] and row["start_time"] >= HOLDOUT_START
            else "train"
        )

    estimates = models.rpe_estimate(spark, data_dir).collect()
    expected = [
        (r["athlete_id"], r["set_pk"], r["rpe"], get_expected_split(r))
        for r in stored(data_dir)
        if r["reps"] is not None
    ]
    assert sorted((row[:4] for row in estimates), key=repr) == sorted(
        expected, key=repr
    )
    assert all(1 <= row.estimated_rpe <= 10 for row in estimates)


def test_effort_is_independent_of_held_out_ratings_and_partitioning(messy_sets):
    def collect_estimates(sets_df) -> list[tuple]:
        return collect_sorted(
            effort.estimate_effort(sets_df, HOLDOUT_START),
            "athlete_id",
            "set_pk",
            "estimated_rpe",
        )

    masked_rpe = F.when(
        F.col("start_time") >= time_literal(HOLDOUT_START), 1
    ).otherwise(F.col("rpe"))
    assert collect_estimates(
        messy_sets.withColumn("rpe", masked_rpe).repartition(5)
    ) == collect_estimates(messy_sets)


def test_forecast_beats_mean_baseline(spark, data_root):
    forecasts_df = models.volume_forecast(spark, str(data_root / "sf0.1"))
    _, previous, actual, predicted = np.array(forecasts_df.collect(), dtype=float).T
    errors = [
        np.mean(np.abs(actual - estimate))
        for estimate in (predicted, previous.mean(), previous)
    ]
    assert len(actual) >= 500 and errors[0] <= 0.85 * errors[1]
    assert forecast.forecast_error(forecasts_df).first()[1:] == pytest.approx(errors)


def test_forecast_reports_exact_volumes_around_cutoff(spark, data_dir):
    rows = [row for row in stored(data_dir) if row["start_time"]]
    volumes = defaultdict(int)
    for row in rows:
        period = (row["start_time"] - HOLDOUT_START) // timedelta(days=28)
        volumes[row["athlete_id"], period] += (row["weight_lbs"] or 0) * (
            row["reps"] or 0
        )
    athletes = sorted(
        {row["athlete_id"] for row in rows if row["start_time"] < HOLDOUT_START}
    )
    result = collect_sorted(models.volume_forecast(spark, data_dir))
    assert [row[:3] for row in result] == [
        (a, volumes[a, -1], volumes[a, 0]) for a in athletes
    ]
    assert all(0 <= row[3] < math.inf for row in result)


def test_forecast_is_independent_of_post_cutoff_rows_and_partitioning(messy_sets):
    def collect_forecasts(sets_df) -> list[tuple]:
        return collect_sorted(
            forecast.forecast_volume(sets_df, HOLDOUT_START),
            "athlete_id",
            "forecast_lbs",
        )

    pre_cutoff_df = messy_sets.filter(F.col("start_time") < time_literal(HOLDOUT_START))
    assert collect_forecasts(pre_cutoff_df.repartition(5)) == collect_forecasts(
        messy_sets
    )


def test_segments_explain_most_variance_and_are_deterministic(spark, data_root):
    sets_df = Snapshot(spark, str(data_root / "sf0.01")).read("stored_sets")
    athletes = collect_sorted(segments.segment_athletes(sets_df))
    shares = np.array(athletes)[:, 1:4]
    labels = np.array(athletes)[:, 4]
    within_cluster_variance = sum(
        shares[labels == label].var(axis=0).sum() * np.mean(labels == label)
        for label in set(labels)
    )
    assert len(athletes) >= 50 and set(labels) <= {0, 1, 2, 3}
    assert within_cluster_variance <= 0.35 * shares.var(axis=0).sum()
    assert collect_sorted(segments.segment_athletes(sets_df.repartition(5))) == athletes


def test_segments_are_independent_of_shuffle_partition_count(spark, data_root):
    def collect_segments(num_partitions: int) -> list[tuple]:
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", num_partitions)
        session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
        return collect_sorted(
            models.athlete_segments(session, str(data_root / "sf0.1"))
        )

    assert collect_segments(4) == collect_segments(16) == collect_segments(50)


def test_forecast_handles_extreme_weights_without_dropping_them(spark):
    days = [HOLDOUT_START.date() - timedelta(weeks=weeks) for weeks in (1, 6)]
    rows = [
        typed_set(exponent, day, weight_lbs=Decimal(10**exponent), reps=30)
        for exponent in (2, 18, 30, 37)
        for day in days
    ]
    result = collect_sorted(
        forecast.forecast_volume(create_df(spark, TYPED_SETS, rows), HOLDOUT_START)
    )
    assert [row[1] for row in result] == [3000, 30 * 10**18, 30 * 10**30, None]
    assert result[2][3] == pytest.approx(result[0][3] * 1e28) and all(
        0 <= row[3] < math.inf for row in result
    )


def test_error_metrics_for_both_models_are_written_to_gold_table(spark, data_root):
    warehouse = Snapshot(spark, str(data_root / "sf0.01")).warehouse("stored_sets")
    assert main(["judge-models", str(warehouse.root), HOLDOUT_START.isoformat()]) == 0
    errors = {
        row[:2]: row[2]
        for row in collect_sorted(
            warehouse.find("gold", "model_errors"), "model", "measure", "value"
        )
    }
    assert 0 < errors["effort", "model_rmse"] < errors["effort", "baseline_rmse"]
    assert (
        min(
            errors["volume", metric]
            for metric in ("model_mae", "baseline_mae", "repeat_mae")
        )
        > 0
    )


def test_athletes_with_same_training_mix_share_a_segment(spark):
    day = date(2026, 7, 1)
    cardio_fields = {"weight_lbs": None, "reps": None, "duration_seconds": 600}
    rows = [
        typed_set(1, day),
        *[typed_set(2, day)] * 2,
        typed_set(3, day, reps=10),
        typed_set(3, day, **cardio_fields),
    ]
    first, second, third = collect_sorted(
        segments.segment_athletes(create_df(spark, TYPED_SETS, rows))
    )
    assert (first[1:4], third[1:4]) == ((1, 0, 0), (0.5, 0.5, 0.5))
    assert first[4] == second[4] != third[4]


@pytest.mark.parametrize(
    "query",
    [
        training.approx_active_athletes,
        training.approx_weight_percentiles,
        raw.approx_raw_profile,
        models.rpe_estimate,
        models.volume_forecast,
        models.athlete_segments,
    ],
)
def test_empty_tables_produce_empty_results(spark, tmp_path, query):
    assert query(spark, write_snapshot(tmp_path)).isEmpty()
