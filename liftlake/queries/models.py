"""ML model queries. Each model's holdout error is written to a table alongside its baseline's."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from liftlake.jobs import models
from liftlake.models import segments
from liftlake.queries.snapshot import Snapshot

HOLDOUT_START = datetime(2026, 6, 1)


def rpe_estimate(
    spark: SparkSession, data_dir: str, test_from: datetime = HOLDOUT_START
) -> DataFrame:
    """Predict perceived exertion (RPE) for every set with repetitions, using a model trained on the rated sets."""
    with Snapshot(spark, data_dir).warehouse("stored_sets").transaction() as tx:
        return models.estimate_effort(tx, test_from)


def volume_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime = HOLDOUT_START
) -> DataFrame:
    """Return each athlete's forecast and actual volume for the four weeks from ``cutoff``."""
    with Snapshot(spark, data_dir).warehouse("stored_sets").transaction() as tx:
        return models.forecast_volume(tx, cutoff)


def athlete_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster athletes into four training styles by their mix of weighted, cardio and high-repetition sets."""
    return segments.segment_athletes(Snapshot(spark, data_dir).read("stored_sets"))
