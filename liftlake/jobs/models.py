"""Apply the ML models to bronze and record their error metrics in ``gold.model_errors``."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftlake.functions.times import time_literal
from liftlake.models import effort, forecast
from liftlake.sources.warehouse import Transaction
from liftlake.tables import BRONZE_SETS, MODEL_ERRORS


def estimate_effort(tx: Transaction, held_out_from: datetime) -> DataFrame:
    """Estimate perceived effort for every set with repetitions, training on sets before ``held_out_from``."""
    estimates = effort.estimate_effort(tx.read(BRONZE_SETS), held_out_from)
    _record_model_errors(
        tx, "effort", held_out_from, effort.compute_held_out_error(estimates)
    )
    return estimates


def forecast_volume(tx: Transaction, held_out_from: datetime) -> DataFrame:
    """Forecast each athlete's volume for the four weeks from ``held_out_from``, training on earlier sets."""
    forecasts = forecast.forecast_volume(tx.read(BRONZE_SETS), held_out_from)
    _record_model_errors(
        tx, "volume", held_out_from, forecast.forecast_error(forecasts)
    )
    return forecasts


def _record_model_errors(
    tx: Transaction, model: str, held_out_from: datetime, errors: DataFrame
) -> None:
    wide_metrics = errors.select(
        [F.col(name).cast("double") for name in errors.columns]
    )
    metrics = wide_metrics.unpivot([], None, "measure", "value")
    tx.upsert(
        MODEL_ERRORS,
        metrics.withColumns(
            {"model": F.lit(model), "held_out_from": time_literal(held_out_from)}
        ),
    )
