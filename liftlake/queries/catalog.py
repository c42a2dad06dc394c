"""Registry of queries by name, used by the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from liftlake.queries import (
    bronze,
    gold,
    landing,
    models,
    quality,
    raw,
    runs,
    streams,
    training,
)

QUERY_MODULES = (runs, landing, raw, bronze, quality, gold, training, streams, models)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
