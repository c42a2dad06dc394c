"""Helpers for loads in the raw table. A load is one athlete's export, appended as a single batch.

The data is skewed: one athlete may have a third of the rows but only about one load per week. Loads
are therefore ordered on a table with one row per load, and the result is joined back to the raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from liftlake.functions.casts import safe_timestamp
from liftlake.operators.joins import Lookup
from liftlake.operators.ranking import first_per_group
from liftlake.schemas import ATHLETE_KEY, LOAD_KEY


def latest_load_order() -> list[Column]:
    """Return the sort order that puts the latest load first, by load time and then run date."""
    return [F.desc_nulls_last("_loaded_at"), F.desc_nulls_last("dt")]


def load_order_window() -> WindowSpec:
    """Return a window over each athlete's loads, oldest first. Expects one row per load."""
    return Window.partitionBy("athlete_id").orderBy("_loaded_at", "dt")


def get_latest_loads(raw: DataFrame, group_keys: Sequence[str] = ATHLETE_KEY) -> Lookup:
    """Return the latest load per ``group_keys`` (per athlete by default)."""
    return build_load_lookup(
        first_per_group(
            raw.select(*LOAD_KEY).distinct(), group_keys, latest_load_order()
        )
    )


def number_loads(raw: DataFrame) -> Lookup:
    """Return each load with its 1-based ``load_number`` per athlete and an ``is_newest`` flag."""
    window = load_order_window()
    rank_columns = {
        "load_number": F.row_number().over(window),
        "is_newest": F.lead("_loaded_at").over(window).isNull(),
    }
    return build_load_lookup(raw.select(*LOAD_KEY).distinct().withColumns(rank_columns))


def build_load_lookup(loads: DataFrame) -> Lookup:
    """Wrap a table with one row per load in a lookup for null-safe joins to raw rows."""
    return Lookup.of(loads, LOAD_KEY, null_safe=True)


def count_by_end_time(raw: DataFrame) -> DataFrame:
    """Return the row ``count`` per load and ``end_time``. Unparseable end times become null.

    Sets in a workout share an end time, so aggregating first leaves far fewer rows to parse and join.
    """
    return (
        raw.groupBy(*LOAD_KEY, "end_time")
        .count()
        .withColumn("end_time", safe_timestamp(F.col("end_time")))
    )
