"""Merge overlapping time intervals without pairwise comparison."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def merge_overlaps(
    intervals: DataFrame,
    group_cols: Sequence[str],
    start: str,
    end: str,
    sum_cols: Sequence[str],
) -> DataFrame:
    """Merge each chain of overlapping intervals into one row with its bounds and the sums of ``sum_cols``.

    Every interval must end after it starts; adjacent intervals do not overlap. Intervals are first
    merged by start date, so that the window over a key's full history processes only each day's
    disjoint intervals, however many input rows the key has.
    """
    daily = _merge_intervals(
        intervals.withColumn("_day", F.to_date(start)),
        [*group_cols, "_day"],
        start,
        end,
        sum_cols,
    )
    return _merge_intervals(daily, group_cols, start, end, sum_cols)


def _merge_intervals(
    intervals: DataFrame,
    group_cols: Sequence[str],
    start: str,
    end: str,
    sum_cols: Sequence[str],
) -> DataFrame:
    window = Window.partitionBy(*group_cols).orderBy(start)
    max_previous_end = F.max(end).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "_opens", F.when(F.col(start) < max_previous_end, 0).otherwise(1)
        )
        .withColumn("_chain", F.sum("_opens").over(window))
        .groupBy(*group_cols, "_chain")
        .agg(
            F.min(start).alias(start),
            F.max(end).alias(end),
            *[F.sum(name).alias(name) for name in sum_cols],
        )
        .drop("_chain")
    )
