"""Table partitioning expressions, so that a change reads and rewrites only the affected partitions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftlake.functions.casts import safe_timestamp
from liftlake.functions.keys import surrogate_key

# Holds rows whose partition cannot be reliably determined. It is never pruned.
DEFAULT_PARTITION = 0
# Part of the storage layout: changing it requires rebuilding the tables.
NUM_ATHLETE_PARTITIONS = 16


def by_athlete() -> Column:
    return F.pmod(F.xxhash64("athlete_id"), F.lit(NUM_ATHLETE_PARTITIONS)) + 1


def month_partition(timestamp: str | Column = "start_time") -> Column:
    """Return the timestamp's month partition as a ``yyyyMM`` integer, such as 202607."""
    return F.coalesce(
        F.year(timestamp) * 100 + F.month(timestamp), F.lit(DEFAULT_PARTITION)
    )


def by_start_text() -> Column:
    return month_partition(safe_timestamp(F.col("start_time")))


def by_key_month() -> Column:
    """Return a typed set's month partition if its key determines the month, else the default partition.

    All raw rows with the same key start in the same month if the key was built from a valid start time
    and no extra pipe makes the hash input ambiguous. Rows adopted from a snapshot are verified by
    recomputing their key.
    """
    is_unambiguous = (
        ~F.col("exercise_title").contains("|") & F.col("set_index").isNotNull()
    )
    start_text = F.date_format("start_time", "MMM d, y, h:mm a")
    key_matches = F.col("set_pk") == surrogate_key(
        start_text, "exercise_title", F.col("set_index").cast("string")
    )
    return F.when(
        is_unambiguous & (F.col("_loaded_at").isNotNull() | key_matches),
        month_partition(),
    ).otherwise(DEFAULT_PARTITION)


def collect_partitions(df: DataFrame, *partition_exprs: Column) -> set[int]:
    """Collect the distinct values of all partition expressions. The result size is bounded by the date range."""
    return {
        row[0]
        for row in df.select(F.explode(F.array(*partition_exprs))).distinct().collect()
    }
