"""Change history for each set, derived from successive full exports.

A single aggregation deduplicates a row's weekly copies and records which load numbers contain it.
The cost of all later steps, including type casting, is independent of how many weeks of raw data
are retained. Loads are never joined to each other: a gap in the load numbers means a set was absent.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from liftlake.functions.times import time_literal
from liftlake.operators.bitmaps import (
    page_index,
    find_consecutive_ranges,
    bitmap_word_agg,
)
from liftlake.operators.joins import Lookup
from liftlake.operators.ranking import first_per_group
from liftlake.plans.bronze import (
    current_sets,
    has_key,
    set_key,
    tie_break_order,
    cast_sets,
)
from liftlake.plans.loads import get_latest_loads, number_loads
from liftlake.plans.workouts import transform_by_workout, workout_partition_columns
from liftlake.schemas import FIELDS, LOAD_KEY, SET_KEY

METRIC_COLUMNS = ["weight_lbs", "reps", "distance_miles", "duration_seconds", "rpe"]


def compact_raw_rows(raw: DataFrame) -> DataFrame:
    """Deduplicate each athlete's raw rows, recording how often and when each was loaded."""
    return transform_by_workout(number_loads(raw).join(raw), _summarise_occurrences)


def _summarise_occurrences(numbered: DataFrame) -> DataFrame:
    bitmap_pages = _build_load_bitmaps(
        numbered,
        F.count("*").alias("copies"),
        F.min("dt").alias("first_dt"),
        F.max("dt").alias("last_dt"),
        F.max("_loaded_at").alias("last_loaded_at"),
    )
    return bitmap_pages.groupBy(
        *workout_partition_columns(bitmap_pages), "athlete_id", *FIELDS
    ).agg(
        F.sum("copies").alias("copies"),
        F.sum(F.bit_count("word")).alias("loads"),
        F.min("first_dt").alias("first_dt"),
        F.max("last_dt").alias("last_dt"),
        F.max("last_loaded_at").alias("last_loaded_at"),
    )


def change_feed(raw: DataFrame) -> DataFrame:
    """Return the sets added, removed or edited in each load relative to the athlete's previous load."""
    loads = number_loads(raw)
    changes = transform_by_workout(
        _with_load_number(raw.filter(has_key()), loads), _detect_changes
    )
    # The join drops removals generated after an athlete's latest load, since that load number does not exist.
    dated_changes = loads.by(["athlete_id", "load_number"], "dt", "_loaded_at").join(
        changes
    )
    return dated_changes.select(*LOAD_KEY, "set_pk", "change", "changed_fields")


def _detect_changes(numbered: DataFrame) -> DataFrame:
    """Return each set's change events with the ``load_number`` in which they appear."""
    first_load = F.col("first")
    changed_fields = [
        F.when(~F.col(name).eqNullSafe(F.col(f"earlier.{name}")), name)
        for name in FIELDS
    ]
    validity_ranges = (
        _build_validity_ranges(numbered)
        .withColumn(
            "earlier", F.lag(F.struct(*FIELDS)).over(_set_history_window(numbered))
        )
        .withColumn(
            "edits", F.when(F.col("held_before"), F.concat_ws(",", *changed_fields))
        )
    )
    start_event = F.struct(
        first_load.alias("load_number"),
        F.when(~F.col("held_before") & (first_load > 1), "added")
        .when(F.col("edits") != "", "edited")
        .alias("change"),
        F.col("edits").alias("changed_fields"),
    )
    end_event = F.struct(
        (F.col("last") + 1).alias("load_number"),
        F.when(~F.col("held_after"), "removed").alias("change"),
        F.lit(None).cast("string").alias("changed_fields"),
    )
    return validity_ranges.select(
        *SET_KEY, F.inline(F.array(start_event, end_event))
    ).filter(F.col("change").isNotNull())


def set_versions(raw: DataFrame) -> DataFrame:
    """Build SCD Type 2 history: one row per range of consecutive loads containing a set with the same metrics."""
    loads = number_loads(raw)
    versions = transform_by_workout(
        _with_load_number(raw.filter(has_key()), loads), _build_versions
    )
    load_times = loads.by(["athlete_id", "load_number"], "_loaded_at")
    for column_name, load_number in {
        "valid_from": F.col("first"),
        "valid_to": F.col("last") + 1,
    }.items():
        with_load_time = load_times.join(
            versions.withColumn("load_number", load_number), "left"
        )
        versions = with_load_time.withColumnRenamed("_loaded_at", column_name)
    ended_by = F.when(F.col("held_after"), "edit").when(
        F.col("valid_to").isNotNull(), "removal"
    )
    return versions.select(
        *SET_KEY,
        "version",
        *METRIC_COLUMNS,
        "valid_from",
        "valid_to",
        ended_by.alias("ended_by"),
    )


def _build_versions(numbered: DataFrame) -> DataFrame:
    """Return each set's versions, spanning load numbers ``first`` through ``last``."""
    metrics = F.struct(*METRIC_COLUMNS)
    history_window = _set_history_window(numbered)
    boundary_rows = (
        _build_validity_ranges(numbered)
        .withColumns(
            {
                "opens": ~(
                    F.col("held_before")
                    & metrics.eqNullSafe(F.lag(metrics).over(history_window))
                ),
                "closes": ~(
                    F.col("held_after")
                    & metrics.eqNullSafe(F.lead(metrics).over(history_window))
                ),
            }
        )
        .filter(F.col("opens") | F.col("closes"))
    )
    # Only boundary rows remain, so each version ends on either its first row or the next row.
    version_end = F.struct("last", "held_after")
    return (
        boundary_rows.withColumn(
            "ending",
            F.when(F.col("closes"), version_end).otherwise(
                F.lead(version_end).over(history_window)
            ),
        )
        .filter(F.col("opens"))
        .select(
            *SET_KEY,
            F.row_number().over(history_window).alias("version"),
            *METRIC_COLUMNS,
            "first",
            "ending.*",
        )
    )


def get_versions_as_of(versions: DataFrame, as_of: datetime) -> DataFrame:
    """Return the ``set_versions`` rows present in each athlete's latest load at or before ``as_of``."""
    cutoff = time_literal(as_of)
    return versions.filter(
        (F.col("valid_from") <= cutoff)
        & (F.isnull("valid_to") | (F.col("valid_to") > cutoff))
    )


def get_exported_sets_as_of(raw: DataFrame, as_of: datetime) -> DataFrame:
    """Return the sets in each athlete's latest load at or before ``as_of``, casting only those loads."""
    eligible_rows = raw.filter(F.col("_loaded_at") <= time_literal(as_of))
    return current_sets(
        get_latest_loads(eligible_rows).keep(eligible_rows), repeats=False
    )


def expirable_loads(raw: DataFrame) -> DataFrame:
    """Count the sets whose latest copy is in each load, and flag the loads that are safe to delete.

    Deleting all ``expirable`` loads affects neither the result of a full refresh nor an athlete's latest load.
    """
    loads = number_loads(raw)
    latest_copy_counts = (
        loads.join(raw.filter(has_key()).select(*LOAD_KEY, set_key()))
        .groupBy(*SET_KEY)
        .agg(F.max("load_number").alias("load_number"))
        .groupBy("athlete_id", "load_number")
        .count()
    )
    return loads.table.join(
        latest_copy_counts, ["athlete_id", "load_number"], "left"
    ).select(
        *LOAD_KEY,
        F.zeroifnull("count").alias("newest_copies"),
        (F.isnull("count") & ~F.col("is_newest")).alias("expirable"),
    )


def _with_load_number(raw: DataFrame, loads: Lookup) -> DataFrame:
    """Replace each raw row's load metadata with its ``load_number``."""
    return loads.join(raw).select("athlete_id", *FIELDS, "load_number")


def _build_load_bitmaps(numbered: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return each athlete's distinct raw rows with a bitmap (``page``, ``word``) of the loads containing them."""
    load_number = F.col("load_number")
    return numbered.groupBy(
        *workout_partition_columns(numbered),
        "athlete_id",
        *FIELDS,
        page_index(load_number),
    ).agg(bitmap_word_agg(load_number), *extra_aggs)


def _build_validity_ranges(numbered: DataFrame) -> DataFrame:
    """Return each typed row with the load ranges (``first`` to ``last``) in which it ranks highest for its key.

    ``held_before`` and ``held_after`` indicate whether the adjacent loads also contain the key.
    """
    key_columns = [*workout_partition_columns(numbered), "set_pk", "athlete_id"]
    history_window = _set_history_window(numbered)
    typed = cast_sets(_build_load_bitmaps(numbered))
    # Among rows in exactly the same loads, only the top-ranked one can be selected. Deduplicate to limit rows per key.
    candidates = first_per_group(
        typed, [*key_columns, "page", "word"], tie_break_order()
    )
    higher_ranked_window = (
        Window.partitionBy(*key_columns, "page")
        .orderBy(*tie_break_order())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    top_ranked_bits = F.col("word").bitwiseAND(F.bitwise_not(F.zeroifnull("taken")))
    resolved_rows = (
        candidates.withColumn("taken", F.bit_or("word").over(higher_ranked_window))
        .withColumn("word", top_ranked_bits)
        .drop("taken")
    )
    return find_consecutive_ranges(resolved_rows).withColumns(
        {
            "held_before": F.lag("last")
            .over(history_window)
            .eqNullSafe(F.col("first") - 1),
            "held_after": F.lead("first")
            .over(history_window)
            .eqNullSafe(F.col("last") + 1),
        }
    )


def _set_history_window(df: DataFrame) -> WindowSpec:
    return Window.partitionBy(
        *workout_partition_columns(df), "set_pk", "athlete_id"
    ).orderBy("first")
