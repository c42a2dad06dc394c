"""Bronze layer: convert raw strings to typed, deduplicated sets with surrogate keys."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftlake.functions.bundles import PACKED_COLUMNS, pack_columns, unpack_columns
from liftlake.functions.casts import (
    blank_to_null,
    safe_decimal,
    safe_double,
    safe_timestamp,
)
from liftlake.functions.keys import all_not_null, surrogate_key
from liftlake.operators.ranking import first_per_group
from liftlake.plans.loads import latest_load_order
from liftlake.plans.workouts import transform_by_workout, workout_partition_columns
from liftlake.schemas import (
    FIELD_TYPES,
    FIELDS,
    KEY_FIELDS,
    LOAD_KEY,
    STREAMED_UPLOAD_ID,
    TIMESTAMP,
    INTEGRAL_DECIMAL,
)

# Free-text fields that the export leaves empty when there is no value.
OPTIONAL_TEXT_FIELDS = ("description", "superset_id", "exercise_notes")
# Numeric fields whose fractional part is preserved if bronze is built with a nonzero decimal scale.
DECIMAL_FIELDS = ("weight_lbs", "rpe")


def set_key() -> Column:
    """Build the surrogate key ``set_pk``. It hashes raw strings, so two formats of one timestamp give two keys."""
    return surrogate_key(*KEY_FIELDS).alias("set_pk")


def has_key() -> Column:
    """Return whether a raw row has a ``set_pk``, as a predicate that can be pushed down to Parquet."""
    return all_not_null(KEY_FIELDS)


def cast_field(name: str, raw_value: Column, decimals: int = 0) -> Column:
    """Cast a raw string to the bronze type of the named field."""
    if name in OPTIONAL_TEXT_FIELDS:
        return blank_to_null(raw_value)
    if name in DECIMAL_FIELDS:
        return safe_decimal(raw_value, decimals)
    casts = {
        TIMESTAMP: safe_timestamp,
        INTEGRAL_DECIMAL: safe_decimal,
        "double": safe_double,
    }
    return (
        casts[FIELD_TYPES[name]](raw_value) if FIELD_TYPES[name] in casts else raw_value
    )


def cast_sets(raw: DataFrame, decimals: int = 0) -> DataFrame:
    """Add ``set_pk`` and cast the export fields in one projection, passing other columns through."""
    passthrough_cols = [name for name in raw.columns if name not in FIELDS]
    return raw.select(*passthrough_cols, *_typed_columns(decimals))


@cache
def _typed_columns(decimals: int) -> tuple[Column, ...]:
    """Build the key and cast expressions.

    Cached because building them takes about a thousand JVM calls, and every micro-batch needs them.
    """
    return set_key(), *[
        cast_field(name, F.col(name), decimals).alias(name) for name in FIELDS
    ]


def get_decimal_scale(bronze: DataFrame) -> int:
    """Return the decimal scale that a bronze table was built with."""
    return bronze.schema[DECIMAL_FIELDS[0]].dataType.scale


def tie_break_order() -> list[Column]:
    """Return the sort order for duplicate keys in a load: latest end time, then the other fields ascending."""
    return [
        F.desc_nulls_last("end_time"),
        *[F.asc_nulls_last(name) for name in FIELDS if name != "end_time"],
    ]


def deduplicate_by_key(typed: DataFrame, *tie_breakers: Column) -> DataFrame:
    """Keep one row per key from its latest load, breaking ties with ``tie_break_order``.

    The ordering is total, so neither replaying a load nor reordering rows changes the result.
    """
    load_time_order, run_date_order = latest_load_order()
    order_by = [
        load_time_order,
        *map(F.desc_nulls_last, _upload_id_columns(typed)),
        run_date_order,
        *tie_break_order(),
        *tie_breakers,
    ]
    # Put a hash first: Spark sorts on a prefix of the first column, and the id prefixes would all tie.
    return first_per_group(
        typed, [*workout_partition_columns(typed), "set_pk", "athlete_id"], order_by
    )


def current_sets(raw: DataFrame, decimals: int = 0, repeats: bool = True) -> DataFrame:
    """Return the latest typed row for each key in ``raw``. Rows without a key are dropped.

    Set ``repeats`` when most rows appear in several loads, so that deduplicating before parsing
    is worth a shuffle. The result is the same either way.
    """
    keyed = raw.filter(has_key())
    candidates = (
        _deduplicate_raw_rows(keyed)
        if repeats
        else keyed.select(
            *workout_partition_columns(raw),
            *LOAD_KEY,
            *_upload_id_columns(raw),
            *FIELDS,
        )
    )
    return deduplicate_by_key(cast_sets(candidates, decimals))


def current_sets_from_exports(raw: DataFrame, decimals: int = 0) -> DataFrame:
    """Compute ``current_sets`` for full exports.

    Unlike the few rows past a watermark, full exports are worth partitioning by workout.
    """
    keyed = raw.filter(has_key()).select(*LOAD_KEY, *_upload_id_columns(raw), *FIELDS)
    # start_time identifies a row's workout. The other fields stay packed until duplicates are removed.
    packed_fields = [name for name in FIELDS if name != "start_time"]

    def deduplicate_and_cast(df: DataFrame) -> DataFrame:
        deduplicated = unpack_columns(
            _deduplicate_raw_rows(df, ["start_time", *PACKED_COLUMNS]), packed_fields
        )
        return deduplicate_by_key(cast_sets(deduplicated, decimals))

    return transform_by_workout(
        pack_columns(keyed, packed_fields), deduplicate_and_cast
    )


def _upload_id_columns(df: DataFrame) -> list[str]:
    """Return the upload id column, if present, which orders streamed loads with the same load time.

    Rows from outside a warehouse do not have this column.
    """
    return [name for name in df.columns if name == STREAMED_UPLOAD_ID]


def _deduplicate_raw_rows(raw: DataFrame, fields: Sequence[str] = FIELDS) -> DataFrame:
    """Deduplicate raw rows, keeping the latest load, so that a set is not parsed once per export.

    Among duplicates with the same delay in days from run date to load, the latest load time and
    the latest run date belong to the same row. Two max aggregates then suffice, with no sort.
    """
    delay_days = F.datediff("_loaded_at", "dt").alias("delay")
    grouped = raw.groupBy(
        *workout_partition_columns(raw),
        "athlete_id",
        *fields,
        *_upload_id_columns(raw),
        delay_days,
    )
    return grouped.agg(
        F.max("dt").alias("dt"), F.max("_loaded_at").alias("_loaded_at")
    ).drop("delay")
