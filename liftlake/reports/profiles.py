"""Data profiling for raw string values, including values lost to failed casts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftlake.functions import csv_text
from liftlake.functions.casts import safe_timestamp
from liftlake.functions.sketches import distinct_sketch
from liftlake.functions.times import (
    day_first_timestamp,
    iso_timestamp,
    normalize_spaces,
)
from liftlake.plans.bronze import cast_field
from liftlake.schemas import FIELD_TYPES, FIELDS

PARSED_FIELDS = [name for name, sql_type in FIELD_TYPES.items() if sql_type != "string"]


def profile_cast_failures(raw: DataFrame) -> DataFrame:
    """Count values that are null, empty, parseable or silently cast to null, per run date and parsed field.

    Values are aggregated before parsing, so each distinct value is parsed once.
    """
    text, count = F.col("text"), F.col("count")
    value_counts = (
        raw.unpivot("dt", PARSED_FIELDS, "column_name", "text")
        .groupBy("dt", "column_name", "text")
        .count()
    )
    is_parseable = F.coalesce(
        *[
            F.when(F.col("column_name") == name, cast_field(name, text).isNotNull())
            for name in PARSED_FIELDS
        ]
    )
    parse_status = (
        F.when(text.isNull(), "null")
        .when(text == "", "empty")
        .when(is_parseable, "readable")
        .otherwise("unreadable")
    )
    most_common_failure = F.min(
        F.when(F.col("kind") == "unreadable", F.struct(-count, text))
    )["text"]
    return (
        value_counts.withColumn("kind", parse_status)
        .groupBy("dt", "column_name")
        .agg(
            *[
                F.sum(F.when(F.col("kind") == name, count).otherwise(0)).alias(
                    f"{name}_values"
                )
                for name in ("null", "empty", "readable", "unreadable")
            ],
            most_common_failure.alias("commonest_unreadable"),
        )
    )


def repair_timestamps(raw: DataFrame) -> DataFrame:
    """Return each unparseable timestamp string with its count, detected format and repaired value."""
    text = F.col("time_text")
    parse_failures = (
        raw.groupBy("start_time", "end_time")
        .count()
        .select(
            F.explode(F.array("start_time", "end_time")).alias("time_text"), "count"
        )
        .filter(text.isNotNull() & safe_timestamp(text).isNull())
        .groupBy("time_text")
        .agg(F.sum("count").alias("occurrences"))
        .withColumn("spaced", normalize_spaces(text))
    )
    parsers = {
        "spacing": safe_timestamp,
        "day_first": day_first_timestamp,
        "iso": iso_timestamp,
    }
    return parse_failures.withColumns(
        {fmt: parse(F.col("spaced")) for fmt, parse in parsers.items()}
    ).select(
        "time_text",
        "occurrences",
        F.coalesce(
            *[F.when(F.col(fmt).isNotNull(), fmt) for fmt in parsers], F.lit("unknown")
        ).alias("form"),
        F.coalesce(*parsers).alias("repaired"),
    )


def profile_columns(raw: DataFrame) -> DataFrame:
    """Return the non-null count, maximum length and approximate distinct count per run date and field."""
    field_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(name).alias("filled"),
            F.max(F.length(name)).alias("max_length"),
            F.hll_sketch_estimate(distinct_sketch(name)).alias("distinct_values"),
        )
        for name in FIELDS
    ]
    return (
        raw.groupBy("dt")
        .agg(F.array(*field_stats).alias("fields"))
        .select("dt", F.inline("fields"))
    )


def profile_headers(files: DataFrame) -> DataFrame:
    """Return each distinct parseable header with its missing fields, file and athlete counts, and date range."""
    content = F.col("content")
    expected_fields = F.lit(FIELDS)
    headers = (
        files.groupBy(
            F.when(csv_text.has_header(content), csv_text.parse_header(content)).alias(
                "names"
            )
        )
        .agg(
            F.count("*").alias("files"),
            F.count_distinct("athlete_id").alias("athletes"),
            F.min("dt").alias("first_dt"),
            F.max("dt").alias("last_dt"),
        )
        .filter(F.col("names").isNotNull())
    )
    return headers.select(
        F.array_join("names", ",").alias("header"),
        (F.col("names") == expected_fields).alias("is_expected"),
        F.array_join(F.array_except(expected_fields, "names"), ",").alias(
            "missing_fields"
        ),
        *headers.columns[1:],
    )
