"""Parse, validate and serialize CSV export files.

Files are passed as rows with a ``content`` column, and their other columns are passed through,
so they can come from the landing area, a table or a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftlake.functions import csv_text
from liftlake.functions.paths import build_export_path
from liftlake.schemas import EXPORT, FIELDS, RUN_KEY

OK = "ok"

_RECORD_COLUMNS = ("place", "record")


def is_loadable() -> Column:
    """Return whether ``content`` is non-null, correctly quoted and has the expected field count in every data record."""
    return F.coalesce(
        csv_text.is_well_formed(F.col("content"), len(EXPORT)), F.lit(False)
    )


def has_expected_header() -> Column:
    """Return whether the header of ``content`` lists the schema's fields in order."""
    return csv_text.parse_header(F.col("content")).eqNullSafe(F.lit(FIELDS))


def has_unexpected_header() -> Column:
    """Return whether ``content`` has a parseable header that differs from the expected one."""
    return csv_text.has_header(F.col("content")) & ~has_expected_header()


def validation_status() -> Column:
    """Return ``OK`` if ``content`` is loadable, otherwise the failure reason."""
    return (
        F.when(is_loadable(), OK)
        .when(F.isnull("content"), "unreadable")
        .when(csv_text.is_well_quoted(F.col("content")), "bad_width")
        .otherwise("bad_quoting")
    )


def read_by_position(files: DataFrame) -> DataFrame:
    """Parse the data records of loadable files by position into the all-string schema, ignoring the header."""
    passthrough_cols = _non_content_columns(files)
    return (
        files.select(
            *passthrough_cols,
            F.posexplode(csv_text.extract_data_records(F.col("content"))).alias(
                *_RECORD_COLUMNS
            ),
        )
        .withColumn("fields", csv_text.parse_record(F.col("record"), EXPORT))
        .select(*passthrough_cols, _record_number(), "fields.*")
    )


def read_by_header(files: DataFrame) -> DataFrame:
    """Parse data records by header name, filling missing columns with null.

    ``left_out`` holds the rejection reason, or null for a valid record. A file that cannot be
    parsed at all produces a single rejected row with no record number.
    """
    content, header, record, is_standard = (
        F.col(name) for name in ("content", "names", "record", "usual")
    )
    file_error = (
        F.when(is_standard, None)
        .when(
            ~F.coalesce(csv_text.is_well_quoted(content), F.lit(False)), "bad_quoting"
        )
        .when(csv_text.find_column_index(header, "end_time").isNull(), "no_end_time")
    )
    column_indices = F.transform(
        F.lit(FIELDS), lambda name: csv_text.find_column_index(header, name)
    )
    fields_by_name = F.struct(
        *[
            F.get("values", F.get("places", i)).alias(name)
            for i, name in enumerate(FIELDS)
        ]
    )
    rejection_reason = F.coalesce(
        "fault", F.when(F.array_size("values") != F.col("width"), "bad_width")
    )
    # Well-formed files with the expected header use the faster positional parser.
    return (
        files.withColumns(
            {
                "names": csv_text.parse_header(content),
                "usual": is_loadable() & has_expected_header(),
            }
        )
        .withColumns(
            {
                "fault": file_error,
                "places": column_indices,
                "width": F.array_size(header),
            }
        )
        .select(
            "*",
            F.posexplode_outer(
                F.when(F.isnull("fault"), csv_text.extract_data_records(content))
            ).alias(*_RECORD_COLUMNS),
        )
        .dropna("all", subset=["fault", "record"])
        .withColumn("values", F.when(~is_standard, csv_text.record_values(record)))
        .withColumn(
            "fields",
            F.when(is_standard, csv_text.parse_record(record, EXPORT)).otherwise(
                fields_by_name
            ),
        )
        .select(
            *_non_content_columns(files),
            _record_number(),
            "fields.*",
            rejection_reason.alias("left_out"),
        )
    )


def validate(files: DataFrame) -> DataFrame:
    """Report, per file, errors that would abort its load and header mismatches that would misalign its columns."""
    content = F.col("content")
    is_parseable = F.col("verdict").isin(OK, "bad_width")
    parsed = files.withColumn("verdict", validation_status()).withColumns(
        {
            "names": F.when(is_parseable, csv_text.parse_header(content)),
            "texts": F.when(is_parseable, csv_text.extract_data_records(content)),
        }
    )
    # Split records into fields only for the rare file with a field count mismatch.
    records_to_check = F.when(F.col("verdict") == OK, F.array()).otherwise(
        F.col("texts")
    )
    malformed_flags = F.transform(
        records_to_check,
        lambda record: F.size(csv_text.record_values(record)) != len(EXPORT),
    )
    header_status = (
        F.when(F.isnull("names"), "missing")
        .when(F.col("names") == F.lit(FIELDS), "expected")
        .when(F.sort_array("names") == F.lit(sorted(FIELDS)), "reordered")
        .otherwise("different")
    )
    return parsed.withColumn("wrong", malformed_flags).select(
        *_non_content_columns(files),
        "verdict",
        F.when(is_parseable, header_status).alias("header"),
        F.array_size("texts").cast("bigint").alias("records"),
        F.array_size(F.array_remove("wrong", False))
        .cast("bigint")
        .alias("bad_records"),
        F.nullifzero(F.array_position("wrong", True)).alias("first_bad_record"),
    )


def render_exports(records: DataFrame, parts: DataFrame) -> DataFrame:
    """Render one export file (``athlete_id``, ``path``, ``content``) for each row of ``parts``.

    Both inputs identify a file by athlete, run date and ``part``. The caller must keep each part
    small. Part 0 is the main export file; the others continue it in the same date directory.
    Records are sorted so that a retried task writes identical bytes.
    """
    lines = records.select(
        *RUN_KEY,
        "part",
        F.concat(csv_text.serialize_record(FIELDS), F.lit("\n")).alias("line"),
    )
    bodies = (
        lines.unionByName(parts.select(*RUN_KEY, "part"), allowMissingColumns=True)
        .groupBy(*RUN_KEY, "part")
        .agg(F.array_join(F.sort_array(F.collect_list("line")), "").alias("body"))
    )
    return bodies.select(
        "athlete_id",
        build_export_path(F.col("dt"), F.col("part")).alias("path"),
        F.concat(F.lit(",".join(FIELDS) + "\n"), "body").alias("content"),
    )


def _non_content_columns(files: DataFrame) -> list[str]:
    return [name for name in files.columns if name != "content"]


def _record_number() -> Column:
    return (F.col("place") + 1).cast("bigint").alias("record_number")
