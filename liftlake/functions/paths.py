"""Path helpers for an athlete's landing directory, which has one ``dt=YYYY-MM-DD/export.csv`` per run date.

Exports written by liftlake may have additional parts at ``continued=<n>/export.csv`` in the same date partition.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EXPORT_NAME = "export.csv"

# Patterns for the paths picked up by a load, and for the subset that include a run date.
EXPORT_PATTERN = r".*dt=.*/export[.]csv"
_DATED_EXPORT_PATTERN = (
    r"dt=((?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2})/(?:continued=([0-9]+)/)?export[.]csv\z"
)


def is_export_path(path: Column) -> Column:
    """Check whether the full path matches ``EXPORT_PATTERN`` (case-sensitive)."""
    return path.rlike(rf"(?d)\A{EXPORT_PATTERN}\z")


def extract_run_date(path: Column) -> Column:
    """Extract the date from a ``dt=YYYY-MM-DD/export.csv`` path or a later part's path; null if missing or invalid."""
    return F.regexp_extract(path, _DATED_EXPORT_PATTERN, 1).try_cast("date")


def build_export_path(run_date: Column, part: Column | int = 0) -> Column:
    """Build the export path for a run date and zero-based ``part`` number."""
    part_dir = F.when(
        F.lit(part) > 0, F.format_string("continued=%d/", F.lit(part))
    ).otherwise("")
    return F.concat(
        F.lit("dt="), run_date.cast("string"), F.lit("/"), part_dir, F.lit(EXPORT_NAME)
    )


def extract_part_number(path: Column) -> Column:
    """Extract the zero-based part number from an export path."""
    return F.coalesce(
        F.regexp_extract(path, _DATED_EXPORT_PATTERN, 2).try_cast("bigint"), F.lit(0)
    )


def first_part_path(path: Column) -> Column:
    """Return the path of the first part of the export that this file belongs to."""
    return F.regexp_replace(path, _DATED_EXPORT_PATTERN, f"dt=$1/{EXPORT_NAME}")
