"""Select uploads: the current version of each file, each athlete's latest export, and files pending load."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liftlake.functions.paths import first_part_path, is_export_path, extract_run_date
from liftlake.operators.ranking import first_per_group
from liftlake.schemas import ATHLETE_KEY, FILE_KEY, FILE_VERSION_KEY


def _latest_first_order() -> list[Column]:
    """Return the latest-first sort order. Files found by listing have no upload id, so the path breaks their ties."""
    return [F.desc("modified_at"), F.desc_nulls_last("upload_id"), F.desc("path")]


def filter_exports(files: DataFrame) -> DataFrame:
    """Return the files whose path matches the export pattern."""
    return files.filter(is_export_path(F.col("path")))


def with_size(uploads: DataFrame) -> DataFrame:
    """Add ``size_bytes``, the length of the content in UTF-8."""
    return uploads.withColumn("size_bytes", F.octet_length("content").cast("bigint"))


def with_run_date(files: DataFrame) -> DataFrame:
    """Add ``dt``, the run date extracted from the path."""
    return files.withColumn("dt", extract_run_date(F.col("path")))


def get_current_files(uploads: DataFrame) -> DataFrame:
    """Return the latest upload for each athlete and path, which supersedes earlier versions."""
    return first_per_group(uploads, FILE_KEY, _latest_first_order())


def get_current_exports(uploads: DataFrame) -> DataFrame:
    """Return the current version of each export file."""
    return get_current_files(filter_exports(uploads))


def get_latest_exports(files: DataFrame) -> DataFrame:
    """Return each athlete's most recently uploaded export."""
    return first_per_group(filter_exports(files), ATHLETE_KEY, _latest_first_order())


def get_latest_export_files(landed_files: DataFrame) -> DataFrame:
    """Return all part files of each athlete's latest export, with ``path`` set to the first part's path."""
    export_path = first_part_path(F.col("path"))
    latest_path = F.first(export_path).over(
        Window.partitionBy(*ATHLETE_KEY).orderBy(*_latest_first_order())
    )
    return (
        landed_files.withColumns(
            {"path": export_path, "wanted": export_path == latest_path}
        )
        .filter("wanted")
        .drop("wanted")
    )


def get_pending_files(files: DataFrame, load_history: DataFrame) -> DataFrame:
    """Return the files whose current version has not been loaded, including modified files."""
    return files.join(
        load_history.select(*FILE_VERSION_KEY).distinct(), FILE_VERSION_KEY, "left_anti"
    )


def get_load_status(files: DataFrame, load_history: DataFrame) -> DataFrame:
    """Classify each current file as ignored, loaded, changed since it was loaded, or new."""
    loaded_versions = load_history.select(
        *FILE_VERSION_KEY, F.lit(True).alias("loaded")
    ).distinct()
    known_files = load_history.select(*FILE_KEY, F.lit(True).alias("known")).distinct()
    status = (
        F.when(~is_export_path(F.col("path")), "ignored")
        .when(F.col("loaded"), "loaded")
        .when(F.col("known"), "changed")
        .otherwise("new")
    )
    return (
        with_run_date(files)
        .join(known_files, FILE_KEY, "left")
        .join(loaded_versions, FILE_VERSION_KEY, "left")
        .select(*FILE_KEY, "dt", "size_bytes", "modified_at", status.alias("status"))
    )
