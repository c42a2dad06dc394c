"""Queries that ingest uploads into the raw table and restore export files from it."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftlake.jobs import land, load, weekly
from liftlake.plans import exports, files
from liftlake.queries.snapshot import Snapshot
from liftlake.reports import profiles
from liftlake.schemas import FILE_KEY, RAW_SETS, RUN_KEY


def land_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each dated upload to the directory for its athlete and run date, and return one receipt per file."""
    snapshot = Snapshot(spark, data_dir)
    uploads = files.with_run_date(snapshot.read("landing_files")).filter(
        F.col("dt").isNotNull()
    )
    with snapshot.warehouse().transaction() as tx:
        receipts = files.with_run_date(land.land_exports(tx, uploads))
    upload_counts = uploads.groupBy(*RUN_KEY).agg(F.count("*").alias("uploads"))
    return receipts.join(upload_counts, RUN_KEY).select(
        *RUN_KEY, "upload_id", "uploads", "size_bytes", "content_md5"
    )


def landing_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each current file as loaded, new, changed since loading, or not matching the path pattern."""
    snapshot = Snapshot(spark, data_dir)
    current_files = files.get_current_files(
        files.with_size(snapshot.read("landing_files"))
    )
    return files.get_load_status(current_files, snapshot.read("load_history"))


def new_rows_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land each athlete's latest export, check it for rows past the watermark and report the next watermark."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.warehouse("load_control")
    with warehouse.transaction() as tx:
        land.land_uploads(tx, files.get_latest_exports(snapshot.read("landing_files")))
    return weekly.check_new_rows(warehouse)


def raw_load(
    spark: SparkSession, data_dir: str, run_time: datetime | None = None
) -> DataFrame:
    """Land the uploads, load the pending files from the landing area and return the appended raw rows."""
    snapshot = Snapshot(spark, data_dir)
    with snapshot.warehouse("load_history").transaction() as tx:
        land.land_uploads(tx, snapshot.read("landing_files"))
        return load.load_pending(tx, snapshot.time(run_time)).rows.select(*RAW_SETS)


def export_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each export's header and report the records that would abort its load."""
    return exports.validate(_read_current_exports(Snapshot(spark, data_dir)))


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the distinct export headers to distinguish schema drift from a few anomalous files."""
    current_exports = files.get_current_exports(
        Snapshot(spark, data_dir).read("landing_files")
    )
    return profiles.profile_headers(files.with_run_date(current_exports))


def exports_read_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every export's records, mapping fields by column name rather than by position."""
    snapshot = Snapshot(spark, data_dir)
    with snapshot.warehouse().transaction() as tx:
        return load.salvage_records(tx, _read_current_exports(snapshot))


def export_csv_write(
    spark: SparkSession, data_dir: str, run_time: datetime | None = None
) -> DataFrame:
    """Restore the landing area from the raw table and return the rows read back from it."""
    snapshot = Snapshot(spark, data_dir)
    with snapshot.warehouse("raw_sets").transaction() as tx:
        land.restore_exports(tx, snapshot.time(run_time))
    return tx.landing.scan().rows


def _read_current_exports(snapshot: Snapshot) -> DataFrame:
    return files.get_current_exports(snapshot.read("landing_files")).select(
        *FILE_KEY, "content"
    )
