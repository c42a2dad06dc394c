"""Write and register files in the landing area.

``raw.landed_files`` is a manifest with one row per existing file. Downstream stages select files
from it to avoid listing a directory tree that grows by one file per athlete per week.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftlake.functions.paths import (
    build_export_path,
    first_part_path,
    extract_part_number,
)
from liftlake.functions.times import now, time_literal
from liftlake.operators.joins import Lookup
from liftlake.operators.ranking import first_per_group
from liftlake.plans import exports, files
from liftlake.plans.loads import latest_load_order
from liftlake.schemas import (
    FIELDS,
    FILE_KEY,
    FILE_VERSION_KEY,
    LOAD_KEY,
    RUN_KEY,
    UPLOADS,
)
from liftlake.sources.warehouse import Transaction, View
from liftlake.tables import LANDED_FILES, QUARANTINED_FILES, RAW_SETS

ROWS_PER_FILE = 10_000


def get_landed_exports(view: View) -> DataFrame:
    """Return the landed files eligible for the gate or a load: on an export path and not quarantined."""
    return files.filter_exports(view.read(LANDED_FILES)).join(
        view.read(QUARANTINED_FILES), FILE_VERSION_KEY, "left_anti"
    )


def land_uploads(tx: Transaction, uploads: DataFrame) -> DataFrame:
    """Write uploaded exports to their target paths and return a manifest entry per written file.

    Only the latest upload per path is kept. Uploads that are not newer than the existing file are
    skipped, so the operation is idempotent. An upload replaces the whole export, so any additional
    part files of the previous export are truncated.
    """
    version = F.struct("modified_at", "upload_id")
    landed = tx.read(LANDED_FILES)
    existing_versions = landed.select(*FILE_KEY, version.alias("old"))
    candidates = files.get_current_exports(uploads.select(*UPLOADS)).join(
        existing_versions, FILE_KEY, "left"
    )
    newer = candidates.filter(F.isnull("old") | (version > F.col("old"))).drop("old")
    extra_parts = landed.filter(
        (extract_part_number(F.col("path")) > 0) & (F.col("size_bytes") > 0)
    ).select(
        "athlete_id",
        first_part_path(F.col("path")).alias("path"),
        F.col("path").alias("continuation"),
    )
    truncated = newer.join(extra_parts, FILE_KEY).withColumns(
        {"path": F.col("continuation"), "content": F.lit("")}
    )
    return _write_landing_files(
        tx,
        newer.unionByName(
            truncated.drop("continuation").join(
                newer.select(*FILE_KEY), FILE_KEY, "left_anti"
            )
        ),
    )


def land_exports(
    tx: Transaction, uploads: DataFrame, run_date: date | None = None
) -> DataFrame:
    """Land each upload as its athlete's export for a run date, overwriting only that date's file.

    Uses ``run_date`` if given, otherwise the ``dt`` column if present, otherwise the current date.
    """
    dt = (
        F.col("dt")
        if run_date is None and "dt" in uploads.columns
        else F.lit(run_date or now().date())
    )
    return land_uploads(tx, uploads.withColumn("path", build_export_path(dt)))


def land_file(
    tx: Transaction, athlete_id: int, path: str, run_date: date | None = None
) -> DataFrame:
    """Land the file at ``path``, byte for byte, as the athlete's export for ``run_date`` (default: today)."""
    upload = (
        tx.spark.read.format("binaryFile")
        .load(path)
        .select(
            F.lit(None).cast("bigint").alias("upload_id"),
            F.lit(athlete_id).cast("bigint").alias("athlete_id"),
            time_literal(now()).alias("modified_at"),
            F.col("content").cast("string"),
        )
    )
    return land_exports(tx, upload, run_date)


def register_external_files(
    tx: Transaction, athlete_ids: Sequence[int] | None = None
) -> DataFrame:
    """Register files that were added or modified externally in the athletes' directories."""
    return register_files(tx, tx.landing.list(athlete_ids))


def register_files(tx: Transaction, listing: DataFrame) -> DataFrame:
    """Upsert new or modified files from ``listing`` into the manifest and return them."""
    unregistered = listing.join(
        tx.read(LANDED_FILES), ["location", "size_bytes", "written_ms"], "left_anti"
    )
    return tx.upsert(LANDED_FILES, files.get_current_files(unregistered)).written


def restore_exports(
    tx: Transaction,
    run_time: datetime,
    run_dates: Sequence[date] | None = None,
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Re-export the latest raw load per athlete and run date, and return the manifest entries.

    A load with more than ``rows_per_file`` rows is split into part files in its date directory,
    so no single task holds it all. The scan, gate and load treat the parts as one export. The
    part count for a date never decreases, so all its existing files are overwritten.
    Dates missing from raw or from ``run_dates`` are left unchanged.
    """
    date_filter = (
        F.col("dt").isNotNull()
        if run_dates is None
        else F.col("dt").isin(list(run_dates))
    )
    raw = tx.read(RAW_SETS).filter(date_filter).select(*LOAD_KEY, *FIELDS)
    existing_part_counts = (
        files.with_run_date(tx.read(LANDED_FILES))
        .groupBy(*RUN_KEY)
        .agg((F.max(extract_part_number(F.col("path"))) + 1).alias("earlier_parts"))
    )
    loads = Lookup.of(
        first_per_group(raw.groupBy(*LOAD_KEY).count(), RUN_KEY, latest_load_order())
        .join(existing_part_counts, RUN_KEY, "left")
        .select(
            *LOAD_KEY,
            F.greatest(F.ceil(F.col("count") / rows_per_file), "earlier_parts").alias(
                "parts"
            ),
        ),
        LOAD_KEY,
    )
    # Hash on row position so that duplicate rows are also distributed evenly. Positions are
    # assigned directly on the file scan, which keeps them deterministic across task retries.
    indexed_rows = loads.join(
        raw.withColumn("position", F.monotonically_increasing_id())
    )
    rendered = exports.render_exports(
        indexed_rows.withColumn("part", F.pmod(F.xxhash64("position"), "parts")),
        loads.table.withColumn(
            "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
        ),
    )
    metadata_columns = {
        "modified_at": time_literal(run_time),
        "upload_id": F.lit(None).cast("bigint"),
    }
    return _write_landing_files(tx, rendered.withColumns(metadata_columns))


def _write_landing_files(tx: Transaction, new_files: DataFrame) -> DataFrame:
    manifest_entries = tx.upsert(LANDED_FILES, tx.landing.write(new_files)).written
    return manifest_entries.withColumn(
        "uri", F.concat(F.lit(f"{tx.landing.root}/"), "location")
    )
