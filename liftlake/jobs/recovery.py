"""Recover loads that are blocked by malformed exports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftlake.jobs import land, load
from liftlake.operators.joins import Lookup
from liftlake.plans import exports, files
from liftlake.schemas import ATHLETE_KEY, FILE_KEY
from liftlake.sources.landing import LandingArea
from liftlake.sources.scratch import materialize
from liftlake.sources.warehouse import Transaction, Warehouse
from liftlake.tables import LANDED_FILES, LOAD_HISTORY, QUARANTINED_FILES


def recover_loads(warehouse: Warehouse, run_time: datetime) -> DataFrame:
    """Quarantine all pending malformed exports and load the affected athletes' remaining exports.

    A quarantined file is copied byte for byte to ``quarantine`` under the warehouse root, and that
    version is excluded from future gate checks and loads. The original is left for the landing area's owner
    to delete. Returns every file found with its ``action`` and, for valid exports, its ``records``.
    """
    with warehouse.transaction() as tx:
        listing = materialize(tx.landing.list())
        land.register_files(tx, listing)
        landed = tx.replace(
            LANDED_FILES, tx.read(LANDED_FILES).join(listing, "location", "left_semi")
        )
        validated = exports.validate(
            tx.landing.read(files.filter_exports(landed))
        ).select(*FILE_KEY, "verdict", "records")
        file_statuses = materialize(
            files.get_load_status(landed, tx.read(LOAD_HISTORY)).join(
                validated, FILE_KEY, "left"
            )
        )
        status = F.col("status")
        is_valid = F.col("verdict") == exports.OK
        malformed = landed.join(
            file_statuses.filter(~is_valid & (status != "loaded")),
            FILE_KEY,
            "left_semi",
        )
        quarantined = _quarantine_files(
            tx, malformed, LandingArea(tx.spark, f"{warehouse.root}/quarantine")
        )
        unblocked = Lookup.of(
            quarantined.select(
                "athlete_id", F.lit("recovered").alias("fate")
            ).distinct(),
            ATHLETE_KEY,
        )
        load.load_pending(tx, run_time, unblocked)
    action = (
        F.when(status == "ignored", "ignored")
        .when(status == "loaded", "loaded_before")
        .when(~is_valid, "quarantined")
        .otherwise(F.coalesce("fate", F.lit("waiting")))
    )
    records = F.when(is_valid, F.col("records")).alias("records")
    return unblocked.join(file_statuses, "left").select(
        *FILE_KEY, "size_bytes", action.alias("action"), records
    )


def _quarantine_files(
    tx: Transaction, malformed: DataFrame, quarantine_area: LandingArea
) -> DataFrame:
    """Copy files to quarantine and record them, using one directory per file version to prevent overwrites."""
    path_columns = {
        "landed_path": F.col("path"),
        "path": F.format_string("written=%d/%s", "written_ms", "path"),
    }
    contents = tx.landing.read_bytes(malformed).withColumns(path_columns)
    written_files = quarantine_area.write(
        contents.select(*FILE_KEY, "landed_path", "modified_at", "content")
    )
    return tx.upsert(
        QUARANTINED_FILES, written_files.withColumn("path", F.col("landed_path"))
    ).written
