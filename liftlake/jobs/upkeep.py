"""Maintenance jobs and auxiliary tables derived from raw and bronze. Rows in those two tables are never modified."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftlake.reports import history, quality
from liftlake.session import run_concurrently
from liftlake.sources.warehouse import Transaction
from liftlake.tables import (
    BRONZE_SETS,
    COMPACTED_SETS,
    PASSING_SETS,
    QUARANTINED_SETS,
    RAW_SETS,
    SET_VERSIONS,
)


def compact_raw(tx: Transaction) -> DataFrame:
    """Write the deduplicated raw rows, recording when each was seen."""
    return tx.replace(COMPACTED_SETS, history.compact_raw_rows(tx.read(RAW_SETS)))


def write_set_versions(tx: Transaction) -> DataFrame:
    """Write every version of each set's metrics with its validity period (SCD Type 2)."""
    return tx.replace(SET_VERSIONS, history.set_versions(tx.read(RAW_SETS)))


def quarantine(tx: Transaction) -> DataFrame:
    """Split bronze into quarantined and passing tables by data test result, and return the failing rows."""
    flagged = quality.flag_failures(tx.read(BRONZE_SETS))
    failing, _ = run_concurrently(
        tx.spark,
        lambda: tx.replace(QUARANTINED_SETS, flagged.filter(F.col("fails"))),
        lambda: tx.replace(PASSING_SETS, flagged.filter(~F.col("fails"))),
    )
    return failing


def recluster_bronze(tx: Transaction) -> None:
    """Rewrite bronze as one directory per month to compact the small files that accumulate across runs."""
    if tx.exists(BRONZE_SETS):
        tx.replace(BRONZE_SETS, tx.read(BRONZE_SETS))
