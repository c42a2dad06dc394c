"""Load landed exports into the string-typed raw table, in full, unfiltered and exactly once."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftlake.functions.times import time_literal
from liftlake.jobs import land
from liftlake.operators.joins import Lookup, estimate_row_bytes, filter_to_scope
from liftlake.plans import exports, files
from liftlake.plans.marks import Watermarks, ends_after, with_watermark
from liftlake.schemas import ATHLETE_KEY, FILE_VERSION_KEY, STREAMED_UPLOAD_ID
from liftlake.session import run_concurrently
from liftlake.sources.scratch import materialize, materialize_with_metrics
from liftlake.sources.warehouse import Transaction
from liftlake.tables import (
    LOAD_CONTROL,
    LOAD_HISTORY,
    RAW_SETS,
    REJECTED_FILES,
    UNREAD_RECORDS,
)


@dataclass(frozen=True)
class LoadResult:
    """The rows appended by a load and the files it rejected, each file with a ``reason``."""

    rows: DataFrame
    rejected: DataFrame


def load_pending(
    tx: Transaction, run_time: datetime, athletes: Lookup | None = None
) -> LoadResult:
    """Load every export not yet in the load history, regardless of run date.

    One invalid file aborts the entire load for its athlete: no rows or history are written, so all
    their files are retried once it has been replaced. Other athletes are unaffected.
    """
    pending = files.get_pending_files(
        filter_to_scope(athletes, land.get_landed_exports(tx)), tx.read(LOAD_HISTORY)
    )
    pending = _with_load_time(
        tx, with_watermark(pending, tx.read(LOAD_CONTROL)), run_time
    )
    rejected_bytes = F.sum(
        F.when(_is_rejected(), estimate_row_bytes(pending.select(*ATHLETE_KEY)))
    )
    validated, size_bytes = materialize_with_metrics(
        _validate_files(tx.landing.read(pending)), rejected_bytes
    )
    rejected = validated.filter(_is_rejected())
    accepted = Lookup(
        rejected.select(*ATHLETE_KEY), ATHLETE_KEY, size_bytes or 0
    ).exclude(validated)
    file_changed_error = F.raise_error(
        F.format_string("%s changed while it was being loaded", "location")
    )
    metadata_columns = {
        "_loaded_at": F.col("loaded_at"),
        STREAMED_UPLOAD_ID: F.lit(None).cast("bigint"),
    }
    contents = tx.landing.read(accepted).withColumns(
        {"content": F.coalesce("content", file_changed_error), **metadata_columns}
    )
    return _append_load(
        tx, contents, accepted.withColumn("streamed", F.lit(False)), rejected
    )


def load_streamed(
    tx: Transaction, uploads: DataFrame, run_time: datetime
) -> LoadResult:
    """Load exports from streamed uploads, skipping those already loaded by a weekly run.

    Uploads are validated independently, so a rejected one does not block the others. Rows carry their
    upload's timestamp and ID, so a corrected upload takes precedence regardless of batch or arrival order.
    """
    # The checkpoint already prevents reprocessing. Exclude streamed loads from the history, or a
    # distinct upload with the same path, size and timestamp could be dropped as a duplicate.
    history = tx.read(LOAD_HISTORY).filter(~F.col("streamed").eqNullSafe(True))
    # Upload rows contain entire files, so broadcast the lookups where possible to avoid a shuffle.
    loaded, watermarks = run_concurrently(
        tx.spark,
        lambda: Lookup.of(
            history.select(*FILE_VERSION_KEY).distinct(), FILE_VERSION_KEY
        ),
        lambda: Watermarks(tx.read(LOAD_CONTROL)),
    )
    pending = loaded.exclude(files.with_size(files.filter_exports(uploads)))
    validated = materialize(_validate_files(pending))
    metadata_columns = {
        "_loaded_at": F.col("modified_at"),
        STREAMED_UPLOAD_ID: F.col("upload_id"),
    }
    contents = watermarks.attach(pending.filter(exports.is_loadable())).withColumns(
        metadata_columns
    )
    accepted = validated.filter(~_is_rejected()).withColumns(
        {"loaded_at": time_literal(run_time), "streamed": F.lit(True)}
    )
    return _append_load(tx, contents, accepted, validated.filter(_is_rejected()))


def salvage_records(tx: Transaction, candidates: DataFrame) -> DataFrame:
    """Return the records that can be parsed by column name from files a load would reject or misread.

    Unparseable files and records are written to ``raw.unread_records`` with the reason.
    """
    records = materialize(exports.read_by_header(candidates))
    tx.replace(UNREAD_RECORDS, records.filter(F.col("left_out").isNotNull()))
    return records.filter(F.isnull("left_out")).drop("left_out")


def _validate_files(contents: DataFrame) -> DataFrame:
    return contents.withColumn("reason", exports.validation_status()).drop("content")


def _is_rejected() -> Column:
    return F.col("reason") != exports.OK


def _append_load(
    tx: Transaction, contents: DataFrame, accepted: DataFrame, rejected: DataFrame
) -> LoadResult:
    """Append parsed ``contents`` and their load metadata to raw, and record the accepted and rejected files."""
    columns = [
        "athlete_id",
        "upload_id",
        "dt",
        "_loaded_at",
        STREAMED_UPLOAD_ID,
        "mark",
        "content",
    ]
    records = exports.read_by_position(files.with_run_date(contents).select(columns))
    flagged = records.withColumns(
        {"past_mark": ends_after(F.col("mark")), "withdrawn": F.lit(False)}
    )
    rows, _, rejected_upsert = run_concurrently(
        tx.spark,
        lambda: tx.append(RAW_SETS, flagged),
        lambda: tx.append(LOAD_HISTORY, accepted),
        lambda: tx.upsert(REJECTED_FILES, rejected),
    )
    return LoadResult(rows, rejected_upsert.written)


def _with_load_time(
    tx: Transaction, pending: DataFrame, run_time: datetime
) -> DataFrame:
    """Add ``loaded_at``: the later of ``run_time`` and one microsecond after the athlete's latest load.

    This ensures new files always rank as latest. Adopted loads have no timestamp in the history, so raw is read too.
    """
    load_time = F.when(F.col("streamed"), F.col("modified_at")).when(
        ~F.col("streamed"), F.col("loaded_at")
    )
    adopted = (
        tx.read(RAW_SETS)
        .filter(F.isnull("past_mark"))
        .select("athlete_id", "_loaded_at")
    )
    next_load_times = (
        adopted.union(tx.read(LOAD_HISTORY).select("athlete_id", load_time))
        .filter(F.col("_loaded_at") >= time_literal(run_time))
        .groupBy("athlete_id")
        .agg(
            (F.max("_loaded_at") + F.lit(timedelta(microseconds=1))).alias("loaded_at")
        )
    )
    return pending.join(next_load_times, ATHLETE_KEY, "left").withColumn(
        "loaded_at", F.coalesce("loaded_at", time_literal(run_time))
    )
