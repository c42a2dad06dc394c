"""Streaming jobs that transform raw rows into typed sets.

A duplicate set can arrive any number of weeks after the original, so deduplication state can never
expire. These streams deduplicate against their target tables instead of keeping a second copy in
the state store, and each micro-batch reads only the monthly partitions in which its sets start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from liftlake.functions.slices import by_start_text, collect_partitions
from liftlake.jobs.bronze import MergeResult
from liftlake.plans.bronze import (
    deduplicate_by_key,
    current_sets_from_exports,
    get_decimal_scale,
    has_key,
    set_key,
)
from liftlake.schemas import KEY_FIELDS, SET_KEY, STREAMED_UPLOAD_ID
from liftlake.session import run_concurrently
from liftlake.sources.scratch import materialize, materialize_with_metrics
from liftlake.sources.warehouse import Transaction, UpsertResult, Warehouse
from liftlake.streaming.runner import start
from liftlake.tables import BRONZE_SETS, KEYLESS_SETS, NEW_SETS


def upsert_sets(
    warehouse: Warehouse, raw: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Stream upserts into bronze without a high-water mark, so late-arriving sets and edits are included."""
    return start(warehouse, "upsert_sets", raw, upsert_batch, every)


def upsert_batch(tx: Transaction, raw: DataFrame) -> MergeResult:
    """Upsert rows that supersede the stored version of their set, and quarantine rows without a key.

    Key conflicts are resolved using the load metadata stored on each row, so arrival order does not
    matter. An existing row without load metadata is replaced by any incoming row with its key.
    """
    if STREAMED_UPLOAD_ID not in raw.columns:
        raw = raw.withColumn(STREAMED_UPLOAD_ID, F.lit(None).cast("bigint"))

    def upsert_latest() -> UpsertResult:
        if not tx.exists(BRONZE_SETS):
            return tx.upsert(BRONZE_SETS, current_sets_from_exports(raw))
        scale = get_decimal_scale(tx.read(BRONZE_SETS, slices=()))
        start_times_df = raw.filter(has_key()).select("start_time").distinct()
        incoming_df, months = run_concurrently(
            tx.spark,
            lambda: current_sets_from_exports(raw, scale),
            lambda: collect_partitions(start_times_df, by_start_text()),
        )
        existing_df = tx.read(BRONZE_SETS, months).filter(
            F.col("_loaded_at").isNotNull()
        )
        if existing_df.isEmpty():
            return tx.upsert(BRONZE_SETS, incoming_df)
        incoming_df = materialize(incoming_df)
        matched_df = existing_df.join(
            incoming_df.select(*SET_KEY), SET_KEY, "left_semi"
        )
        versions_df = incoming_df.withColumn("stored", F.lit(False)).unionByName(
            matched_df.withColumn("stored", F.lit(True))
        )
        return tx.upsert(
            BRONZE_SETS,
            deduplicate_by_key(versions_df, F.desc("stored")).filter(~F.col("stored")),
        )

    result, keyless_df = run_concurrently(
        tx.spark, upsert_latest, lambda: tx.append(KEYLESS_SETS, raw.filter(~has_key()))
    )
    return MergeResult(result.written, result.replaced, keyless_df)


def announce_new_sets(
    warehouse: Warehouse, raw: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append each set that was not in bronze at query start to ``bronze.new_sets``, exactly once."""
    natural_key = ["athlete_id", *KEY_FIELDS]
    initial_snapshot = warehouse.view()

    def process_batch(tx: Transaction, batch_df: DataFrame) -> None:
        # Materialize first, or the anti joins would be pushed below the distinct and process every duplicate.
        distinct_df = batch_df.distinct().select(*natural_key, set_key())
        sets_df, months = materialize_with_metrics(
            distinct_df, F.collect_set(by_start_text())
        )
        # Deduplicate, because a skewed key on the right side of an anti join cannot be split.
        existing_keys_df = (
            initial_snapshot.read(BRONZE_SETS, months).select(*SET_KEY).distinct()
        )
        emitted_df = tx.read(NEW_SETS, months).select(*natural_key)
        tx.append(
            NEW_SETS,
            sets_df.join(existing_keys_df, SET_KEY, "left_anti").join(
                emitted_df, natural_key, "left_anti"
            ),
        )

    return start(
        warehouse,
        "announce_new_sets",
        raw.filter(has_key()).select(*natural_key),
        process_batch,
        every,
    )
